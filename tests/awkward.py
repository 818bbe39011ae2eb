"""Synthetic, deliberately corrupted test rows: nulls, duplicates, boundary values and key collisions."""

from datetime import date
from random import Random

from selfsame.model import ADDRESS_LINES, PHONES
from tests.tables import (
    FILE_TIME,
    make_account,
    utc_time,
    make_customer,
    make_detail,
    make_location,
    make_review,
)

TIMESTAMPS = [FILE_TIME] * 6 + [
    utc_time(1, 10, 6),
    utc_time(1, 10, 12, 1),
    utc_time(1, 31, 23, 59),
    utc_time(2, 1),
    utc_time(3, 1),
    None,
]
ORIGINS = {
    "dl_file_timestamp": TIMESTAMPS,
    "dl_file_prefix": ["WEB"] * 8 + ["web", "", None],
    "dl_line_no": [*range(1, 13), 63, 64, 65, 127, 130, 0, -1, 2**40, None],
    "dl_filename": [
        "web.csv",
        "web.csv",
        "again.csv",
        "WEB.CSV",
        "unlogged.csv",
        "",
        None,
    ],
}
USER_IDS = [1, 2, 3, 4, 5, 0, -7, None]
MISSING_VALUES = [None, "", "  ", ".", "null", "\t"]
NAMES = [
    "Ann",
    "ANN ",
    "Anne",
    "Lee",
    "Lea",
    "O'Neil, Jr.",
    "Weiß",
    "WEISS",
    "Zoë",
    "Zoë",
    "Иван",
    "A😀😀n",
]
STREET_LINES = [
    "1 High St",
    "1 HIGH ST.",
    "1  High St,",
    "High 1 St",
    "2/1 High St\r",
    "Upton",
    "a\nb",
    "1\xa0High St",
]
POST_CODES = ["AB1 2CD", " ab1   2cd ", "AB12CD", "\tAB1 2CD", "ß1"]
EMAILS = [
    *(
        "ann@mail.example",
        " Ann@Mail.Example ",
        "'ann@mail.example,",
        "ann@mail.example\t",
        "ann@mial.example",
    ),
    *(
        "shop@mail.example",
        '"shop@mail.example"',
        "a@b@c",
        " a @ b ",
        "abc@",
        "@",
        "12-3@x",
        "12345",
        "É@x",
        "none",
    ),
]
PHONE_NUMBERS = [
    "01234 567890",
    "+999 1234 567890",
    "00999 (1234) 567-891",
    "00000000000",
    "0123",
    "n/a",
    "",
    None,
]
DATES = [date(2023, 11, 16), date(2023, 12, 20), date(2024, 1, 1)]
IDS = [-1, 0, *range(9000, 9040)]


def generate_edge_case_tables(seed: int, n_rows: int = 150) -> dict[str, list[dict]]:
    """Generate every input table, sampling from small value pools so that collisions are frequent."""
    rng = Random(seed)

    def sample_row(**choices: list) -> dict:
        return {column: rng.choice(values) for column, values in choices.items()}

    def generate_feed(**choices: list) -> list[dict]:
        rows = [sample_row(**ORIGINS, **choices) for _ in range(n_rows)]
        return rows + rng.choices(rows, k=n_rows // 5)

    def sample_identity() -> dict:
        return sample_row(
            std_title=["MS", "MS", "", None],
            std_fname=["ANN", "ANNE", "BO", "CY", "DI", "", None],
            std_lname=["LEE", "LEE", "LEA", "LI", "WEISS", "ИВАН", "😀", "", None],
            std_addr_lines=["1 HIGH ST", "1 HIGH ST", "1 HIGH STR", "", None],
            std_email_id=[
                *(f"{i}@mail.example" for i in range(8)),
                "shop@mail.example",
                "",
                None,
            ],
        )

    address_choices = dict.fromkeys(ADDRESS_LINES, [None, ""] * 20 + STREET_LINES) | {
        "addr_line1": STREET_LINES * 3 + MISSING_VALUES
    }
    name_choices = dict.fromkeys(
        ("first_name", "last_name"), NAMES * 3 + MISSING_VALUES
    )
    name_choices |= {
        "title": ["Ms", "MS.", "NoTitle"] * 8 + MISSING_VALUES,
        "middle_names": ["", "", "", "B.", "NoMname", None],
    }
    lineage_choices = {
        "dl_filename": ["old.csv", "old.csv", "", None],
        "dl_line_no": [*range(40), None],
    }
    file_choices = ORIGINS | {
        "dl_filename": ["web.csv", "again.csv", "WEB.CSV", "lost.csv", ""]
    }
    arrival_times = [
        utc_time(1, 11),
        utc_time(1, 31, 23, 59),
        utc_time(2, 1),
        utc_time(3, 1),
        utc_time(4, 1),
    ]
    return {
        "raw_location": [
            *generate_feed(
                user_id=USER_IDS,
                addr_locality_code=POST_CODES * 4 + MISSING_VALUES + [" - "],
                **address_choices,
            ),
            *(make_location(line_no) for line_no in (200, 201)),
        ],
        "raw_account": [
            *generate_feed(user_id=USER_IDS, **name_choices),
            make_account(200, "C", "A;B"),
            make_account(201, "B;C", "A"),
        ],
        "raw_contact": generate_feed(
            email_id=EMAILS * 2 + MISSING_VALUES, **dict.fromkeys(PHONES, PHONE_NUMBERS)
        ),
        "email_exclusions": [
            {"email_address": email}
            for email in (" SHOP@mail.example", "none", "none", "", None)
        ],
        "landed_files": [
            sample_row(
                **file_choices,
                landed_at=arrival_times,
                declared_lines=[0, 20, 99, None],
            )
            for _ in range(7)
        ],
        "published_customers": [
            make_customer(customer_id, record_date=day, **sample_identity())
            for day in DATES
            for customer_id in rng.sample(IDS, 35)
        ],
        "published_details": [
            make_detail(
                **sample_row(
                    customer_id=IDS,
                    record_date=DATES,
                    orig_email_id=["x@mail.example", None],
                    **lineage_choices,
                )
            )
            for _ in range(n_rows)
        ],
        "reviewed_pairs": [
            make_review(
                -i,
                rng.randint(1, 14),
                rng.randint(1, 14),
                rng.choice([True, False, None]),
            )
            | sample_row(
                held_out=[False, False, True],
                reviewed_at=[utc_time(4, 1), utc_time(4, 2)],
            )
            for i in range(1, 40)
        ],
        "erasure_requests": [
            {"request_id": -i, "email_address": email, "user_id": rng.choice(USER_IDS)}
            for i, email in enumerate(
                [
                    "a@b@c",
                    " 3@MAIL.example",
                    "x@mail.example",
                    "shop@mail.example",
                    None,
                ],
                1,
            )
        ],
    }
