"""Builders for test input tables. All names, addresses and emails are synthetic."""

from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from selfsame.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_time(month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, month, day, hour, minute, tzinfo=timezone.utc)


FILE_TIME = utc_time(1, 10)
PUBLISHED_ON = date(2024, 1, 1)


class LandingZone:
    """A folder containing all input tables, initially empty, that tests can append files to."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._files = 0
        self.land(**{table: [] for table in SCHEMAS})

    def land(self, **tables: list[dict]) -> str:
        """Append one Parquet file to each named table and return the landing zone path."""
        self._files += 1
        for table, rows in tables.items():
            columns = (column.split() for column in SCHEMAS[table].split(","))
            schema = pa.schema(
                (name, ARROW_TYPES[data_type]) for name, data_type in columns
            )
            table_dir = Path(self.path, f"{table}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(rows, schema), table_dir / f"{self._files}.parquet"
            )
        return self.path


def read_rows(folder: Path) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(folder / f"{table}.parquet").to_pylist()
        for table in SCHEMAS
    }


def make_origin(line: int | None) -> dict:
    return {
        "dl_file_timestamp": FILE_TIME,
        "dl_file_prefix": "WEB",
        "dl_line_no": line,
        "dl_filename": "web.csv",
    }


def make_location(
    line: int | None,
    street: str = "1 High St",
    post_code: str | None = "AB1 2CD",
    **overrides,
) -> dict:
    return (
        make_origin(line)
        | {"addr_line1": street, "addr_locality_code": post_code}
        | overrides
    )


def make_account(
    line: int | None, first: str = "Ann", last: str = "Lee", **overrides
) -> dict:
    return (
        make_origin(line)
        | {"title": "Ms", "first_name": first, "last_name": last, "middle_names": ""}
        | overrides
    )


def make_contact(
    line: int | None, email: str | None = "ann@mail.example", **overrides
) -> dict:
    return make_origin(line) | {"email_id": email} | overrides


def make_people(
    *first_names: str, first_line: int = 1, **overrides
) -> dict[str, list[dict]]:
    """Build matching location, account and contact rows for each first name."""
    numbered_names = list(enumerate(first_names, first_line))
    return {
        "raw_location": [
            make_location(line, **overrides) for line, _ in numbered_names
        ],
        "raw_account": [
            make_account(line, name, **overrides) for line, name in numbered_names
        ],
        "raw_contact": [
            make_contact(line, f"{name}@mail.example", **overrides)
            for line, name in numbered_names
        ],
    }


def _published(customer_id: int) -> dict:
    blank_phones = dict.fromkeys(("mobile_no", "daytime_phone", "evening_phone"), "")
    audit_fields = {
        "insert_dttm": utc_time(1, 1),
        "modified_dttm": utc_time(1, 1),
        "job_id": 1,
        "job_run_id": 1,
    }
    return (
        {"customer_id": customer_id, "record_date": PUBLISHED_ON}
        | blank_phones
        | audit_fields
    )


def make_customer(
    customer_id: int,
    first: str | None = "ANN",
    email: str | None = "ann@mail.example",
    **overrides,
) -> dict:
    """Build a published customer row. A null or empty first name produces an email-only customer."""
    name_fields = {
        "std_title": "MS",
        "std_fname": first,
        "std_lname": "LEE",
        "std_mnames": "",
    }
    name_and_address = (
        name_fields | {"std_addr_lines": "1 HIGH ST", "std_post_code": "AB1 2CD"}
        if first
        else {}
    )
    return (
        _published(customer_id)
        | name_and_address
        | {"std_email_id": email, "active_ind": "Y"}
        | overrides
    )


def make_detail(customer_id: int, **overrides) -> dict:
    rule_fields = {
        "match_rule_id": 1,
        "match_rule_desc": "STRING EXACT MATCH",
        "name_str_mri": "",
    }
    return _published(customer_id) | rule_fields | overrides


def make_review(
    review_id: int, left_line: int, right_line: int, is_match: bool | None, **overrides
) -> dict:
    left_key = {
        "left_file_timestamp": FILE_TIME,
        "left_file_prefix": "WEB",
        "left_line_no": left_line,
    }
    right_key = {
        "right_file_timestamp": FILE_TIME,
        "right_file_prefix": "WEB",
        "right_line_no": right_line,
    }
    review_fields = {
        "review_id": review_id,
        "is_match": is_match,
        "held_out": False,
        "reviewed_at": utc_time(4, 1),
    }
    return left_key | right_key | review_fields | overrides
