"""Data model and constants shared by all jobs.

Each source file line is ingested as up to three *pieces*: an address, a name and a contact. The pieces share
a *lineage key*, and a lineage key with no nulls identifies a *record*. An *identity* is a standardised name,
address and email; every distinct identity is a *customer*.
"""

from dataclasses import dataclass
from datetime import date, datetime, timezone

SOURCE_FILE_KEY = ["dl_file_timestamp", "dl_file_prefix"]
LINEAGE_KEY = [*SOURCE_FILE_KEY, "dl_line_no"]
ADDRESS_LINES = [f"addr_line{number}" for number in range(1, 7)]
PHONES = ["mobile_no", "daytime_phone", "evening_phone"]

RAW_NAMES = ["title", "last_name", "first_name", "middle_names"]
CLEAN_NAMES = ["upr_title", "upr_lname", "upr_fname", "upr_mname"]
STD_NAMES = ["std_title", "std_lname", "std_fname", "std_mnames"]
STD_ADDRESS = ["std_post_code", "std_addr_lines"]
STD_EMAIL = ["std_email_str", "std_email_domain"]
IDENTITY_COLUMNS = [*STD_NAMES, "std_addr_lines", "std_post_code", "std_email_id"]

# Identity columns ordered for use as a join key. A sort-merge join sorts fastest with a high-cardinality column first.
REVERSED_IDENTITY_COLUMNS = IDENTITY_COLUMNS[::-1]

PUBLISHED_KEY = ["record_date", "customer_id"]
SOURCE_LINE_KEY = ["dl_filename", "dl_line_no"]

# Sentinels that represent missing values in the staging tables, by field.
SENTINELS = {
    "title": "NoTitle",
    "fname": "NoFName",
    "lname": "NoLName",
    "mnames": "NoMname",
    "addr_lines": "NoAddLn",
    "post_code": "NoZipCd",
    "email_id": "NoEmail",
}

# A value shared by more surnames than this is too common to identify a person.
MAX_SURNAMES = 5


@dataclass(frozen=True)
class Run:
    """Metadata for one job run. The run time is captured once so that all output tables share the same date."""

    job_id: int
    run_id: int
    time: datetime

    def __post_init__(self) -> None:
        if self.time.tzinfo is None:
            raise ValueError("the run time needs a time zone")

    @property
    def record_date(self) -> date:
        return self.time.astimezone(timezone.utc).date()


@dataclass(frozen=True)
class Repairs:
    """Optional fixes that reduce dropped or split records. Each changes identities, so all are off by default.

    Attributes:
        keep_null_middle: Treat null middle names as empty instead of dropping the name.
        collapse_spaces: Collapse consecutive spaces in cleaned names and addresses.
        drop_empty_names: Drop names whose title, first or last name contained only punctuation.
        require_domain: Drop emails with an empty domain, such as ``abc@``.
        exclude_after_cleaning: Also check the cleaned email against the exclusion list.
    """

    keep_null_middle: bool = False
    collapse_spaces: bool = False
    drop_empty_names: bool = False
    require_domain: bool = False
    exclude_after_cleaning: bool = False


NO_REPAIRS = Repairs()
ALL_REPAIRS = Repairs(
    keep_null_middle=True,
    collapse_spaces=True,
    drop_empty_names=True,
    require_domain=True,
    exclude_after_cleaning=True,
)
