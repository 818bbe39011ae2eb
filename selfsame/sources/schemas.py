"""Names and schemas of the tables that jobs read. Explicit schemas let Spark skip schema inference."""

RAW_LOCATION = "raw_location"
RAW_ACCOUNT = "raw_account"
RAW_CONTACT = "raw_contact"
EMAIL_EXCLUSIONS = "email_exclusions"
LANDED_FILES = "landed_files"
PUBLISHED_CUSTOMERS = "published_customers"
PUBLISHED_DETAILS = "published_details"
REVIEWED_PAIRS = "reviewed_pairs"
ERASURE_REQUESTS = "erasure_requests"

RAW_TABLES = (RAW_LOCATION, RAW_ACCOUNT, RAW_CONTACT)

ORIGIN_SCHEMA = "dl_file_timestamp timestamp, dl_file_prefix string, dl_line_no bigint, dl_filename string"
_PHONES_SCHEMA = "mobile_no string, daytime_phone string, evening_phone string"
_AUDIT_SCHEMA = "insert_dttm timestamp, modified_dttm timestamp, job_id bigint, job_run_id bigint, record_date date"

SCHEMAS = {
    RAW_LOCATION: f"""
        {ORIGIN_SCHEMA}, user_id bigint, addr_line1 string, addr_line2 string, addr_line3 string,
        addr_line4 string, addr_line5 string, addr_line6 string, addr_locality_code string""",
    RAW_ACCOUNT: f"""
        {ORIGIN_SCHEMA}, user_id bigint, title string, first_name string, last_name string, middle_names string""",
    RAW_CONTACT: f"{ORIGIN_SCHEMA}, email_id string, {_PHONES_SCHEMA}",
    EMAIL_EXCLUSIONS: "email_address string",
    LANDED_FILES: """
        dl_filename string, dl_file_prefix string, dl_file_timestamp timestamp, landed_at timestamp,
        declared_lines bigint""",
    PUBLISHED_CUSTOMERS: f"""
        customer_id bigint, std_title string, std_fname string, std_lname string, std_mnames string,
        std_addr_lines string, std_post_code string, std_email_id string, {_PHONES_SCHEMA}, active_ind string,
        {_AUDIT_SCHEMA}""",
    PUBLISHED_DETAILS: f"""
        customer_id bigint, orig_title string, orig_fname string, orig_lname string, orig_mnames string,
        orig_addr_lines string, orig_post_code string, orig_email_id string, {_PHONES_SCHEMA}, data_source string,
        name_str_mri string, dl_filename string, dl_line_no bigint, match_rule_id int, match_rule_desc string,
        {_AUDIT_SCHEMA}""",
    REVIEWED_PAIRS: """
        review_id bigint, left_file_timestamp timestamp, left_file_prefix string, left_line_no bigint,
        right_file_timestamp timestamp, right_file_prefix string, right_line_no bigint, is_match boolean,
        held_out boolean, reviewed_at timestamp""",
    ERASURE_REQUESTS: "request_id bigint, email_address string, user_id bigint, requested_at timestamp",
}


def string_columns_ddl(*names: str) -> str:
    """Return a DDL schema fragment that declares ``names`` as string columns."""
    return ", ".join(f"{name} string" for name in names)
