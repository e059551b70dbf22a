"""Explicit schemas for every input the library reads. Schema inference is never used."""

RAW_FIELDS = (
    "event_id",
    "company_name",
    "category",
    "severity",
    "confidence",
    "published_at",
    "country",
    "source",
    "description",
)
RAW_RECORD_SCHEMA = ", ".join(f"{name} string" for name in RAW_FIELDS)

SCORING_FIELDS = {
    "company_name": "string",
    "category": "string",
    "severity": "int",
    "confidence": "double",
    "published_at": "string",
    "country": "string",
    "source": "string",
    "description": "string",
}
SCORING_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SCORING_FIELDS.items()
)

ARCHIVED_FILE_SCHEMA = "file_id bigint, file_name string, content string"
API_RESPONSE_SCHEMA = (
    "feed_id bigint, page int, attempt int, http_status int, body string"
)

# Parquet tables in a data folder. Timestamps are UTC, stored as timestamp_ntz so no session setting can shift them.
TABLE_SCHEMAS = {
    "raw_events": f"arrival_no bigint, received_at timestamp_ntz, channel string, {RAW_RECORD_SCHEMA}",
    "scoring_records": f"record_no bigint, received_at timestamp_ntz, {SCORING_RECORD_SCHEMA}",
    "csv_files": ARCHIVED_FILE_SCHEMA,
    "partner_csv_files": ARCHIVED_FILE_SCHEMA,
    "json_files": ARCHIVED_FILE_SCHEMA,
    "api_responses": API_RESPONSE_SCHEMA,
    "past_ratings": "company_name string, rated_on date, rating double, risk_level string",
    "read_requests": (
        "request_id bigint, endpoint string, company_name string, risk_level string, country string, "
        "category string, minimum_score double, row_limit int, page int, page_size int"
    ),
    "name_reviews": "review_id bigint, queued_at timestamp_ntz, name_a string, name_b string, same_company boolean",
    "category_aliases": "spelling string, category string",
    "country_aliases": "spelling string, country string",
}
