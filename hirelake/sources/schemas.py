"""Declared schemas of every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip()], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}

SEARCH_TERMS = _schema("term string")
CITY_FORMS = _schema("form string, city string")
TARGET_ROLES = _schema("role_name string")

SEARCH_PAGES = _schema(
    "crawl_id bigint, keyword string, page_number int, status string, html string, fetched_at timestamp"
)
DETAIL_PAGES = _schema("crawl_id bigint, url string, status string, html string, fetched_at timestamp")

POSTINGS = _schema(
    "id string, url string, title string, company string, location string, salary string, "
    "salary_range string, description string, experience string, employment_type string, "
    "schedule string, working_hours string, work_format string, skills string, "
    "published_date string, published_at date, processed_at timestamp, is_relevant boolean, "
    "summary_duties string, summary_requirements string, summary_company string, "
    "sent_to_telegram boolean"
)
POSTING_COLUMNS = [f.name for f in POSTINGS.fields]

MODEL_ATTEMPTS = _schema(
    "request_id string, posting_id string, task string, attempt int, outcome string, "
    "http_status int, body string, attempted_at timestamp"
)
DELIVERY_RECEIPTS = _schema("posting_id string, ok boolean, error string, received_at timestamp")
MODEL_REQUESTS = _schema("request_id string, posting_id string, task string, prompt string, created_at timestamp")
STORE_STATES = _schema(
    "run_ts timestamp, id string, url string, published_at date, processed_at timestamp, is_relevant boolean, "
    "summary_duties string, summary_requirements string, summary_company string, sent_to_telegram boolean"
)
OUTBOX_MESSAGES = _schema("run_ts timestamp, id string, chat_id string, text string, parse_mode string")

RAW_FIELDS = _schema(
    "url string, title string, company string, publication_line string, published_date string, "
    "salary string, description string, experience string, employment_type string, "
    "schedule string, working_hours string, work_format string, skills string, fetched_at timestamp"
)
RAW_EXPORTS = RAW_FIELDS

# The cleaned fifteen-field record plus the capture time carried for first-row selection.
ASSEMBLED = _schema(
    "url string, title string, company string, location string, salary string, "
    "salary_range string, description string, experience string, employment_type string, "
    "schedule string, working_hours string, work_format string, skills string, "
    "published_date string, published_at date, fetched_at timestamp"
)
ASSEMBLED_COLUMNS = [f.name for f in ASSEMBLED.fields]

READY_COLUMNS = [
    "id", "title", "company", "location", "salary", "salary_range", "experience",
    "employment_type", "schedule", "working_hours", "work_format", "published_at",
    "summary_duties", "summary_requirements", "summary_company", "url",
]

REQUESTS = _schema("request_id string, id string, task string, prompt string")
OUTBOX = _schema("id string, chat_id string, text string, parse_mode string")

TABLES = {
    "search_terms": SEARCH_TERMS,
    "city_forms": CITY_FORMS,
    "target_roles": TARGET_ROLES,
    "search_pages": SEARCH_PAGES,
    "detail_pages": DETAIL_PAGES,
    "postings": POSTINGS,
    "model_attempts": MODEL_ATTEMPTS,
    "delivery_receipts": DELIVERY_RECEIPTS,
    "raw_exports": RAW_EXPORTS,
    "model_requests": MODEL_REQUESTS,
    "store_states": STORE_STATES,
    "outbox_messages": OUTBOX_MESSAGES,
}
