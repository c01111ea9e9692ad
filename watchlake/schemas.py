"""Schemas for each layer and the accepted values of viewing event fields."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
# Zero-scale decimal wide enough to sum longs without overflow.
WIDE_DECIMAL = DecimalType(38)
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Values emitted by the player clients. Event types are listed in playback order.
START = "play_start"
PAUSE = "pause"
RESUME = "resume"
ABANDON = "abandon"
COMPLETE = "play_complete"
EVENT_TYPES = (START, PAUSE, RESUME, ABANDON, COMPLETE)
GENRES = ("comedy", "documentary", "drama", "mystery", "reality", "sci-fi", "sports")
DEVICES = ("mobile", "smart_tv", "web", "tablet", "game_console")
UNKNOWN_DEVICE = "unknown"
MAX_WATCH_SECONDS = 3600

# Deduplication key: rows that match on these columns (null-safe) are the same event. The timestamp
# comes first because it resolves nearly every sort comparison on its own.
EVENT_KEY = ("event_ts", "user_id", "content_id", "event_type")


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from ``base``, overriding existing column types and appending new columns."""
    column_types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


RAW_EVENT = build_schema(
    user_id=STRING,
    content_id=STRING,
    content_title=STRING,
    genre=STRING,
    event_type=STRING,
    watch_seconds=LONG,
    device=STRING,
    event_ts=STRING,
    ingestion_batch_ts=STRING,
)
BRONZE = build_schema(
    RAW_EVENT,
    ingestion_run_id=STRING,
    bronze_ingested_at=TIMESTAMP_NTZ,
    source_file=STRING,
)
SILVER = build_schema(BRONZE, event_ts=TIMESTAMP_NTZ)
GOLD = build_schema(
    user_id=STRING,
    event_date=DATE,
    total_watch_seconds=LONG,
    distinct_titles_watched=LONG,
    completions=LONG,
    abandons=LONG,
    top_genre=STRING,
    genre_affinity_score=DOUBLE,
    churn_risk_flag=BOOLEAN,
)

LANDING_LINES = build_schema(file_name=STRING, raw_line=STRING)
REJECTED_LINES = build_schema(LANDING_LINES, reason=STRING)
LANDING_FILES = build_schema(file_name=STRING, arrived_at=TIMESTAMP_NTZ)
JOB_WATERMARKS = build_schema(job_name=STRING, last_ingested_at=TIMESTAMP_NTZ)
CONTENT_CATALOG = build_schema(content_id=STRING, content_title=STRING, genre=STRING)
FEATURE_REQUESTS = build_schema(
    request_id=LONG, user_id=STRING, requested_at=TIMESTAMP_NTZ
)
CHURN_LABELS = build_schema(user_id=STRING, label_date=DATE, churned=BOOLEAN)
ERASURE_REQUESTS = build_schema(user_id=STRING, requested_at=TIMESTAMP_NTZ)
USER_TENANTS = build_schema(user_id=STRING, tenant_id=STRING)
READER_ROLES = build_schema(
    role_name=STRING,
    tenant_ids=ArrayType(STRING),
    all_tenants=BOOLEAN,
    raw_user_ids=BOOLEAN,
)
