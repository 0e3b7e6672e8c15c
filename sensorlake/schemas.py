"""Explicit schemas for the service's JSON documents and for every table. Schema inference is never used.

All timestamps are `timestamp_ntz` values in UTC.
"""

from __future__ import annotations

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

FIELD_NUMBERS = tuple(range(1, 9))
FIELDS = tuple(f"field{number}" for number in FIELD_NUMBERS)
LABELS = tuple(f"{field}_name" for field in FIELDS)
# Rollups and quality scores use only the first four fields.
MAIN_FIELDS = FIELDS[:4]
PANEL_SLOTS = tuple(f"channel{slot}_id" for slot in range(1, 6))

# Maximum lengths of stored strings, in code points.
MAX_NAME_LENGTH = 255
MAX_LABEL_LENGTH = 100
MAX_STATUS_LENGTH = 50

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MEASURE = DecimalType(18, 6)
DEVIATION = DecimalType(19, 6)
TOTAL = DecimalType(28, 6)
LATITUDE = DecimalType(10, 8)
LONGITUDE = DecimalType(11, 8)
ELEVATION = DecimalType(10, 2)
SCORE = DecimalType(5, 2)


def build_struct(**columns: DataType) -> StructType:
    """Build a struct of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Numeric columns of an entry and their storage types.
ENTRY_NUMERIC_TYPES = {
    **dict.fromkeys(FIELDS, MEASURE),
    "latitude": LATITUDE,
    "longitude": LONGITUDE,
    "elevation": ELEVATION,
}

# Web service payloads. All values except ids are sent as strings.
INFO_DOCUMENT = build_struct(
    name=STRING,
    description=STRING,
    latitude=STRING,
    longitude=STRING,
    **dict.fromkeys(FIELDS, STRING),
)
ENTRY_DOCUMENT = build_struct(
    entry_id=LONG,
    created_at=STRING,
    **dict.fromkeys(ENTRY_NUMERIC_TYPES, STRING),
    status=STRING,
)
FEED_DOCUMENT = build_struct(feeds=ArrayType(ENTRY_DOCUMENT))

# Recorded web service responses.
POLLS = build_struct(
    poll_id=LONG,
    run_at=TIMESTAMP_NTZ,
    channel_id=LONG,
    polled_at=TIMESTAMP_NTZ,
    info_status=INT,
    info_body=STRING,
    feed_status=INT,
    feed_body=STRING,
)
PROBES = build_struct(
    probe_id=LONG,
    channel_id=LONG,
    probed_at=TIMESTAMP_NTZ,
    info_status=INT,
    info_body=STRING,
    last_status=INT,
    last_body=STRING,
)

# Manually maintained tables and user requests.
ROSTER = build_struct(
    roster_id=LONG,
    channel_id=LONG,
    enabled=BOOLEAN,
    poll_minutes=INT,
    description=STRING,
)
CHANNEL_PAIRS = build_struct(
    pair_id=LONG, weather_channel_id=LONG, traffic_channel_id=LONG
)
PANELS = build_struct(panel_id=LONG, title=STRING, **dict.fromkeys(PANEL_SLOTS, LONG))
ROLLUP_CALLS = build_struct(
    call_id=LONG,
    channel_id=LONG,
    called_at=TIMESTAMP_NTZ,
    aggregation_type=STRING,
    start_date=TIMESTAMP_NTZ,
    end_date=TIMESTAMP_NTZ,
)
QUALITY_CALLS = build_struct(
    call_id=LONG, channel_id=LONG, called_at=TIMESTAMP_NTZ, check_date=TIMESTAMP_NTZ
)

# Store tables.
CHANNEL_ATTRIBUTES = ("channel_name", "description", "latitude", "longitude", *LABELS)
CHANNELS = build_struct(
    channel_id=LONG,
    channel_name=STRING,
    description=STRING,
    latitude=LATITUDE,
    longitude=LONGITUDE,
    **dict.fromkeys(LABELS, STRING),
    created_at=TIMESTAMP_NTZ,
    updated_at=TIMESTAMP_NTZ,
    is_active=BOOLEAN,
)

READING_KEY = ("channel_id", "entry_id")
ENTRY_COLUMNS = (*READING_KEY, "created_at", *ENTRY_NUMERIC_TYPES, "status")
READING_COLUMNS = (*ENTRY_COLUMNS, "imported_at")
# Imported history keeps its `reading_id`; a reading loaded from a poll has that poll's `poll_id` instead.
READINGS = build_struct(
    reading_id=LONG,
    channel_id=LONG,
    entry_id=LONG,
    created_at=TIMESTAMP_NTZ,
    **ENTRY_NUMERIC_TYPES,
    status=STRING,
    imported_at=TIMESTAMP_NTZ,
    poll_id=LONG,
)
KEY_BITMAPS = build_struct(channel_id=LONG, block=LONG, bits=LONG)
SHARDED_KEY_BITMAPS = build_struct(channel_id=LONG, block=LONG, bits=LONG, shelf=INT)
POLL_INSERTS = build_struct(poll_id=LONG, run_at=TIMESTAMP_NTZ, inserted=LONG)

ROLLUP_KEY = ("channel_id", "aggregation_type", "period_start")
# Calendar buckets that have received new readings since they were last computed.
PENDING_ROLLUPS = build_struct(
    channel_id=LONG, aggregation_type=STRING, period_start=TIMESTAMP_NTZ
)
# Each field's count and exact sum are stored alongside the reported statistics so that buckets can be merged.
FIELD_SUMMARY = {
    "avg": DOUBLE,
    "min": MEASURE,
    "max": MEASURE,
    "stddev": DOUBLE,
    "count": LONG,
    "sum": TOTAL,
}
ROLLUPS = build_struct(
    channel_id=LONG,
    aggregation_type=STRING,
    period_start=TIMESTAMP_NTZ,
    period_end=TIMESTAMP_NTZ,
    **{
        f"{field}_{statistic}": data_type
        for field in MAIN_FIELDS
        for statistic, data_type in FIELD_SUMMARY.items()
    },
    reading_count=LONG,
    refreshed_at=TIMESTAMP_NTZ,
)
QUALITY = build_struct(
    call_id=LONG,
    channel_id=LONG,
    check_date=TIMESTAMP_NTZ,
    total_readings=LONG,
    missing_readings=LONG,
    out_of_range_readings=LONG,
    anomalies_detected=LONG,
    quality_score=SCORE,
    checked_at=TIMESTAMP_NTZ,
)
RUN_LOG = build_struct(
    log_id=LONG,
    run_at=TIMESTAMP_NTZ,
    channel_id=LONG,
    finished_at=TIMESTAMP_NTZ,
    success=BOOLEAN,
    api_calls=INT,
    api_errors=INT,
    fetched=LONG,
    inserted=LONG,
    rejected=LONG,
    error_text=STRING,
    outcome=STRING,
)
QUARANTINE = build_struct(
    poll_id=LONG,
    position=INT,
    channel_id=LONG,
    entry_id=LONG,
    reject_reason=STRING,
    polled_at=TIMESTAMP_NTZ,
    raw=ENTRY_DOCUMENT,
)
UNREADABLE_FEEDS = build_struct(
    poll_id=LONG,
    channel_id=LONG,
    polled_at=TIMESTAMP_NTZ,
    error=STRING,
    text=STRING,
    fingerprint=STRING,
)
REJECTED_CALLS = build_struct(
    service=STRING, call_id=LONG, channel_id=LONG, reject_reason=STRING
)
FAILED_CALLS = build_struct(
    poll_id=LONG,
    run_at=TIMESTAMP_NTZ,
    channel_id=LONG,
    field_number=INT,
    status=INT,
    error=STRING,
)

STORE_TABLES = {
    "channels": CHANNELS,
    "readings": READINGS,
    "archive": READINGS,
    "rollups": ROLLUPS,
    "quality": QUALITY,
    "run_log": RUN_LOG,
    "quarantine": QUARANTINE,
}
TABLES = {
    "polls": POLLS,
    "probes": PROBES,
    "roster": ROSTER,
    "channel_pairs": CHANNEL_PAIRS,
    "panels": PANELS,
    "rollup_calls": ROLLUP_CALLS,
    "quality_calls": QUALITY_CALLS,
    **STORE_TABLES,
}
