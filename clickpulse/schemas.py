"""Declared schemas. Nothing is inferred: topics and tables are read with these."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A message as read from a topic or a topic dump.
ENVELOPE = StructType(
    [
        StructField("record_key", StringType()),
        StructField("value", StringType()),
        StructField("record_ts", TimestampType()),
        StructField("src_partition", IntegerType()),
        StructField("src_offset", LongType()),
    ]
)

# The stored events table.
EVENTS_TABLE = StructType(
    [
        StructField("event_type", StringType()),
        StructField("user_id", LongType()),
        StructField("page_url", StringType()),
        StructField("button_id", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("country", StringType()),
        StructField("device_type", StringType()),
    ]
)

# Rate log and current-rates tables.
COUNTRY_RATE = StructType(
    [
        StructField("country", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("average_events", DoubleType()),
    ]
)

# The dead-letter table.
DEAD_LETTER = StructType(
    [
        StructField("error_message", StringType()),
        StructField("raw_data", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Stored daily-active-user rows.
DAU = StructType(
    [
        StructField("event_date", DateType()),
        StructField("country", StringType()),
        StructField("dau", LongType()),
    ]
)
