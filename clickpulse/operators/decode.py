"""Decoding raw event payloads.

A payload decodes when it is one JSON object whose ``user_id`` is absent, null, an integer, a
number (the fraction is dropped) or numeric text that fits in 64 bits. Unknown fields are ignored
and a missing ``device_type`` reads as null, so old and new producers decode alike. Other fields
are kept as JSON text exactly as sent (numbers as their digits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from clickpulse.config import EVENT_FIELDS, UNKNOWN_KEY
from clickpulse.functions.json import only_object, parse_objects, parse_truncated_long
from clickpulse.functions.timestamps import parse_payload_time

# Every event field is read as text, but for user_id: read as text, a long fraction would be rounded.
EVENT_TEXT_SCHEMA = StructType(
    [StructField(name, VariantType() if name == "user_id" else StringType()) for name in EVENT_FIELDS]
)

ENVELOPE_COLUMNS = ("record_key", "value", "record_ts", "src_partition", "src_offset")


def decode_events(messages: DataFrame, keep: tuple[str, ...] = ENVELOPE_COLUMNS) -> DataFrame:
    """Add the decoded event fields to envelope rows.

    Output: the ``keep`` columns, ``decode_error`` (null, ``not_object`` or ``bad_user_id``),
    ``malformed``, and the seven event fields with ``user_id`` as BIGINT and the rest as text.
    Fields of a malformed payload are all null.

    The parse and the user id sit in generators, so that later filters on decoded fields cannot be pushed
    below them and copy their expressions into every predicate: each is computed exactly once. Text
    after the object (which Spark's parser would ignore) makes the payload malformed.
    """
    parsed = parse_objects(F.col("value"), EVENT_TEXT_SCHEMA)
    rows = messages.select(*keep, F.explode(F.array(parsed)).alias("_objects"))
    rows = rows.select(*keep, only_object(F.col("_objects")).alias("_event"))
    user_text = F.col("_event.user_id").cast("string")
    rows = rows.select(*keep, "_event", F.explode(F.array(parse_truncated_long(user_text))).alias("_user_id"))
    event, user_id = F.col("_event"), F.col("_user_id")
    bad_user_id = user_id.isNull() & F.col("_event.user_id").cast("string").isNotNull()
    decode_error = F.when(event.isNull(), F.lit("not_object")).when(bad_user_id, F.lit("bad_user_id"))
    rows = rows.select(*keep, "_event", "_user_id", decode_error.alias("decode_error"))
    ok = F.col("decode_error").isNull()
    fields = [F.when(ok, user_id if name == "user_id" else event[name]).alias(name) for name in EVENT_FIELDS]
    return rows.select(*keep, "decode_error", (~ok).alias("malformed"), *fields)


def rekey_by_country(decoded: DataFrame) -> DataFrame:
    """Add the routing keys.

    ``key`` is the payload's country, or ``UNKNOWN`` when the payload did not decode or has none.
    ``legacy_key`` is the legacy rule: the payload's country only when the record
    arrived without a key and decoded, else ``UNKNOWN`` (so every keyed record lands there).
    """
    key = F.when(~F.col("malformed"), F.coalesce(F.col("country"), F.lit(UNKNOWN_KEY))).otherwise(F.lit(UNKNOWN_KEY))
    legacy = F.when(F.col("record_key").isNull() & ~F.col("malformed"), F.col("country")).otherwise(F.lit(UNKNOWN_KEY))
    return decoded.withColumns({"key": key, "legacy_key": legacy})


def normalize_timestamps(decoded: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add ``event_ts`` (UTC, whole seconds) and ``ts_broken`` from a payload time column.

    A missing time gives 1970-01-01 00:00:00; a present time in no accepted form gives a null
    ``event_ts`` and ``ts_broken`` true.
    """
    text = F.col(column)
    event_ts = parse_payload_time(text)
    return decoded.withColumn("event_ts", event_ts).withColumn(
        "ts_broken", text.isNotNull() & F.col("event_ts").isNull()
    )
