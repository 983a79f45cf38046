"""Validation, reject reasons and dead-letter rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.config import REJECT_MESSAGES, SERVED_COUNTRIES, UNKNOWN_KEY
from clickpulse.operators.decode import decode_events
from clickpulse.functions.text import field_listing_text


def reject_code(countries: Iterable[str] = SERVED_COUNTRIES) -> Column:
    """The first reject code that applies to a decoded row, or null for a valid one."""
    uid = F.col("user_id")
    country_ok = F.coalesce(F.col("country").isin(list(countries)), F.lit(False))
    return (
        F.when(F.col("malformed"), F.lit("malformed_json"))
        .when(uid.isNull(), F.lit("missing_user_id"))
        .when(uid < 0, F.lit("negative_user_id"))
        .when(uid == 0, F.lit("zero_user_id"))
        .when(~country_ok, F.lit("invalid_country"))
    )


def reject_message(code: Column) -> Column:
    """The dead-letter text for a reject code; a zero user id reads as an invalid country."""
    expr = None
    for name, text in REJECT_MESSAGES.items():
        expr = (F.when(code == name, F.lit(text)) if expr is None else expr.when(code == name, F.lit(text)))
    return expr


def validate_events(decoded: DataFrame, countries: Iterable[str] = SERVED_COUNTRIES) -> DataFrame:
    """Add ``error_code``, ``error_message`` and ``is_valid``.

    Valid means decoded, ``user_id > 0`` and a country exactly in the allow-list. Every row gets a
    non-null ``is_valid``, so each message lands on exactly one side of the split.
    """
    countries = list(countries)
    out = decoded.withColumn("error_code", reject_code(countries))
    return out.withColumns(
        {"error_message": reject_message(F.col("error_code")), "is_valid": F.col("error_code").isNull()}
    )


def route_events(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into (valid, rejected)."""
    return validated.where(F.col("is_valid")), validated.where(~F.col("is_valid"))


def dead_letter_records(
    rejected: DataFrame,
    clock: Column | None = None,
    raw_format: str = "payload",
) -> DataFrame:
    """Build the dead-letter row for each rejected message.

    ``raw_data`` is the payload exactly as received ('' for null) so it can be replayed, or with
    ``raw_format="fields"`` the legacy field listing of the decoded event. ``timestamp`` is
    the processing time in whole seconds (``clock`` defaults to the current time).
    """
    clock = F.current_timestamp() if clock is None else clock
    if raw_format == "fields":
        raw = field_listing_text(
            F.col("event_type"),
            F.col("user_id"),
            F.col("page_url"),
            F.col("button_id"),
            F.col("device_type"),
            F.col("country"),
            F.col("timestamp"),
        )
    elif raw_format == "payload":
        raw = F.coalesce(F.col("value"), F.lit(""))
    else:
        raise ValueError(f"raw_format must be 'payload' or 'fields', not {raw_format!r}")
    return rejected.select(
        "src_partition",
        "src_offset",
        "error_code",
        "error_message",
        raw.alias("raw_data"),
        F.date_trunc("second", clock).alias("timestamp"),
    )


def dead_letter_key() -> Column:
    """Record key of a dead letter: the payload's country when it decoded and has one, else UNKNOWN."""
    return F.when(~F.col("malformed") & F.col("country").isNotNull(), F.col("country")).otherwise(F.lit(UNKNOWN_KEY))


def replayable_events(dead_letters: DataFrame, countries: Iterable[str], keep_payload: bool = False) -> DataFrame:
    """Events inside stored dead letters that pass validation against ``countries``.

    ``dead_letters`` holds ``src_partition, src_offset, raw_data``; only raw_data that is itself one
    JSON object can be replayed (the older field listing cannot). With ``keep_payload`` the
    payload is kept as ``value``, ready to go back onto the raw topic.
    """
    as_messages = dead_letters.select("src_partition", "src_offset", F.col("raw_data").alias("value"))
    decoded = decode_events(as_messages, keep=("src_partition", "src_offset", "value"))
    countries = list(countries)
    passing = decoded.where(
        ~F.col("malformed") & (F.col("user_id") > 0) & F.col("country").isin(countries)
    )
    columns = ["src_partition", "src_offset", "user_id", "country", "event_type", "page_url", "timestamp"]
    return passing.select(*columns, *(["value"] if keep_payload else []))


def event_table_rows(valid: DataFrame) -> DataFrame:
    """Valid decoded rows shaped as events-table rows (text defaults '' as the table stores them).

    Input must carry ``event_ts`` and ``ts_broken``; rows with a broken time are left out.
    """
    return valid.where(~F.col("ts_broken")).select(
        "src_partition",
        "src_offset",
        F.coalesce(F.col("event_type"), F.lit("")).alias("event_type"),
        "user_id",
        F.coalesce(F.col("page_url"), F.lit("")).alias("page_url"),
        F.coalesce(F.col("button_id"), F.lit("")).alias("button_id"),
        F.col("event_ts").alias("timestamp"),
        "country",
        "device_type",
    )


__all__ = [
    "dead_letter_key",
    "dead_letter_records",
    "event_table_rows",
    "reject_code",
    "reject_message",
    "replayable_events",
    "route_events",
    "validate_events",
]
