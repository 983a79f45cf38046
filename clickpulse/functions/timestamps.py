"""Payload time parsing. Producers send epoch seconds as a number or as text, or one of two
UTC date-time spellings; anything else is broken."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.config import ISO_SPACE_PATTERN, ISO_T_PATTERN

_EPOCH_DIGITS = r"^[0-9]{9,10}\z"
_ISO_T_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_SPACE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def epoch_start() -> Column:
    """1970-01-01 00:00:00 UTC, the stored time of an event that carried none."""
    return F.timestamp_seconds(F.lit(0))


def parse_utc_text(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, else null.

    The shape is checked first: a bare pattern parse would accept a lone year or trailing text.
    """
    return (
        F.when(text.rlike(_ISO_T_SHAPE), F.try_to_timestamp(text, F.lit(ISO_T_PATTERN)))
        .when(text.rlike(_ISO_SPACE_SHAPE), F.try_to_timestamp(text, F.lit(ISO_SPACE_PATTERN)))
    )


def parse_payload_time(text: Column, missing_as_epoch: bool = True) -> Column:
    """A payload ``timestamp`` (as JSON text) to a UTC timestamp in whole seconds.

    Nine or ten digits are epoch seconds; the two date-time spellings are UTC. A missing or null
    value gives the epoch (or null with ``missing_as_epoch=False``); anything else gives null, which
    callers treat as broken. Epoch milliseconds, fractions, zones, words and bare years are broken.
    """
    parsed = (
        F.when(text.rlike(_EPOCH_DIGITS), F.timestamp_seconds(text.try_cast("bigint")))
        .otherwise(parse_utc_text(text))
    )
    if missing_as_epoch:
        return F.when(text.isNull(), epoch_start()).otherwise(parsed)
    return parsed


def payload_time_format(text: Column, json_kind: Column) -> Column:
    """Name how a payload spells its time.

    ``json_kind`` is the variant schema of the JSON value (``BIGINT``, ``STRING``, ...).
    Returns one of epoch_number, epoch_text, iso_t, iso_space, missing, broken.
    """
    is_text = json_kind == F.lit("STRING")
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(text.rlike(_EPOCH_DIGITS) & ~is_text, F.lit("epoch_number"))
        .when(text.rlike(_EPOCH_DIGITS) & is_text, F.lit("epoch_text"))
        .when(
            is_text & text.rlike(_ISO_T_SHAPE) & F.try_to_timestamp(text, F.lit(ISO_T_PATTERN)).isNotNull(),
            F.lit("iso_t"),
        )
        .when(
            is_text
            & text.rlike(_ISO_SPACE_SHAPE)
            & F.try_to_timestamp(text, F.lit(ISO_SPACE_PATTERN)).isNotNull(),
            F.lit("iso_space"),
        )
        .otherwise(F.lit("broken"))
    )
