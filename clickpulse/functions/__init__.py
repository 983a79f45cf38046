"""Column expressions built from Spark's built-in functions; no Python UDFs."""

from clickpulse.functions.json import (
    STRICT_JSON_OPTIONS,
    parse_truncated_long,
    parse_objects,
)
from clickpulse.functions.text import field_listing_text
from clickpulse.functions.timestamps import (
    epoch_start,
    parse_payload_time,
    parse_utc_text,
    payload_time_format,
)

__all__ = [
    "STRICT_JSON_OPTIONS",
    "epoch_start",
    "parse_payload_time",
    "parse_truncated_long",
    "parse_utc_text",
    "payload_time_format",
    "field_listing_text",
    "parse_objects",
]
