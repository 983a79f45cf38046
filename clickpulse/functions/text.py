"""Text renderings of events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legacy dead-letter payload: the decoded event as a field listing; field names and order.
_REFERENCE_EVENT_FORMAT = (
    "Event(eventType=%s, userId=%s, pageUrl=%s, buttonId=%s, deviceType=%s, country=%s, timestamp=%s)"
)


def field_listing_text(
    event_type: Column,
    user_id: Column,
    page_url: Column,
    button_id: Column,
    device_type: Column,
    country: Column,
    timestamp: Column,
) -> Column:
    """The decoded event as ``Event(eventType=..., ...)``; nulls print as ``null``."""
    return F.format_string(
        _REFERENCE_EVENT_FORMAT,
        event_type,
        user_id.cast("string"),
        page_url,
        button_id,
        device_type,
        country,
        timestamp,
    )


_LISTING_NAMES = ("eventType", "userId", "pageUrl", "buttonId", "deviceType", "country", "timestamp")
# Each field ends at the first following ", " with the next field's name; the last ends at the closing bracket.
_LISTING_PATTERN = (
    r"(?s)\AEvent\(eventType="
    + "".join(rf"(?>(.*?), {name}=)" for name in _LISTING_NAMES[1:])
    + r"(.*)\)\z"
)


def parse_field_listing(text: Column) -> Column:
    """The fields of a text written by ``field_listing_text``, or null for any other text.

    A struct of ``event_type, user_id, page_url, button_id, device_type, country, timestamp``. The bare
    word ``null`` is read as null, and ``user_id`` must be null or a whole number within 64 bits.
    """
    names = ("event_type", "user_id", "page_url", "button_id", "device_type", "country", "timestamp")
    fields = {name: F.nullif(F.regexp_extract(text, _LISTING_PATTERN, i), F.lit("null")) for i, name in enumerate(names, 1)}
    user = fields["user_id"]
    fields["user_id"] = F.when(user.rlike(r"\A-?[0-9]+\z"), user.try_cast("bigint"))
    usable = text.rlike(_LISTING_PATTERN) & (user.isNull() | fields["user_id"].isNotNull())
    return F.when(usable, F.struct(*(value.alias(name) for name, value in fields.items())))
