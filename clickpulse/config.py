"""Settings shared by every job: the country allow-list, window length, lateness and reject texts."""

# Countries the processor serves by default; validation compares them exactly (case and spaces count).
SERVED_COUNTRIES = ("US", "CA", "UK", "DE", "FR", "JP")

# Length of the tumbling rate window, in minutes. The rate is the window count divided by it.
WINDOW_MINUTES = 5

# A rate window keeps accepting late records for a day minus the window length after it ends.
RATE_GRACE = "1435 minutes"

# Key used for records whose country cannot be read (and, under the legacy rule, for keyed records).
UNKNOWN_KEY = "UNKNOWN"

# The seven fields of an event payload, in payload order.
EVENT_FIELDS = ("event_type", "user_id", "page_url", "button_id", "timestamp", "country", "device_type")

# Reject codes, in the order they are tested; the first that applies wins.
REJECT_CODES = ("malformed_json", "missing_user_id", "negative_user_id", "zero_user_id", "invalid_country")

# Dead-letter message texts. A zero user id is reported as an invalid country.
REJECT_MESSAGES = {
    "malformed_json": "Invalid event: malformed json",
    "missing_user_id": "Invalid event: missing user_id",
    "negative_user_id": "Invalid event: negative user_id",
    "zero_user_id": "Invalid event: invalid country",
    "invalid_country": "Invalid event: invalid country",
}

# Payload time spellings the table load accepts, besides 9-10 digits of epoch seconds.
ISO_T_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
ISO_SPACE_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Text form used for times inside published messages.
MESSAGE_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"

# Offsets per insert block when modelling how the stored DAU view counted users.
DAU_BLOCK_OFFSETS = 1000
