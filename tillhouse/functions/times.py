"""Sale timestamp helpers. POS terminals report UTC, and nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

# Month/day/year hour:minute. Anything after the minutes, such as seconds, is ignored.
POS_TIMESTAMP_PATTERN = r" *+(\d\d?+)/(\d\d?+)/(?!0000)(\d{4}) (\d\d?+:\d\d?+)(?!\d)"

SECONDS_PER_HOUR = 60 * 60
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

EPOCH = date(1970, 1, 1)
# Predicate pushdown uses the legacy hybrid calendar, so a date literal before this one may skip matching rows.
FIRST_GREGORIAN_DAY = date(1582, 10, 15)


def parse_pos_timestamp(text: str) -> str:
    """Parse a POS timestamp string; null for other formats and for invalid dates or times."""
    iso_text = rf"regexp_replace({text}, r'(?s)\A(?:{POS_TIMESTAMP_PATTERN})?.*+', '$3-$1-$2 $4:00Z')"
    # Non-matching input leaves only the separators. Null it out first to avoid the exception overhead of a failed cast.
    return f"try_cast(nullif({iso_text}, '-- :00Z') AS TIMESTAMP_LTZ)"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_hour(timestamp: str) -> str:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return (
        f"(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"
    )


def utc_clock_time(timestamp: str) -> str:
    """Format the UTC time of day as `HH:mm:00`, truncated to the minute."""
    minute = f"pmod(unix_seconds({timestamp}), {SECONDS_PER_HOUR}) div 60"
    return f"concat(lpad(string({utc_hour(timestamp)}), 2, '0'), ':', lpad(string({minute}), 2, '0'), ':00')"


def as_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC, and `None` returns the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime | None) -> str:
    """Format a datetime as an SQL timestamp literal after converting it with `as_utc`."""
    return f"TIMESTAMP_LTZ '{as_utc(dt).isoformat()}'"
