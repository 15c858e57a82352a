"""Date and timestamp parsing, and duration calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    unix_seconds,
)

from learnlake.functions import ColumnOrName

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?"
_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

# Convert ISO-8601 basic format (e.g. 20250301T080000Z) to extended format before parsing.
_ISO_NORMALIZATION_RULES = {
    r"\A(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})": "$1-$2-$3T$4:$5:$6",
    r"\A(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})": "$1-$2-$3T$4:$5",
}


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null for any other input."""
    return regexp_extract(text, rf"\A{_DATE}\z", 0).try_cast("date")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, or return null if invalid. Values without an offset use the session time zone.

    A plain cast is both too lenient and too strict: it accepts ``2025`` and ``10:30`` as timestamps, but
    rejects an offset that directly follows the minutes.
    """
    for pattern, replacement in _ISO_NORMALIZATION_RULES.items():
        text = regexp_replace(text, pattern, replacement)
    matched_text = regexp_extract(text, rf"\A{_DATE}(?:{_TIME}{_OFFSET}?)?\z", 0)
    with_seconds = regexp_replace(matched_text, r"([T ]\d{2}:\d{2})(?=[Z+-])", "$1:00")
    return replace(with_seconds, lit(","), lit(".")).try_cast("timestamp")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating both timestamps to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``seconds_between`` converted to whole minutes, rounded half up."""
    return F.round(seconds_between(start, end) / 60).try_cast("int")
