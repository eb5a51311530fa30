"""Event-time parsing for the activity log.

The log writes times as ``dd-MMM-yyyy HH:mm`` (English month abbreviation, any letter case, no
seconds, no zone). Anything else -- a one-digit day, seconds, an ISO layout, padding blanks, an
impossible date such as 30-Feb -- is not a valid time and parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "dd-MMM-yyyy HH:mm"

# The whole string must have this shape; the datetime parser then rejects impossible dates.
_EVENT_TIME_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}$"


def event_time(raw: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Parse raw event-time text to a TIMESTAMP holding the written wall-clock value in UTC.

    The zone is fixed in the expression, so the result does not depend on the session time zone.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    parsed = F.try_to_timestamp(F.concat(raw, F.lit(" +0000")), F.lit(fmt + " Z"))
    if fmt == EVENT_TIME_FORMAT:
        return F.when(raw.rlike(_EVENT_TIME_SHAPE), parsed)
    return parsed


def strict_event_time(raw: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Like :func:`event_time`, but a non-NULL text that does not parse fails the job."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    parsed = event_time(raw, fmt)
    return F.when(raw.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("malformed event time: "), raw))
    )


# Layouts found in logs of mixed producers, each with the shape that a text must have for it.
LENIENT_FORMATS = {
    "d-MMM-yyyy HH:mm[:ss]": r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$",
    "yyyy-MM-dd HH:mm[:ss]": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$",
}


def lenient_event_time(raw: Column | str) -> Column:
    """Parse event-time text in any of :data:`LENIENT_FORMATS`, blanks around it ignored, as UTC.

    Anything else, impossible dates included, gives NULL.
    """
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    stamped = F.concat(text, F.lit(" +0000"))
    return F.coalesce(
        *[F.when(text.rlike(shape), F.try_to_timestamp(stamped, F.lit(f"{fmt} Z"))) for fmt, shape in LENIENT_FORMATS.items()]
    )


def is_purchase(event_type: Column | str, name: str = "purchase") -> Column:
    """Exact, case- and blank-sensitive test for a purchase event; NULL types are not purchases."""
    event_type = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.coalesce(event_type == F.lit(name), F.lit(False))
