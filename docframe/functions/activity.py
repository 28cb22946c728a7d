"""Expressions over activity records: crew lists, durations, dates and the station test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between crew member names: a run of two or more of space, tab, newline,
# vertical tab, form feed and carriage return. A single blank, a no-break space or ", "
# does not separate names.
MEMBER_SEPARATOR = r"[ \t\n\x0B\f\r]{2,}"

# A whole text that is an optional sign followed by ASCII digits, nothing else.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# Text layouts of an activity date, as (layout name, full-match pattern, date pattern of
# the leading characters read as the day).
DATE_LAYOUTS = [
    ("iso_timestamp", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z", "yyyy-MM-dd"),
    ("iso_date", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    ("us_date", r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
]

DURATION_KINDS = ["null", "empty", "no_colon", "hours_minutes", "extra_parts", "unreadable"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_members(crew: Column | str) -> Column:
    """Member names of a crew text, in order, empty pieces removed, nothing trimmed.

    A null crew gives null; a crew of blanks only gives an empty list.
    """
    return F.filter(F.split(_col(crew), MEMBER_SEPARATOR), lambda m: m != F.lit(""))


def member_count(crew: Column | str) -> Column:
    """Number of member names in a crew text; 0 for null."""
    return F.coalesce(F.size(split_members(crew)), F.lit(0))


def is_station(vehicle: Column | str, marker: str = "ISS") -> Column:
    """True when the vehicle text holds the marker, case-sensitively; false for null."""
    return F.coalesce(_col(vehicle).contains(marker), F.lit(False))


def _hours_minutes(duration: Column) -> tuple[Column, Column, Column]:
    parts = F.split(duration, ":", -1)
    return parts, F.get(parts, 0), F.get(parts, 1)


def duration_readable(duration: Column | str) -> Column:
    """True when the text converts: null, colon-free, or a readable hours:minutes head."""
    return duration_seconds(duration).isNotNull()


def duration_seconds(duration: Column | str) -> Column:
    """``hours:minutes`` text to seconds as a 64-bit integer, null when it cannot be read.

    Null or colon-free text gives 0. Otherwise the first two ':'-parts must each be an
    optional sign followed by ASCII digits; each sign applies to its own part, later parts
    are ignored and no range is checked.
    """
    d = _col(duration)
    _, h, m = _hours_minutes(d)
    readable = h.rlike(SIGNED_DIGITS) & m.rlike(SIGNED_DIGITS)
    secs = F.try_add(
        F.try_multiply(h.try_cast("long"), F.lit(3600).cast("long")),
        F.try_multiply(m.try_cast("long"), F.lit(60).cast("long")),
    )
    return (
        F.when(d.isNull() | ~d.contains(":"), F.lit(0).cast("long"))
        .when(readable, secs)
        .otherwise(F.lit(None).cast("long"))
    )


def duration_seconds_or_zero(duration: Column | str) -> Column:
    """As ``duration_seconds``, with 0 for unreadable text."""
    return F.coalesce(duration_seconds(duration), F.lit(0).cast("long"))


def duration_seconds_strict(duration: Column | str) -> Column:
    """As ``duration_seconds``, but an unreadable text fails the job."""
    d = _col(duration)
    secs = duration_seconds(d)
    return F.when(secs.isNotNull(), secs).otherwise(
        F.raise_error(F.concat(F.lit("unreadable duration: "), F.to_json(F.array(d)))).cast("long")
    )


def duration_kind(duration: Column | str) -> Column:
    """Classify a duration text as one of ``DURATION_KINDS``."""
    d = _col(duration)
    parts, h, m = _hours_minutes(d)
    head_ok = h.rlike(SIGNED_DIGITS) & m.rlike(SIGNED_DIGITS)
    return (
        F.when(d.isNull(), "null")
        .when(d == "", "empty")
        .when(~d.contains(":"), "no_colon")
        .when(head_ok & (F.size(parts) == 2), "hours_minutes")
        .when(head_ok, "extra_parts")
        .otherwise("unreadable")
    )


def activity_date(date_text: Column | str) -> Column:
    """The calendar day of a date text in one of the three layouts, else null."""
    d = _col(date_text)
    out = F.lit(None).cast("date")
    for _, pattern, fmt in reversed(DATE_LAYOUTS):
        head = F.substring(d, 1, len(fmt))
        out = F.when(d.rlike(pattern), F.try_to_date(head, fmt)).otherwise(out)
    return out


def date_layout(date_text: Column | str) -> Column:
    """Name of the layout a date text matches and names a real day in, else null."""
    d = _col(date_text)
    out = F.lit(None).cast("string")
    for name, pattern, _ in reversed(DATE_LAYOUTS):
        out = F.when(d.rlike(pattern), F.lit(name)).otherwise(out)
    return F.when(activity_date(d).isNotNull(), out)


def record_digest(*cols: str) -> Column:
    """SHA-256 of the fields as JSON text: equal records, null equal to null, give equal digests.

    A compact key for grouping or joining on whole records without shuffling their texts.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
