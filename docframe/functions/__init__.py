"""Column expressions for crew lists, durations, dates and site fields.

Every function here returns a built-in Spark expression, so the work stays inside
whole-stage code generation. The one exception is ``canonical_member_text``, a vectorized
pandas function for Unicode normalization, which Spark SQL does not offer.
"""

from docframe.functions.activity import (
    DURATION_KINDS,
    activity_date,
    date_layout,
    duration_kind,
    duration_seconds,
    duration_seconds_or_zero,
    duration_seconds_strict,
    duration_readable,
    is_station,
    member_count,
    record_digest,
    split_members,
)
from docframe.functions.registry import register_functions
from docframe.functions.text import (
    canonical_member_text,
    collapse_blanks,
    fold_accents,
    is_decimal_text,
    is_zipcode,
    trim_blanks,
)

__all__ = [
    "DURATION_KINDS",
    "activity_date",
    "canonical_member_text",
    "collapse_blanks",
    "date_layout",
    "duration_kind",
    "duration_readable",
    "duration_seconds",
    "duration_seconds_or_zero",
    "duration_seconds_strict",
    "fold_accents",
    "is_decimal_text",
    "is_station",
    "is_zipcode",
    "member_count",
    "record_digest",
    "register_functions",
    "split_members",
    "trim_blanks",
]
