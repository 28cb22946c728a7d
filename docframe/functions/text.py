"""Expressions over site texts and member names."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Workers get these functions by value, so they need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A coordinate as decimal text: optional sign, ASCII digits, optionally a point and digits.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# A zip code: five ASCII digits, optionally '-' and four more.
ZIPCODE = r"\A[0-9]{5}(-[0-9]{4})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(text: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, newline, vertical tab, form feed, CR)."""
    return F.regexp_replace(_col(text), r"\A\s+|\s+\z", "")


def collapse_blanks(text: Column | str) -> Column:
    """Trim the text and make every inner run of white space one space."""
    return trim_blanks(F.regexp_replace(_col(text), r"\s+", " "))


def is_decimal_text(text: Column | str, low: float, high: float) -> Column:
    """True when the text is a decimal number within [low, high]; false for null."""
    t = _col(text)
    v = t.try_cast("double")
    return F.coalesce(t.rlike(DECIMAL_TEXT) & v.between(low, high), F.lit(False))


def is_zipcode(text: Column | str) -> Column:
    """True for five digits or ZIP+4; false for null."""
    return F.coalesce(_col(text).rlike(ZIPCODE), F.lit(False))


def _canonical(texts: pd.Series) -> pd.Series:
    import unicodedata

    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).split()).lower()

    return texts.map(one)


_canonical_udf = F.pandas_udf(_canonical, T.StringType())


def canonical_member_text(text: Column | str) -> Column:
    """NFKC form of a name with white space runs made one space, trimmed and lower-cased.

    Unicode normalization is not a Spark SQL function, so this is an Arrow-batched pandas
    function; apply it to distinct names, not to every row.
    """
    return _canonical_udf(_col(text))


def _folded(texts: pd.Series) -> pd.Series:
    import unicodedata

    def one(s):
        if s is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))

    return texts.map(one)


_folded_udf = F.pandas_udf(_folded, T.StringType())


def fold_accents(text: Column | str) -> Column:
    """The text with accents and other combining marks removed ('Métael' gives 'Metael').

    An Arrow-batched pandas function; apply it to distinct texts.
    """
    return _folded_udf(_col(text))
