"""A strict reader for fetched JSON documents that keeps what a document says.

``json_document`` reads a text column under a record type. It tells whether the text is valid JSON as a
whole, keeps the text of numbers (``6.50`` stays ``6.50``), takes the last value of a repeated key and
gives every array element as a record, with the fields whose values don't fit. Spark's own JSON functions
don't tell trailing text, repeated keys or the text of numbers. Elements before a damaged place are read
too, so a caller can save what is sound.
"""

from __future__ import annotations

import json
import re
import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Workers get these functions by value, so they need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INTEGER = re.compile(r"[+-]?[0-9]+", re.ASCII)
_BLANKS = re.compile(r"[ \t\n\r]*")
# An ISO date, or date and time with an optional zone.
_DATE, _TIME, _ZONE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?", r"(Z|[+-][0-9]{2}:[0-9]{2})"
#: Characters of documents that are turned into Arrow arrays at once.
_AT_ONCE = 4_000_000


class Number(str):
    """The text of a JSON number."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _skip(text: str, at: int) -> int:
    return _BLANKS.match(text, at).end()


def scan_document(text: str) -> tuple[str | None, bool, list[tuple[Any, int, int]]]:
    """The kind of a document's outermost value, whether all of it is valid, and its elements.

    Elements are values with the places where their text begins and ends: those of an array, up to the
    first damage, or a lone object. The kind is ``array``, ``object``, ``other`` or, if the text has no
    complete value and no array begins, null. Values nested deeper than Python's parser goes
    (thousands of levels) count as damage.
    """
    decode = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_refuse).raw_decode
    found: list[tuple[Any, int, int]] = []
    at = _skip(text, 0)
    try:
        if text[at : at + 1] != "[":
            value, end = decode(text, at)
            kind = "object" if isinstance(value, dict) else "other"
            return kind, _skip(text, end) == len(text), [(value, at, end)] if kind == "object" else []
    except (ValueError, RecursionError):
        return None, False, []
    try:
        at = _skip(text, at + 1)
        while found or text[at : at + 1] != "]":
            value, end = decode(text, at)
            found.append((value, at, end))
            at = _skip(text, end)
            if text[at : at + 1] == "]":
                break
            if text[at : at + 1] != ",":
                return "array", False, found
            at = _skip(text, at + 1)
        return "array", _skip(text, at + 1) == len(text), found
    except (ValueError, RecursionError):
        return "array", False, found


def fit(value: Any, kind: Any) -> tuple[Any, bool]:
    """A value under a field's kind, and whether it fits: scalars as text, an object as the tuple of its fields.

    Kinds are ``text``, which takes numbers and booleans with their JSON text; ``time``, which takes
    texts; ``integer``, 32 bits, as a number or a text; and a mapping of fields for an object.
    """
    if value is None:
        return None, True
    if isinstance(kind, dict):
        return (tuple(fit(value.get(k), sub)[0] for k, sub in kind.items()), True) if isinstance(value, dict) else (None, False)
    if isinstance(value, bool):
        return (str(value).lower(), True) if kind == "text" else (None, False)
    if not isinstance(value, str) or kind == "time" and isinstance(value, Number):
        return None, False
    if kind == "integer":
        digits = value.lstrip("+-").lstrip("0") or "0"
        if not _INTEGER.fullmatch(value) or len(digits) > 10 or not -(2**31) <= (n := -int(digits) if value[0] == "-" else int(digits)) < 2**31:
            return None, False
        return str(n), True
    return str(value), True


def _kind(data_type: T.DataType) -> Any:
    if isinstance(data_type, T.StructType):
        return {f.name: _kind(f.dataType) for f in data_type}
    return {T.StringType: "text", T.TimestampType: "time", T.IntegerType: "integer"}[type(data_type)]


def _arrow(kind: Any) -> pa.DataType:
    return pa.struct([(k, _arrow(sub)) for k, sub in kind.items()]) if isinstance(kind, dict) else pa.string()


def _ddl(kind: Any) -> str:
    return f"struct<{', '.join(f'`{k}`: {_ddl(sub)}' for k, sub in kind.items())}>" if isinstance(kind, dict) else "string"


def _mended(value: Any) -> Any:
    """Halves of surrogate pairs, which JSON can write but no text can hold, as replacement characters."""
    if isinstance(value, tuple):
        return tuple(map(_mended, value))
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else value


def json_document(body: Column, record: T.StructType, texts: bool = False) -> Column:
    """A column of JSON texts read under a record type.

    Gives null for null, else ``kind`` and ``whole`` (see ``scan_document``) and ``elements``: for each
    element ``record``, the fields as texts or null if it is no object; ``unknown``, whether it has other
    keys (they match case-sensitively); ``misfits``, the fields with a value that doesn't fit and is null
    in the record; and ``text``, its JSON text, for elements with any of these flaws or, with ``texts``, for all.
    """
    fields = _kind(record)
    element = pa.struct([("record", _arrow(fields)), ("unknown", pa.bool_()), ("misfits", pa.list_(pa.string())), ("text", pa.string())])
    document = pa.struct([("kind", pa.string()), ("whole", pa.bool_()), ("elements", pa.list_(element))])

    def read(text: str | None):
        if text is None:
            return None
        kind, whole, found = scan_document(text)
        out = []
        for value, start, end in found:
            if isinstance(value, dict):
                fitted = [fit(value.get(k), sub) for k, sub in fields.items()]
                misfits = [k for k, (_, fits) in zip(fields, fitted) if not fits]
                row = tuple(v for v, _ in fitted)
                row, unknown = _mended(row) if "\\u" in text else row, not value.keys() <= fields.keys()
            else:
                row, unknown, misfits = None, False, []
            out.append((row, unknown, misfits, text[start:end] if texts or unknown or misfits or row is None else None))
        return kind, whole, out

    @F.arrow_udf(f"struct<kind: string, whole: boolean, elements: array<struct<record: {_ddl(fields)}, unknown: boolean, misfits: array<string>, text: string>>>")
    def documents(bodies: pa.Array) -> pa.Array:
        made, waiting, held = [], [], 0
        for text in bodies:
            waiting.append(read(text.as_py()))
            held += len(text.as_py() or "")
            if held > _AT_ONCE:
                made.append(pa.array(waiting, document))
                waiting, held = [], 0
        return pa.concat_arrays([*made, pa.array(waiting, document)])

    # Spark would otherwise parse again for every filter that it moves below the parsed column.
    return documents.asNondeterministic()(body)


def utc_timestamp(text: Column) -> Column:
    """ISO text as a timestamp, UTC where it names no zone; null for anything else."""
    dated = F.when(text.rlike(_DATE + r"\z"), F.concat(text, F.lit("T00:00:00Z"))).when(text.rlike(_DATE + _TIME + r"\z"), F.concat(text, F.lit("Z")))
    return F.coalesce(dated, F.when(text.rlike(_DATE + _TIME + _ZONE + r"\z"), text)).try_cast("timestamp")


def typed_fields(record: Column, schema: T.StructType) -> list[Column]:
    """The fields of a record that ``json_document`` gave, in the types of its schema."""

    def typed(name: str, kind: T.DataType) -> Column:
        value = record[name]
        return utc_timestamp(value) if isinstance(kind, T.TimestampType) else value.cast(kind)

    return [typed(f.name, f.dataType).alias(f.name) for f in schema]
