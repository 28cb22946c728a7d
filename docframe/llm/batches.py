"""Add columns that are computed from Arrow batches, one function call per batch."""

from __future__ import annotations

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DataType, DoubleType, IntegerType, LongType, StringType, StructType

Columns = Sequence[pa.Array]
#: Rows that are worked on at once.
_ROWS = 1024


def share(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast a value of bounded size; the returned function gives it in a worker.

    The classes of this package travel with it, which a plain broadcast leaves out. Every machine keeps a
    copy in memory and on disk, so it is compressed.
    """
    whole = cloudpickle.dumps(value)
    size, sent = len(whole), spark.sparkContext.broadcast(pa.compress(whole, "zstd", asbytes=True))
    return lambda: pickle.loads(pa.decompress(sent.value, size, "zstd"))


def arrow_type(kind: DataType) -> pa.DataType:
    """Arrow's type for the result types used here."""
    if isinstance(kind, ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    return {LongType: pa.int64, IntegerType: pa.int32, DoubleType: pa.float64, StringType: pa.string, BinaryType: pa.binary, BooleanType: pa.bool_}[type(kind)]()


def release_memory() -> None:
    """Give freed memory back to the system: a worker lives on after its task, next to others."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without the columns of these names, whatever their case."""
    gone = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def with_columns(df: DataFrame, inputs: Sequence[str], added: str, start: Callable[[], Callable[..., Columns]]) -> DataFrame:
    """``df`` and the columns of the schema text ``added``.

    ``start`` runs once per task and returns the function that turns the input columns of a
    batch into the added ones. An existing column with the name of an added one is replaced,
    and may still be an input. Only the inputs travel to the worker and only what is added comes back.
    """
    new = StructType.fromDDL(added)
    rest = without(df, new.names)
    fields = [pa.field(f.name, arrow_type(f.dataType)) for f in new]

    def run(batches):
        work = start()
        for whole in batches:
            columns = whole if isinstance(whole, tuple) else (whole,)
            for at in range(0, len(columns[0]), _ROWS):
                made = work(*[c.slice(at, _ROWS) for c in columns])
                made = [x if isinstance(x, pa.Array) and x.type == f.type else pa.array(x, f.type) for x, f in zip(made, fields)]
                yield pa.StructArray.from_arrays(made, fields=fields)
        release_memory()

    # Spark tells from these types what ``run`` takes: iterators of arrays, or of tuples of several.
    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...] if len(inputs) > 1 else pa.Array], "return": Iterator[pa.Array]}
    # Spark would otherwise run it again for every filter that it moves below the added columns.
    made = F.arrow_udf(run, new).asNondeterministic()
    names = [f"`{c}`" for c in rest.columns]
    both = df.select(*names, made(*[F.col(f"`{c}`") for c in inputs]).alias("_added"))
    return both.select(*names, *[F.col("_added")[f.name].alias(f.name) for f in new])
