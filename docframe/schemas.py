"""Stored schemas of the two record types and helpers that bind data to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()

# The stored site schema: 18 nullable fields, in this order.
SITE_SCHEMA = T.StructType(
    [
        T.StructField("center", _S),
        T.StructField("center_search_status", _S),
        T.StructField("facility", _S),
        T.StructField("occupied", _TS),
        T.StructField("status", _S),
        T.StructField("url_link", T.StructType([T.StructField("url", _S)])),
        T.StructField("record_date", _TS),
        T.StructField("last_update", _TS),
        T.StructField("country", _S),
        T.StructField("contact", _S),
        T.StructField("phone", _S),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("latitude", _S),
                    T.StructField("longitude", _S),
                    T.StructField("human_address", _S),
                ]
            ),
        ),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("zipcode", _S),
        T.StructField("computed_region_bigw_e76g", _S),
        T.StructField("computed_region_cbhk_fwbd", _S),
        T.StructField("computed_region_nnqa_25f4", _S),
    ]
)

SITE_FIELDS = [f.name for f in SITE_SCHEMA.fields]

# Columns of a flattened site row: every site field but location, then the coordinates.
FLAT_SITE_COLUMNS = [c for c in SITE_FIELDS if c != "location"] + ["latitude", "longitude"]

# The seven-field activity (EVA) record.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("eva", T.IntegerType()),
        T.StructField("country", _S),
        T.StructField("crew", _S),
        T.StructField("vehicle", _S),
        T.StructField("date", _S),
        T.StructField("duration", _S),
        T.StructField("purpose", _S),
    ]
)

ACTIVITY_FIELDS = [f.name for f in ACTIVITY_SCHEMA.fields]

# Result of the per-member statistics jobs.
CREW_STATS_SCHEMA = T.StructType(
    [
        T.StructField("crew", _S),
        T.StructField("nr_iss_evas", T.LongType()),
        T.StructField("max_duration", T.LongType()),
        T.StructField("average_duration", T.DoubleType()),
        T.StructField("min_duration", T.LongType()),
    ]
)


def schema_from_json(text: str) -> T.StructType:
    """Load a schema stored as Spark's JSON schema text."""
    import json

    return T.StructType.fromJson(json.loads(text))


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind rows to a record type: keep its fields in order, cast them, fill missing ones with null.

    Columns outside the schema (such as a document id) are left out.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f"`{f.name}`")
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols).to(schema)
