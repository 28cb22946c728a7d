"""Fetched JSON payloads: strict validation of activity documents, tolerant site parsing.

Both kinds of payload go through ``json_document``, which reads each body once on the executors and
keeps the text of numbers. The rules on top of it are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docframe.operators.sites import flatten_sites
from docframe.schemas import ACTIVITY_FIELDS, ACTIVITY_SCHEMA, SITE_FIELDS, SITE_SCHEMA
from docframe.sources.json_documents import json_document, typed_fields, utc_timestamp

# Keys an activity element may hold, case-sensitive.
ACTIVITY_KEYS = list(ACTIVITY_FIELDS)

# Rejection reasons, in the order they are checked.
REJECT_REASONS = ["invalid_json", "not_array", "non_object_element", "unknown_key", "bad_eva", "bad_field"]


def element_reason(e: Column) -> Column:
    """The first rule an activity element breaks, or null when it breaks none."""
    return (
        F.when(e["record"].isNull(), "non_object_element")
        .when(e["unknown"], "unknown_key")
        .when(F.array_contains(e["misfits"], "eva"), "bad_eva")
        .when(F.size(e["misfits"]) > 0, "bad_field")
    )


def check_activity_payloads(payloads: DataFrame, body: str = "body", texts: bool = False) -> DataFrame:
    """Add ``elements``, ``accepted_records``, ``verdict`` and ``reason`` to each payload row.

    A payload is accepted only when every element passes; the reason of a rejection is
    the first rule, in ``REJECT_REASONS`` order, that any element breaks. A null body or
    an empty array is ``empty``. ``_document`` keeps the parsed body for decoding; with
    ``texts`` it has the JSON text of every element, not only of those that break a rule.
    """
    out = payloads.withColumn("_document", json_document(F.col(body), ACTIVITY_SCHEMA, texts))
    doc = F.col("_document")
    reasons = F.transform(doc["elements"], element_reason)
    first_rule = F.coalesce(*[F.when(F.array_contains(reasons, r), r) for r in REJECT_REASONS[2:]])
    reason = F.when(~doc["whole"], "invalid_json").when(doc["kind"] != "array", "not_array").otherwise(first_rule)
    valid = doc["whole"] & (doc["kind"] == "array")
    out = out.withColumn("elements", F.when(valid, F.size(doc["elements"])).cast("int")).withColumn("reason", reason)
    verdict = F.when(doc.isNull() | (F.col("elements") == 0), "empty").when(F.col("reason").isNotNull(), "rejected").otherwise("accepted")
    return out.withColumn("verdict", verdict).withColumn(
        "accepted_records", F.when(F.col("verdict") == "accepted", F.col("elements")).otherwise(0).cast("int")
    )


def decode_activity_payloads(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each accepted payload: ``keep`` columns, position, the seven fields.

    Missing keys are null; numbers and booleans in text fields keep their JSON text, and
    an activity number given as text is read as that number.
    """
    keep = keep or ["payload_id"]
    rows = checked.where(F.col("verdict") == "accepted").select(*keep, F.posexplode("_document.elements").alias("position", "_e"))
    return rows.select(*keep, F.col("position").cast("int").alias("position"), *typed_fields(F.col("_e.record"), ACTIVITY_SCHEMA))


def bad_activity_elements(checked: DataFrame) -> DataFrame:
    """One row per element that breaks a rule: payload_id, position, reason, element JSON text."""
    rows = checked.where(F.col("elements").isNotNull()).select("payload_id", F.posexplode("_document.elements").alias("position", "_e"))
    rows = rows.withColumn("reason", element_reason(F.col("_e"))).where(F.col("reason").isNotNull())
    return rows.select("payload_id", F.col("position").cast("int").alias("position"), "reason", F.col("_e.text").alias("element"))


_BOM = "﻿"  # byte-order mark


def classify_site_payloads(payloads: DataFrame, body: str = "body", texts: bool = False) -> DataFrame:
    """Add ``outcome`` (missing, empty, collapsed, parsed) and ``nr_rows`` to each payload row.

    A body that is not valid JSON, or whose array holds a non-object element, collapses to
    one all-null row, as Spark's tolerant JSON reader does with a damaged document.
    A lone object counts as a one-element array; a leading byte-order mark is ignored.
    ``_document`` keeps the parsed body.
    """
    text = F.regexp_replace(F.col(body), f"\\A{_BOM}", "")
    out = payloads.withColumn("_document", json_document(text, SITE_SCHEMA, texts))
    doc = F.col("_document")
    damaged = ~doc["whole"] | (doc["kind"] == "other") | F.exists(doc["elements"], lambda e: e["record"].isNull())
    outcome = F.when(doc.isNull(), "missing").when(damaged, "collapsed").when(F.size(doc["elements"]) == 0, "empty").otherwise("parsed")
    rows = F.when(F.col("outcome") == "parsed", F.size("_document.elements")).when(F.col("outcome") == "collapsed", 1).otherwise(0)
    return out.withColumn("outcome", outcome).withColumn("nr_rows", rows.cast("int"))


def parse_site_payloads(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flattened site rows of classified payloads: ``keep`` columns, position, then the site columns.

    Parsing uses the stored schema, never an inferred one: keys match case-sensitively,
    unknown keys are ignored, a value that does not fit its field is null, numbers and
    booleans in text fields keep their JSON text, and timestamps are ISO texts, read as UTC.
    """
    keep = keep or ["payload_id"]
    records = F.when(F.col("outcome") == "parsed", F.transform("_document.elements", lambda e: e["record"]))
    none = F.array(F.lit(None).cast(f"struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in SITE_SCHEMA)}>".replace("timestamp", "string")))
    rows = classified.where(F.col("outcome").isin("parsed", "collapsed")).select(
        *keep, F.posexplode(F.when(F.col("outcome") == "collapsed", none).otherwise(records)).alias("position", "_site")
    )
    sites = rows.select(*keep, F.col("position").cast("int").alias("position"), *typed_fields(F.col("_site"), SITE_SCHEMA))
    return flatten_sites(sites, keep=keep + ["position"])


def site_field_counts(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per parsed payload and stored site field: values given and values lost under the stored schema.

    A value is given when its key is present (matched case-sensitively) with a non-null
    JSON value; it is lost when it does not fit its field, such as a timestamp that is not a
    date or text where an object belongs. The count needs no shuffle before its combinable
    aggregation. Collapsed payloads, which lose everything, are left to the parse report.
    """
    keep = keep or ["payload_id"]
    times = {f.name for f in SITE_SCHEMA if f.dataType.simpleString() == "timestamp"}

    def flags(e: Column) -> Column:
        per_field = []
        for name in SITE_FIELDS:
            value, misfit = e["record"][name], F.array_contains(e["misfits"], name)
            lost = misfit | value.isNotNull() & utc_timestamp(value).isNull() if name in times else misfit
            per_field.append(F.struct(F.lit(name).alias("field"), (value.isNotNull() | misfit).alias("given"), lost.alias("lost")))
        return F.array(*per_field)

    pairs = classified.where(F.col("outcome") == "parsed").select(*keep, F.inline(F.flatten(F.transform("_document.elements", flags))))
    return pairs.groupBy(*keep, "field").agg(
        F.sum(F.col("given").cast("long")).alias("values_given"),
        F.sum(F.col("lost").cast("long")).alias("values_nulled"),
    )


def site_field_damage(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The pairs of ``site_field_counts`` that lost at least one value."""
    return site_field_counts(classified, keep).where(F.col("values_nulled") > 0)
