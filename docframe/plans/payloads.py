"""Jobs over fetched JSON payloads: validation, import, upsert and site ingest.

A payload row is one fetch; a redelivered fetch repeats the whole row, so every job
reads one row per ``payload_id``. Imports validate everything before they write:
activity payloads are accepted or rejected whole, and the target collection is only
touched once the accepted records are staged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docframe.functions import record_digest
from docframe.operators import first_per_key, flatten_sites
from docframe.plans.common import activity_collection, bound_records, records, sites
from docframe.schemas import ACTIVITY_FIELDS, ACTIVITY_SCHEMA, FLAT_SITE_COLUMNS, bind
from docframe.session import Workspace, read_table, run_dir, spread
from docframe.sources import (
    Collection,
    classify_site_payloads,
    decode_activity_payloads,
    check_activity_payloads,
    parse_site_payloads,
    site_field_counts,
    site_field_damage,
)
from docframe.sources.payloads import bad_activity_elements

_LOG = logging.getLogger(__name__)

#: Bytes of bodies that a task parses.
_BODIES = 8 << 20


def one_per_payload(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id``, dealt so that a task's bodies stay few however many were fetched."""
    return spread(payloads, "payload_id", size=F.octet_length("body"), most=_BODIES).dropDuplicates(["payload_id"])


# ---------------------------------------------------------------- activity payloads


def activity_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched activity payloads, one row per ``payload_id``."""
    return one_per_payload(read_table(spark, data_dir, "eva_payloads"))


def eva_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per payload: accepted, rejected with the first broken rule, or empty."""
    checked = check_activity_payloads(activity_payloads(spark, data_dir))
    return checked.select(
        "payload_id", "endpoint_id", "fetched_at", "elements", "accepted_records", "verdict", "reason"
    )


def eva_payload_bad_elements(spark: SparkSession, data_dir: str, quarantine: Collection | None = None) -> DataFrame:
    """The elements that make payloads fail, with the reason for each, written to a quarantine table."""
    checked = check_activity_payloads(activity_payloads(spark, data_dir))
    target = quarantine or Collection(run_dir(spark, "quarantine"))
    target.append(bad_activity_elements(checked))
    return target.read(spark)


@dataclass(frozen=True)
class ImportReport:
    """Outcome of an import: records ingested, payloads rejected, whether the target changed."""

    records: int
    rejected_payloads: int
    written: bool


def stage_accepted_records(checked: DataFrame, staging: Collection) -> tuple[DataFrame, int, int]:
    """Write the records of accepted payloads to ``staging``; return them with the counts.

    The rejected-payload count is observed in the same pass that stages the records.
    """
    obs = Observation()
    observed = checked.observe(obs, F.sum((F.col("verdict") == "rejected").cast("long")).alias("rejected"))
    decoded = decode_activity_payloads(observed)
    report = staging.overwrite(decoded)
    spark = checked.sparkSession
    rejected = int(obs.get.get("rejected") or 0)
    return staging.read(spark, decoded.schema), report.rows, rejected


def import_payloads(checked: DataFrame, target: Collection, staging: Collection) -> tuple[DataFrame, ImportReport]:
    """Validated append: stage accepted records, then append them to ``target`` if any."""
    staged, n, rejected = stage_accepted_records(checked, staging)
    if n == 0:
        return staged, ImportReport(0, rejected, False)
    target.append(staged.select(*ACTIVITY_FIELDS))
    return staged, ImportReport(n, rejected, True)


def import_activities(spark: SparkSession, data_dir: str, target: Collection | None = None) -> DataFrame:
    """Append every record of each fully valid payload to the activity collection.

    Returns the imported records with their payload id and 0-based position; what was
    imported and refused is logged (``import_payloads`` returns it).
    """
    base = run_dir(spark, "import")
    checked = check_activity_payloads(activity_payloads(spark, data_dir))
    staged, report = import_payloads(checked, target or Collection(f"{base}/collection"), Collection(f"{base}/staged"))
    _LOG.info("%d activity records imported, %d payloads rejected", report.records, report.rejected_payloads)
    return staged


def import_activities_replace(
    spark: SparkSession, data_dir: str, current: Collection | None = None, target: Collection | None = None
) -> DataFrame:
    """Replace the collection's contents with the accepted records, keeping them when none is accepted.

    ``current`` is the collection as it stands and ``target`` where the replaced
    collection is written (the same collection in place by default). The accepted records
    are written beside the target and swapped in by renames, so a failure leaves it as it was.
    """
    current = current or activity_collection(data_dir)
    target = target or Collection(f"{run_dir(spark, 'import_replace')}/collection")
    checked = check_activity_payloads(activity_payloads(spark, data_dir))
    report = target.replace(decode_activity_payloads(checked).select(*ACTIVITY_FIELDS), keep_when_empty=True)
    return bind((target if report.written else current).read(spark), ACTIVITY_SCHEMA)


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records of accepted payloads with payload id, position and fetch time."""
    checked = check_activity_payloads(activity_payloads(spark, data_dir))
    return decode_activity_payloads(checked, keep=["payload_id", "fetched_at"])


def eva_payload_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted payload: how its records meet the collection, before choosing append or upsert.

    Each record of an accepted payload counts once as ``no_number`` (no activity number),
    ``new_numbers`` (a number the collection lacks), ``equal_in_collection`` (some stored
    row equals it in all seven fields, nulls equal) or ``different_in_collection`` (the
    number is stored, but only with other values). Records are compared by number and a
    SHA-256 digest of all seven fields, so the shuffles carry narrow keys, not record
    texts. The collection is reduced to its distinct (number, digest) pairs and to its
    distinct numbers (which reads the number column alone), both combinable map-side;
    each record then meets at most one row of each, so a number stored many times does
    not multiply the records. Payload bodies are parsed once.
    """
    checked = check_activity_payloads(activity_payloads(spark, data_dir))
    keep = ["payload_id", "endpoint_id", "fetched_at"]
    recs = decode_activity_payloads(checked, keep=keep).select(
        *keep, "eva", record_digest(*ACTIVITY_FIELDS).alias("_rec")
    )
    stored_rows = bound_records(spark, data_dir).where(F.col("eva").isNotNull())
    rows = stored_rows.select("eva", record_digest(*ACTIVITY_FIELDS).alias("_rec")).distinct()
    numbers = stored_rows.select("eva").distinct().withColumn("_known", F.lit(True))
    flagged = (
        recs.join(rows.withColumn("_same", F.lit(True)), ["eva", "_rec"], "left")
        .join(numbers, "eva", "left")
        .withColumn("_same", F.coalesce(F.col("_same"), F.lit(False)))
    )
    known = F.coalesce(F.col("_known"), F.lit(False))

    def count_where(cond: Column) -> Column:
        return F.sum(cond.cast("long"))

    return flagged.groupBy(*keep).agg(
        F.count(F.lit(1)).alias("records"),
        count_where(F.col("eva").isNull()).alias("no_number"),
        count_where(F.col("eva").isNotNull() & ~known).alias("new_numbers"),
        count_where(F.col("_same")).alias("equal_in_collection"),
        count_where(known & ~F.col("_same")).alias("different_in_collection"),
    )


def activities_upsert_by_eva(spark: SparkSession, data_dir: str, target: Collection | None = None) -> DataFrame:
    """Merge accepted records into the collection by activity number; the latest fetch wins.

    For each activity number among the accepted records, the newest record (latest fetch,
    then greatest payload id and position) replaces every stored row of that number.
    Other stored rows stay as they are; accepted records without a number are appended.
    The merged collection is staged completely before it is published.

    Payload bodies are parsed once: a single combinable aggregation keeps one record
    per number and every record without one (each its own group, keyed by payload and
    position); its result is written once in the job's folder, and both the merge and
    the numbers that replace stored rows read it from there.
    """
    incoming = accepted_records(spark, data_dir)
    unnumbered = F.col("eva").isNull()
    grouped = incoming.select(
        F.col("eva").alias("_n"),
        F.when(unnumbered, F.col("payload_id")).alias("_p"),
        F.when(unnumbered, F.col("position")).alias("_q"),
        "*",
    )
    newest = [F.col("fetched_at"), F.col("payload_id"), F.col("position")]
    missing = F.lit(None)
    out = target or Collection(f"{run_dir(spark, 'upsert_eva')}/collection")
    with Workspace(spark, "upsert_eva") as kept:
        chosen = kept.store(first_per_key(grouped, ["_n", "_p", "_q"], newest).drop("_n", "_p", "_q"), "incoming")
        replaced = chosen.where(F.col("eva").isNotNull()).select("eva")
        stored = records(spark, data_dir).join(replaced, "eva", "left_anti").select(
            F.lit("collection").alias("source"), "_id", missing.cast("long").alias("payload_id"), missing.cast("int").alias("position"), *ACTIVITY_FIELDS
        )
        fresh = chosen.select(F.lit("payload").alias("source"), missing.cast("string").alias("_id"), "payload_id", "position", *ACTIVITY_FIELDS)
        out.replace(stored.unionByName(fresh))
    return out.read(spark)


def crew_stats_after_import(
    spark: SparkSession, data_dir: str, collection: Collection | None = None, results: Collection | None = None
) -> DataFrame:
    """Import accepted payloads, then compute per-member station statistics over the combined collection.

    The accepted records are appended to ``collection``, which is then read as a whole, so each
    record counts once. Without one, the stored collection is left as it is: the records go to a
    new collection, and the statistics read both.
    """
    from docframe.plans.activities import crew_stats

    base = run_dir(spark, "stats_after_import")
    target = collection or Collection(f"{base}/appended")
    with Workspace(spark, "import") as kept:
        checked = check_activity_payloads(activity_payloads(spark, data_dir))
        _, report = import_payloads(checked, target, Collection(kept.path("staged")))
    parts = [target] if collection else [activity_collection(data_dir), *[target] * report.written]
    combined = bind(parts[0].read(spark), ACTIVITY_SCHEMA)
    for part in parts[1:]:
        combined = combined.unionByName(bind(part.read(spark), ACTIVITY_SCHEMA))
    out = results or Collection(f"{base}/results")
    out.append(crew_stats(combined, "zero"))
    return out.read(spark)


def import_restartable(
    spark: SparkSession, payloads: DataFrame, collection: str, chunks: int = 4, max_chunks: int | None = None
) -> int:
    """Validated import that can be stopped at any moment and started again.

    The collection is a folder of commit folders. A payload is committed when its
    records are in the collection; each run parses only payloads that are not yet there, and
    imports the accepted ones. Pending payloads are split into ``chunks`` by payload id; each chunk is
    written completely to a hidden staging folder and then published with one rename,
    so readers never see part of a payload and a stop loses at most the chunk being
    written. ``max_chunks`` bounds the work of one run. Returns the chunks committed.
    """
    from docframe.sources.files import list_names, publish

    pending = one_per_payload(payloads)
    if any(n.startswith("commit=") for n in list_names(spark, collection)):
        done = spark.read.parquet(collection).select("payload_id").distinct()
        pending = pending.join(done, "payload_id", "left_anti")
    pending = pending.withColumn("_chunk", F.pmod(F.xxhash64("payload_id"), F.lit(chunks)))
    run = run_dir(spark, "run").rsplit("/", 1)[1]
    committed = 0
    for chunk in range(chunks):
        if max_chunks is not None and committed >= max_chunks:
            break
        records = decode_activity_payloads(check_activity_payloads(pending.where(F.col("_chunk") == chunk)))
        staged = f"{collection.rstrip('/')}/_staging/{run}-{chunk}"
        obs = Observation()
        records.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(staged)
        if int(obs.get["n"]) == 0:
            continue
        publish(spark, staged, f"{collection.rstrip('/')}/commit={run}-{chunk}")
        committed += 1
    return committed


def import_restart(spark: SparkSession, data_dir: str, collection: str | None = None) -> DataFrame:
    """Run the restartable import until nothing is pending; return the imported records."""
    collection = collection or run_dir(spark, "import_restart")
    payloads = read_table(spark, data_dir, "eva_payloads")
    while import_restartable(spark, payloads, collection, max_chunks=2) > 0:
        pass
    schema = decode_activity_payloads(check_activity_payloads(payloads.limit(0))).schema
    return spark.read.schema(schema).parquet(collection).select("payload_id", "position", *ACTIVITY_FIELDS)


def fetch_endpoint_payloads(spark: SparkSession, data_dir: str, target: Collection | None = None, timeout: float = 10.0) -> DataFrame:
    """Fetch the document behind every enabled endpoint on the executors and store one payload row each.

    The responses are written before anything reads them, so a retried task cannot make
    two different versions of a payload visible. Failed fetches are stored with their
    error and a null body, as the payload tables record failed fetches.
    """
    from docframe.sources.fetch import fetch_payloads

    target = target or Collection(run_dir(spark, "fetched"))
    endpoints = read_table(spark, data_dir, "endpoints").where(F.col("enabled"))
    target.append(fetch_payloads(endpoints, timeout=timeout))
    return target.read(spark)


# ---------------------------------------------------------------- site payloads


def site_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched site payloads, one row per ``payload_id``."""
    return one_per_payload(read_table(spark, data_dir, "site_payloads"))


def site_payload_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload: missing, empty, collapsed or parsed, and the rows it yields."""
    classified = classify_site_payloads(site_payloads(spark, data_dir))
    return classified.select("payload_id", "endpoint_id", "fetched_at", "outcome", "nr_rows")


def site_payload_field_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed site payload and field: values given and values nulled by the stored schema.

    Only fields that lost a value are listed; a payload whose endpoint changed its layout
    shows the same fields losing values across its fetches.
    """
    classified = classify_site_payloads(site_payloads(spark, data_dir))
    return site_field_damage(classified, keep=["payload_id", "endpoint_id", "fetched_at"])


def site_field_damage_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint, month of fetch and site field: values given, values nulled and their share.

    A month in which an endpoint's share of nulled values for a field jumps dates a
    change of its layout. Counts are summed from the per-payload counts, a combinable
    aggregation over a few rows per payload.
    """
    classified = classify_site_payloads(site_payloads(spark, data_dir))
    counts = site_field_counts(classified, keep=["payload_id", "endpoint_id", "fetched_at"])
    month = F.date_trunc("month", F.col("fetched_at")).cast("date").alias("month")
    out = counts.groupBy("endpoint_id", month, "field").agg(
        F.sum("values_given").alias("values_given"), F.sum("values_nulled").alias("values_nulled")
    )
    return out.where(F.col("values_given") > 0).withColumn("nulled_share", F.col("values_nulled") / F.col("values_given"))


def ingest_site_rows(payloads: DataFrame, target: Collection, keep: list[str] | None = None) -> tuple[int, int]:
    """Parse payloads under the stored site schema and append the flattened rows to ``target``.

    Returns the rows written and the number of payloads that collapsed to an all-null row,
    both counted in the writing pass.
    """
    obs = Observation()
    classified = classify_site_payloads(payloads).observe(
        obs, F.sum((F.col("outcome") == "collapsed").cast("long")).alias("collapsed")
    )
    report = target.append(parse_site_payloads(classified, keep=keep))
    return report.rows, int(obs.get.get("collapsed") or 0)


def site_payload_ingest(spark: SparkSession, data_dir: str, target: Collection | None = None) -> DataFrame:
    """Read every site payload under the stored schema, tolerating damage, and write flattened rows."""
    target = target or Collection(run_dir(spark, "site_ingest"))
    rows, collapsed = ingest_site_rows(site_payloads(spark, data_dir), target)
    _LOG.info("%d site rows written, %d payloads collapsed to an all-null row", rows, collapsed)
    return target.read(spark)


def sites_upsert_by_facility(spark: SparkSession, data_dir: str, target: Collection | None = None) -> DataFrame:
    """Merge freshly ingested site rows into the site table, keeping each facility's newest record.

    On equal ``last_update`` a payload row beats a table row, then a later fetch, a greater
    payload id and position. Rows without a facility are left out: they have no identity
    to merge on. How many there are is logged.
    """
    table = flatten_sites(sites(spark, data_dir)).select(
        F.lit("table").alias("source"),
        F.lit(0).alias("_rank_source"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("long").alias("payload_id"),
        F.lit(None).cast("int").alias("position"),
        *FLAT_SITE_COLUMNS,
    )
    order = [F.col(c) for c in ["last_update", "_rank_source", "fetched_at", "payload_id", "position"]]
    out = target or Collection(f"{run_dir(spark, 'upsert_sites')}/sites")
    with Workspace(spark, "upsert_sites") as kept:
        fresh = Collection(kept.path("ingested"))
        ingest_site_rows(site_payloads(spark, data_dir), fresh, keep=["payload_id", "fetched_at"])
        payload_rows = fresh.read(spark).select(
            F.lit("payload").alias("source"), F.lit(1).alias("_rank_source"), "fetched_at", "payload_id", "position", *FLAT_SITE_COLUMNS
        )
        seen = Observation()
        candidates = table.unionByName(payload_rows).observe(seen, F.count_if(F.col("facility").isNull()).alias("left_out"))
        best = first_per_key(candidates.where(F.col("facility").isNotNull()), ["facility"], order)
        out.replace(best.select("source", *FLAT_SITE_COLUMNS))
    if left_out := seen.get.get("left_out"):
        _LOG.warning("%d site rows without a facility were left out of the merge", left_out)
    return out.read(spark)


def payload_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint: payloads delivered, redeliveries, missing bodies, bytes and fetch time range."""
    def tagged(name: str) -> DataFrame:
        return read_table(spark, data_dir, name).select(
            F.lit(name).alias("tbl"), "payload_id", "endpoint_id", "fetched_at", "body"
        )

    both = tagged("site_payloads").unionByName(tagged("eva_payloads"))
    per_payload = both.groupBy("tbl", "payload_id").agg(
        F.first("endpoint_id").alias("endpoint_id"),
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("body").isNull().cast("int")).alias("null_body"),
        F.max(F.octet_length("body")).alias("bytes"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    per_endpoint = per_payload.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum(F.col("copies") - 1).alias("redeliveries"),
        F.sum("null_body").cast("long").alias("null_bodies"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("body_bytes"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"),
    )
    registry = read_table(spark, data_dir, "endpoints").select("endpoint_id", "dataset", "url", "enabled")
    joined = registry.join(per_endpoint, "endpoint_id", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        "endpoint_id",
        "dataset",
        "url",
        "enabled",
        F.coalesce("payloads", zero).alias("payloads"),
        F.coalesce("redeliveries", zero).alias("redeliveries"),
        F.coalesce("null_bodies", zero).alias("null_bodies"),
        F.coalesce("body_bytes", zero).alias("body_bytes"),
        "first_fetched",
        "last_fetched",
    )


PAYLOAD_FETCH_SUMMARY_SQL = """WITH b AS (
  SELECT 's' AS tbl, payload_id, endpoint_id, fetched_at, body FROM site_payloads
  UNION ALL SELECT 'e', payload_id, endpoint_id, fetched_at, body FROM eva_payloads),
p AS (SELECT tbl, payload_id, any_value(endpoint_id) AS endpoint_id, count(*) AS copies,
  max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS null_body, max(octet_length(encode(body))) AS bytes,
  min(fetched_at) AS f, max(fetched_at) AS l FROM b GROUP BY tbl, payload_id),
e AS (SELECT endpoint_id, count(*) AS payloads, sum(copies - 1) AS redeliveries, sum(null_body) AS null_bodies,
  coalesce(sum(bytes), 0) AS body_bytes, min(f) AS first_fetched, max(l) AS last_fetched FROM p GROUP BY endpoint_id)
SELECT coalesce(r.endpoint_id, e.endpoint_id) AS endpoint_id, r.dataset, r.url, r.enabled,
  coalesce(payloads, 0) AS payloads, coalesce(redeliveries, 0) AS redeliveries, coalesce(null_bodies, 0) AS null_bodies,
  coalesce(body_bytes, 0) AS body_bytes, first_fetched, last_fetched
FROM endpoints r FULL OUTER JOIN e ON r.endpoint_id = e.endpoint_id"""
