"""Streaming jobs: running statistics, de-duplication, lateness and payload ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docframe.functions import activity_date, is_station, record_digest
from docframe.operators import member_stats, prefix_max
from docframe.plans.common import station_member_rows
from docframe.schemas import ACTIVITY_FIELDS
from docframe.sources import (
    Collection,
    classify_site_payloads,
    decode_activity_payloads,
    check_activity_payloads,
    parse_site_payloads,
)


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, oldest first, a few files per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _start(stream: DataFrame, checkpoint: str, handler=None, mode: str = "append", once: bool = True) -> StreamingQuery:
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if handler is not None:
        w = w.foreachBatch(handler)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def _batch_dir(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id}"


def batch_table(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """Read a folder of per-batch outputs as one table, optionally only batches before ``before``."""
    df = spark.read.parquet(folder)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def crew_stats_stream(stream: DataFrame, results: Collection, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per-member station statistics over arriving activity documents.

    The aggregation state is Spark's state store, one row per member, checkpointed
    with the query; after each batch the whole current table replaces ``results``.
    Counts, sums and extremes do not depend on how the stream is cut into batches.
    """
    rows = station_member_rows(stream, "ISS", "zero")
    stats = member_stats(rows, ["member"], "duration_seconds", "nr_iss_evas").withColumnRenamed("member", "crew")

    def publish(batch: DataFrame, batch_id: int) -> None:
        results.overwrite(batch.select("crew", "nr_iss_evas", "max_duration", "average_duration", "min_duration"))

    return _start(stats, checkpoint, publish, mode="complete", once=once)


def sites_per_center_stream(stream: DataFrame, counts: Collection, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running number of site rows per exact center text; the counts table is replaced after each batch."""
    agg = stream.groupBy("center").agg(F.count(F.lit(1)).alias("nr_sites"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts.overwrite(batch)

    return _start(agg, checkpoint, publish, mode="complete", once=once)


def eva_records_dedup_stream(stream: DataFrame, passed: str, progress: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Pass on only the first document (smallest ``_id``) of each distinct seven-field record.

    The first document per record digest is a streaming ``min_by`` aggregation, whose
    state lives in Spark's state store and is checkpointed with the query; each batch
    touches only the records it contains. Documents arrive in ``_id`` order, so a
    record's first document belongs to the current batch exactly when its ``_id`` is
    after the last ``_id`` of earlier batches, which ``progress`` records per batch.
    """
    spark = stream.sparkSession
    keyed = stream.withColumn("_key", record_digest(*ACTIVITY_FIELDS))
    firsts = keyed.groupBy("_key").agg(
        F.min_by(F.struct(*stream.columns), F.col("_id")).alias("_doc"), F.max("_id").alias("_last")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The last ``_id`` is noted while the documents are written, so the state is updated once per batch.
        seen = Observation()
        batch = batch.observe(seen, F.max("_last").alias("last_id"))
        fresh = batch
        if batch_id > 0 and Collection(progress).exists(spark):
            carried = batch_table(spark, progress, before=batch_id).agg(F.max("last_id")).first()[0]
            if carried is not None:
                fresh = batch.where(F.col("_doc._id") > F.lit(carried))
        fresh.select("_doc.*").write.mode("overwrite").parquet(_batch_dir(passed, batch_id))
        last = batch.sparkSession.createDataFrame([(seen.get["last_id"],)], "last_id string")
        last.write.mode("overwrite").parquet(_batch_dir(progress, batch_id))

    return _start(firsts, checkpoint, handle, mode="update", once=once)


def activities_per_day_stream(
    stream: DataFrame, counts: str, progress: str, checkpoint: str, allowance_days: int = 30, once: bool = True
) -> StreamingQuery:
    """Documents per activity day, discarding those later than the running watermark.

    A document's watermark is the latest activity day among documents with a smaller
    ``_id``, minus ``allowance_days``. Batches must arrive in ``_id`` order; the latest
    day and ``_id`` of earlier batches are carried in the ``progress`` table. Within a
    batch only the first document of a day can raise the latest day, so the running
    maximum takes one row per day; each rise closes the days that the watermark passes,
    and a document is late when it comes after its day was closed. Per-batch day counts
    go to ``counts``; ``progress`` also records how many were discarded.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = batch.select("_id", activity_date("date").alias("day"), is_station("vehicle").alias("station")).persist()
        firsts = days.groupBy("day").agg(
            F.min("_id").alias("_first"), F.max("_id").alias("_last"), F.bool_or(F.col("_id").isNull()).alias("_unnamed"), F.count(F.lit(1)).alias("_documents")
        )
        # A missing ``_id`` comes before all others.
        firsts = firsts.withColumn("_at", F.when(F.col("_unnamed"), "").otherwise(F.col("_first")))
        scanned = prefix_max(firsts, "_at", F.col("day"), "_seen", 1).persist()
        try:
            late = F.col("_id") > F.col("_closed")
            if batch_id > 0 and Collection(progress).exists(spark):
                carried_day, carried_id = batch_table(spark, progress, before=batch_id).agg(F.max("max_day"), F.max("max_id")).first()
                first_id = scanned.agg(F.min("_first")).first()[0]
                if carried_id is not None and first_id is not None and first_id <= carried_id:
                    raise ValueError(f"batch {batch_id} is not in _id order: {first_id} after {carried_id}")
                if carried_day is not None:
                    late |= F.col("day") < F.date_sub(F.lit(carried_day), allowance_days)
            rises = scanned.where(F.col("_seen").isNull() | (F.col("day") > F.col("_seen"))).select(
                F.date_sub("_seen", allowance_days).alias("_from"), F.date_sub("day", allowance_days).alias("_until"), F.col("_at").alias("_closed")
            )
            # A rise closes the days from the watermark before it to the one after it.
            passed = (F.col("_from").isNull() | (F.col("day") >= F.col("_from"))) & (F.col("day") < F.col("_until"))
            closed = scanned.select("day").join(F.broadcast(rises), passed).select("day", "_closed")
            marked = days.where(F.col("day").isNotNull()).join(F.broadcast(closed), "day", "left").withColumn("late", F.coalesce(late, F.lit(False)))
            per_day = marked.groupBy(F.col("day").alias("activity_date")).agg(
                F.count_if(~F.col("late")).alias("documents"),
                F.count_if(~F.col("late") & F.col("station")).alias("station_documents"),
                F.count_if("late").alias("late"),
            )
            # Late documents are counted while the days are written.
            discarded = Observation()
            kept = per_day.observe(discarded, F.sum("late").alias("late")).where(F.col("documents") > 0).drop("late")
            kept.write.mode("overwrite").parquet(_batch_dir(counts, batch_id))
            scanned.agg(
                F.max("day").alias("max_day"),
                F.max("_last").alias("max_id"),
                F.max(F.lit(discarded.get["late"] or 0).cast("long")).alias("discarded_late"),
                F.sum(F.when(F.col("day").isNull(), F.col("_documents")).otherwise(0)).alias("discarded_undated"),
            ).write.mode("overwrite").parquet(_batch_dir(progress, batch_id))
        finally:
            scanned.unpersist()
            days.unpersist()

    return _start(stream, checkpoint, handle, once=once)


def eva_payload_stream_import(
    stream: DataFrame, collection: str, quarantine: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Validate arriving activity payloads and import accepted ones exactly once.

    Redelivered payloads are dropped by Spark's streaming de-duplication, whose state is
    checkpointed with the query. Accepted records go to ``collection`` and rejected
    payload ids with their reason to ``quarantine``, each under its batch folder.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_activity_payloads(batch).persist()
        try:
            decode_activity_payloads(checked).write.mode("overwrite").parquet(_batch_dir(collection, batch_id))
            checked.where(F.col("verdict") == "rejected").select("payload_id", "endpoint_id", "fetched_at", "reason").write.mode(
                "overwrite"
            ).parquet(_batch_dir(quarantine, batch_id))
        finally:
            checked.unpersist()

    return _start(stream.dropDuplicates(["payload_id"]), checkpoint, handle, once=once)


def site_payload_stream_ingest(stream: DataFrame, sites: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Parse arriving site payloads under the stored schema and append their flattened rows once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parse_site_payloads(classify_site_payloads(batch))
        rows.write.mode("overwrite").parquet(_batch_dir(sites, batch_id))

    return _start(stream.dropDuplicates(["payload_id"]), checkpoint, handle, once=once)
