"""Jobs over the activity (spacewalk) collection.

Each job takes the Spark session and the folder holding the tables and returns a lazy
DataFrame. Jobs that write (the crew statistics) write first and return what they wrote.
Station activities are those whose vehicle text holds ``ISS``, case-sensitively; crew
texts are split into member names at runs of two or more white-space characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.functions import (
    activity_date,
    canonical_member_text,
    date_layout,
    duration_kind,
    duration_seconds,
    duration_seconds_or_zero,
    is_station,
    member_count,
    record_digest,
    register_functions,
    split_members,
)
from docframe.operators import explode_members, member_stats, prefix_max
from docframe.plans.common import (
    SQL_ACTIVITY_DATE,
    SQL_DURATION_KIND,
    SQL_MEMBER_ROWS,
    SQL_MEMBERS,
    SQL_SECONDS,
    SQL_SECONDS_ZERO,
    SQL_STATION_MEMBER_ROWS,
    bound_records,
    records,
    shuffle_width,
    station_member_rows,
)
from docframe.schemas import ACTIVITY_FIELDS, CREW_STATS_SCHEMA
from docframe.session import run_dir, stored
from docframe.sources import Collection

# ---------------------------------------------------------------- scans and row-level jobs


def eva_collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole activity collection bound to the seven-field record, without ``_id``."""
    return bound_records(spark, data_dir)


EVA_COLLECTION_SCAN_SQL = "SELECT eva, country, crew, vehicle, date, duration, purpose FROM eva_records"


def iss_activities(spark: SparkSession, data_dir: str, marker: str = "ISS") -> DataFrame:
    """Activity documents whose vehicle text holds the marker (case-sensitive substring)."""
    return records(spark, data_dir).where(F.col("vehicle").contains(marker))


ISS_ACTIVITIES_SQL = "SELECT * FROM eva_records WHERE contains(vehicle, 'ISS')"


def crew_member_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's crew text as its list of member names and their number."""
    df = records(spark, data_dir).select("_id", split_members("crew").alias("members"))
    return df.withColumn("nr_members", F.when(F.col("members").isNull(), 0).otherwise(F.size("members")).cast("int"))


CREW_MEMBER_SPLIT_SQL = f"""SELECT _id, {SQL_MEMBERS} AS members,
  CAST(coalesce(len({SQL_MEMBERS}), 0) AS INTEGER) AS nr_members FROM eva_records"""


def duration_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's duration in seconds through the SQL function ``duration_seconds``."""
    register_functions(spark)
    df = records(spark, data_dir).select(
        "_id", "duration", F.call_function("duration_seconds", F.col("duration")).alias("duration_seconds")
    )
    return df.withColumn("readable", F.col("duration_seconds").isNotNull())


DURATION_SECONDS_SQL = f"""SELECT _id, duration, {SQL_SECONDS} AS duration_seconds,
  ({SQL_SECONDS}) IS NOT NULL AS readable FROM eva_records"""


def eva_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member occurrence in station activities, with its 0-based position."""
    kept = records(spark, data_dir).where(F.col("vehicle").contains("ISS"))
    rows = explode_members(kept, "crew", "member", position="position")
    return rows.select(
        "_id",
        F.col("position").cast("int").alias("position"),
        "member",
        "eva",
        "vehicle",
        "duration",
        duration_seconds("duration").alias("duration_seconds"),
    )


EVA_MEMBER_ROWS_SQL = f"""SELECT _id, CAST(m.pos - 1 AS INTEGER) AS position, m.member, eva, vehicle, duration,
  {SQL_SECONDS} AS duration_seconds
FROM eva_records r, unnest({SQL_MEMBERS}) WITH ORDINALITY AS m(member, pos)
WHERE contains(vehicle, 'ISS')"""


def activity_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's date text read as a calendar day, with the layout it matched."""
    return records(spark, data_dir).select(
        "_id", "date", activity_date("date").alias("activity_date"), date_layout("date").alias("layout")
    )


ACTIVITY_DATE_PARSE_SQL = f"""SELECT _id, date, {SQL_ACTIVITY_DATE} AS activity_date,
  CASE WHEN ({SQL_ACTIVITY_DATE}) IS NULL THEN NULL
       WHEN contains(date, 'T') THEN 'iso_timestamp'
       WHEN contains(date, '/') THEN 'us_date' ELSE 'iso_date' END AS layout
FROM eva_records"""

# ---------------------------------------------------------------- crew statistics


def crew_stats(activities: DataFrame, on_invalid: str = "zero", marker: str = "ISS") -> DataFrame:
    """Per member of station activities: row count and duration statistics in seconds.

    ``on_invalid`` is ``error`` (an unreadable duration fails the job) or ``zero``.
    Ordered by the count, largest first, then by name.
    """
    rows = station_member_rows(activities, marker, on_invalid)
    stats = member_stats(rows, ["member"], "duration_seconds", "nr_iss_evas")
    return stats.withColumnRenamed("member", "crew").orderBy(F.desc("nr_iss_evas"), F.asc("crew"))


def _stats_into(spark: SparkSession, stats: DataFrame, results: Collection | None, label: str) -> DataFrame:
    target = results or Collection(run_dir(spark, label))
    target.append(stats)
    return target.read(spark, CREW_STATS_SCHEMA).orderBy(F.desc("nr_iss_evas"), F.asc("crew"))


def crew_duration_stats(spark: SparkSession, data_dir: str, results: Collection | None = None) -> DataFrame:
    """Per-member station statistics, failing on an unreadable duration, appended to ``results``.

    The conversion is the registered SQL function ``duration_seconds_strict``, called by
    name; Spark inlines it, so the whole job is generated code. A failure happens in the
    first stage, before any result row is written. A rerun appends a second copy.
    """
    register_functions(spark)
    activities = bound_records(spark, data_dir)
    kept = activities.where(F.col("vehicle").contains("ISS"))
    rows = explode_members(kept, "crew", "member").withColumn(
        "duration_seconds", F.call_function("duration_seconds_strict", F.col("duration"))
    )
    stats = member_stats(rows, ["member"], "duration_seconds", "nr_iss_evas").withColumnRenamed("member", "crew")
    return _stats_into(spark, stats, results, "crew_duration_stats")


CREW_STATS_SQL = f"""WITH {SQL_STATION_MEMBER_ROWS}
SELECT member AS crew, count(*) AS nr_iss_evas, max(secs) AS max_duration,
  CAST(round(avg(secs)) AS DOUBLE) AS average_duration, min(secs) AS min_duration
FROM station_member_rows GROUP BY member"""


def crew_duration_stats_zero(spark: SparkSession, data_dir: str, results: Collection | None = None) -> DataFrame:
    """Per-member station statistics with unreadable durations counted as 0 seconds, appended."""
    stats = crew_stats(bound_records(spark, data_dir), "zero")
    return _stats_into(spark, stats, results, "crew_duration_stats_zero")


def crew_stats_replace_results(spark: SparkSession, data_dir: str, results: Collection | None = None) -> DataFrame:
    """Make the per-member statistics the whole content of ``results``, safely across reruns.

    The new rows are written beside the results and swapped in by renames, so a failing run
    keeps the earlier contents, and a second run leaves one copy.
    """
    target = results or Collection(f"{run_dir(spark, 'crew_stats_replace')}/results")
    stats = crew_stats(bound_records(spark, data_dir), "zero")
    target.replace(stats)
    return target.read(spark, CREW_STATS_SCHEMA).orderBy(F.desc("nr_iss_evas"), F.asc("crew"))


def member_vehicle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and station vehicle text: rows and duration statistics."""
    rows = station_member_rows(records(spark, data_dir))
    return rows.groupBy("member", "vehicle").agg(
        F.count(F.lit(1)).alias("nr_evas"),
        F.sum("duration_seconds").alias("total_seconds"),
        F.max("duration_seconds").alias("max_duration"),
        F.min("duration_seconds").alias("min_duration"),
        F.round(F.avg("duration_seconds")).alias("average_duration"),
    )


MEMBER_VEHICLE_STATS_SQL = f"""WITH {SQL_STATION_MEMBER_ROWS}
SELECT member, vehicle, count(*) AS nr_evas, sum(secs) AS total_seconds, max(secs) AS max_duration,
  min(secs) AS min_duration, CAST(round(avg(secs)) AS DOUBLE) AS average_duration
FROM station_member_rows GROUP BY member, vehicle"""


def member_yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and activity year (null when the date is unreadable): rows and seconds."""
    rows = explode_members(records(spark, data_dir), "crew", "member")
    rows = rows.select(
        "member",
        F.year(activity_date("date")).cast("int").alias("year"),
        duration_seconds_or_zero("duration").alias("secs"),
    )
    return rows.groupBy("member", "year").agg(
        F.count(F.lit(1)).alias("nr_evas"), F.sum("secs").alias("total_seconds")
    )


MEMBER_YEARLY_ACTIVITY_SQL = f"""WITH {SQL_MEMBER_ROWS}
SELECT member, CAST(year({SQL_ACTIVITY_DATE}) AS INTEGER) AS year, count(*) AS nr_evas, sum(secs) AS total_seconds
FROM member_rows GROUP BY ALL"""


def member_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: rows, dated rows, and the first and latest activity day."""
    rows = explode_members(records(spark, data_dir), "crew", "member")
    rows = rows.select("member", activity_date("date").alias("day"))
    return rows.groupBy("member").agg(
        F.count(F.lit(1)).alias("nr_evas"),
        F.count("day").alias("dated_evas"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


MEMBER_FIRST_LAST_SQL = f"""WITH {SQL_MEMBER_ROWS}, d AS (SELECT member, {SQL_ACTIVITY_DATE} AS day FROM member_rows)
SELECT member, count(*) AS nr_evas, count(day) AS dated_evas, min(day) AS first_date, max(day) AS last_date
FROM d GROUP BY member"""


def member_total_time_top(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The k members with the most station seconds, ranked 1..k (ties by name)."""
    rows = station_member_rows(records(spark, data_dir))
    totals = rows.groupBy("member").agg(
        F.sum("duration_seconds").alias("total_seconds"), F.count(F.lit(1)).alias("nr_evas")
    )
    top = totals.orderBy(F.desc("total_seconds"), F.asc("member")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_seconds"), F.asc("member"))).cast("int")
    )
    return ranked.select("rank", "member", "total_seconds", "nr_evas")


MEMBER_TOTAL_TIME_TOP_SQL = f"""WITH {SQL_STATION_MEMBER_ROWS},
t AS (SELECT member, sum(secs) AS total_seconds, count(*) AS nr_evas FROM station_member_rows GROUP BY member)
SELECT CAST(row_number() OVER (ORDER BY total_seconds DESC, member) AS INTEGER) AS rank, member, total_seconds, nr_evas
FROM t ORDER BY total_seconds DESC, member LIMIT 25"""


def country_duration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country text: station documents, their total and mean seconds (per document)."""
    kept = records(spark, data_dir).where(F.col("vehicle").contains("ISS"))
    out = kept.groupBy("country").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(duration_seconds_or_zero("duration")).alias("total_seconds")
    )
    return out.withColumn("mean_seconds", F.col("total_seconds") / F.col("documents"))


COUNTRY_DURATION_TOTALS_SQL = f"""SELECT country, count(*) AS documents, sum({SQL_SECONDS_ZERO}) AS total_seconds,
  sum({SQL_SECONDS_ZERO}) / count(*) AS mean_seconds
FROM eva_records WHERE contains(vehicle, 'ISS') GROUP BY country"""


def vehicle_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle text: documents, station flag, total seconds and unreadable durations."""
    df = records(spark, data_dir).select("vehicle", duration_seconds("duration").alias("secs"))
    out = df.groupBy("vehicle").agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum("secs"), F.lit(0)).cast("long").alias("total_seconds"),
        F.sum(F.col("secs").isNull().cast("long")).alias("unreadable"),
    )
    return out.select("vehicle", "documents", is_station("vehicle").alias("is_station"), "total_seconds", "unreadable")


VEHICLE_ACTIVITY_SUMMARY_SQL = f"""SELECT vehicle, count(*) AS documents, coalesce(contains(vehicle, 'ISS'), false) AS is_station,
  coalesce(sum({SQL_SECONDS}), 0) AS total_seconds, count(*) FILTER (WHERE ({SQL_SECONDS}) IS NULL) AS unreadable
FROM eva_records GROUP BY vehicle"""


def duration_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of durations by kind, overall, on station documents, and on station documents with crew."""
    df = records(spark, data_dir).select(
        duration_kind("duration").alias("kind"),
        is_station("vehicle").alias("station"),
        (member_count("crew") > 0).alias("has_crew"),
    )
    return df.groupBy("kind").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.col("station").cast("long")).alias("iss_documents"),
        F.sum((F.col("station") & F.col("has_crew")).cast("long")).alias("kept_documents"),
    )


DURATION_QUALITY_REPORT_SQL = f"""WITH k AS (SELECT {SQL_DURATION_KIND} AS kind,
  coalesce(contains(vehicle, 'ISS'), false) AS station,
  coalesce(len({SQL_MEMBERS}), 0) > 0 AS has_crew FROM eva_records)
SELECT kind, count(*) AS documents, count(*) FILTER (WHERE station) AS iss_documents,
  count(*) FILTER (WHERE station AND has_crew) AS kept_documents FROM k GROUP BY kind"""


def crew_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents list each number of crew members (0 for null or blank crews)."""
    df = records(spark, data_dir).select(
        member_count("crew").cast("int").alias("nr_members"), is_station("vehicle").alias("station")
    )
    return df.groupBy("nr_members").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("station").cast("long")).alias("iss_documents")
    )


CREW_SIZE_DISTRIBUTION_SQL = f"""SELECT CAST(coalesce(len({SQL_MEMBERS}), 0) AS INTEGER) AS nr_members, count(*) AS documents,
  count(*) FILTER (WHERE contains(vehicle, 'ISS')) AS iss_documents FROM eva_records GROUP BY 1"""


def crew_member_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct member name: documents listing it, total mentions, station documents.

    Repeats inside one document are counted on that document's row before the shuffle,
    so the aggregation needs no second pass.
    """
    df = records(spark, data_dir).select(split_members("crew").alias("members"), is_station("vehicle").alias("station"))
    per_doc = df.select("members", "station", F.explode(F.array_distinct("members")).alias("member"))
    per_doc = per_doc.withColumn("mentions", F.size(F.filter("members", lambda m: m == F.col("member"))))
    return per_doc.groupBy("member").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("mentions").cast("long").alias("mentions"),
        F.sum(F.col("station").cast("long")).alias("iss_documents"),
    )


CREW_MEMBER_DIRECTORY_SQL = f"""WITH m AS (SELECT _id, coalesce(contains(vehicle, 'ISS'), false) AS station, u.member
  FROM eva_records r, unnest({SQL_MEMBERS}) AS u(member)),
d AS (SELECT _id, member, any_value(station) AS station, count(*) AS mentions FROM m GROUP BY _id, member)
SELECT member, count(*) AS documents, sum(mentions) AS mentions, count(*) FILTER (WHERE station) AS iss_documents
FROM d GROUP BY member"""


def crew_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents list each unordered pair of different members together.

    Pairs are formed inside each document from its own distinct names, so the work per
    row is bounded by that document's crew list; only pair counts are shuffled.
    """
    df = records(spark, data_dir).select(
        F.array_sort(F.array_distinct(split_members("crew"))).alias("m"), is_station("vehicle").alias("station")
    )
    pairs = F.flatten(
        F.transform(
            "m",
            lambda a: F.transform(
                F.filter("m", lambda b: b > a),
                lambda b: F.named_struct(F.lit("member_a"), a, F.lit("member_b"), b),
            ),
        )
    )
    rows = df.select(F.explode(pairs).alias("p"), "station").select("p.member_a", "p.member_b", "station")
    return rows.groupBy("member_a", "member_b").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("station").cast("long")).alias("iss_documents")
    )


CREW_PAIRS_SQL = f"""WITH m AS (SELECT DISTINCT _id, coalesce(contains(vehicle, 'ISS'), false) AS station, u.member
  FROM eva_records r, unnest({SQL_MEMBERS}) AS u(member))
SELECT a.member AS member_a, b.member AS member_b, count(*) AS documents, count(*) FILTER (WHERE a.station) AS iss_documents
FROM m a JOIN m b ON a._id = b._id AND a.member < b.member GROUP BY 1, 2"""

# ---------------------------------------------------------------- duplicates and versions

_RECORD = ACTIVITY_FIELDS


def eva_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct seven-field record once, with its number of copies and first ``_id``."""
    return records(spark, data_dir).groupBy(*_RECORD).agg(
        F.count(F.lit(1)).alias("copies"), F.min("_id").alias("first_id")
    )


EVA_DISTINCT_RECORDS_SQL = """SELECT eva, country, crew, vehicle, date, duration, purpose, count(*) AS copies, min(_id) AS first_id
FROM eva_records GROUP BY ALL"""


def eva_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity numbers stored with two or more distinct versions of the other six fields.

    Versions are grouped by a digest of the six fields, so the shuffles carry the
    number, a 64-character key and counts, never the texts.
    """
    df = records(spark, data_dir).where(F.col("eva").isNotNull())
    df = df.select("eva", "_id", record_digest(*_RECORD[1:]).alias("_version"))
    versions = df.groupBy("eva", "_version").agg(F.count(F.lit(1)).alias("n"), F.max("_id").alias("last"))
    out = versions.groupBy("eva").agg(
        F.sum("n").alias("documents"), F.count(F.lit(1)).alias("versions"), F.max("last").alias("latest_id")
    )
    return out.where(F.col("versions") >= 2)


EVA_NUMBER_CONFLICTS_SQL = """SELECT eva, count(*) AS documents,
  count(DISTINCT (country, crew, vehicle, date, duration, purpose)) AS versions, max(_id) AS latest_id
FROM eva_records WHERE eva IS NOT NULL GROUP BY eva HAVING versions >= 2"""


def eva_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: missing number, crew size, station flag, date and duration readability, re-import.

    A re-import is a document whose record already appeared under a smaller ``_id``.
    The flags are computed before any shuffle; the first ``_id`` of each record comes
    from an aggregation keyed by a digest of the record and joined back on it, so the
    shuffles carry narrow rows, and a record copied many times is a skewed join key
    that adaptive execution splits, never a window holding all copies in one task.
    """
    df = records(spark, data_dir)
    flags = df.select(
        "_id",
        record_digest(*_RECORD).alias("_rec"),
        F.col("eva").isNull().alias("eva_missing"),
        member_count("crew").cast("int").alias("nr_members"),
        is_station("vehicle").alias("is_station"),
        activity_date("date").isNotNull().alias("date_readable"),
        duration_kind("duration").alias("duration_kind"),
    )
    first = flags.groupBy("_rec").agg(F.min("_id").alias("_first"))
    joined = flags.join(first, "_rec")
    return joined.select(
        "_id", "eva_missing", "nr_members", "is_station", "date_readable", "duration_kind",
        (F.col("_id") != F.col("_first")).alias("is_reimport"),
    )


EVA_RECORD_QUALITY_SQL = f"""WITH f AS (SELECT *,
  min(_id) OVER (PARTITION BY eva, country, crew, vehicle, date, duration, purpose) AS first_id FROM eva_records)
SELECT _id, eva IS NULL AS eva_missing, CAST(coalesce(len({SQL_MEMBERS}), 0) AS INTEGER) AS nr_members,
  coalesce(contains(vehicle, 'ISS'), false) AS is_station, ({SQL_ACTIVITY_DATE}) IS NOT NULL AS date_readable,
  {SQL_DURATION_KIND} AS duration_kind, _id <> first_id AS is_reimport FROM f"""


def late_activity_rows(spark: SparkSession, data_dir: str, allowance_days: int = 30) -> DataFrame:
    """Documents whose activity day is before the running watermark in ``_id`` (insert) order.

    The watermark of a document is the latest activity day among documents with a smaller
    ``_id``, minus the allowance. It is computed by a distributed prefix scan over
    ``_id`` ranges, not by a window over the whole table.
    """
    df = records(spark, data_dir).select("_id", activity_date("date").alias("activity_date"))
    scanned = prefix_max(df, "_id", F.col("activity_date"), "_seen", shuffle_width(spark))
    wm = F.date_sub("_seen", allowance_days)
    out = scanned.select("_id", "activity_date", wm.alias("watermark_date"))
    late = out.where(F.col("activity_date") < F.col("watermark_date"))
    return late.withColumn("days_late", F.datediff("watermark_date", "activity_date").cast("int"))


LATE_ACTIVITY_ROWS_SQL = f"""WITH d AS (SELECT _id, {SQL_ACTIVITY_DATE} AS activity_date FROM eva_records),
w AS (SELECT _id, activity_date, CAST(max(activity_date) OVER (ORDER BY _id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 DAY AS DATE) AS watermark_date FROM d)
SELECT _id, activity_date, watermark_date, CAST(datediff('day', activity_date, watermark_date) AS INTEGER) AS days_late
FROM w WHERE activity_date < watermark_date"""

# ---------------------------------------------------------------- sketches and samples


def _station_rows_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_member_rows(records(spark, data_dir), "ISS", "zero")


def crew_member_count_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact station member rows and a HyperLogLog++ estimate of distinct member texts.

    ``rsd`` is the sketch's relative standard deviation; the default keeps the estimate
    within 5% with overwhelming probability. The sketch is merged map-side, so the
    shuffle carries one small register array per task.
    """
    rows = _station_rows_zero(spark, data_dir)
    return rows.agg(
        F.count(F.lit(1)).alias("member_rows"), F.approx_count_distinct("member", rsd).alias("distinct_members")
    )


def member_duration_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per station member: exact rows, and approximate median and 90th percentile of seconds.

    Quantile summaries (Greenwald-Khanna) have rank error at most ``rows / accuracy``;
    they are combinable, so a member holding a large share of rows is summarized in
    parts before the shuffle.
    """
    rows = _station_rows_zero(spark, data_dir)
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    out = rows.groupBy("member").agg(F.count(F.lit(1)).alias("nr_evas"), q.alias("_q"))
    return out.select(
        "member", "nr_evas", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def top_members_approx(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Heavy hitters: members holding at least ``support`` of all station member rows.

    Counts come from a combinable per-member count (map-side partial aggregation, so
    the shuffle carries one row per member and task) and are exact, which meets any
    error bound. The counts are stored once; their total is a scalar that sets the
    threshold of the final filter.
    """
    rows = _station_rows_zero(spark, data_dir)
    counts = stored(rows.groupBy("member").agg(F.count(F.lit(1)).alias("est_rows")), "member_counts")
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.where(F.col("est_rows") >= F.lit(support * total))


def mean_duration_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Mean seconds per station member row estimated from a seeded Bernoulli sample.

    Each member row is kept independently with probability ``fraction``; the standard
    error is the sample standard deviation over the square root of the sample size.
    """
    rows = _station_rows_zero(spark, data_dir).select("duration_seconds")
    sample = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    out = sample.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.avg(F.col("duration_seconds").cast("double")).alias("est_mean"),
        F.stddev_samp(F.col("duration_seconds").cast("double")).alias("_sd"),
    )
    return out.select("sample_rows", "est_mean", (F.col("_sd") / F.sqrt("sample_rows")).alias("std_error"))


def member_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical member forms (NFKC, blanks collapsed, lower case) spelled two or more ways.

    Member texts are counted first, so the Unicode normalization (a pandas function)
    runs once per distinct text, not once per row.
    """
    rows = explode_members(records(spark, data_dir), "crew", "member")
    per_text = rows.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_text.withColumn("canonical", canonical_member_text("member"))
    groups = keyed.groupBy("canonical").agg(
        F.array_sort(F.collect_list("member")).alias("variants"), F.sum("n").alias("mentions")
    )
    return groups.where(F.size("variants") >= 2).select("canonical", "variants", F.col("mentions").cast("long"))

# ---------------------------------------------------------------- incremental statistics


def _latest_run(spark: SparkSession, state_dir: str) -> int | None:
    from docframe.sources.files import list_names

    runs = []
    for name in list_names(spark, state_dir):
        if name.startswith("run=") and "position" in list_names(spark, f"{state_dir}/{name}"):
            runs.append(int(name.split("=", 1)[1]))
    return max(runs) if runs else None


def update_crew_stats(
    spark: SparkSession, activities: DataFrame, state_dir: str, results: Collection, until_id: str | None = None
) -> DataFrame:
    """One incremental run of the per-member station statistics.

    Reads only documents with ``_id`` after the last processed one (and up to
    ``until_id``); the filter on ``_id`` reaches the Parquet scan. Running sums, counts
    and extremes per member are merged with the previous run's state and written as a
    new run folder; the run's position file is written last and marks it complete, so
    a run stopped midway is simply ignored. The published results replace ``results``.
    """
    last = _latest_run(spark, state_dir)
    fresh = activities
    previous = None
    if last is not None:
        base = f"{state_dir}/run={last}"
        last_id = spark.read.parquet(f"{base}/position").first()["last_id"]
        if last_id is not None:
            fresh = fresh.where(F.col("_id") > F.lit(last_id))
        previous = spark.read.parquet(f"{base}/stats")
    if until_id is not None:
        fresh = fresh.where(F.col("_id") <= F.lit(until_id))
    rows = station_member_rows(fresh, "ISS", "zero")
    partial = rows.groupBy("member").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_seconds").alias("total"),
        F.max("duration_seconds").alias("hi"),
        F.min("duration_seconds").alias("lo"),
    )
    if previous is not None:
        partial = partial.unionByName(previous).groupBy("member").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("hi").alias("hi"), F.min("lo").alias("lo")
        )
    run = 0 if last is None else last + 1
    out = f"{state_dir}/run={run}"
    partial.write.mode("overwrite").parquet(f"{out}/stats")
    stats = spark.read.parquet(f"{out}/stats")
    results.overwrite(
        stats.select(
            F.col("member").alias("crew"),
            F.col("n").cast("long").alias("nr_iss_evas"),
            F.col("hi").alias("max_duration"),
            F.round(F.col("total") / F.col("n")).alias("average_duration"),
            F.col("lo").alias("min_duration"),
        )
    )
    position = fresh.agg(F.max("_id").alias("last_id"))
    if last is not None:
        position = position.select(F.coalesce("last_id", F.lit(last_id)).alias("last_id"))
    position.write.mode("overwrite").parquet(f"{out}/position")
    return results.read(spark, CREW_STATS_SCHEMA).orderBy(F.desc("nr_iss_evas"), F.asc("crew"))


def crew_stats_incremental(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, results: Collection | None = None
) -> DataFrame:
    """Bring the incremental per-member statistics up to date with everything inserted so far."""
    base = run_dir(spark, "crew_stats_incremental")
    return update_crew_stats(
        spark, records(spark, data_dir), state_dir or f"{base}/state", results or Collection(f"{base}/results")
    )


def member_monthly_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station member and month of the activity day (null when undated): activities and seconds.

    Seconds follow the zero rule (unreadable durations count 0); months are the first
    day of the month as a date.
    """
    rows = _station_rows_zero(spark, data_dir)
    month = F.trunc(activity_date("date"), "month")
    return rows.groupBy("member", month.alias("month")).agg(
        F.count(F.lit(1)).alias("nr_evas"), F.sum("duration_seconds").alias("total_seconds")
    )


MEMBER_MONTHLY_TIME_SQL = f"""WITH {SQL_STATION_MEMBER_ROWS}
SELECT member, CAST(date_trunc('month', {SQL_ACTIVITY_DATE}) AS DATE) AS month, count(*) AS nr_evas, sum(secs) AS total_seconds
FROM station_member_rows GROUP BY ALL"""
