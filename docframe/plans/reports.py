"""Whole runs that end in a report a caller can read: site documents to site reports, and imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.operators import numbered
from docframe.plans.payloads import activity_payloads, site_payloads
from docframe.schemas import ACTIVITY_FIELDS, FLAT_SITE_COLUMNS
from docframe.session import Workspace, run_dir
from docframe.sources import (
    Collection,
    check_activity_payloads,
    classify_site_payloads,
    decode_activity_payloads,
    parse_site_payloads,
    read_site_files,
)


def stacked_site_reports(flat: DataFrame, kept: Workspace, year: int = 2013, k: int = 100) -> DataFrame:
    """The four site reports over flattened site rows, stacked in one table.

    ``report`` names each: ``sites_per_center``, ``active_sites_with_link``, ``recent_active_sites`` and
    ``center_contacts``. ``position`` numbers the rows of a report in its order, from 1, and is null for
    the links, which have none. Columns that a report lacks are null. Ties among the ``k`` recently
    updated sites follow their other columns from left to right, null first. Sorted rows go to ``kept``,
    which the result reads.
    """
    active = flat.where(F.col("status") == "Active")
    since = F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    recent = [F.desc("last_update"), F.asc_nulls_first("facility"), *[F.asc_nulls_first(c) for c in FLAT_SITE_COLUMNS if c not in ("last_update", "facility")]]
    contact = ["center", "contact", "phone", "zipcode"]
    reports = {
        "sites_per_center": numbered(flat.groupBy("center").agg(F.count(F.lit(1)).alias("nr_sites")), [F.desc("nr_sites"), F.asc_nulls_first("center")], kept),
        "active_sites_with_link": active.where(F.col("url_link").isNotNull()).withColumn("position", F.lit(None).cast("long")),
        "recent_active_sites": numbered(active.where(F.col("last_update") >= since).orderBy(*recent).limit(k), recent, kept),
        "center_contacts": numbered(active.select(*contact).distinct(), [F.asc_nulls_first(c) for c in contact], kept),
    }
    stacked = None
    for name, rows in reports.items():
        rows = rows.withColumn("report", F.lit(name))
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    return stacked.select("report", "position", "nr_sites", *FLAT_SITE_COLUMNS)


def _write_site_reports(flat: DataFrame, report: Collection | None, year: int, k: int) -> DataFrame:
    spark = flat.sparkSession
    report = report or Collection(f"{run_dir(spark, 'site_reports')}/reports")
    with Workspace(spark, "site_rows") as kept:
        report.append(stacked_site_reports(kept.store(flat, "sites"), kept, year, k))
    return report.read(spark)


def sites_report(spark: SparkSession, data_dir: str, report: Collection | None = None, year: int = 2013, k: int = 100) -> DataFrame:
    """The whole site program over fetched payloads: parse and flatten once, then write the four site reports.

    The flattened rows are kept as a table only while the reports are made.
    """
    rows = parse_site_payloads(classify_site_payloads(site_payloads(spark, data_dir)))
    return _write_site_reports(rows.select(*FLAT_SITE_COLUMNS), report, year, k)


def site_files_report(spark: SparkSession, paths: str | list[str], report: Collection | None = None, year: int = 2013, k: int = 100) -> DataFrame:
    """The whole site program over JSON files: read and flatten them once, then write the four site reports.

    A damaged file counts as one all-null row. The files can go once this returns.
    """
    return _write_site_reports(read_site_files(spark, paths), report, year, k)


def import_run_report(
    spark: SparkSession, data_dir: str, sites: Collection | None = None, activities: Collection | None = None, report: Collection | None = None
) -> DataFrame:
    """Import all fetched payloads and report per endpoint what became of them.

    Site rows are appended to ``sites`` and the records of accepted activity payloads to ``activities``,
    which is not touched if there are none. Every payload is ``missing`` (no body), ``empty``, ``refused``
    (damaged, or against the rules for activities) or ``imported``; ``records`` counts the elements of the
    imported ones. Each body is parsed once: the outcome and the records come from the same stored rows.
    """
    base = run_dir(spark, "import_run")
    sites, activities, report = (given or Collection(f"{base}/{name}") for given, name in ((sites, "sites"), (activities, "activities"), (report, "report")))
    with Workspace(spark, "import_run") as kept:
        site = kept.store(classify_site_payloads(site_payloads(spark, data_dir)).drop("body"), "sites")
        activity = kept.store(check_activity_payloads(activity_payloads(spark, data_dir)).drop("body"), "activities")
        named = {"collapsed": "refused", "parsed": "imported"}
        outcomes = site.select(
            F.lit("sites").alias("dataset"), "endpoint_id", F.col("outcome").alias("_o"), F.when(F.col("outcome") == "parsed", F.col("nr_rows")).alias("_n")
        ).replace(named, subset="_o")
        verdict = F.when(F.col("_document").isNull(), "missing").otherwise(F.col("verdict")).alias("_o")
        outcomes = outcomes.unionByName(
            activity.select(F.lit("activities").alias("dataset"), "endpoint_id", verdict, F.col("accepted_records").alias("_n")).replace(
                {"rejected": "refused", "accepted": "imported"}, subset="_o"
            )
        )
        counts = outcomes.groupBy("dataset", "endpoint_id").agg(
            F.count(F.lit(1)).alias("payloads"),
            *[F.count_if(F.col("_o") == o).alias(o) for o in ("missing", "empty", "refused", "imported")],
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("records"),
        )
        sites.append(parse_site_payloads(site))
        if not activity.where(F.col("verdict") == "accepted").isEmpty():
            activities.append(decode_activity_payloads(activity).select(*ACTIVITY_FIELDS))
        report.append(counts)
    return report.read(spark)
