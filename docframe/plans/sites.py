"""Jobs over the stored site (facility) table.

Site reports compare text exactly: ``Active`` is the only active status, and centers
that differ in case or blanks are different groups unless a job says it folds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.functions import collapse_blanks, is_decimal_text, is_zipcode, trim_blanks
from docframe.operators import first_per_key, flatten_sites
from docframe.plans.common import sites
from docframe.schemas import FLAT_SITE_COLUMNS

_FLAT_SELECT = "SELECT * EXCLUDE (location), location.latitude AS latitude, location.longitude AS longitude FROM sites"


def _year_start(year: int) -> Column:
    return F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def sites_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site row with latitude and longitude lifted out of ``location``."""
    return flatten_sites(sites(spark, data_dir))


SITES_FLATTEN_SQL = _FLAT_SELECT


def sites_per_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site rows per exact center text, largest first, then by center with null first."""
    counts = sites(spark, data_dir).groupBy("center").agg(F.count(F.lit(1)).alias("nr_sites"))
    return counts.orderBy(F.desc("nr_sites"), F.asc_nulls_first("center"))


SITES_PER_CENTER_SQL = "SELECT center, count(*) AS nr_sites FROM sites GROUP BY center"


def active_sites_with_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened rows whose status is exactly ``Active`` and whose link structure is present."""
    df = sites(spark, data_dir).where(F.col("url_link").isNotNull() & (F.col("status") == "Active"))
    return flatten_sites(df)


ACTIVE_SITES_WITH_LINK_SQL = _FLAT_SELECT + " WHERE url_link IS NOT NULL AND status = 'Active'"


def recent_active_sites(spark: SparkSession, data_dir: str, year: int = 2013, k: int = 100) -> DataFrame:
    """The k active sites updated most recently, on or after January 1 of ``year`` (UTC).

    Ties are broken by facility so the cut is reproducible; Spark plans the sort and limit
    as one top-k step, so no full sort happens.
    """
    df = sites(spark, data_dir).where((F.col("status") == "Active") & (F.col("last_update") >= _year_start(year)))
    top = df.orderBy(F.desc("last_update"), F.asc_nulls_first("facility")).limit(k)
    return flatten_sites(top)


RECENT_ACTIVE_SITES_SQL = (
    _FLAT_SELECT
    + " WHERE status = 'Active' AND last_update >= TIMESTAMPTZ '2013-01-01 00:00:00+00'"
    + " ORDER BY last_update DESC, facility NULLS FIRST LIMIT 100"
)


def center_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (center, contact, phone, zipcode) of active sites, sorted with nulls first."""
    df = sites(spark, data_dir).where(F.col("status") == "Active")
    keys = ["center", "contact", "phone", "zipcode"]
    return df.select(*keys).distinct().orderBy(*[F.asc_nulls_first(k) for k in keys])


CENTER_CONTACTS_SQL = "SELECT DISTINCT center, contact, phone, zipcode FROM sites WHERE status = 'Active'"


def center_contacts_sql(spark: SparkSession, data_dir: str, view: str = "sites") -> DataFrame:
    """``center_contacts`` written as SQL over a session view of the site table."""
    sites(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT DISTINCT center, contact, phone, zipcode FROM {view} WHERE status = :status ORDER BY ALL",
        args={"status": "Active"},
    )


def sites_updated_since(spark: SparkSession, data_dir: str, year: int = 2013) -> DataFrame:
    """Every flattened row last updated at or after January 1 of ``year`` (UTC), any status."""
    return flatten_sites(sites(spark, data_dir).where(F.col("last_update") >= _year_start(year)))


SITES_UPDATED_SINCE_SQL = _FLAT_SELECT + " WHERE last_update >= TIMESTAMPTZ '2013-01-01 00:00:00+00'"


def _render(c: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        text = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    elif dtype.startswith("struct"):
        text = F.concat(F.lit("{"), F.coalesce(c.getField("url"), F.lit("null")), F.lit("}"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def sites_preview(spark: SparkSession, data_dir: str, n: int = 20, truncate: bool = True) -> DataFrame:
    """The first ``n`` flattened rows rendered as display text; long cells cut to 17 chars and '...'."""
    flat = flatten_sites(sites(spark, data_dir)).limit(n)
    types = dict(flat.dtypes)
    cols = []
    for name in FLAT_SITE_COLUMNS:
        text = _render(F.col(name), types[name])
        if truncate:
            text = F.when(F.length(text) > 20, F.concat(F.substring(text, 1, 17), F.lit("..."))).otherwise(text)
        cols.append(text.alias(name))
    return flat.select(*cols)


def sites_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per facility: its most recently updated version (null update lowest), with its version count."""
    df = flatten_sites(sites(spark, data_dir)).where(F.col("facility").isNotNull())
    latest = first_per_key(df, ["facility"], [F.col("last_update")], {"versions": F.count(F.lit(1))})
    return latest.select(*FLAT_SITE_COLUMNS, "versions")


def site_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw status text with its count, its normalized form and whether reports count it active."""
    counts = sites(spark, data_dir).groupBy("status").agg(F.count(F.lit(1)).alias("nr_sites"))
    t = trim_blanks("status")
    normalized = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    return counts.select(
        "status",
        "nr_sites",
        normalized.alias("normalized"),
        F.coalesce(F.col("status") == "Active", F.lit(False)).alias("counts_as_active"),
    )


SITE_STATUS_AUDIT_SQL = r"""SELECT status, count(*) AS nr_sites,
  upper(substr(regexp_replace(status, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), 1, 1))
  || lower(substr(regexp_replace(status, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), 2)) AS normalized,
  coalesce(status = 'Active', false) AS counts_as_active FROM sites GROUP BY status"""


def sites_per_center_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site rows per exact (center, status) pair."""
    return sites(spark, data_dir).groupBy("center", "status").agg(F.count(F.lit(1)).alias("nr_sites"))


SITES_PER_CENTER_STATUS_SQL = "SELECT center, status, count(*) AS nr_sites FROM sites GROUP BY center, status"


def sites_per_center_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site rows per center after folding case and blanks, with the number of raw spellings."""
    df = sites(spark, data_dir).select("center", F.lower(collapse_blanks("center")).alias("center_key"))
    return df.groupBy("center_key").agg(
        F.count(F.lit(1)).alias("nr_sites"), F.count_distinct("center").alias("spellings")
    )


SITES_PER_CENTER_NORMALIZED_SQL = r"""SELECT lower(regexp_replace(regexp_replace(center, '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g')) AS center_key,
  count(*) AS nr_sites, count(DISTINCT center) AS spellings FROM sites GROUP BY 1"""


def _located(df: DataFrame) -> Column:
    lat = F.col("location").getField("latitude")
    lon = F.col("location").getField("longitude")
    return is_decimal_text(lat, -90.0, 90.0) & is_decimal_text(lon, -180.0, 180.0)


def center_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per center: rows, rows with usable coordinates, and their mean latitude and longitude."""
    df = sites(spark, data_dir)
    ok = _located(df)
    lat = F.when(ok, F.col("location.latitude").try_cast("double"))
    lon = F.when(ok, F.col("location.longitude").try_cast("double"))
    return df.groupBy("center").agg(
        F.count(F.lit(1)).alias("nr_sites"),
        F.sum(ok.cast("long")).alias("located"),
        F.avg(lat).alias("mean_latitude"),
        F.avg(lon).alias("mean_longitude"),
    )


_SQL_DEC = "'[+-]?[0-9]+([.][0-9]+)?'"
_SQL_LOCATED = (
    f"coalesce(regexp_full_match(location.latitude, {_SQL_DEC}) AND regexp_full_match(location.longitude, {_SQL_DEC})"
    " AND TRY_CAST(location.latitude AS DOUBLE) BETWEEN -90 AND 90"
    " AND TRY_CAST(location.longitude AS DOUBLE) BETWEEN -180 AND 180, false)"
)
CENTER_COORDINATES_SQL = f"""SELECT center, count(*) AS nr_sites, count(*) FILTER (WHERE {_SQL_LOCATED}) AS located,
  avg(TRY_CAST(location.latitude AS DOUBLE)) FILTER (WHERE {_SQL_LOCATED}) AS mean_latitude,
  avg(TRY_CAST(location.longitude AS DOUBLE)) FILTER (WHERE {_SQL_LOCATED}) AS mean_longitude
FROM sites GROUP BY center"""


def site_contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact text: rows naming it and the sorted distinct centers and phones recorded with it."""
    df = sites(spark, data_dir).where(F.col("contact").isNotNull())
    return df.groupBy("contact").agg(
        F.count(F.lit(1)).alias("nr_sites"),
        F.array_sort(F.collect_set("center")).alias("centers"),
        F.array_sort(F.collect_set("phone")).alias("phones"),
    )


SITE_CONTACT_DIRECTORY_SQL = """SELECT contact, count(*) AS nr_sites,
  coalesce(list_sort(list_distinct(list(center) FILTER (WHERE center IS NOT NULL))), []) AS centers,
  coalesce(list_sort(list_distinct(list(phone) FILTER (WHERE phone IS NOT NULL))), []) AS phones
FROM sites WHERE contact IS NOT NULL GROUP BY contact"""


def site_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per center: rows, rows with a link structure, rows with an actual URL, and the URL share."""
    df = sites(spark, data_dir)
    out = df.groupBy("center").agg(
        F.count(F.lit(1)).alias("nr_sites"),
        F.sum(F.col("url_link").isNotNull().cast("long")).alias("with_link"),
        F.sum(F.col("url_link.url").isNotNull().cast("long")).alias("with_url"),
    )
    return out.withColumn("url_share", F.col("with_url") / F.col("nr_sites"))


SITE_LINK_COVERAGE_SQL = """SELECT center, count(*) AS nr_sites, count(url_link) AS with_link, count(url_link.url) AS with_url,
  count(url_link.url) / count(*) AS url_share FROM sites GROUP BY center"""


def site_zipcode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose zip code is malformed or disagrees with the zip inside the address text."""
    df = sites(spark, data_dir)
    address_zip = F.get_json_object(F.col("location.human_address"), "$.zip")
    z = F.col("zipcode")
    issue = (
        F.when(z.isNotNull() & ~is_zipcode(z), "bad_format")
        .when(z.isNotNull() & address_zip.isNotNull() & (F.substring(z, 1, 5) != address_zip), "address_mismatch")
    )
    out = df.select("facility", "center", "zipcode", address_zip.alias("address_zip"), issue.alias("issue"))
    return out.where(F.col("issue").isNotNull())


SITE_ZIPCODE_CHECK_SQL = """WITH z AS (SELECT facility, center, zipcode,
  CASE WHEN json_valid(location.human_address) THEN json_extract_string(location.human_address, '$.zip') END AS address_zip
  FROM sites),
i AS (SELECT *, CASE WHEN zipcode IS NOT NULL AND NOT regexp_full_match(zipcode, '[0-9]{5}(-[0-9]{4})?') THEN 'bad_format'
  WHEN zipcode IS NOT NULL AND address_zip IS NOT NULL AND substr(zipcode, 1, 5) <> address_zip THEN 'address_mismatch'
  END AS issue FROM z)
SELECT * FROM i WHERE issue IS NOT NULL"""


def site_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: missing center, canonical status, URL present, coordinates usable, zip well formed, updated."""
    df = sites(spark, data_dir)
    return df.select(
        "facility",
        F.col("center").isNull().alias("center_missing"),
        F.coalesce(F.col("status").isin("Active", "Inactive", "Standby"), F.lit(False)).alias("status_canonical"),
        (F.col("url_link").isNotNull() & F.col("url_link.url").isNotNull()).alias("has_url"),
        _located(df).alias("coordinates_valid"),
        is_zipcode("zipcode").alias("zipcode_valid"),
        F.col("last_update").isNotNull().alias("updated"),
    )


SITE_RECORD_QUALITY_SQL = f"""SELECT facility, center IS NULL AS center_missing,
  coalesce(status IN ('Active', 'Inactive', 'Standby'), false) AS status_canonical,
  url_link IS NOT NULL AND url_link.url IS NOT NULL AS has_url, {_SQL_LOCATED} AS coordinates_valid,
  coalesce(regexp_full_match(zipcode, '[0-9]{{5}}(-[0-9]{{4}})?'), false) AS zipcode_valid,
  last_update IS NOT NULL AS updated FROM sites"""


def distinct_contacts_per_center_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per center: exact rows and a HyperLogLog++ estimate of distinct contacts (relative error ``rsd``)."""
    return sites(spark, data_dir).groupBy("center").agg(
        F.count(F.lit(1)).alias("nr_sites"), F.approx_count_distinct("contact", rsd).alias("distinct_contacts")
    )


def sites_stratified_sample(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 7) -> DataFrame:
    """Up to k rows per center chosen uniformly at random (seeded), numbered in random order.

    The filter on the per-center row number lets Spark keep only k rows per center in
    each task before the shuffle, so a center with a large share of rows never reaches
    one task whole.
    """
    flat = flatten_sites(sites(spark, data_dir)).withColumn("_r", F.rand(seed))
    w = Window.partitionBy("center").orderBy("_r")
    ranked = flat.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= k)
    return ranked.select(
        "center",
        F.col("sample_rank").cast("int").alias("sample_rank"),
        "facility",
        "status",
        "last_update",
        "contact",
        "phone",
        "zipcode",
        "latitude",
        "longitude",
    )


def sites_by_state_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact state text: site rows, rows that reports count as active, other rows, and the newest update.

    Shows regions whose records went stale: many rows, few active ones, an old newest update.
    """
    df = sites(spark, data_dir)
    active = F.coalesce(F.col("status") == "Active", F.lit(False))
    return df.groupBy("state").agg(
        F.count(F.lit(1)).alias("nr_sites"),
        F.sum(active.cast("long")).alias("active_sites"),
        F.sum((~active).cast("long")).alias("other_sites"),
        F.max("last_update").alias("newest_update"),
    )


SITES_BY_STATE_ACTIVITY_SQL = """SELECT state, count(*) AS nr_sites, count(*) FILTER (WHERE status = 'Active') AS active_sites,
  count(*) FILTER (WHERE status IS NULL OR status <> 'Active') AS other_sites, max(last_update) AS newest_update
FROM sites GROUP BY state"""
