"""The old versioned object store: one Parquet object per day, many versions each.

Every row of ``legacy_objects`` is one data row of one version of a daily object.
An object's content is its newest version (greatest ``last_modified``, ties to the
greater ``version_id``).  Versions are found with a grouped aggregation over the
narrow key columns, whose partial aggregation keeps one row per object and map
task; the winners (one row per object, far fewer than the data rows) are then
joined back to the data rows after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions import dates
from gridlake.operators.records import RECORD_NAMES
from gridlake.session import small_side

DAY = ("source", "snapshot_date")

LEGACY_COLUMNS = ("source", "snapshot_date", "object_key", "version_id", "last_modified",
                  "row_pos", "code", "name", "share_type", "theoretical_qty", "weight_pct")

# SQL of the version inventory over the ``legacy_objects`` table, as a check.
LEGACY_VERSIONS_SQL = """
WITH v AS (
  SELECT object_key, version_id, max(last_modified) AS lm,
         count(DISTINCT row_pos) AS n_rows,
         bool_or(codigo_noaccent IS NOT NULL) AS has_codigo
  FROM legacy_objects GROUP BY object_key, version_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY lm DESC, version_id DESC) AS rk
  FROM v
)
SELECT object_key,
       count(*) AS versions,
       min(lm) AS first_modified,
       max(lm) AS last_modified,
       max(CASE WHEN rk = 1 THEN version_id END) AS latest_version_id,
       max(CASE WHEN rk = 1 THEN n_rows END) AS latest_rows,
       bool_or(rk = 1 AND has_codigo) AS has_codigo
FROM ranked GROUP BY object_key
"""


# SQL of the import of each object's newest version, as a check.
IMPORT_LEGACY_STORE_SQL = r"""
WITH latest AS (
  SELECT object_key, arg_max(version_id, (last_modified, version_id)) AS version_id
  FROM legacy_objects GROUP BY object_key
), rows AS (
  SELECT DISTINCT ON (o.object_key, o.version_id, o.row_pos) o.*
  FROM legacy_objects o JOIN latest l USING (object_key, version_id)
)
SELECT p.source,
       CAST(strptime(regexp_extract(object_key, 'raw/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE)
         AS snapshot_date,
       object_key, version_id, last_modified, row_pos,
       codigo AS code, acao AS name, tipo AS share_type,
       qtde_teorica AS theoretical_qty, part_pct AS weight_pct
FROM rows LEFT JOIN page_sources p
  ON p.file_prefix = regexp_extract(object_key, '([^/]*)_[0-9]{4}-[0-9]{2}-[0-9]{2}\.parquet$', 1)
"""


def version_summary(objects: DataFrame) -> DataFrame:
    """One row per (object_key, version_id): write time, row count, accentless flag."""
    return objects.groupBy("object_key", "version_id").agg(
        F.max("last_modified").alias("last_modified"),
        F.count_distinct("row_pos").alias("rows"),
        F.max(F.col("codigo_noaccent").isNotNull()).alias("has_codigo"),
    )


def latest_versions(objects: DataFrame) -> DataFrame:
    """Per object_key its newest version: ``object_key, version_id, last_modified``."""
    newest = F.max(F.struct("last_modified", "version_id"))
    agg = objects.groupBy("object_key").agg(newest.alias("_v"))
    return agg.select("object_key", F.col("_v.version_id").alias("version_id"),
                      F.col("_v.last_modified").alias("last_modified"))


def legacy_versions(objects: DataFrame) -> DataFrame:
    """Inventory per object_key: versions, first and last write, the current version."""
    per_version = version_summary(objects)
    newest = F.max(F.struct("last_modified", "version_id", "rows", "has_codigo"))
    agg = per_version.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("last_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
        newest.alias("_v"),
    )
    return agg.select(
        "object_key", "versions", "first_modified", "last_modified",
        F.col("_v.version_id").alias("latest_version_id"),
        F.col("_v.rows").alias("latest_rows"),
        F.col("_v.has_codigo").alias("has_codigo"),
    )


def import_legacy_store(objects: DataFrame, page_sources: DataFrame) -> DataFrame:
    """The rows of each object's newest version as snapshot-like daily rows.

    The date comes from the key's ``raw/YYYY/MM/DD`` folder and the source from its
    file-name prefix.  Versions stored under the accentless header have no ticker
    text (``codigo`` is null there), so their code stays null.  Stored values,
    including zeros from failed parses, are kept as they are.
    """
    winners = small_side(latest_versions(objects))
    rows = objects.join(winners.select("object_key", "version_id"),
                        ["object_key", "version_id"], "left_semi")
    rows = rows.dropDuplicates(["object_key", "version_id", "row_pos"])
    prefixes = small_side(page_sources.select(F.col("file_prefix").alias("_prefix"), "source"))
    keyed = rows.withColumn("_prefix", dates.file_prefix(F.col("object_key"), "parquet"))
    named = keyed.join(prefixes, "_prefix", "left")
    return named.select(
        "source",
        dates.path_date(F.col("object_key"), "raw").alias("snapshot_date"),
        "object_key", "version_id", "last_modified", "row_pos",
        F.col("codigo").alias("code"), F.col("acao").alias("name"),
        F.col("tipo").alias("share_type"),
        F.col("qtde_teorica").alias("theoretical_qty"),
        F.col("part_pct").alias("weight_pct"),
    )


def _first_per_code(df: DataFrame, weight: str) -> DataFrame:
    """Per (source, day, code) the weight of the row with the smallest row_pos."""
    first = F.min(F.struct("row_pos", "weight_pct"))
    return (df.filter(F.col("code").isNotNull())
            .groupBy(*DAY, "code").agg(first.alias("_f"))
            .select(*DAY, "code", F.col("_f.weight_pct").alias(weight)))


def legacy_reconcile(legacy: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Ticker-by-ticker comparison on the days both the old store and ingest hold."""
    common = (legacy.select(*DAY).distinct()
              .join(snapshots.select(*DAY).distinct(), list(DAY), "inner"))
    common = small_side(common)
    old = _first_per_code(legacy.join(common, list(DAY), "left_semi"), "legacy_weight")
    new = _first_per_code(snapshots.join(common, list(DAY), "left_semi"), "capture_weight")
    marked = (old.withColumn("_in_old", F.lit(True))
              .join(new.withColumn("_in_new", F.lit(True)), [*DAY, "code"], "full"))
    in_old = F.coalesce("_in_old", F.lit(False))
    in_new = F.coalesce("_in_new", F.lit(False))
    presence = (F.when(in_old & in_new, "both")
                .when(in_old, "legacy_only").otherwise("capture_only"))
    return marked.select(
        *DAY, "code",
        presence.alias("presence"),
        "legacy_weight", "capture_weight",
        F.when(in_old & in_new, F.col("capture_weight") - F.col("legacy_weight")).alias("weight_diff"),
    )


def unified_daily_history(snapshots: DataFrame, legacy: DataFrame) -> DataFrame:
    """Ingested days plus the legacy days that ingest lacks; an ingested day wins whole."""
    ingested_days = small_side(snapshots.select(*DAY).distinct())
    old = legacy.join(ingested_days, list(DAY), "left_anti")
    new_rows = snapshots.select(
        *DAY, F.lit("capture").alias("origin"), "capture_id", "row_pos", *RECORD_NAMES)
    old_rows = old.select(
        *DAY, F.lit("legacy").alias("origin"), F.lit(None).cast("long").alias("capture_id"),
        "row_pos", "code", "name", "share_type", F.lit(None).cast("string").alias("sector"),
        "theoretical_qty", "weight_pct", F.lit(None).cast("double").alias("weight_cum_pct"))
    return new_rows.unionByName(old_rows)
