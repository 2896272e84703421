"""The refined daily history: lost tickers restored, share types split, sectors filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.html import WS
from gridlake.operators.snapshots import DAY
from gridlake.session import small_side

COLUMNS = ("source", "snapshot_date", "origin", "row_pos", "code", "name", "share_type", "sector",
           "theoretical_qty", "weight_pct")
# Ranks rows without a date behind all others.
NO_DATE = 2**31 - 1


def with_grid_files(history: DataFrame, grid_files: DataFrame) -> DataFrame:
    """``history`` plus the days that only the stored grid files hold."""
    missing = grid_files.join(small_side(history.select(*DAY).distinct()), list(DAY), "left_anti")
    return history.select(*COLUMNS).unionByName(
        missing.withColumn("origin", F.lit("grid_file")).select(*COLUMNS))


def refine(history: DataFrame) -> DataFrame:
    """Every row of ``history`` with its code and sector filled in where they can be told.

    A lost code is restored from the source's rows with the same name and share type, if
    they agree on one code.  A missing sector is the latest one known for the code in any
    source.  ``share_type`` splits into ``share_class`` and ``flags``.  ``history`` is read
    three times, so it should be a stored table.
    """
    same = ["source", "name", "share_type"]
    codes = history.groupBy(*same).agg(F.min("code").alias("only"), F.max("code").alias("other")).filter(
        "only = other").drop("other")
    age = F.coalesce(-F.unix_date("snapshot_date"), F.lit(NO_DATE)).alias("age")
    sectors = history.filter("code is not null and sector is not null").groupBy("code").agg(
        F.min(F.struct(age, "sector")).alias("latest")).select("code", F.col("latest.sector").alias("known"))
    words = F.array_remove(F.split("share_type", f"{WS}+"), "")
    coded = history.join(small_side(codes), same, "left").withColumns({
        "code_restored": F.col("code").isNull() & F.col("only").isNotNull(),
        "code": F.coalesce("code", "only")})
    return coded.join(small_side(sectors), "code", "left").select(
        *DAY, "origin", "row_pos", "code", "code_restored", "name", "share_type",
        F.get(words, F.lit(0)).alias("share_class"),
        F.coalesce(F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(0))),
                   F.array().cast("array<string>")).alias("flags"),
        F.coalesce("sector", "known").alias("sector"), "theoretical_qty", "weight_pct")
