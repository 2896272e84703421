"""Reports over the daily snapshot table: what each index holds and how it changes.

Every function takes the snapshot table (columns of ``records.SNAPSHOT_COLUMNS``) and
returns a DataFrame.  Day-over-day comparisons use each source's own ordered list of
snapshot days: the previous day is the greatest earlier day of that source that has
a table, whatever the calendar gap.  That list has one row per source and day, so it
is small next to the rows and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.session import cut_lineage, small_side

DAY = ("source", "snapshot_date")
# Moves closer than this count as equal.
SAME_MOVE = 1e-9


def code_rows(snapshots: DataFrame) -> DataFrame:
    """One row per (source, snapshot_date, code): the code's first row of the day."""
    w = Window.partitionBy(*DAY, "code").orderBy("row_pos")
    return (snapshots.filter(F.col("code").isNotNull())
            .withColumn("_first", F.row_number().over(w))
            .filter(F.col("_first") == 1).drop("_first"))


def snapshot_days(snapshots: DataFrame) -> DataFrame:
    """Each source's snapshot days with the previous one (null for the first)."""
    days = snapshots.select(*DAY).distinct()
    w = Window.partitionBy("source").orderBy("snapshot_date")
    return days.withColumn("prev_date", F.lag("snapshot_date").over(w))


def _with_prev_date(df: DataFrame, days: DataFrame) -> DataFrame:
    return df.join(small_side(days), list(DAY), "inner")


def share_type_summary(snapshots: DataFrame) -> DataFrame:
    """Holdings and theoretical shares per share type in each day's final table."""
    return snapshots.groupBy(*DAY, "share_type").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.sum("theoretical_qty").alias("total_qty"),
    )


def daily_weight_totals(snapshots: DataFrame) -> DataFrame:
    """Per day: rows, weight total and its gap to 100, share total, zero weights."""
    return snapshots.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("holdings"),
        F.sum("weight_pct").alias("weight_sum"),
        (F.sum("weight_pct") - F.lit(100.0)).alias("weight_gap"),
        F.sum("theoretical_qty").alias("qty_sum"),
        F.sum((F.col("weight_pct") == 0).cast("long")).alias("_zeros"),
    ).select(*DAY, "holdings", "weight_sum", "weight_gap", "qty_sum",
             F.coalesce("_zeros", F.lit(0)).cast("long").alias("zero_weight_rows"))


def membership_changes(snapshots: DataFrame) -> DataFrame:
    """Codes added to or removed from each index between a day and its previous day."""
    codes = code_rows(snapshots).select(*DAY, "code")
    days = snapshot_days(snapshots).filter(F.col("prev_date").isNotNull())
    today = _with_prev_date(codes, days)
    prev_codes = codes.select("source", F.col("snapshot_date").alias("prev_date"), "code")
    added = (today.join(prev_codes, ["source", "prev_date", "code"], "left_anti")
             .select(*DAY, "code", F.lit("added").alias("change"), "prev_date"))
    # Codes of the previous day, carried to the day that follows it.
    carried = prev_codes.join(small_side(days), ["source", "prev_date"], "inner")
    removed = (carried.join(codes, [*DAY, "code"], "left_anti")
               .select(*DAY, "code", F.lit("removed").alias("change"), "prev_date"))
    return added.unionByName(removed)


def _paired_with_prev(snapshots: DataFrame, cols: list[str]) -> DataFrame:
    """Code rows of each day joined to the same code's row on the previous day."""
    codes = code_rows(snapshots).select(*DAY, "code", *cols)
    days = snapshot_days(snapshots).filter(F.col("prev_date").isNotNull())
    today = _with_prev_date(codes, days)
    prev = codes.select("source", F.col("snapshot_date").alias("prev_date"), "code",
                        *[F.col(c).alias(f"prev_{c}") for c in cols])
    return today.join(prev, ["source", "prev_date", "code"], "inner")


def weight_changes(snapshots: DataFrame) -> DataFrame:
    """Day-over-day weight change of codes present on a day and its previous day."""
    p = _paired_with_prev(snapshots, ["weight_pct"])
    return p.select(*DAY, "code", "prev_date", "weight_pct",
                    F.col("prev_weight_pct"),
                    (F.col("weight_pct") - F.col("prev_weight_pct")).alias("delta"))


def weight_attribution(snapshots: DataFrame) -> DataFrame:
    """Day-over-day weight changes, split into the effect of prices and of share counts.

    ``held_weight`` is what a code would weigh if no share count had changed since the
    previous day.  Only codes with a positive, finite weight and share count on both days
    count.  An index's price effects of a day add up to 0.
    """
    cols = ["weight_pct", "theoretical_qty"]
    p = _paired_with_prev(snapshots, cols)
    for c in (*cols, *[f"prev_{c}" for c in cols]):
        p = p.filter((F.col(c) > 0) & (F.col(c) < float("inf")))
    at_old_count = F.col("prev_theoretical_qty") * F.col("weight_pct") / F.col("theoretical_qty")
    day = Window.partitionBy(*DAY)
    held = p.withColumn("_value", at_old_count).withColumn(
        "held_weight", F.col("_value") * F.sum("prev_weight_pct").over(day) / F.sum("_value").over(day))
    return held.select(*DAY, "code", "prev_date", "held_weight",
                       (F.col("held_weight") - F.col("prev_weight_pct")).alias("price_effect"),
                       (F.col("weight_pct") - F.col("held_weight")).alias("share_effect"))


def ticker_correlations(snapshots: DataFrame, min_days: int = 3) -> DataFrame:
    """How closely the daily price moves of every two codes of an index go together.

    A code's weight over its share count follows its price relative to the index; its move
    is the logarithm of that ratio's change since the previous day.  Pairs need
    ``min_days`` common days.  ``corr`` is null when either code's moves are all equal.
    A day's codes are one page's table, so a day gives a bounded number of pairs.
    """
    cols = ["weight_pct", "theoretical_qty"]
    p = _paired_with_prev(snapshots, cols)
    for c in (*cols, *[f"prev_{c}" for c in cols]):
        p = p.filter((F.col(c) > 0) & (F.col(c) < float("inf")))
    move = F.log(F.col("weight_pct") / F.col("theoretical_qty")) - F.log(
        F.col("prev_weight_pct") / F.col("prev_theoretical_qty"))
    moves = cut_lineage(p.select(*DAY, "code", move.alias("move")))
    a, b = (moves.select(*DAY, F.col("code").alias(f"code_{x}"), F.col("move").alias(x)) for x in "ab")
    pairs = a.join(b, list(DAY)).filter("code_a < code_b").groupBy("source", "code_a", "code_b").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop("a", "b").alias("together"),
        (F.stddev_pop("a") * F.stddev_pop("b")).alias("apart"),
        F.least(F.max("a") - F.min("a"), F.max("b") - F.min("b")).alias("spread"))
    return pairs.filter(F.col("days") >= min_days).select(
        "source", "code_a", "code_b", "days",
        F.when(F.col("spread") >= SAME_MOVE, F.col("together") / F.col("apart")).alias("corr"))


def weight_drift_by_issuer(snapshots: DataFrame, groups: DataFrame) -> DataFrame:
    """Each issuer's summed weight per index and day, and its change since the previous day.

    ``groups`` gives every code's issuer (``code, group_code``).  Weight that moves between
    share classes of one issuer doesn't show in ``delta``.
    """
    codes = code_rows(snapshots).select(*DAY, "code", "weight_pct")
    issuers = codes.join(small_side(groups.select("code", "group_code")), "code").groupBy(
        *DAY, "group_code").agg(F.count(F.lit(1)).alias("n_codes"), F.sum("weight_pct").alias("weight_sum"))
    prev = issuers.select("source", F.col("snapshot_date").alias("prev_date"), "group_code",
                          F.col("weight_sum").alias("prev_weight_sum"))
    return (_with_prev_date(issuers, snapshot_days(snapshots))
            .join(prev, ["source", "prev_date", "group_code"], "left")
            .select(*DAY, "group_code", "n_codes", "weight_sum", "prev_date", "prev_weight_sum",
                    (F.col("weight_sum") - F.col("prev_weight_sum")).alias("delta")))


def qty_rebalances(snapshots: DataFrame) -> DataFrame:
    """Codes whose theoretical share count changed since the previous day."""
    p = _paired_with_prev(snapshots, ["theoretical_qty"])
    changed = p.filter(F.col("theoretical_qty").isNotNull() & F.col("prev_theoretical_qty").isNotNull()
                       & (F.col("theoretical_qty") != F.col("prev_theoretical_qty")))
    return changed.select(
        *DAY, "code", "prev_date",
        F.col("theoretical_qty").alias("qty"), F.col("prev_theoretical_qty").alias("prev_qty"),
        F.when(F.col("prev_theoretical_qty") != 0,
               F.col("theoretical_qty") / F.col("prev_theoretical_qty")).alias("ratio"),
    )


def top_weights(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest rows of each day's table; ties get distinct ranks."""
    w = Window.partitionBy(*DAY).orderBy(F.col("weight_pct").desc(),
                                         F.col("code").asc_nulls_last(), F.col("row_pos").asc())
    ranked = (snapshots.filter(F.col("weight_pct").isNotNull())
              .withColumn("rank", F.row_number().over(w).cast("int")))
    return ranked.filter(F.col("rank") <= k).select(*DAY, "rank", "code", "name", "weight_pct",
                                                     "row_pos")


def concentration(snapshots: DataFrame) -> DataFrame:
    """Herfindahl index of the weights and the share of the five largest, per day."""
    rows = snapshots.filter(F.col("weight_pct").isNotNull())
    day = Window.partitionBy(*DAY)
    order = Window.partitionBy(*DAY).orderBy(F.col("weight_pct").desc())
    ranked = (rows.withColumn("_total", F.sum("weight_pct").over(day))
              .withColumn("_rank", F.row_number().over(order)))
    share = F.when(F.col("_total") != 0, F.col("weight_pct") / F.col("_total"))
    agg = ranked.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("holdings"),
        F.first("_total").alias("_total"),
        F.sum(share * share).alias("hhi"),
        F.sum(F.when(F.col("_rank") <= 5, F.col("weight_pct"))).alias("_top5"),
    )
    return agg.select(*DAY, "holdings",
                      F.when(F.col("_total") != 0, F.col("hhi")).alias("hhi"),
                      F.when(F.col("_total") != 0, F.col("_top5") / F.col("_total")).alias("top5_share"))


def membership_spells(snapshots: DataFrame) -> DataFrame:
    """Runs of consecutive snapshot days (of the source) on which a code was present."""
    codes = code_rows(snapshots).select(*DAY, "code")
    days = snapshots.select(*DAY).distinct()
    numbered = days.withColumn(
        "day_no", F.row_number().over(Window.partitionBy("source").orderBy("snapshot_date")))
    last = numbered.groupBy("source").agg(F.max("day_no").alias("last_no"))
    numbered = small_side(numbered.join(last, "source"))
    present = codes.join(numbered, list(DAY))
    # Consecutive days of a code share day_no minus its running count.
    w = Window.partitionBy("source", "code").orderBy("day_no")
    grouped = present.withColumn("_run", F.col("day_no") - F.row_number().over(w))
    spells = grouped.groupBy("source", "code", "_run").agg(
        F.min("snapshot_date").alias("spell_start"),
        F.max("snapshot_date").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max(F.col("day_no") == F.col("last_no")).alias("is_open"),
    )
    return spells.drop("_run")


def cross_index_membership(snapshots: DataFrame) -> DataFrame:
    """For each day and code, the indexes holding it and their summed weight.

    A code's list of sources is bounded by the number of index pages.
    """
    codes = code_rows(snapshots)
    return codes.groupBy("snapshot_date", "code").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.sum("weight_pct").alias("weight_sum"),
    )


def issuer_root(code):
    """A ticker without its trailing class digits."""
    return F.regexp_replace(code, r"[0-9]+$", "")


def issuer_classes(snapshots: DataFrame) -> DataFrame:
    """Per day, the codes of each issuer root: issuers listed with several classes."""
    codes = code_rows(snapshots).withColumn("root", issuer_root(F.col("code")))
    agg = codes.groupBy(*DAY, "root").agg(
        F.array_sort(F.collect_set("code")).alias("classes"),
        F.sum("weight_pct").alias("weight_sum"),
    )
    return agg.select(*DAY, "root", "classes", F.size("classes").cast("int").alias("n_classes"),
                      "weight_sum")


def sector_weights(snapshots: DataFrame) -> DataFrame:
    """Weight and holdings per sector, with the sector's share of the day's weight."""
    agg = snapshots.filter(F.col("sector").isNotNull()).groupBy(*DAY, "sector").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.sum("weight_pct").alias("weight_sum"),
    )
    total = F.sum("weight_sum").over(Window.partitionBy(*DAY))
    return agg.withColumn("_total", total).select(
        *DAY, "sector", "holdings", "weight_sum",
        F.when(F.col("_total") != 0, F.col("weight_sum") / F.col("_total")).alias("weight_share"))


def approx_weight_quantiles(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the weights of all indexes per day.

    ``percentile_approx`` returns values present in the data, with a rank error of
    about ``1 / accuracy`` of the row count.
    """
    rows = snapshots.filter(F.col("weight_pct").isNotNull())
    agg = rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("weight_pct", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("snapshot_date", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def source_overlap(snapshots: DataFrame) -> DataFrame:
    """Shared codes and Jaccard similarity of every two sources' tables per day.

    Each (day, code) is first reduced to the sorted set of sources holding it, and
    identical sets of a day are counted together, so source pairs are expanded once
    per distinct holder set and day (weighted by its count) rather than once per
    code.  A holder set has at most one entry per index page.
    """
    codes = code_rows(snapshots).select(*DAY, "code").distinct()
    sizes = codes.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n_codes"))
    holders = (codes.groupBy("snapshot_date", "code")
               .agg(F.array_sort(F.collect_list("source")).alias("holders"))
               .filter(F.size("holders") > 1)
               .groupBy("snapshot_date", "holders").agg(F.count(F.lit(1)).alias("n")))
    pair_list = F.flatten(F.transform(
        F.col("holders"),
        lambda a, i: F.transform(F.slice(F.col("holders"), i + 2, F.size("holders")),
                                 lambda b: F.struct(a.alias("source_a"), b.alias("source_b")))))
    pairs = holders.select("snapshot_date", "n", F.inline(pair_list))
    shared = pairs.groupBy("snapshot_date", "source_a", "source_b").agg(
        F.sum("n").alias("shared"))
    sa = sizes.select(F.col("source").alias("source_a"), "snapshot_date", F.col("n_codes").alias("n_a"))
    sb = sizes.select(F.col("source").alias("source_b"), "snapshot_date", F.col("n_codes").alias("n_b"))
    out = shared.join(sa, ["source_a", "snapshot_date"]).join(sb, ["source_b", "snapshot_date"])
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return out.select("snapshot_date", "source_a", "source_b", "shared",
                      union.alias("union_size"), (F.col("shared") / union).alias("jaccard"))


def current_composition(snapshots: DataFrame) -> DataFrame:
    """Rows of each source's most recent snapshot day.

    The latest day per source comes from a grouped aggregate (partial on the map
    side), so a source holding many rows is never gathered into one task.
    """
    latest = snapshots.groupBy("source").agg(F.max("snapshot_date").alias("snapshot_date"))
    return snapshots.join(small_side(latest), list(DAY), "left_semi")


def weight_anomalies(snapshots: DataFrame, window_days: int = 20, min_history: int = 5,
                     threshold: float = 4.0) -> DataFrame:
    """Rows whose weight departs unusually from the code's own recent weight path.

    The normal path of a (source, code) is the mean and standard deviation of its
    weight over its previous ``window_days`` snapshot days.  A row is flagged when it
    has at least ``min_history`` such days and lies more than ``threshold`` standard
    deviations from the mean; with a flat history (deviation 0) any change is flagged.
    """
    codes = code_rows(snapshots).filter(F.col("weight_pct").isNotNull())
    w = (Window.partitionBy("source", "code").orderBy("snapshot_date")
         .rowsBetween(-window_days, -1))
    hist = (codes.withColumn("n_history", F.count("weight_pct").over(w))
            .withColumn("expected_pct", F.avg("weight_pct").over(w))
            .withColumn("stddev_pct", F.stddev_pop("weight_pct").over(w)))
    dev = F.col("weight_pct") - F.col("expected_pct")
    z = F.when(F.col("stddev_pct") > 0, dev / F.col("stddev_pct"))
    scored = hist.withColumn("z_score", z)
    flagged = scored.filter(
        (F.col("n_history") >= min_history)
        & (F.when(F.col("stddev_pct") > 0, F.abs(F.col("z_score")) > threshold)
           .otherwise(F.abs(dev) > 1e-9)))
    return flagged.select(*DAY, "code", "weight_pct", "expected_pct", "stddev_pct", "z_score",
                          F.col("n_history").cast("int").alias("n_history"))
