"""Ordered scans over a key that may hold a large share of all rows.

A window partitioned by the key alone puts every row of a hot key into one task.
These helpers partition by the key and a bucket that grows with the order column
(a day of the timestamp), so a task holds one key-day, and carry what crosses a
bucket boundary through a small table of one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.session import cut_lineage, small_side


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")).cast("date")


def with_previous(df: DataFrame, key: str, bucket: Column, order: list[str],
                  carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    "Previous" follows ``order`` within ``key``; ``bucket`` must never decrease along
    that order.  Rows of a key-bucket are ordered in one task; the last row of each
    bucket is found with a grouped max and handed to the next bucket of the key.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    # Read twice below (rows and bucket ends): materialise once.
    b = cut_lineage(df.withColumn("_bucket", bucket))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = b.withColumn("_prev", F.lag(F.struct(*fields)).over(w))
    last = b.groupBy(key, "_bucket").agg(F.max(F.struct(*fields)).alias("_last"))
    handed = last.withColumn(
        "_handed", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket"))
    ).select(key, "_bucket", "_handed")
    joined = local.join(small_side(handed), [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_handed"))
    return joined.select(*df.columns, *[prev[c].alias(f"{prefix}{c}") for c in carry])


def with_running_agg(df: DataFrame, key: str, day: Column, order_micros: Column, value: str,
                     out: str, agg: str = "max", inclusive: bool = False,
                     later: bool = False) -> DataFrame:
    """Add ``out``: the max (or min) of ``value`` over other rows of ``key`` before each row.

    "Before" follows ``order_micros`` (a long); with ``later`` it means after.  With
    ``inclusive`` rows of equal order count too.  ``day`` is the calendar day of the
    same instant, used as the bucket; it never decreases along the order.  Null
    values are skipped, so rows that only ask (value null) can be mixed with rows
    that answer, which makes this an as-of lookup.
    """
    sign = -1 if later else 1
    fn = F.max if agg == "max" else F.min
    pick = F.greatest if agg == "max" else F.least
    # Read twice below (rows and bucket totals): materialise once.
    b = cut_lineage(df.withColumn("_bucket", F.unix_date(day) * sign)
                    .withColumn("_ord", order_micros * sign))
    w = (Window.partitionBy(key, "_bucket").orderBy("_ord")
         .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = b.withColumn("_local", fn(value).over(w))
    per_bucket = b.groupBy(key, "_bucket").agg(fn(value).alias("_bval"))
    earlier = per_bucket.withColumn(
        "_earlier", fn("_bval").over(Window.partitionBy(key).orderBy("_bucket")
                                     .rowsBetween(Window.unboundedPreceding, -1))
    ).select(key, "_bucket", "_earlier")
    joined = local.join(small_side(earlier), [key, "_bucket"], "left")
    return joined.select(*df.columns, pick("_local", "_earlier").alias(out))


def with_running_max_before(df: DataFrame, key: str, bucket: Column, order_micros: Column,
                            value: str, out: str) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows of ``key`` strictly earlier in order.

    ``order_micros`` is a long; rows with equal order are not earlier than each other.
    ``bucket`` is the day of the ordering instant.
    """
    return with_running_agg(df, key, bucket, order_micros, value, out)
