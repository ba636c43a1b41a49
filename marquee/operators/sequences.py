"""Ordered computations per key that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one
task. The house account alone holds a tenth of all loans, so per-customer or
per-store running values are computed in two levels instead:

1. rows are cut into segments (a key and a calendar day by default) and the
   ordered work runs inside each segment, in parallel;
2. what a segment needs from the ones before it (a running total, the last
   time seen, the last visit start) comes from a small table with one row
   per (key, segment), itself ordered per key.

A segment holds one key's rows of one day, so no task ever receives a
whole key. The reduced input (one row per key and instant) feeds several
branches, so it is computed once and stored in the checkpoint folder. Exact
percentiles use the same running sum over the counts of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import micros_between
from marquee.session import materialize


def _day(c: str) -> Column:
    return F.to_date(F.col(c))


def segmented_running_sum(
    df: DataFrame, keys: list[str], order_col: str, delta_col: str, out_col: str = "running", segment: Column | None = None
) -> DataFrame:
    """Per key and distinct ``order_col``: the sum of ``delta_col`` over all rows at or before it.

    Rows sharing a place in the order are combined first, so the result has
    one row per key and place, with ``delta_col`` holding its own sum and
    ``out_col`` the total after it. ``segment`` is a column that never falls as
    ``order_col`` rises; by default the calendar day.
    """
    segment = _day(order_col) if segment is None else segment
    net = materialize(df.groupBy(*keys, order_col).agg(F.sum(delta_col).alias(delta_col)).withColumn("_seg", segment))
    seg_totals = net.groupBy(*keys, "_seg").agg(F.sum(delta_col).alias("_seg_d"))
    before = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_totals.select(*keys, "_seg", F.coalesce(F.sum("_seg_d").over(before), F.lit(0)).alias("_carry"))
    upto = Window.partitionBy(*keys, "_seg").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        net.join(carry, [*keys, "_seg"])
        .select(*keys, order_col, delta_col, (F.col("_carry") + F.sum(delta_col).over(upto)).alias(out_col))
    )


def gap_sessions(df: DataFrame, key: str, time_col: str, gap_seconds: int, count_col: str = "events") -> DataFrame:
    """Group each key's rows into sessions split where consecutive times are ``gap_seconds`` or more apart.

    Returns one row per session: key, ``session_start``, ``session_end`` and
    the number of rows in it. Rows with equal times always share a session.
    """
    gap_us = int(gap_seconds) * 1_000_000
    times = materialize(df.groupBy(key, time_col).agg(F.count(F.lit(1)).alias("_n")).withColumn("_seg", _day(time_col)))

    seg_last = times.groupBy(key, "_seg").agg(F.max(time_col).alias("_seg_last"))
    by_seg = Window.partitionBy(key).orderBy("_seg")
    seg_prev = seg_last.select(key, "_seg", F.lag("_seg_last").over(by_seg).alias("_prev_seg_last"))

    in_seg = Window.partitionBy(key, "_seg").orderBy(time_col)
    flagged = (
        times.join(seg_prev, [key, "_seg"])
        .withColumn("_prev", F.coalesce(F.lag(time_col).over(in_seg), F.col("_prev_seg_last")))
        .withColumn(
            "_starts",
            F.col("_prev").isNull()
            | (micros_between(F.col("_prev"), F.col(time_col)) >= F.lit(gap_us)),
        )
        .withColumn("_start_time", F.when(F.col("_starts"), F.col(time_col)))
    )
    # The last session start of each earlier segment carries into segments that open mid-session.
    seg_starts = flagged.groupBy(key, "_seg").agg(F.max("_start_time").alias("_seg_start"))
    carried = seg_starts.select(
        key,
        "_seg",
        F.last("_seg_start", ignorenulls=True)
        .over(by_seg.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry_start"),
    )
    upto = in_seg.rowsBetween(Window.unboundedPreceding, 0)
    sessions = flagged.join(carried, [key, "_seg"]).withColumn(
        "session_start",
        F.coalesce(F.last("_start_time", ignorenulls=True).over(upto), F.col("_carry_start")),
    )
    return sessions.groupBy(key, "session_start").agg(
        F.max(time_col).alias("session_end"), F.sum("_n").cast("bigint").alias(count_col)
    )


def nearest_rank_percentiles(
    df: DataFrame, keys: list[str], value_col: str, percents: dict[str, int], bucket_width: float = 1.0
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value_col`` per key.

    ``percents`` maps an output column to a whole percent p; the result is
    the smallest value v with at least p% of the key's values <= v, i.e. the
    value at rank ceil(p * n / 100). Also returns ``n``, the key's count.

    Equal values are counted together, and a running sum of these counts,
    segmented by ranges of ``bucket_width``, gives how many values lie at or below each.
    """
    values = df.where(F.col(value_col).isNotNull()).withColumn("_one", F.lit(1))
    segment = F.floor(F.col(value_col) / F.lit(float(bucket_width)))
    upto = materialize(segmented_running_sum(values, keys, value_col, "_one", "_upto", segment))
    totals = upto.groupBy(*keys).agg(F.max("_upto").alias("n"))
    found = [F.min(F.when(F.col("_upto") * 100 >= F.col("n") * p, F.col(value_col))).alias(name) for name, p in percents.items()]
    return upto.join(totals, keys).groupBy(*keys, "n").agg(*found)


def latest_before(df: DataFrame, events: DataFrame, key: str, time_col: str, event_cols: list[str]) -> DataFrame:
    """``df`` with the key's last event at or before each row's ``time_col``; rows without one get nulls.

    ``event_cols`` names the event's time and the columns that come with it;
    of events at the same time the one with the greatest values is taken.
    """
    event, row = F.struct(*event_cols), F.struct(*df.columns)
    mixed = materialize(
        events.select(key, F.col(event_cols[0]).alias("_at"), event.alias("_event"))
        .unionByName(df.select(key, F.col(time_col).alias("_at"), row.alias("_row")), allowMissingColumns=True)
        .withColumn("_seg", _day("_at"))
    )
    by_seg = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = mixed.groupBy(key, "_seg").agg(F.max("_event").alias("_last")).select(key, "_seg", F.max("_last").over(by_seg).alias("_carry"))
    upto = Window.partitionBy(key, "_seg").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    found = mixed.withColumn("_here", F.max("_event").over(upto)).where("_row is not null").join(carry, [key, "_seg"])
    return found.select("_row.*", F.coalesce("_here", "_carry").alias("_found")).select(*df.columns, "_found.*")
