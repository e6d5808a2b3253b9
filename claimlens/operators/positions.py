"""Exact order statistics that never put a whole group into one task.

Peer groups, procedure codes and whole-column profiles can be heavily
skewed: one group may hold a large share of all rows.  A window partitioned
by the group, or Spark's ``percentile`` aggregate, would sort or buffer that
whole group in a single task.  Instead, rows are ordered by a global
range-partitioned sort on (group keys, value), which splits a large group
across many tasks.  Each sorted partition then numbers its rows with a
vectorized Arrow step, and a small per-partition summary turns those numbers
into exact 0-based positions inside each group.

From positions follow, without further sorting of the group:
  * percent rank (ties share the lowest rank, NULL values rank last),
  * any linearly interpolated quantile, picked out by a filtered aggregate,
  * the median absolute deviation, via one more sort of |x - median|.

The numbered rows are written to the session's checkpoint folder, which fixes
the numbering once and survives executor loss; each later step reads only the
columns it needs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.joins import join_on_keys, sized
from claimlens.sources.storage import passing_table

POS = "_pos"          # 0-based position of the row in its group (ties in any order)
FIRST_POS = "_first_pos"  # position of the first row holding the same value
GROUP_ROWS = "_group_rows"  # rows in the group
GROUP_VALUES = "_group_values"  # non-null values in the group

_ID = "_row_id"
_TIE = "_tie_id"
_PID = "_part"
_ID_SHIFT = 33  # monotonically increasing id layout: partition index in the upper bits
_SALT = "_tie_break"


def _numbering(compare: list[str], float_cols: set[str]):
    """Arrow function numbering the rows of one sorted partition.

    Emits a row id (partition index in the upper bits, row index below) and the
    id of the first row of the row's run of equal (keys, value); runs may span
    Arrow batches, never partitions, because range partitioning sends equal
    sort keys to the same partition.
    """

    def number(batches):
        base = TaskContext.get().partitionId() << _ID_SHIFT
        offset = 0
        last = None  # previous row's compare values, as 1-element arrays
        last_tie = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            ids = np.arange(offset, offset + n, dtype=np.int64) + base
            same = np.ones(n, dtype=bool)
            for name in compare:
                cur = batch.column(name)
                prev = pa.concat_arrays([last[name] if last is not None else cur.slice(0, 1),
                                         cur.slice(0, n - 1)])
                eq = pc.or_kleene(pc.equal(cur, prev), pc.and_(pc.is_null(cur), pc.is_null(prev)))
                if name in float_cols:
                    eq = pc.or_kleene(eq, pc.and_kleene(pc.is_nan(cur), pc.is_nan(prev)))
                same &= pc.fill_null(eq, False).to_numpy(zero_copy_only=False)
            if last is None:
                same[0] = False
            starts = ~same
            run = np.cumsum(starts) - 1
            start_ids = ids[starts]
            tie = np.where(run >= 0, start_ids[np.maximum(run, 0)] if start_ids.size else last_tie,
                           last_tie).astype(np.int64)
            last = {name: batch.column(name).slice(n - 1, 1) for name in compare}
            last_tie = int(tie[-1])
            offset += n
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array(ids), pa.array(tie)],
                names=list(batch.schema.names) + [_ID, _TIE],
            )

    return number


def ordered_positions(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add exact positions of ``value`` inside each ``keys`` group.

    Output columns: the input columns plus ``_pos`` (0-based position in
    ascending order, NULL values last, ties in arbitrary order), ``_first_pos``
    (position of the first row with the same value, i.e. the number of rows
    with a smaller value), ``_group_rows`` and ``_group_values`` (rows and
    non-null values in the group).

    A hash of the whole row breaks ties in the sort key.  It spreads rows with
    equal values over several partitions, so even one value repeated on a third
    of all rows is sorted and numbered by many tasks, and a task that runs again
    sorts its rows the same way.  Runs of equal values that cross a
    partition boundary are then joined up through a table of one row per
    partition.
    """
    order = ([F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc_nulls_last()]
             + [F.col(_SALT).asc()])
    compare = list(keys) + [value]
    float_cols = {f.name for f in df.schema.fields
                  if f.name in compare and isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    out_schema = T.StructType(df.schema.fields + [
        T.StructField(_ID, T.LongType(), False), T.StructField(_TIE, T.LongType(), False)])
    salted = df.withColumn(_SALT, F.xxhash64(*df.columns)).orderBy(*order).drop(_SALT)
    numbered = (passing_table(salted.mapInArrow(_numbering(compare, float_cols), out_schema))
                .withColumn(_PID, F.shiftright(F.col(_ID), _ID_SHIFT)))

    per_part = numbered.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.col(value)).alias("_values"),
        F.min(_ID).alias("_start"),
        F.max(_ID).alias("_end"),
        F.min_by(F.col(value), F.col(_ID)).alias("_first_value"),
        F.max_by(F.col(value), F.col(_ID)).alias("_last_value"),
        F.max_by(F.col(_TIE), F.col(_ID)).alias("_last_tie"),
    )
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    summary = per_part.select(
        _PID, *keys, "_start", "_end", "_first_value", "_last_value", "_last_tie",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(group).alias(GROUP_ROWS),
        F.sum("_values").over(group).alias(GROUP_VALUES),
    )
    # One summary row per (sorted partition, group): bounded by partitions + groups.
    summary = sized(summary)
    fixes = _cross_partition_runs(summary, keys)
    joined = join_on_keys(numbered, summary.select(_PID, *keys, "_start", "_offset", GROUP_ROWS, GROUP_VALUES),
                          [_PID, *keys])
    # At most one row per sorted partition, a bound known without counting.
    joined = joined.join(F.broadcast(fixes), _PID, "left")
    base = F.col("_offset") - F.col("_start")
    own_first = base + F.col(_TIE)
    carried = F.when((F.col(_TIE) == F.col("_first_id")) & F.col("_carried_start").isNotNull(),
                     F.col("_carried_start"))
    return joined.select(
        *df.columns,
        (base + F.col(_ID)).alias(POS),
        F.coalesce(carried, own_first).alias(FIRST_POS),
        F.col(GROUP_ROWS),
        F.col(GROUP_VALUES),
    )


def _cross_partition_runs(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Per partition whose first run continues from earlier partitions: that run's first position.

    Built from the (partition, group) summary alone.  A partition continues
    its predecessor when its first row has the same keys and value as the
    predecessor's last row; a chain of partitions that each hold one run
    carries the run's start forward.  One row per partition at most.
    """
    first = F.struct(*[F.col(k) for k in keys], F.col("_first_value").alias("_v"))
    last = F.struct(*[F.col(k) for k in keys], F.col("_last_value").alias("_v"))
    last_run_start = F.col("_offset") + F.col("_last_tie") - F.col("_start")
    edges = summary.groupBy(_PID).agg(
        F.min_by(first, F.col("_start")).alias("_first_row"),
        F.max_by(last, F.col("_end")).alias("_last_row"),
        F.min("_start").alias("_first_id"),
        F.max_by(last_run_start, F.col("_end")).alias("_last_run_start"),
        F.max_by(F.col("_last_tie"), F.col("_end")).alias("_last_tie"),
    )
    ordered = Window.orderBy(_PID)
    continues = F.coalesce(F.col("_first_row").eqNullSafe(F.lag("_last_row").over(ordered)), F.lit(False))
    single_run = F.col("_first_id") == F.col("_last_tie")
    marked = edges.select(_PID, "_first_id", "_last_run_start", continues.alias("_continues"),
                          single_run.alias("_single"))
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    chained = marked.select(
        _PID, "_first_id", "_continues",
        F.last(F.when(~(F.col("_continues") & F.col("_single")), F.col("_last_run_start")), ignorenulls=True)
        .over(upto).alias("_run_start"))
    return (chained.select(_PID, "_first_id", "_continues", F.lag("_run_start").over(ordered).alias("_carried_start"))
            .filter(F.col("_continues")).drop("_continues"))


def percent_rank() -> Column:
    """(rank - 1) / (rows - 1) with ties at their lowest rank; 0 for a lone row."""
    return F.when(F.col(GROUP_ROWS) > 1,
                  F.col(FIRST_POS).cast("double") / (F.col(GROUP_ROWS) - 1)).otherwise(F.lit(0.0))


def group_quantiles(positioned: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    rows: Column | None = None) -> DataFrame:
    """Per group: ``_group_rows``, ``_group_values`` and one column per named quantile.

    A quantile p interpolates linearly at position p * (values - 1) of the
    sorted non-null values; NULL when the group has no values.  The two
    neighbouring values are picked by a filtered aggregate, which Spark
    pre-aggregates per task, so no group is gathered in one place.  ``rows``
    tells how many equal rows one input row stands for (default one).
    """
    m = F.col(GROUP_VALUES)
    rows = F.lit(1) if rows is None else rows

    def at(pos: Column) -> Column:
        return F.max(F.when((F.col(POS) <= pos) & (pos < F.col(POS) + rows), F.col(value)))

    aggs = [F.max(GROUP_ROWS).alias(GROUP_ROWS), F.max(GROUP_VALUES).alias(GROUP_VALUES)]
    for name, p in probs.items():
        lo = F.floor((m - 1) * F.lit(p))
        aggs += [at(lo).alias(f"_lo_{name}"), at(lo + 1).alias(f"_hi_{name}")]
    g = positioned.groupBy(*keys).agg(*aggs)
    cols = [*keys, GROUP_ROWS, GROUP_VALUES]
    out = []
    for name, p in probs.items():
        h = (m - 1) * F.lit(p)
        frac = h - F.floor(h)
        lo_v, hi_v = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        out.append(F.when(m > 0, F.when((frac == 0) | hi_v.isNull(), lo_v)
                          .otherwise(lo_v + (hi_v - lo_v) * frac)).alias(name))
    return g.select(*cols, *out)


def group_mad(positioned: DataFrame, keys: list[str], value: str, medians: DataFrame,
              median_col: str) -> DataFrame:
    """Per group: the unscaled median absolute deviation, median(|x - median(x)|)."""
    med = medians.select(*keys, F.col(median_col).alias("_median"))
    dev = join_on_keys(positioned.select(*keys, value), med, keys).select(
        *keys, F.abs(F.col(value) - F.col("_median")).alias("_abs_dev"))
    return exact_quantiles(dev, keys, "_abs_dev", {"_mad": 0.5}).select(*keys, "_mad")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``keys`` group (NULLs ignored; one key at least).

    Rows are first counted per distinct value, so only those counts are sorted
    and a value that repeats on many rows weighs nothing.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc_nulls_last()]
    running = running_totals(counts, order, ["_n"]).withColumn("_before", F.col("cum__n") - F.col("_n"))
    groups = sized(running.groupBy(*keys).agg(
        F.min("_before").alias("_start"),
        F.sum("_n").alias(GROUP_ROWS),
        F.sum(F.when(F.col(value).isNotNull(), F.col("_n")).otherwise(0)).alias(GROUP_VALUES)))
    placed = join_on_keys(running, groups, keys).withColumn(POS, F.col("_before") - F.col("_start"))
    return group_quantiles(placed, keys, value, probs, F.col("_n"))


def _local_running(sum_cols: list[str]):
    """Arrow function adding within-partition running sums and the partition index."""

    def run(batches):
        part = TaskContext.get().partitionId()
        carry = {c: 0 for c in sum_cols}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            extra = []
            for c in sum_cols:
                vals = pc.fill_null(batch.column(c), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                cum = np.cumsum(vals) + carry[c]
                carry[c] = int(cum[-1])
                extra.append(pa.array(cum))
            extra.append(pa.array(np.full(batch.num_rows, part, dtype=np.int64)))
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + extra,
                names=list(batch.schema.names) + [f"_local_{c}" for c in sum_cols] + [_PID])

    return run


def running_totals(df: DataFrame, order: list[Column], sum_cols: list[str]) -> DataFrame:
    """Add ``cum_<c>``: the running total of each integer column in ``order``.

    A global range-partitioned sort spreads the rows over tasks; each sorted
    partition accumulates its own rows with an Arrow step, and a summary of
    one row per partition supplies the offsets.  Rows that tie in ``order``
    get running totals in arbitrary order among themselves, so callers first
    aggregate to one row per distinct sort key.
    """
    fields = df.schema.fields + [T.StructField(f"_local_{c}", T.LongType(), False) for c in sum_cols] + [
        T.StructField(_PID, T.LongType(), False)]
    local = passing_table(df.orderBy(*order).mapInArrow(_local_running(sum_cols), T.StructType(fields)))
    totals = local.groupBy(_PID).agg(*[F.max(f"_local_{c}").alias(f"_part_{c}") for c in sum_cols])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[F.coalesce(F.sum(f"_part_{c}").over(before), F.lit(0))
                                    .alias(f"_off_{c}") for c in sum_cols])
    # One row per sorted partition, a bound known without counting.
    joined = local.join(F.broadcast(offsets), _PID, "inner")
    return joined.select(*df.columns, *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}")
                                        for c in sum_cols])
