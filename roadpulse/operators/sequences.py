"""Ordered operations over a key's rows that stay parallel when one key is huge.

A window partitioned by point alone puts all of a point's readings into one
task; when a single point holds a third of the data that task is the job.
These operators partition by (key, chunk) instead, where the chunk is a
bucket of the ordering column (a minute of event time, a block of offsets),
and stitch chunks together through a small per-chunk summary:

1. compute the per-row result inside each (key, chunk) partition;
2. aggregate each chunk to one summary row (partial aggregation, so the
   hot key sends one row per chunk and map task);
3. run a window over the summary, whose rows are only keys times chunks;
4. join the summary back on (key, chunk) to fix each chunk's first rows.

The result equals the single-partition computation exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.workspace import materialize

CHUNK = "_chunk"


def with_chunk(df: DataFrame, chunk: Column) -> DataFrame:
    """Add the chunk column; ``chunk`` must not decrease along the ordering."""
    return df.withColumn(CHUNK, chunk)


def co_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by (key, chunk) once, so that de-duplication, the chunk windows
    and the summary join that follow all reuse this one shuffle."""
    return df.repartition(*keys, CHUNK)


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add ``prev``: a struct of ``carry`` from the key's previous row in ``order``.

    ``df`` must have the chunk column. ``prev`` is NULL on the key's first row.
    """
    local = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    carried = F.struct(*carry)
    with_local = df.withColumn("_prev_local", F.lag(carried).over(local))
    last_of_chunk = df.groupBy(*keys, CHUNK).agg(
        F.max(F.struct(*order, carried.alias("_c"))).alias("_last")
    )
    by_chunk = Window.partitionBy(*keys).orderBy(CHUNK)
    prev_chunk = last_of_chunk.select(
        *keys, CHUNK, F.lag("_last._c").over(by_chunk).alias("_prev_chunk")
    )
    joined = with_local.join(prev_chunk, [*keys, CHUNK], "left")
    return joined.withColumn("prev", F.coalesce("_prev_local", "_prev_chunk")).drop(
        "_prev_local", "_prev_chunk"
    )


def with_run_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str
) -> DataFrame:
    """Number the maximal runs of consecutive rows with ``flag`` true, per key.

    Adds ``run_id``: rows of one run share it; it is only meaningful on
    flagged rows. Runs may cross chunk boundaries. ``df`` must have the
    chunk column and a non-NULL boolean ``flag``.
    """
    local = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    prev_flag = F.lag(flag).over(local)
    is_first = prev_flag.isNull()
    local_start = F.col(flag) & ~F.coalesce(prev_flag, F.lit(False))
    staged = df.withColumn("_is_first", is_first).withColumn("_local_start", local_start)

    summary = staged.groupBy(*keys, CHUNK).agg(
        F.min(F.struct(*order, F.col(flag).alias("_f"))).alias("_first"),
        F.max(F.struct(*order, F.col(flag).alias("_f"))).alias("_last"),
        F.sum(F.col("_local_start").cast("long")).alias("_local_starts"),
    )
    by_chunk = Window.partitionBy(*keys).orderBy(CHUNK)
    # The chunk's first row continues a run when the previous chunk ended in one.
    continues = F.col("_first._f") & F.coalesce(F.lag("_last._f").over(by_chunk), F.lit(False))
    summary = summary.select(*keys, CHUNK, "_local_starts", continues.alias("_continues"))
    true_starts = F.col("_local_starts") - F.col("_continues").cast("long")
    summary = summary.select(
        *keys,
        CHUNK,
        "_continues",
        F.coalesce(
            F.sum(true_starts).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_starts_before"),
    )
    joined = staged.join(summary, [*keys, CHUNK], "left")
    start = F.col("_local_start") & ~(F.col("_is_first") & F.col("_continues"))
    running = F.sum(start.cast("long")).over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.withColumn("run_id", F.col("_starts_before") + running).drop(
        "_is_first", "_local_start", "_continues", "_starts_before"
    )


def newest_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, chunk_size: int
) -> DataFrame:
    """Add ``newest_before``: the max of ``value`` over the key's rows with a smaller ``order``.

    ``order`` is an integer column (an offset); chunks are blocks of
    ``chunk_size`` consecutive values. Rows with equal ``order`` (copies) do
    not see each other.
    """
    o, size = F.col(order), F.lit(chunk_size)
    chunked = df.withColumn(CHUNK, ((o - F.pmod(o, size)) / size).cast("long"))
    local = (
        Window.partitionBy(*keys, CHUNK)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_local = chunked.withColumn("_local_max", F.max(value).over(local))
    chunk_max = chunked.groupBy(*keys, CHUNK).agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select(*keys, CHUNK, F.max("_chunk_max").over(before).alias("_prefix_max"))
    joined = with_local.join(prefix, [*keys, CHUNK], "left")
    return joined.withColumn("newest_before", F.greatest("_local_max", "_prefix_max")).drop(
        "_local_max", "_prefix_max", CHUNK
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add ``<value>_running``: the key's sum of ``value`` over all rows up to this one.

    ``df`` must have the chunk column. Sums within a chunk come from a
    running window; sums of all earlier chunks from a per-chunk summary, so
    any chunk size gives the same result.
    """
    upto = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_local = df.select("*", *[F.sum(v).over(upto).alias(f"_run_{v}") for v in values])
    totals = df.groupBy(*keys, CHUNK).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *keys, CHUNK, *[F.sum(f"_tot_{v}").over(earlier).alias(f"_pre_{v}") for v in values]
    )
    joined = with_local.join(prefix, [*keys, CHUNK], "left")
    for v in values:
        zero = F.lit(0).cast(df.schema[v].dataType)
        running = F.col(f"_run_{v}") + F.coalesce(F.col(f"_pre_{v}"), zero)
        joined = joined.withColumn(f"{v}_running", running).drop(f"_run_{v}", f"_pre_{v}")
    return joined


def dense_rank_desc(
    df: DataFrame,
    group: str,
    value: str,
    ranges: int = 64,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add ``rank``: the dense rank of ``value`` within ``group``, highest first, NULLs last.

    A window partitioned by ``group`` alone would rank each group in one task.
    Here the group's distinct values are cut into about ``ranges`` value
    ranges at approximate quantiles (order-preserving chunks), each range is
    ranked in its own task, and the ranks of earlier ranges are added from a
    per-range count. Equal values share a rank, as with ``dense_rank``.
    """
    values = df.select(group, value).distinct()
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = values.groupBy(group).agg(
        F.percentile_approx(value, cuts, accuracy).alias("_bounds")
    )
    with_bounds = values.join(materialize(df.sparkSession, bounds, "rank_ranges"), group, "left")
    above = F.size(F.filter(F.coalesce("_bounds", F.array()), lambda b: b > F.col(value)))
    chunk = F.when(F.col(value).isNull(), F.lit(ranges)).otherwise(above).cast("long")
    one = F.lit(1).cast("long")
    chunked = with_bounds.withColumn(CHUNK, chunk).drop("_bounds").withColumn("_one", one)
    counted = with_running_sums(
        co_partition(chunked, [group]), [group], [F.col(value).desc_nulls_last()], ["_one"]
    )
    ranks = counted.select(group, value, F.col("_one_running").cast("int").alias("rank"))
    return df.join(ranks, df[group].eqNullSafe(ranks[group]) & df[value].eqNullSafe(ranks[value])).drop(
        ranks[group]
    ).drop(ranks[value])
