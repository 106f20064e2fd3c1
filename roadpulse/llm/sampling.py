"""Bounded samples of ids, for fitting models that are small by design, and filters by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_ids(rows: DataFrame, doc_id: str, group: str, size: int) -> DataFrame:
    """At most ``size`` distinct ids of each value of ``group``: those of smallest hash.

    Returns rows ``(doc_id, group)``. Which ids are taken depends on the ids alone, not
    on the partitioning. Groups, of which there should be few, are counted first, so that
    only about twice ``size`` ids of each are ranked, however many there are. Null ids
    and groups are left out.
    """
    rows = rows.select(doc_id, group).where(F.col(doc_id).isNotNull() & F.col(group).isNotNull())
    counts = rows.groupBy(group).agg(F.approx_count_distinct(doc_id)).collect()
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for value, ids in counts for x in (value, (2 * size + 100) / ids)])
    place = F.xxhash64(doc_id) / F.lit(2.0**64) + 0.5  # even from 0 to 1, ascending with the hash
    near = rows.where(place <= shares[F.col(group)]).distinct()
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.xxhash64(doc_id), doc_id))
    return near.withColumn("rank", rank).where(F.col("rank") <= size).drop("rank")


#: Bits of one bitmap of an id filter, which Spark's bitmap aggregate fixes, and their number.
_BITS, _MAPS = 1 << 15, 1 << 10


def possibly_listed(rows: DataFrame, ids: DataFrame, doc_id: str) -> DataFrame:
    """All ``rows`` whose id is in ``ids``, and few others, without shuffling them.

    The filter has 4 MB whatever the number of ids. Of rows that aren't listed, about one
    in 34 passes for each million ids; join what is left with ``ids`` to be exact.
    """
    place = F.pmod(F.xxhash64(doc_id), F.lit(_BITS * _MAPS))
    ids = ids.select((place / _BITS).cast("int").alias("_map"), (place % _BITS).alias("_bit"))
    maps = ids.groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    near = rows.join(F.broadcast(maps), (place / _BITS).cast("int") == F.col("_map"))
    byte = F.substring("_bits", (place % _BITS / 8).cast("int") + 1, F.lit(1))
    bit = F.expr("shiftleft(1, cast(_place % 8 as int))")
    near = near.withColumn("_place", place)
    return near.where(F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(bit) != 0).select(rows["*"])
