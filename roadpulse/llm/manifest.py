"""A Merkle manifest of a table of documents, with a proof for every row.

Each source has a tree over the hashes of its documents, in the order of their ids, and
one tree joins the roots of all sources. Two copies of a corpus are equal where their
roots are, and a document can be checked against the root by the hashes beside its path.

No sort puts the documents in order. The ids of each source are kept as compressed
bitmaps of ``SPAN`` ids each, with a directory of how many set bits come before each. The
rank of an id, and with it the document's run and slot, is a count of bits. Rows are then
gathered by run, never by source, so a source of any size is spread over all tasks, and
no more than ``FANOUT`` hashes ever meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.operators.sequences import CHUNK, with_running_sums
from roadpulse.workspace import materialize

#: Children of a node.
FANOUT = 16
#: Ids that one bitmap covers: the positions of Spark's bitmap aggregate.
SPAN = 1 << 15
_HEX = 64


def field(value: Column) -> Column:
    """A value as the leaf hash takes it: ``-`` if null, else its length in bytes and text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def _floor(value: str, size: int) -> Column:
    return ((F.col(value) - F.pmod(value, F.lit(size))) / size).cast("long")


def with_ranks(leaves: DataFrame, tree: str = "tree", id_: str = "id") -> DataFrame:
    """``leaves`` with ``at``, the rank of the row's id in its tree from 0, and ``size``, the tree's.

    Ids are integers; equal ones in a tree share a rank.
    """
    placed = leaves.withColumn("span", _floor(id_, SPAN)).withColumn("bit", F.pmod(id_, F.lit(SPAN)))
    placed = placed.repartition(tree, "span")  # serves the bitmaps and their use
    maps = placed.groupBy(tree, "span").agg(F.bitmap_construct_agg("bit").alias("bits"))
    maps = materialize(leaves.sparkSession, maps.withColumn("set", F.bitmap_count("bits")), "id-bitmaps")
    directory = maps.select(tree, "span", "set", _floor("span", SPAN).alias(CHUNK))
    directory = with_running_sums(directory, [tree], ["span"], ["set"]).drop(CHUNK)
    sizes = maps.groupBy(tree).agg(F.sum("set").alias("size"))
    directory = maps.drop("set").join(directory, [tree, "span"]).join(sizes, tree)
    byte = (F.col("bit") / 8).cast("int")
    own = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.bit_count(own.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int)) - 1")))
    rank = F.col("set_running") - F.col("set") + F.bitmap_count(F.substring("bits", F.lit(1), byte)) + lower
    ranked = placed.join(directory, [tree, "span"])
    return ranked.select(*leaves.columns, rank.cast("long").alias("at"), "size")


def _runs(nodes: DataFrame) -> DataFrame:
    """Every ``FANOUT`` consecutive nodes of a tree as one row with their joined hashes."""
    slots = F.array_sort(F.collect_list(F.struct((F.col("at") % FANOUT).alias("slot"), "hash")))
    runs = nodes.groupBy("tree", _floor("at", FANOUT).alias("run")).agg(slots.alias("slots"), F.first("size").alias("size"))
    return runs.select("tree", "run", "size", F.array_join("slots.hash", "").alias("hashes"))


def build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of some trees, from below, and rows ``(tree, root)``.

    ``nodes`` has one row ``(tree, at, size, hash)`` for each leaf. A level has rows
    ``(tree, run, size, hashes)``, where ``size`` counts the nodes of the tree that the
    level joins. A tree of one leaf has that as its root, and a run that joins nothing.
    """
    spark, levels, roots = nodes.sparkSession, [], []
    while True:
        levels.append(materialize(spark, _runs(nodes), "manifest-level"))
        done = F.col("size") <= FANOUT
        hash_ = F.when(F.col("size") == 1, F.col("hashes")).otherwise(F.sha2("hashes", 256))
        roots.append(levels[-1].where(done).select("tree", hash_.alias("root")))
        above = levels[-1].where(~done)
        if above.isEmpty():
            break
        size = F.ceil(F.col("size") / FANOUT).alias("size")
        nodes = above.select("tree", F.col("run").alias("at"), size, F.sha2("hashes", 256).alias("hash"))
    all_roots = roots[0]
    for more in roots[1:]:
        all_roots = all_roots.union(more)
    return levels, all_roots


def _step(at: str) -> Column:
    """The step from a node to the one above: the hashes of its run, and its slot in it."""
    step = F.struct("hashes", (F.col(at) % FANOUT).cast("int").alias("slot"))
    return F.when(F.col("size") > 1, F.array(step)).otherwise(F.array().cast("array<struct<hashes:string,slot:int>>"))


def with_paths(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with ``path``, the steps from each to the root of all trees.

    ``tops`` has what every tree's rows get: ``tree``, ``path`` from its root on, and
    further columns. Paths are handed down level by level, one row for each run.
    """
    others = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for level in reversed(levels):
        paths = level.where(F.col("size") <= FANOUT).join(tops, "tree").select(*level.columns, "path", *others)
        if above is not None:
            lower = level.where(F.col("size") > FANOUT).withColumn("up", _floor("run", FANOUT))
            steps = above.select("tree", F.col("run").alias("up"), "hashes", "size", "path", *others)
            lower = lower.join(steps.withColumnsRenamed({"hashes": "_hashes", "size": "_size"}), ["tree", "up"])
            step = F.array(F.struct(F.col("_hashes").alias("hashes"), (F.col("run") % FANOUT).cast("int").alias("slot")))
            paths = paths.union(lower.select(*level.columns, F.concat(step, "path").alias("path"), *others))
        above = paths
    placed = nodes.drop("size").withColumn("run", _floor("at", FANOUT)).join(above, ["tree", "run"])
    return placed.select(*[c for c in nodes.columns if c != "size"], F.concat(_step("at"), "path").alias("path"), *others)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's hash and the hashes beside its path."""
    def up(below: Column, step: Column) -> Column:
        return F.sha2(F.overlay(step["hashes"], below, step["slot"] * _HEX + 1, F.lit(_HEX)), 256)

    return F.aggregate(path, leaf, up)


def siblings(path: Column) -> Column:
    """The hashes beside a path, joined from the leaf up."""
    beside = F.transform(path, lambda s: F.overlay(s["hashes"], F.lit(""), s["slot"] * _HEX + 1, F.lit(_HEX)))
    return F.array_join(beside, "")


def _ordered(roots: DataFrame) -> DataFrame:
    """The roots of the sources as leaves of one tree, in the order of their names."""
    spark = roots.sparkSession
    place = [F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")]
    ranged = roots.repartitionByRange("tree").sortWithinPartitions("tree").select("*", *place)
    ranged = materialize(spark, ranged, "manifest-sources")
    # One row for each part tells how many roots lie in those before it.
    parts = ranged.groupBy("part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    total = ranged.count()
    at = F.col("place") - F.col("first") + F.col("before")
    placed = ranged.join(F.broadcast(parts.select("part", "first", before.alias("before"))), "part")
    return placed.select(
        F.lit("").alias("tree"), at.alias("at"), F.lit(total).alias("size"), F.col("root").alias("hash"), F.col("tree").alias("source")
    )


def prove(leaves: DataFrame) -> DataFrame:
    """Place hashed documents in the manifest: their rows with ``subroot``, ``root`` and ``path``.

    ``leaves`` has columns ``source`` (null is a source of its own), ``id`` (an integer)
    and ``leaf``; others stay, but for those named like a new one. ``path`` is for ``fold``
    and ``siblings``. The manifest has one leaf for each id of a source: of rows that share
    both, the smallest hash is in it, and rows with another one don't fold to ``root``. Rows
    without an id have no place and get nulls.
    """
    spark = leaves.sparkSession
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    leaves = leaves.select(*[F.col(f"`{c}`") for c in columns])
    # A null source gets a name before all others, which begin with "=".
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    named = leaves.where("id is not null").select(tree, F.col("id").cast("long").alias("id"), "leaf", row)
    placed = materialize(spark, with_ranks(named), "manifest-leaves")
    one = placed.groupBy("tree", "at").agg(F.min("leaf").alias("hash"), F.first("size").alias("size"))
    levels, roots = build(one)
    sources = _ordered(roots)
    top_levels, top = build(sources)
    start = top.select("tree", "root", F.array().cast("array<struct<hashes:string,slot:int>>").alias("path"))
    tops = with_paths(sources, top_levels, start)
    tops = tops.select(F.col("source").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    tops = materialize(spark, tops, "manifest-sources")
    proven = with_paths(placed.select("tree", "at", "size", "row"), levels, tops).select("row.*", "subroot", "root", "path")
    return proven.unionByName(leaves.where("id is null"), allowMissingColumns=True)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and a drill of what it finds.

    For a fifth of the documents, by a checksum of their ids, the proof is folded from a
    copy whose A-Z are lower-cased, as after a faulty cleaning step. ``verified`` is false
    where this changed the text.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = leaf_hash(*others, F.translate("text", upper, upper.lower()))
    leaf = leaf_hash(*others, F.col("text"))
    seen = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, altered).otherwise(leaf)
    proven = prove(docs.select(F.col("doc_id").alias("id"), "source", leaf.alias("leaf"), seen.alias("seen")))
    folded = proven.withColumn("folded_root", fold(F.col("seen"), F.col("path")))
    proof = F.sha2(siblings(F.col("path")), 256).alias("proof_sha256")
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return folded.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof, "folded_root", verified)
