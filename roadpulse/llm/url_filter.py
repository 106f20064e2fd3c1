"""URL filters: allow and block rules by host and path, for lists of any length.

A rule is listed by its canonical URL, host and path. It holds for the host, its
subdomains and all paths that start with its own, and the longest rule wins. So
the canonical URLs that could decide on a page are its host and parent domains,
each with the beginnings of its path. A blocked Bloom filter, a constant of the query,
rules most of them out. Pages that are left without any have their verdict at once; only
the others meet the list in an exact hash join, which removes false hits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The filter has blocks of 64 bits, one for this many rules.
RULES_PER_BLOCK = 4
#: It has no more blocks than this (1 MB). Beyond half a million rules, more pages pass on
#: to the exact join, which changes no result.
MOST_BLOCKS = 1 << 17
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substr(url, F.length(rest) + 4), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The four bits of a key within its block."""
    spread = F.xxhash64(key, F.lit(1))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spread, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def _possible(listed: DataFrame) -> Callable[[Column], Column]:
    """A test for keys that may be in ``listed``; it passes all that are, and few others."""
    blocks = min(MOST_BLOCKS, listed.count() // RULES_PER_BLOCK + 1)
    held = listed.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    words = dict.fromkeys(range(blocks), 0) | {row.block: row.bits for row in held.collect()}
    # One text, which the optimizer turns into one array, instead of an expression for each block.
    bloom = F.split(F.lit(",".join(map(str, words.values()))), ",").cast("array<bigint>")
    return lambda key: F.get(bloom, _block(key, blocks)).bitwiseAND(_bits(key)) == _bits(key)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (canonical, or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; rows with a null are left out,
    and of rules for the same host and path the smallest verdict holds, so ``allow``
    goes before ``block``. Of rules of equal length, the one with the longer host
    wins. Pages without a rule, and null or malformed URLs, get ``default``. Other
    columns stay; those named like a new one are replaced.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    listed = rules.select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), "verdict")
    may_be_listed = _possible(listed)
    lengths = [row[0] for row in rules.select(F.length("path")).distinct().collect()]  # at most a path's length

    host, path = host_and_path(F.col(url))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(
        F.transform(
            parents,
            lambda parent: F.transform(
                starts,
                lambda n: F.struct(
                    F.concat(parent, F.substr("path", F.lit(1), n)).alias("key"), F.length(parent).alias("host_length")
                ),
            ),
        )
    )
    possible = F.filter(keys, lambda k: may_be_listed(k["key"]))
    undecided = F.size(possible) > 0
    # Each distinct address is looked up once, however many pages have it.
    hits = pages.select("host", "path").where(undecided).distinct().withColumn("hit", F.explode(possible))
    longest = F.struct(F.length("key"), "host_length", "key", "verdict")
    decided = (
        hits.select("host", "path", "hit.key", "hit.host_length")
        .join(listed, ["key", "host_length"])
        .groupBy("host", "path")
        .agg(F.max(longest).alias("best"))
        .select("host", "path", F.col("best.key").alias("rule"), "best.verdict")
    )
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path")]
    judged = pages.where(undecided).join(decided, ["host", "path"], "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
    free = pages.where(~undecided)
    return judged.union(free.select(*kept, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the standing rules."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).drop("url")
