"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mask, tokenize.

``run`` applies ``STAGES`` to the ``documents`` table of a folder. Each stage works
on all documents that the one before it kept, and its result is written to the
shared folder and read again, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import byte_bpe, decontamination, personal_data, signature_tree, toxicity
from roadpulse.workspace import materialize

#: Documents whose toxicity reaches this are removed.
TOXIC = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, so that no name can clash with a new column."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove toxic documents, by a model of the labelled ones. Null and empty texts stay."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity.score(_packed(docs), model)
    clean = (F.col("toxicity") < TOXIC) | (F.coalesce(F.length("text"), F.lit(0)) == 0)
    return _unpacked(scored.where(clean), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near copies.

    Near copies share 80 % of their five-word runs. Of rows that agree in id and text,
    one is kept. Documents without words have no copies and stay, and so do rows
    without an id.
    """
    linked = signature_tree.link_documents(docs)
    copies = linked.where("component_id <> doc_id").select("doc_id").distinct()
    comparable = F.col("doc_id").isNotNull() & F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    kept = docs.where(comparable).join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns]).union(docs.where(~comparable))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, copied or reworded."""
    found = decontamination.find_leaks(_packed(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _unpacked(found.where(F.size("leaks") == 0), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the text. All documents stay."""
    masked = personal_data.mask(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``token_ids`` (packed) and ``n_tokens``; ``text`` becomes what the ids decode to.

    A null text becomes an empty one.
    """
    decoded = byte_bpe.encode_and_decode(_packed(docs))
    text = F.col("decoded").cast("string").alias("text")
    others = [text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("token_ids", "n_tokens")]
    return decoded.select(*others, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
