"""From raw documents to token ids: the steps that turn a crawl into training data.

Each stage takes the session, the documents that its predecessor kept and the folder of
the other tables. All but the last return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostrata.llm import byte_bpe, decontamination, near_duplicates, quality, secret_scan
from geostrata.llm.columns import tables, written
from geostrata.session import scratch_dir


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and all others in one, where no new column can replace them."""
    return docs.select(*used, F.struct(F.lit(0).alias("-"), *(f"`{c}`" for c in docs.columns if c not in used)).alias("-rest"))


def _as_before(found: DataFrame, docs: DataFrame) -> DataFrame:
    own = set(found.columns)
    rest = set(found.schema["-rest"].dataType.names)
    return found.select(*(F.col("-rest")[c].alias(c) if c in rest else F.col(f"`{c}`") for c in docs.columns if c in rest | own))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a classifier, learnt from ``labels.quality``, scores below one half."""
    figures = ("n_chars",)
    machine = quality.train(docs, tables(spark, tables_dir, "labels", "doc_id", "quality"), "doc_id", "quality", metadata=figures)
    return _as_before(quality.score_quality(_aside(docs, "text", *figures), machine, metadata=figures).where("score >= 0.5"), docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose sets of five-word shingles share 80 % or more."""
    return near_duplicates.without_copies(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a ``benchmark`` item."""
    items = tables(spark, tables_dir, "benchmark", "item_id", "text")
    return _as_before(decontamination.find_contamination(_aside(docs, "text"), items).where("n_hit = 0"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts; ``n_chars`` follows."""
    found = secret_scan.scan_secrets(_aside(docs, "text", "n_chars"), scratch_dir(spark, "secret-ledger"))
    text = secret_scan.redacted(F.col("text"), F.col("secrets"))
    changed = F.size("secrets") > 0
    return _as_before(found.withColumns({
        "text": text, "n_chars": F.when(changed, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))}), docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in place of the texts, as little-endian unsigned 32-bit integers in ``ids``."""
    return byte_bpe.encode_texts(docs, keep_text=False).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_first_copies),
    ("benchmarks", drop_benchmarks),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
