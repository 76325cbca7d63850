"""Jobs over the tables of a data folder, one for each operator.

Each takes a session and a folder that holds one Parquet table per name, works on all
rows of its table, and returns a row per document, page or query with figures and
digests by which results can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostrata.llm import byte_bpe, decontamination, hilbert, language, near_duplicates, neighbours, quality, repeats, secret_scan, token_files, warc
from geostrata.llm.columns import tables
from geostrata.session import scratch_dir


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many of its words lie in passages of benchmark items, and which items."""
    found = decontamination.find_contamination(
        tables(spark, data_dir, "documents", "doc_id", "text"), tables(spark, data_dir, "benchmark", "item_id", "text"),
        keep_text=False)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, digests of its token ids and of the bytes that they decode to."""
    coded = byte_bpe.encode_texts(tables(spark, data_dir, "documents", "doc_id", "text"), decode=True, keep_text=False)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the secrets in its text as ``kind:start:end`` and their number by kind."""
    found = secret_scan.scan_secrets(
        tables(spark, data_dir, "documents", "doc_id", "text"), scratch_dir(spark, "secret-ledger"))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in secret_scan.RULES),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24 and its slot there, along a curve through size, language and source."""
    docs = tables(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hilbert.hilbert_shards(slim, ["size", "lang", "source"], 24, ["text_crc32", "size", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back, and returns a row per record."""
    listed = warc.write_archives(tables(spark, data_dir, "pages", "page_id", "url", "html"), scratch_dir(spark, "warc"))
    return warc.read_archives(listed).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled documents outside a held-out third."""
    docs = tables(spark, data_dir, "documents", "doc_id", "text", "n_chars")
    held = quality.held_out("doc_id", 3, 1)
    machine = quality.train(docs, tables(spark, data_dir, "labels", "doc_id", "quality").where(~held), "doc_id", "quality",
                            metadata=("n_chars",))
    scored = quality.score_quality(docs, machine, metadata=("n_chars",), keep_text=False)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from the documents outside a held-out quarter."""
    docs = tables(spark, data_dir, "documents", "doc_id", "text", "lang")
    held = quality.held_out("doc_id", 4, 2)
    trees = language.train(docs.where(~held))
    return language.identify(docs.select("doc_id", "text"), trees, keep_text=False).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: sets of four-word shingles that share 85 % of their union."""
    return near_duplicates.near_duplicates(tables(spark, data_dir, "documents", "doc_id", "text"), words=4, percent=85)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = tables(spark, data_dir, "embeddings", "vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files and describes each document as read back from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = tables(spark, data_dir, "documents", "doc_id", "text")
    found = token_files.read_tokens(token_files.write_tokens(docs, path, scratch_dir(spark, "tokens")))
    return found.select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how much of its text lies in passages of 400 bytes that occur more than once, and a digest of the rest."""
    docs = tables(spark, data_dir, "documents", "doc_id", "text").withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    kept = repeats.without_repeats(repeats.find_repeats(docs), keep_text=False)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
