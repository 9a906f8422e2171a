"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and covers all rows and whole texts of its
table. Vocabulary files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names, which every machine must have.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    bpe,
    exact_dedup,
    html_blocks,
    language,
    lexical_search,
    line_dedup,
    packing,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from roadlens.llm.storage import new_folder, place_in_file, stored
from roadlens.sources.tables import read_table

#: Most text bytes in one shard.
SHARD_BYTES = 128 * 1024 * 1024


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy of its text that stays, and how many copies there are."""
    docs = read_table(spark, data_dir, "documents")
    found = exact_dedup.find_copies(docs, locator=place_in_file(docs))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = language.identify(docs, model)
    doc_id = F.col("id").alias("doc_id")
    return found.select(
        doc_id, (F.crc32(F.col("id").cast("string")) % 4 == 2).alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document; no shard holds more than 128 MiB of text."""
    found = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARD_BYTES)
    return found.withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    vocabulary = _vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents")
    both = docs.select("doc_id", bpe.round_trip(F.col("text"), vocabulary).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.concat_ws(",", F.col("ids").cast("array<string>")), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current quality policy for each document."""
    docs = read_table(spark, data_dir, "documents")
    ledger = docs.select("doc_id", quality.quality_ledger(F.col("text")).alias("entry")).select(
        "doc_id", "entry.measured.*", "entry.failed"
    )
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(F.col("failed"), "base")).alias("base_failed"),
        quality.passes(F.col("failed"), "v1").alias("kept"),
        F.col("failed").alias("failed_rules"),
    )


def quality_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule of the current policy: documents that fail it, and those that only it rejects.

    The ledger is stored once; the effects come from its failure bits alone.
    """
    docs = read_table(spark, data_dir, "documents")
    entries = docs.select("doc_id", quality.quality_ledger(F.col("text")).alias("entry"))
    ledger = stored(entries.select("doc_id", "entry.*"), f"{new_folder(spark, 'quality-ledger')}/ledger")
    return quality.ablation(ledger, "v1")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: sure findings by kind, and all places."""
    docs = read_table(spark, data_dir, "documents")
    found = pii.find_personal_data(docs, pii.train(docs))

    def places(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    sure = F.filter("spans", lambda s: s["sure"])

    def count(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(F.encode(places(sure), "UTF-8"), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    found = simhash.near_duplicate_components(read_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    model = html_blocks.train(list(html_blocks.labelled_pages()))
    texts = pages.select("page_id", "url", html_blocks.extract_main_text(F.col("html"), model).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    found = packing.pack_documents(read_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))
    return found.withColumnRenamed("id", "doc_id")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible secrets in all documents, each scored by a forest that removes false positives."""
    found = secret_scan.find_candidates(read_table(spark, data_dir, "documents"))
    candidates = stored(found, f"{new_folder(spark, 'secret-scan')}/candidates")
    labelled = secret_scan.labelled_examples(spark).unionByName(secret_scan.label_by_format(candidates))
    return secret_scan.scan(candidates, secret_scan.train(labelled)).withColumnRenamed("id", "doc_id")


def lines_kept_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many of them an earlier document has too, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = F.size(F.split("text", "\n", -1)).cast("long")
    kept = line_dedup.drop_repeated_lines(docs.withColumn("n_lines", n_lines))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find leaked test questions."""
    found = lexical_search.search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")
