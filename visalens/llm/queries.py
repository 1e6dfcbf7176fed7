"""The text operators over the standard tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visalens.llm import (
    decontamination,
    html_extraction,
    language_id,
    near_dedup,
    neighbours,
    quality,
    secret_scan,
    sentencepiece_lattice,
    substring_dedup,
    suffix_dedup,
    token_output,
)
from visalens.llm.storage import held_out, shared_folder, table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingle sets have a similarity of 0.85 or more."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), percent=85, width=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without 13-word passages that an earlier document has."""
    return substring_dedup.passage_report(table(spark, data_dir, "documents"), width=13)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    decoded = sentencepiece_lattice.decode(sentencepiece_lattice.encode(table(spark, data_dir, "documents")))
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", (F.crc32("text") == F.col("text_crc32")).alias("restored"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels of four fifths of them."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_on_sample(docs, table(spark, data_dir, "labels"), ~held_out())
    scored = quality.scored(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in 10-word passages of benchmark items, and those items."""
    found = decontamination.contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), width=10)
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without 200-byte strings that occur more than once."""
    return suffix_dedup.string_report(table(spark, data_dir, "documents"), length=200)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, read back from the packed table."""
    path = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_output.write_token_ids(table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return token_output.read_token_ids(spark, path, with_ids=False)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = table(spark, data_dir, "documents")
    model = language_id.fit_on_sample(docs, ~held_out(), language_id.vocabulary())
    found = language_id.predicted(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract(table(spark, data_dir, "pages"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))
