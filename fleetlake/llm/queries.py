"""Corpus jobs over a folder of landed tables, one function per job."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (
    context_tree,
    divergence,
    licences,
    line_spread,
    packing,
    passages,
    pseudonyms,
    records,
    rules,
    simhash,
    toxicity,
)
from fleetlake.llm.licence_texts import LICENCE_TEXTS
from fleetlake.llm.tokens import load_tokenizer
from fleetlake.session import new_run_folder
from fleetlake.sources.tables import table_path


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A corpus table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def tokenizer(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measure every document and judge it by the base rules and the isolation forest."""
    docs = table(spark, base, "documents")
    return rules.judge_documents(docs, rules.fit_forest(docs, table(spark, base, "labels")))


def token_records(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's ids as binary records and summarise what reads back."""
    folder = new_run_folder(spark, "token-records")
    records.write_token_records(table(spark, base, "documents"), folder, tokenizer("byte_bpe_50k.json"))
    read = records.read_token_records(records.read_index(spark, folder), folder)
    return read.select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 ids."""
    packed = packing.pack_documents(table(spark, base, "documents"), tokenizer("word_bpe_49k.json"))
    crc = F.crc32("token_ids").alias("ids_crc32")
    return packed.select("doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most four bits."""
    found = simhash.near_duplicates(table(spark, base, "documents"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", text, "component_id")


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Find which documents repeat passages of the benchmark, and how much of them."""
    found = passages.find_passages(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Cut lines that many sites share from every document."""
    return line_spread.remove_boilerplate(table(spark, base, "documents")).select("doc_id", "source", "text")


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """Replace personal values in every document by pseudonyms.

    They depend on the session's ``spark.fleetlake.pseudonymKey``. Without one
    each run draws its own key, and its pseudonyms match those of no other run.
    """
    key = spark.conf.get("spark.fleetlake.pseudonymKey", None) or token_hex(32)
    return pseudonyms.pseudonymise(table(spark, base, "documents"), key).select("doc_id", "text")


def context_tree_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = context_tree.score_documents(table(spark, base, "documents"), held_out)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    return scores.select("doc_id", held_out.alias("held_out"), *columns)


def licence_findings(spark: SparkSession, base: str) -> DataFrame:
    """Find known licence texts and notices in every document."""
    known = licences.known_digests(spark.createDataFrame(LICENCE_TEXTS, "licence string, text string"))
    return licences.find_licences(table(spark, base, "documents"), known)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, base, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, base, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted)


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far each source's wording departs from the others of its language, and in which terms."""
    return divergence.source_divergence(table(spark, base, "documents"))
