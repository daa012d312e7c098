"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept::

    documents -> quality rules -> line dedup -> near-duplicates
              -> benchmark decontamination -> packed sequences
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import line_spread, packing, passages, rules, simhash
from fleetlake.llm.batches import checkpointed
from fleetlake.llm.queries import table, tokenizer
from fleetlake.session import new_run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the base rules and the isolation forest accept."""
    return rules.good_documents(docs, rules.fit_forest(docs, table(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sites share from the texts; every document stays, and its length is counted again."""
    cut = line_spread.remove_boilerplate(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, of each group of near-duplicates.

    Ids may repeat or be NULL: every row has a key of its own, which decides
    between equal ids. A row without an id stays only if its whole group has none.
    """
    rows = checkpointed(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(rows.select(order.alias("key"), "doc.text"), id_col="key")
    kept = groups.where(F.col("key.row") == F.col("component_id.row")).select("key.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return passages.without_passages(docs, table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents, each written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
