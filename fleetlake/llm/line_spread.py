"""Removing boilerplate lines: the same line on many different sites.

A HyperLogLog sketch per line counts the distinct sites that have it. Sketches
merge, so each task reduces its own lines before anything is shuffled, and a
line that a third of all documents share costs one sketch per task. Only lines
whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.batches import checkpointed

#: A line on at least this many sites is boilerplate.
MIN_SITES = 10

#: Base-2 logarithm of the sketch's registers, and three standard errors of its estimate.
SKETCH_SIZE = 8
MARGIN = 3 * 1.04 / 2 ** (SKETCH_SIZE / 2)

WHITE_SPACE = " \t\r\v\f"


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """(doc, site, line) for every line that is not blank; lines as 64-bit hashes."""
    written = F.filter(F.split(text_col, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return docs.select(
        F.col(id_col).alias("doc"), F.col(site_col).alias("site"), F.explode(F.transform(written, _line_key)).alias("line")
    )


def boilerplate_lines(
    docs: DataFrame,
    *,
    min_sites: int = MIN_SITES,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Lines on at least ``min_sites`` sites, as (line, first_doc): a hash and the smallest document id that has it."""
    lines = _lines(docs, id_col, text_col, site_col)
    sketches = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_SIZE)).alias("sites"), F.min("doc").alias("first_doc")
    )
    likely = checkpointed(sketches.where(F.col("sites") >= min_sites * (1 - MARGIN)))
    near = F.col("sites") < min_sites * (1 + MARGIN)
    exact = lines.join(likely.where(near).select("line"), "line").groupBy("line", "site").agg(F.lit(1).alias("one"))
    exact = exact.groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= min_sites)
    counted = likely.where(near).join(exact, "line", "left_semi")
    return likely.where(~near).union(counted).select("line", "first_doc")


def remove_boilerplate(
    docs: DataFrame,
    *,
    min_sites: int = MIN_SITES,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """``docs`` with boilerplate lines cut from their texts; every row and column stays.

    Lines are compared without surrounding white space, however short they
    are; blank ones never count. The document with the smallest id keeps its copy,
    so text that was copied whole across sites survives once.

    A NULL text stays NULL and an empty one empty. Rows with a NULL site do
    not add to a line's sites; rows with the same id, or with none, count as
    one document.
    """
    spread = boilerplate_lines(docs, min_sites=min_sites, id_col=id_col, text_col=text_col, site_col=site_col)
    found = _lines(docs, id_col, text_col, site_col).join(checkpointed(spread), "line")
    cut = found.where(~F.col("doc").eqNullSafe(F.col("first_doc"))).groupBy("doc")
    cut = cut.agg(F.collect_set("line").alias("boilerplate"))
    # The row as one struct, so that its columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = rows.join(cut, F.col("id").eqNullSafe(F.col("doc")), "left")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate", _line_key(line)))
    text = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(text.alias(text_col) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns))
