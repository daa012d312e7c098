"""Known licence texts in documents, found by the digest of their canonical form.

The canonical form of a text is what stays the same between copies of a
licence: lower-case words, without copyright lines and punctuation, in one
spelling. Two texts are the same licence exactly if their digests are equal,
so finding known ones is a hash join, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that licence copies use interchangeably -> the one that is compared.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "per cent": "percent",
    "http": "https",
}

#: A line that says who holds the copyright: a sign, a year or a name follows the word. Licence prose has none of them there.
NOTICE_LINE = (
    r"(?im)^[^\w\n]*(?:copyright[^\w\n]*(?:c\)|©|\d{4}|year|yyyy|by\b|(?-i:(?!Holder|Owner|Notice|Licen|Law)[A-Z]))"
    r"|(?:\(c\)|©)[^\w\n]*(?:copyright\b|\d{4})|all rights reserved)[^\n]*$"
)


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line of a text, as an array; lines without words are left out."""
    lines = F.transform(F.split(F.lower(text), "\n"), lambda line: F.btrim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")))
    return F.filter(lines, lambda line: line != "")


def without_notices(text: Column) -> Column:
    """The text without its copyright lines; NULL if it has none."""
    return F.when(text.rlike(NOTICE_LINE), F.regexp_replace(text, NOTICE_LINE, ""))


def _one_spelling(canonical: Column) -> Column:
    spelled = canonical
    for spelling, compared in EQUIVALENT_SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{spelling}\b", compared)
    return F.when(canonical.rlike(rf"\b(?:{'|'.join(EQUIVALENT_SPELLINGS)})\b"), spelled).otherwise(canonical)


def digest(canonical: Column) -> Column:
    """SHA-256 of a canonical text in one spelling."""
    return F.sha2(_one_spelling(canonical), 256)


def known_digests(licences: DataFrame, *, licence_col: str = "licence", text_col: str = "text") -> DataFrame:
    """(digest, licence) of known texts, each with and without its copyright lines.

    Of several names for one text the first stays. Texts without words are left out.
    """
    text = F.col(text_col)
    known = licences.select(F.col(licence_col).alias("licence"), F.explode(F.array(text, without_notices(text))).alias("text"))
    known = known.select("licence", F.array_join(canonical_lines(F.col("text")), " ").alias("canonical")).where("canonical != ''")
    return known.groupBy(digest(F.col("canonical")).alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Known licence texts that are a whole document or a whole line of one.

    One row per finding: the id, ``licence``, and ``line``, the finding's place
    among the document's lines that have words and are no copyright lines,
    from 1; 0 is the whole document. That is looked up as it stands, so that
    line breaks don't matter, and without its copyright lines, so that their
    names don't.

    A NULL or empty text has none. Repeated rows are reported each; other
    columns are not read.
    """
    text, bare = F.col(text_col), without_notices(F.col(text_col))
    entire = F.when(bare.isNotNull(), F.array_join(canonical_lines(text), " "))
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.coalesce(bare, text)).alias("lines"), entire.alias("entire"))
    lines = lines.where((F.size("lines") > 0) | (F.col("entire") != ""))
    texts = F.concat(F.array(F.array_join("lines", " ")), F.col("lines"), F.array("entire"))
    parts = lines.select("id", F.size("lines").alias("n"), "entire", F.posexplode(texts).alias("line", "canonical")).where("canonical != ''")
    # The last part is the whole document again, with its copyright lines; one finding is enough.
    line = F.when(F.col("line") <= F.col("n"), F.col("line")).otherwise(0).alias("line")
    # Where there is nothing to compare, a value that is no digest spreads the rows over all tasks.
    also = F.when((F.col("line") == 0) & F.col("entire").isNotNull(), digest(F.col("entire")))
    also = also.otherwise(F.concat(F.lit("-"), F.xxhash64("id", "line").cast("string"))).alias("also")
    found = parts.select("id", line, digest(F.col("canonical")).alias("digest"), also).join(known, "digest")
    once = found.join(known.select(F.col("digest").alias("also")), "also", "left_anti")
    return once.select(F.col("id").alias(id_col), "licence", "line")
