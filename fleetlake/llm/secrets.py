"""Finding secrets in texts, with a random forest that removes false positives.

Every long run of key characters is a candidate, and so is whatever is assigned
to a name like password or token. What it looks like (length,
changes between kinds of characters, how much of it dictionary words cover)
and where it stands (path of the document, neighbouring words) decide whether
it is a secret. The forest learns that from labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from fleetlake.llm.batches import checkpointed, id_field, map_documents

#: Labelled findings that the forest is fitted on at most, and words of the dictionary.
LABELLED_FINDINGS = 20_000
DICTIONARY_WORDS = 5_000

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
#: A whole name and what assigns to it. Names start where words do and nothing is tried twice, so time stays linear.
ASSIGNMENT = re.compile(r"(?<!\w)(\w++)[\"']?\s*+(?:=>?|:=?)\s*+")
SECRET_NAME = re.compile(r"(?i)pass(?:word|wd)?|secret|token|key|auth|credential")
VALUE = re.compile(
    r"\"(?P<double>(?:\\.|[^\"\\\n])++)\"|'(?P<single>(?:\\.|[^'\\\n])++)'|(?P<bare>[^\s\"']\S*+)"
)
NAMED = re.compile(r"(?i)(?:pass(?:word|wd)?|secret|token|key|auth|credential)s?\W*$")
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
TRIAL_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|doc")


@dataclass(frozen=True)
class SecretModel:
    """A fitted forest, None if there was nothing to learn from, and the dictionary that findings are measured with."""

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str]


def coverage(candidate: str, dictionary: frozenset[str]) -> float:
    """Share of the candidate that dictionary words of three to eight letters cover, longest first."""
    text, at, covered = candidate.lower(), 0, 0
    while at < len(text):
        size = next((n for n in range(8, 2, -1) if text[at : at + n] in dictionary and at + n <= len(text)), 0)
        covered += size
        at += size or 1
    return covered / len(text)


def spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate; of two with one start the longer."""
    found = {match.start(): match.end() for match in CANDIDATE.finditer(text)}
    after = 0
    while name := ASSIGNMENT.search(text, after):
        after = name.end()
        value = VALUE.match(text, after) if SECRET_NAME.search(name[1]) else None
        if value:
            start, end = value.span(value.lastgroup)
            found[start] = max(end, found.get(start, 0))
            after = value.end()
    return sorted(found.items())


def features(text: str, start: int, end: int, path: str, dictionary: frozenset[str]) -> list[float]:
    """What the forest knows about the candidate ``text[start:end]``."""
    candidate, size = text[start:end], end - start
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "p" for c in candidate]
    before, after = text[max(0, start - 40) : start], text[end : end + 40]
    last, following = (re.findall(r"\w+", part.lower()) for part in (before, after))
    return [
        float(size),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / size,
        *(kinds.count(kind) / size for kind in "dul"),
        len(set(candidate)) / size,
        coverage(candidate, dictionary),
        float(bool(TRIAL_PATH.search(path))),
        float(bool(NAMED.search(before))),
        float(bool(ASSIGNED.search(before))),
        float(bool(last) and last[-1] in dictionary),
        float(bool(following) and following[0] in dictionary),
    ]


def candidates(
    docs: DataFrame,
    dictionary: frozenset[str] = frozenset(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Every candidate as (id, start, candidate, features); ``start`` counts characters from 0."""
    key = F.struct(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"))
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))

    def find(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        for keys, texts in batches:
            found = [
                (key, start, text[start:end], features(text, start, end, key["path"] or "", dictionary))
                for key, text in zip(keys, texts, strict=True)
                for start, end in spans(text)
            ]
            if found:
                yield list(zip(*found, strict=True))

    fields = [id_field(keyed, "key"), StructField("start", LongType()), StructField("candidate", StringType())]
    fields += [StructField("features", ArrayType(DoubleType()))]
    found = map_documents(keyed, find, fields, id_col="key", text_col="text", binary=False)
    return found.select(F.col("key.id").alias(id_col), "start", "candidate", "features")


def fit(
    docs: DataFrame, findings: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> SecretModel:
    """Learn from ``findings``: (id, start, is_secret) of labelled candidates.

    At most LABELLED_FINDINGS are used, chosen by a hash; the dictionary is the
    most frequent words of the documents that they stand in. Findings and their
    documents are stored first, so ``docs`` is read once. Without findings of
    both kinds there is no forest.
    """
    labelled = findings.where(F.col("is_secret").isNotNull()).select(
        F.col(id_col).alias("found_in"), F.col("start").alias("found_at"), F.col("is_secret").cast("double").alias("label")
    )
    labelled = F.broadcast(checkpointed(labelled.orderBy(F.xxhash64("found_in", "found_at")).limit(LABELLED_FINDINGS)))
    own = docs.select(*dict.fromkeys((id_col, text_col, path_col)))
    own = checkpointed(own.join(labelled, F.col(id_col) == F.col("found_in"), "left_semi"))
    words = own.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 3)
    frequent = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    dictionary = frozenset(row["word"] for row in frequent)
    found = candidates(own, dictionary, id_col=id_col, text_col=text_col, path_col=path_col)
    known = found.join(labelled, (F.col(id_col) == F.col("found_in")) & (F.col("start") == F.col("found_at")))
    known = checkpointed(known.select(array_to_vector("features").alias("vector"), "label"))
    if known.select("label").distinct().count() < 2:
        return SecretModel(None, dictionary)
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=50, maxDepth=8, seed=1)
    return SecretModel(forest.fit(known), dictionary)


def find_secrets(
    docs: DataFrame, model: SecretModel, *, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """Every candidate as (id, start, length, probability, is_secret), without its text.

    A NULL or empty text has none, and a NULL path tells nothing. Repeated rows
    are reported each; columns other than id, text and path are not read.
    Without a forest ``probability`` and ``is_secret`` are NULL.
    """
    found = candidates(docs, model.dictionary, id_col=id_col, text_col=text_col, path_col=path_col)
    measured = found.select(id_col, "start", F.length("candidate").alias("length"), array_to_vector("features").alias("vector"))
    if model.forest is None:
        unknown = F.lit(None).cast("double").alias("probability"), F.lit(None).cast("boolean").alias("is_secret")
        return measured.select(id_col, "start", "length", *unknown)
    judged = model.forest.setFeaturesCol("vector").transform(measured)
    return judged.select(
        id_col, "start", "length", vector_to_array("probability")[1].alias("probability"), (F.col("prediction") == 1).alias("is_secret")
    )
