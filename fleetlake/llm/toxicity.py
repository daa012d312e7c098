"""Toxic texts told apart by how well two zstandard dictionaries compress them.

One dictionary is trained on ordinary text. The other holds the same text and,
in addition, what is trained on the words of toxic texts. A window of some
words that the second one shortens more than the first has toxic wording in
it; ordinary language costs the same with both, however rare it is.

Labelled documents are split in two. One half gives the dictionaries. The
other, which they have not seen, calibrates the threshold: from which savings
on a document is more likely toxic than not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField

from fleetlake.llm.batches import checkpointed, id_field, map_documents

#: Labelled documents to learn from, at most; a hash of their ids chooses them.
LABELLED_ROWS = 20_000

#: Words in a window, and the longest piece (in bytes) that counts as one word.
WINDOW_WORDS = 16
PIECE_BYTES = 64

#: Size of the ordinary dictionary, in bytes, and the windows of ordinary text that train it, at most.
ORDINARY_BYTES = 32_768
SAMPLE_WINDOWS = 20_000

#: Distinct words that train the toxic dictionary, at most: the most frequent ones.
TOXIC_WORDS = 5_000

#: Lengths of the word beginnings that are compared between toxic and ordinary texts, in characters.
BEGINNINGS = (4, 5, 6, 7, 8)

#: A beginning is toxic if toxic texts have it this often, this many times as often as ordinary ones, and by so many standard errors.
MIN_TIMES = 5
MIN_RATIO = 4.0
MIN_ERRORS = 6.0

#: What Python's bytes.split() and lower() treat as white space and capitals.
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bytes that a window may save; more or less counts as the last or first of them.
SAVINGS = range(-3, 9)

_pieces = re.compile(rb" ?[^ ]{1,%d}" % PIECE_BYTES).findall


def _normal(text: bytes) -> bytes:
    """Lower-case (A to Z) words with one space before each."""
    words = text.lower().split()
    return b" " + b" ".join(words) if words else b""


def text_windows(text: bytes) -> list[bytes]:
    """The whole text in windows of WINDOW_WORDS words."""
    pieces = _pieces(_normal(text))
    return [b"".join(pieces[i : i + WINDOW_WORDS]) for i in range(0, len(pieces), WINDOW_WORDS)]


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, what each saving tells about a window, and the weights of a text's features."""

    ordinary: bytes
    toxic: bytes
    evidence: tuple[float, ...]
    weights: tuple[float, ...]

    def features(self, windows: np.ndarray) -> np.ndarray:
        """A constant, the evidence of all windows against its usual spread, the greatest saving and the number of windows."""
        number = np.maximum(windows.sum(1), 1)
        greatest = np.where(windows > 0, np.arange(len(SAVINGS)), 0).max(1, initial=0)
        return np.column_stack([np.ones(len(windows)), windows @ self.evidence / np.sqrt(number), greatest, np.log(number)])

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Probability of being toxic per text, from its numbers of windows by saving."""
        odds = self.features(windows) @ np.array(self.weights)
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Compressor that knows ``content``, without headers and without coding of single letters."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=18,
        hash_log=16,
        chain_log=16,
        search_log=1,
        min_match=5,
        target_length=1,
        strategy=zstandard.STRATEGY_FAST,
        write_content_size=False,
        write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def window_savings(text: bytes, ordinary: bytes, toxic: bytes) -> list[int]:
    """How many of the text's different windows the toxic dictionary shortens by each of SAVINGS."""
    counts = [0] * len(SAVINGS)
    if toxic:
        plain, marked = _compressor(ordinary).compress, _compressor(ordinary + toxic).compress
        for window in set(text_windows(text)):
            saved = len(plain(window)) - len(marked(window))
            counts[min(max(saved, SAVINGS[0]), SAVINGS[-1]) - SAVINGS[0]] += 1
    return counts


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """The most repeated passages of the samples; few samples are taken as they are."""
    if sum(map(len, samples)) <= 10 * size:
        return b"".join(dict.fromkeys(samples))[-size:]
    return zstandard.train_dictionary(size, samples, k=32, d=6, level=3).as_bytes()


def sample_words(counts: dict[str, int]) -> list[bytes]:
    """Samples of eight toxic words each, in which every word is as frequent as in the texts (up to a hundred times)."""
    words = [f" {word} ".encode() for word, count in counts.items() for _ in range(min(count, 100))]
    np.random.default_rng(1).shuffle(words)
    return [b"".join(words[i : i + 8]) for i in range(0, len(words), 8)]


def calibrate(windows: np.ndarray, labels: np.ndarray, ordinary: bytes, toxic: bytes) -> ToxicityModel:
    """Weigh savings by how much more often windows of toxic texts have them, then texts by logistic regression."""
    in_toxic, in_ordinary = windows[labels == 1].sum(0) + 1, windows[labels == 0].sum(0) + 1
    evidence = np.log(in_toxic / in_toxic.sum()) - np.log(in_ordinary / in_ordinary.sum())
    model = ToxicityModel(ordinary, toxic, tuple(evidence.tolist()), ())
    rows = model.features(windows)
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + 0.01 * weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return replace(model, weights=tuple(weights.tolist()))


def toxic_words(texts: DataFrame) -> dict[str, int]:
    """Words whose beginning is over-represented in toxic texts, with the number of words they follow there.

    ``texts`` has the columns ``text`` and ``label``. A word counts once for
    each different word before it, so a passage that was copied many times
    makes none of its words toxic.
    """
    words = F.split(F.btrim(F.translate("text", CAPITALS, SMALL), F.lit(" \t\n\v\f\r")), WHITE_SPACE)
    split = texts.select("label", words.alias("words"))
    before = F.concat(F.array(F.lit("")), F.slice("words", 1, F.size("words") - 1))
    pairs = split.select("label", F.explode(F.arrays_zip("words", before.alias("before"))).alias("pair"))
    pairs = pairs.select("label", F.col("pair.words").alias("word"), F.xxhash64("pair.before").alias("before"))
    counts = pairs.where("word <> ''").distinct().groupBy("word")
    counts = checkpointed(counts.agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary")))
    total = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not total[0] or not total[1]:
        return {}
    whole = F.concat("word", F.lit(" "))
    starts = F.array_distinct(F.array(*(F.substring(whole, 1, size) for size in BEGINNINGS), whole))
    begun = counts.select("word", "toxic", "ordinary", F.explode(starts).alias("start"))
    sums = begun.groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    in_toxic, in_ordinary = F.col("toxic") / total[0], F.col("ordinary") / total[1]
    share = (F.col("toxic") + F.col("ordinary")) / (total[0] + total[1])
    error = F.sqrt(share * (1 - share) * (1 / total[0] + 1 / total[1]))
    found = sums.where(
        (F.col("toxic") >= MIN_TIMES)
        & (in_toxic >= MIN_RATIO * (F.col("ordinary") + 1) / total[1])
        & (in_toxic - in_ordinary >= MIN_ERRORS * error)
    )
    chosen = begun.where("toxic > 0").join(found.select("start"), "start", "left_semi").select("word", "toxic").distinct()
    return {r["word"]: r["toxic"] for r in chosen.orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).collect()}


def _sampled_windows(texts: DataFrame) -> list[bytes]:
    """Up to SAMPLE_WINDOWS distinct windows, chosen by a hash of their words."""

    def run(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        for _, rows in batches:
            yield [[window for text in rows for window in text_windows(text)]]

    fields = [StructField("window", BinaryType())]
    windows = map_documents(texts, run, fields, id_col="label", text_col="text")
    return [bytes(r["window"]) for r in windows.orderBy(F.xxhash64("window"), "window").limit(SAMPLE_WINDOWS).collect()]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn from up to LABELLED_ROWS documents labelled toxic (1) or ordinary (0).

    Other labels and documents without a text take no part; of several labels
    for one id the greatest counts. Without texts of both kinds every document
    gets the same score, about the share of toxic ones (0.01 without any).
    """
    id_, label = F.col(id_col).alias("id"), F.max(label_col).cast("int").alias("label")
    labelled = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_).agg(label)
    chosen = labelled.orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS)
    texts = docs.where(F.col(text_col).isNotNull()).select(id_, F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    texts = checkpointed(texts.withColumn("half", F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2))))
    first, second = texts.where("half = 0"), texts.where("half = 1")
    counts = toxic_words(first)
    distinct = sum(len(word.encode()) + 2 for word in counts)
    toxic = train_dictionary(sample_words(counts), max(512, distinct)) if counts else b""
    ordinary = train_dictionary(_sampled_windows(first.where("label = 0")), ORDINARY_BYTES) if toxic else b""
    rows = _measured(second, ordinary, toxic, id_col="label", text_col="text").toPandas()
    truth = rows["label"].to_numpy(float)
    if not toxic or truth.min(initial=1) == truth.max(initial=0):
        share = (truth.sum() + 0.01) / (len(truth) + 1)
        return ToxicityModel(b"", b"", (0.0,) * len(SAVINGS), (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    return calibrate(np.array(rows["windows"].tolist(), float), truth, ordinary, toxic)


def _measured(docs: DataFrame, ordinary: bytes, toxic: bytes, *, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        for ids, texts in batches:
            yield [ids, [window_savings(text, ordinary, toxic) for text in texts]]

    fields = [id_field(docs, id_col), StructField("windows", ArrayType(LongType()))]
    return map_documents(docs, run, fields, id_col=id_col, text_col=text_col)


def score_documents(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id and ``score``, the probability (0 to 1) that the text is toxic.

    Whole texts are scored, however long. A NULL or empty text has no windows
    and gives no sign of toxic wording. Repeated rows and ids are scored row
    by row; other columns are not read.
    """

    def run(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        for ids, texts in batches:
            windows = [window_savings(text, model.ordinary, model.toxic) for text in texts]
            yield [ids, model.scores(np.array(windows, float).reshape(-1, len(SAVINGS)))]

    fields = [id_field(docs, id_col), StructField("score", DoubleType())]
    return map_documents(docs, run, fields, id_col=id_col, text_col=text_col)
