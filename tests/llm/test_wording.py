"""Operators on the wording of a corpus, compared with brute force on small tables with odd rows."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import divergence, queries, spelling, toxicity
from tests.conftest import data_dir

ASCII_SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SYLLABLES = "ther on sta Über la ré ñu mi qua".split()


def invented(seed: int, words: int) -> str:
    """Made-up words of a few syllables, so that many of them resemble each other."""
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(SYLLABLES, random.integers(1, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts in two languages, with NULLs, repeated rows, long words and columns named like results."""
    rows = [(i, invented(i, 150), f"lang{i % 2}", f"site{i % 3}") for i in range(60)]
    rows += [(60, None, "lang0", "site9"), (61, "", None, None), (None, "staon " * 30, "lang1", None)]
    rows += [(62, "x" * 5000 + " " + "y" * 17, "lang0", "site1"), (3, invented(3, 150), "lang1", "site0")] * 2
    schema = "doc_id long, text string, lang string, source string, n long, word string"
    return spark.createDataFrame([(*row, 1, "w") for row in rows], schema).repartition(3).checkpoint()


def plain_divergence(rows: list, min_docs: int = 10) -> set:
    terms = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
    spread, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        found = terms((text or "").translate(ASCII_SMALL))
        spread[lang or ""].update(set(found))
        counts[lang or ""][source or ""].update(found)
    result = set()
    for lang, sources in counts.items():
        kept = [term for term, n in spread[lang].items() if n >= min_docs]

        def shares(count: Counter, kept=kept) -> dict:
            total = sum(count[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 2) // total for term in kept}

        def f(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        p = {source: shares(count) for source, count in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            pairs = [(-sum(f(p[source][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != source]
            over = [(-f(p[source][t], whole[t]), t.encode(), t) for t in kept if count[t] and p[source][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(over)[:10])):
                result |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(items)}
    return result


COLUMNS = ("lang", "source", "part", "item", "value", "rank")


def test_source_divergence(docs):
    found = divergence.source_divergence(docs).select(*COLUMNS).collect()
    assert sorted(map(tuple, found)) == sorted(plain_divergence(docs.select("text", "lang", "source").collect()))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_source_divergence_of_stored_documents(spark):
    base = f"{data_dir()}/sf0.001"
    rows = queries.table(spark, base, "documents").select("text", "lang", "source").collect()
    assert set(map(tuple, queries.source_divergence(spark, base).select(*COLUMNS).collect())) == plain_divergence(rows)


def test_huge_counts_keep_exact_shares():
    known = divergence.Language(["a", "b"], [4 * 10**15, 10**10], 2)
    shares = known.shares(np.array([[10**15, 10**10], [3 * 10**15, 0]]))
    counts, totals = [10**15, 10**10, 10**15 + 10**10], [4 * 10**15, 10**10, 4 * 10**15 + 10**10]
    assert shares[0].tolist() == [1 + 10**9 * (n + 2) // (total + 4) for n, total in zip(counts, totals, strict=True)]


def plain_variants(texts: list) -> dict:
    words = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]{7,}", (text or "").translate(ASCII_SMALL)))
    words = {word: n for word, n in words.items() if n >= 2}
    near = defaultdict(set)
    for word in words:
        others = {word[:i] + word[i + 1 :] for i in range(len(word))}
        letters = set("".join(words))
        others |= {word[:i] + letter + word[i + 1 :] for i in range(len(word)) for letter in letters}
        for other in (others & words.keys()) - {word}:
            near[word].add(other)
            near[other].add(word)
    form = {}
    for word in near:
        best = min(near[word], key=lambda other: (-words[other], other))
        if words[best] >= 10 * words[word]:
            form[word] = best
    result = {}
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        result[word] = (form.get(word), root, n, len(near[word]), words.get(form.get(word)))
    return result


def test_spelling_variants(spark, docs):
    # Made-up misspellings: chains of forms, ties, and edits at the first, middle and last letter.
    chain = "harbours " * 900 + "harbour " * 80 + "harbou\u00e9 " * 8 + "arbours tharbours harXbours harboursz " * 2
    ties = "stellara " * 30 + "stellarb " * 30 + "stellar " * 3 + "ellarst ellarst"
    texts = [row["text"] for row in docs.select("text").collect()] + [chain, ties, "z" * 300 + " " + "z" * 300]
    found = spelling.spelling_variants(spark.createDataFrame([(text,) for text in texts], "text string").repartition(4)).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == plain_variants(texts)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_words_are_counted_from_one_copy_of_each_text(docs):
    """Only the text itself goes to Python: a second copy would stand in for an id that nobody reads."""
    plan = spelling.word_counts(docs)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    assert not re.search(r"text#\d+ AS id", plan)


def test_toxic_texts_are_found_in_held_out_documents(spark):
    """The insults are made up and stand in one of forty words of the toxic texts."""
    random = np.random.default_rng(5)
    insults = ["blorkhead", "blorkish", "snivelgrub"]
    rows = []
    for i in range(1500):
        words = invented(i, int(random.integers(40, 200))).split()
        for at in range(int(random.integers(0, 20)), len(words), 20) if i % 5 == 0 else ():
            words[at] = str(random.choice(insults))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(table.drop("toxic"), table.where(~held_out).select("doc_id", "toxic"))
    scores = toxicity.score_documents(table, model).join(table, "doc_id").where(held_out).toPandas()
    assert ((scores["score"] >= 0.5) == (scores["toxic"] == 1)).mean() > 0.97
    odd = spark.createDataFrame([(1, None), (1, ""), (None, invented(9, 30_000)), (2, " \n ")], "doc_id long, text string")
    found = toxicity.score_documents(odd, model).collect()
    assert len(found) == 4 and all(0 <= r["score"] < 0.5 for r in found), found


def test_without_labels_nothing_is_toxic(spark, docs):
    labels = spark.createDataFrame([(1, None), (None, 1), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r["score"] for r in toxicity.score_documents(docs, model).collect()}
    assert len(scores) == 1 and max(scores) < 0.5
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_toxicity_scores_of_stored_documents(spark):
    rows = queries.toxicity_scores(spark, f"{data_dir()}/sf0.001").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert all(r["predicted"] == (r["score"] >= 0.5) for r in rows)
