"""Corpus operators on small tables that the tests build, compared with plain versions."""

import ipaddress
import math
import re
import struct
import textwrap
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import context_tree, licences, line_spread, packing, passages, pseudonyms, records, rules, secrets, simhash
from fleetlake.llm.licence_texts import LICENCE_TEXTS, PERMISSION
from fleetlake.llm.queries import tokenizer

SCHEMA = "doc_id long, text string, source string, n long, code string, line string"
WORDS = "the ship left harbour at dawn while gulls circled over grey water and nobody waved from the pier".split()


def prose(seed: int, size: int = 120) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{'' if i % 3 else i * seed % 97}" for i in random.integers(0, len(WORDS), size))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty and blank texts, a very long one, repeated rows and ids, columns named like results."""
    rows = [(i, prose(i), f"site{i % 4}") for i in range(30)]
    rows += [(40, prose(3), "site1"), (41, prose(3) + " end", None), (42, None, "site2"), (43, "", None), (44, " \n\t ", "site0")]
    rows += [(None, "no id here", "site0"), (None, None, None), (45, prose(5, 30_000), "site3"), (46, "Émile\x1c über", "site1")]
    rows += [(7, prose(7), "site3")] * 2
    return spark.createDataFrame([(*row, 1, "x", "y") for row in rows], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def marked(spark, docs):
    """Besides, texts with added tokens, apostrophes, combining marks and unusual digits."""
    rows = [(47, "a <|endoftext|> b <|STARTOFTEXT|>"), (48, "It's 'said ''so, İzmir e\u0301té x² 12³\n\n  Größe")]
    return docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))


def texts(docs):
    return [(row["doc_id"], row["text"] or "") for row in docs.collect()]


def plain_ids(name: str, text: str) -> list[int]:
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer(name))
    return [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_token_records_round_trip(spark, marked, empty, tmp_path):
    folder = f"file://{tmp_path}/records"
    records.write_token_records(marked, folder, tokenizer("byte_bpe_50k.json"))
    index = records.read_index(spark, folder)
    rows = records.read_token_records(index.orderBy(F.rand(1)), folder).collect()
    read = sorted((r["doc_id"] or -1, np.frombuffer(r["token_ids"], "<u4").tolist()) for r in rows)
    assert read == sorted((doc or -1, plain_ids("byte_bpe_50k.json", text)) for doc, text in texts(marked))
    by_start = sorted(rows, key=lambda r: r["start"])
    assert [r["doc_id"] or -1 for r in by_start] == sorted(r["doc_id"] or -1 for r in rows)
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(by_start, by_start[1:], strict=False))
    records.write_token_records(empty, folder + "-empty", tokenizer("byte_bpe_50k.json"))
    assert records.read_index(spark, folder + "-empty").count() == 0


def test_damaged_record_is_noticed():
    record = records.frame(b"abcd")
    assert records.payload_of(record) == b"abcd" and struct.unpack_from("<Q", record)[0] == 4
    for at in (0, 9, 13, len(record) - 1):
        with pytest.raises(ValueError):
            records.payload_of(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])
    with pytest.raises(ValueError):
        records.payload_of(record[:5])


def test_packing_places_every_id_once(marked, empty):
    rows = packing.pack_documents(marked, tokenizer("word_bpe_49k.json"), capacity=256).collect()
    sequences: dict = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        assert len(row["token_ids"]) == 4 * row["length"]
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert sum(r["length"] for r in rows) == sum(len(plain_ids("word_bpe_49k.json", text)) for _, text in texts(marked))
    for doc, text in texts(marked):
        if doc is not None and doc != 7:  # several rows have these ids
            ids = b"".join(r["token_ids"] for r in sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"]))
            assert np.frombuffer(ids, "<u4").tolist() == plain_ids("word_bpe_49k.json", text)
    assert packing.pack_documents(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_little_of_the_sequences_is_padding(spark):
    docs = spark.createDataFrame([(i, prose(i, 20 + i * 37 % 900)) for i in range(2000)], "doc_id long, text string")
    rows = packing.pack_documents(docs.coalesce(1), tokenizer("word_bpe_49k.json")).toPandas()
    assert rows["length"].sum() > 0.95 * 4096 * rows["sequence_id"].nunique()


def test_very_short_rests_share_items():
    items = packing.join_short([1] * 1000 + [300, 1, 300], 256)
    assert np.bincount(items).tolist() == [256, 256, 256, 233, 1, 1] and items[-3:].tolist() == [4, 3, 5]


def test_windows_are_added_when_one_is_too_full():
    sizes = np.array([60] * 7)
    window = packing.fill_windows(sizes, 100)
    assert sorted(window) == list(range(7))
    even = np.bincount(packing.difference(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])
    assert sorted(even) == [14, 16]


def test_fingerprints_and_groups(docs, empty):
    def plain(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicates(docs).collect()
    own = [(doc, plain(text)) for doc, text in texts(docs) if doc != 46]
    assert sorted((r["doc_id"] or -1, r["fingerprint"] % 2**64) for r in rows if r["doc_id"] != 46) == sorted((d or -1, f) for d, f in own)
    component = {r["doc_id"]: r["component_id"] for r in rows}
    for doc, code in own:
        for other, second in own:
            if doc is not None and other is not None and (code ^ second).bit_count() <= 4:
                assert component[doc] == component[other] <= doc
    assert component[40] == 3 and component[43] == component[44] == 42
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block", [4, 2048])
def test_crowded_groups_lose_no_link(spark, monkeypatch, block):
    """Chains of fingerprints around a few centres, negative ones too, with tiny blocks and usual ones."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    random = np.random.default_rng(5)
    codes = set()
    for centre in random.integers(-(2**63), 2**63 - 1, 6):
        for _ in range(25):
            codes.add(int(centre))
            centre ^= np.int64(1) << np.int64(random.integers(0, 63))
            centre ^= np.int64(1) << np.int64(random.integers(0, 63))
    table = spark.createDataFrame([(c,) for c in codes], "code long")
    parts = simhash.plan_parts(*simhash.bit_statistics(table), 4)
    assert sum(part.allowance + 1 for part in parts) == 5
    links = [tuple(link) for link in simhash.close_links(table, parts, 4).collect()]
    found = {c: c for c in codes}

    def top(code: int) -> int:
        while found[code] != code:
            code = found[code]
        return code

    for a, b in links:
        assert ((a ^ b) % 2**64).bit_count() <= 4
        found[top(a)] = top(b)
    assert all(top(a) == top(b) for a in codes for b in codes if ((a ^ b) % 2**64).bit_count() <= 4)


def test_benchmark_passages(spark, docs, empty):
    words = prose(2).split()
    items = [(1, " ".join(words[5:20]).upper()), (2, "Émile über"), (3, None), (None, "no id here"), (5, " ".join(words[12:24]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in passages.find_passages(docs, benchmark).collect()}
    assert found[2]["items"] == ["1", "5"] and found[2]["spans"] == [5, 24] and found[2]["n_hit"] == 19
    assert found[46]["items"] == ["2"] and found[46]["n_words"] == 2
    assert found[42]["n_words"] == 0
    clean = passages.without_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3
    assert passages.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert passages.find_passages(empty, benchmark).count() == 0


def test_large_benchmarks_are_searched_in_parts(spark, docs, monkeypatch):
    items = [(i, " ".join(prose(i).split()[i : i + 14])) for i in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    clean = sorted(passages.without_passages(docs, benchmark).collect(), key=str)
    whole = sorted(passages.find_passages(docs, benchmark).collect(), key=str)
    monkeypatch.setattr(passages, "WORDS_PER_PASS", 100)
    assert sorted(passages.find_passages(docs, benchmark).collect(), key=str) == whole
    assert sorted(passages.without_passages(docs, benchmark).collect(), key=str) == clean
    assert sum(bool(row["items"]) for row in whole) >= 20 and len(clean) == sum(not row["n_hit"] for row in whole)


def test_passages_equal_a_plain_search(spark, docs):
    """Every window of every item compared at every word; one item has no id."""
    items = [(i, " ".join(prose(i).split()[i : i + 8 + i % 5])) for i in range(25)] + [(None, " ".join(prose(9).split()[60:75]))]

    def words(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))

    expected = []
    for doc, text in texts(docs):
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            parts = words(passage)
            size = min(10, len(parts))
            windows = {tuple(parts[at : at + size]) for at in range(len(parts) - size + 1)}
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    names |= {str(item)} - {"None"}
        expected.append((doc, len(own), len(hit), sorted(names)))
    found = passages.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found), key=str) == sorted(expected, key=str)


def test_quality_rules(spark, docs, empty):
    poor = [(100 + i, " ".join(w + "###" for w in prose(i).split()), "site0", 1, "x", "y") for i in range(20)]
    mixed = docs.union(spark.createDataFrame(poor, SCHEMA))
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(10)] + [(5, None)], "doc_id long, quality int")
    forest = rules.fit_forest(mixed, labels)
    judged = rules.judge_documents(mixed, forest).collect()
    kept = {r["doc_id"]: r["kept"] for r in judged}
    assert not any(kept[100 + i] for i in range(20)) and sum(kept[i] for i in range(30)) >= 28
    assert not kept[42] and not kept[None]
    good = rules.good_documents(mixed, forest)
    assert good.columns == docs.columns and good.count() == sum(r["kept"] for r in judged)
    assert rules.judge_documents(empty, rules.fit_forest(empty, labels)).count() == 0
    assert rules.repeated_words(b"a b c d e f g h x a b c d e f g h".split()) == 16
    assert rules.repeated_words([b"a"] * 9) == 9 and rules.repeated_words([b"a"] * 8) == 0


def test_boilerplate_lines(spark, docs, empty):
    notice = "All pages of this site use small files."
    rows = [(200 + i, f"{prose(i)}\n  {notice} \nshort", f"s{i % 12}", 1, "x", "y") for i in range(24)]
    rows += [(300 + i, f"Only nine sites have this line here.\n{i}", f"s{i % 9}", 1, "x", "y") for i in range(18)]
    mixed = docs.union(spark.createDataFrame(rows, SCHEMA))
    cut = line_spread.remove_boilerplate(mixed)
    assert cut.columns == docs.columns and cut.count() == mixed.count()
    clashing = mixed.withColumns({name: F.lit(name) for name in ("row", "id", "doc", "boilerplate")})
    again = line_spread.remove_boilerplate(clashing)
    assert again.columns == clashing.columns and again.where("row = 'row' and doc = 'doc'").select(docs.columns).exceptAll(cut).count() == 0
    text = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert notice in text[200] and text[201] == prose(1) and "short" in text[200]
    assert text[305] == "Only nine sites have this line here.\n5" and text[42] is None and text[44] == " \n\t "
    assert line_spread.remove_boilerplate(empty).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    """Repeated and missing ids: copies go, rows that only share their id stay."""
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(1)), (2, prose(2)), (None, prose(2)), (None, prose(3)), (None, prose(4)), (None, prose(4))]
    rows += [(5, prose(5)), (6, prose(5)), (6, prose(6))]
    rows = [(*row, "a", "b") for row in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, row string, doc string").repartition(3)
    kept = corpus_pipeline.near_duplicates(spark, table, "")
    expected = [(1, prose(1)), (2, prose(2)), (None, prose(3)), (None, prose(4)), (5, prose(5)), (6, prose(6))]
    expected = [(*row, "a", "b") for row in expected]
    assert kept.columns == table.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_context_tree_is_a_distribution(docs, empty, spark):
    rows = context_tree.score_documents(docs, F.col("doc_id") % 5 == 1).collect()
    by = {r["doc_id"]: r for r in rows}
    assert by[43]["n_tokens"] == 1 and by[None]["n_tokens"] == 5 and by[7]["n_tokens"] == 3 * 121
    assert by[11]["bits_per_byte"] < by[46]["bits_per_byte"]
    counted = spark.createDataFrame([(0x202000 | b, 4 if b == 97 else 2 * (b == 10)) for b in range(256)], "code long, n long")
    costs = {row["code"]: row["cost"] for row in context_tree.spelling_costs(counted, depth=2).collect()}
    first = [cost for code, cost in costs.items() if code >> 8 == 0x2020]
    assert len(first) == 256 and math.isclose(sum(10**cost for cost in first), 1, rel_tol=1e-9)
    assert context_tree.score_documents(empty, F.lit(False)).count() == 0


def test_pairs_of_many_texts_are_priced_together(monkeypatch):
    """Made-up texts: with bytes above 127, an empty one, and more pairs than are held at a time."""
    monkeypatch.setattr(context_tree, "BLOCK", 100)
    texts = [context_tree.words_of(text.encode()) for text in ["the cat the cat", "", "über the café ÿÿÿÿÿÿÿÿ", "the " * 90]]
    pairs = [np.concatenate(list(context_tree.spellings(words, 6))) for words in texts]
    codes = np.unique(np.concatenate(pairs))[::2]
    costs = -np.arange(1.0, len(codes) + 1)
    price = dict(zip(codes.tolist(), costs.tolist(), strict=True))
    total, others = context_tree.known_costs(texts, 6, codes, costs)
    assert total.tolist() == [sum(price.get(code, 0) for code in of_text.tolist()) for of_text in pairs]
    times = Counter()
    for number, key, n in others:
        times[number, int.from_bytes(key[1:])] += n
    assert times == Counter((number, code) for number, of_text in enumerate(pairs) for code in of_text.tolist() if code not in price)
    nothing, rest = context_tree.known_costs(texts, 6, codes[:0], costs[:0])
    assert not nothing.any() and sum(n for *_, n in rest) == sum(map(len, pairs))


def test_context_tree_learns_which_words_follow(spark):
    """Words in turn: their frequencies say nothing about the next one, the end of the word before does."""
    turns = [(i, " ".join(["red", "green", "blue", "white"][(i + j) % 4] for j in range(200))) for i in range(40)]
    scores = context_tree.score_documents(spark.createDataFrame(turns, "doc_id long, text string"), F.col("doc_id") % 5 == 1)
    assert scores.where("score < 0.5 * base_score").count() == 0


def test_every_byte_sees_six_bytes_before_it(spark):
    text = b"A bc\tdefghijk"
    spelled = b"a bc defghijk \n"
    (codes,) = context_tree.spellings(context_tree.words_of(text), 6)
    padded = b" " * 6 + spelled
    assert [int(code).to_bytes(7, "big") for code in codes] == [padded[at : at + 7] for at in range(len(spelled))]
    # The word before decides the fifth letter, six bytes away.
    coins = np.random.default_rng(1).integers(0, 2, (40, 200)).tolist()
    ends = [(i, " ".join(["a mmmmx", "b mmmmy"][coin] for coin in row)) for i, row in enumerate(coins)]
    scores = context_tree.score_documents(spark.createDataFrame(ends, "doc_id long, text string"), F.col("doc_id") % 5 == 1)
    assert scores.where("score < 0.4 * base_score").count() == 0


def test_licences(spark, docs, empty):
    known = licences.known_digests(spark.createDataFrame([("A", "Use it freely, as authorised.\nNo warranty!"), ("B", "")], "licence string, text string"))
    copies = ["Copyright 2020 Someone\n\nUSE IT FREELY -- as authorized. No\nwarranty", "intro\nuse it freely as authorised no warranty", "use it freely"]
    rows = [(i, text, None, 1, "x", "y") for i, text in enumerate(copies, 500)]
    found = licences.find_licences(docs.union(spark.createDataFrame(rows, SCHEMA)), known)
    assert sorted(tuple(r) for r in found.collect()) == [(500, "A", 0), (501, "A", 2)]
    assert licences.find_licences(empty, known).count() == 0


def test_rare_pairs_are_joined_with_their_costs(docs, monkeypatch):
    """Scores do not depend on how many words and pairs the driver sends to the tasks."""

    def scores() -> dict:
        rows = context_tree.score_documents(docs, F.col("doc_id") % 5 == 1).collect()
        return {r["doc_id"]: (r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in rows}

    sent = scores()
    monkeypatch.setattr(context_tree, "FREQUENT_WORDS", 5)
    monkeypatch.setattr(context_tree, "FREQUENT_PAIRS", 20)
    joined = scores()
    assert joined.keys() == sent.keys() and all(joined[doc] == pytest.approx(sent[doc]) for doc in sent)


def test_whole_licences_are_known(spark):
    known = licences.known_digests(spark.createDataFrame(LICENCE_TEXTS, "licence string, text string"))
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "Unlicense"]
    whole = {name: max((t for n, t in LICENCE_TEXTS if n == name), key=len) for name in names}
    assert all(len(t) > 1000 for t in whole.values())
    whole["MIT"] = "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n" + PERMISSION
    found = licences.find_licences(spark.createDataFrame(list(whole.items()), "doc_id string, text string"), known)
    assert sorted((r["doc_id"], r["licence"]) for r in found.where("line = 0").collect()) == sorted((n, n) for n in whole)


def test_pseudonyms_keep_format_and_links(spark, docs, empty):
    """The personal values are made up for this test."""
    values = ["4111 1111 1111 1111", "2024-02-29", "31/12/1999", "10.0.0.255", "+1 (619) 555-0053", "123-45-6789", "a.b@mail.example.com"]
    same = ["4111111111111112", "2024-02-30", "300.1.1.1", "version 1.2.3.4.5", "", None]
    frame = spark.createDataFrame([(i, v, v) for i, v in enumerate(values + same)], "i int, text string, old string")
    rows = pseudonyms.pseudonymise(frame, "key").orderBy("i").collect()
    shape = lambda text: re.sub(r"\d", "0", text)
    for row in rows[:6]:
        assert row["text"] != row["old"] and (shape(row["text"]) == shape(row["old"]) or row["i"] == 3)
    assert [row["text"] for row in rows[len(values) :]] == same
    assert rows[6]["text"].endswith("@mail.example.com") and rows[6]["text"] != values[6]
    twice = pseudonyms.pseudonymise(spark.createDataFrame([("x 10.0.0.255, 10.0.0.255.",)], "text string"), "key").first()[0]
    assert twice == f"x {rows[3]['text']}, {rows[3]['text']}."
    every = spark.range(1000).select(F.format_string("123-00-%04d", "id").alias("text"))
    assert pseudonyms.pseudonymise(every, "key").distinct().count() == 1000
    assert pseudonyms.pseudonymise(docs, "key").columns == docs.columns and pseudonyms.pseudonymise(empty, "key").count() == 0


def test_values_beside_other_numbers_are_replaced(spark):
    """The personal values are made up for this test."""
    card, address = "4111 1111 1111 1111", "192.168.1.20"
    texts = [f"card {card} 12/28", f"card {card} 123", f"{card} {address}", f"{card} 619 555 0053", "3782 822463 10005 1234", "2024-02-29T10:00:00Z"]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = [row["text"] for row in pseudonyms.pseudonymise(frame, "key").orderBy("i").collect()]
    assert not any(value in text for text in found for value in (card, address, "555 0053", "3782 822463 10005", "2024-02-29"))
    assert found[0].endswith(" 12/28") and found[1].endswith(" 123") and found[5].endswith("T10:00:00Z")
    assert found[0][5:24] == found[1][5:24] == found[2][:19]


def test_assigned_values_are_candidates(spark):
    """The credentials are made up for this test."""
    texts = ["password=Tr0ub4dor&3 is set", 'API_TOKEN = "a b!"', "{'secret': 'x;y'}", "no value here"]
    found = secrets.candidates(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id int, text string, source string"))
    assert sorted(tuple(r)[:3] for r in found.collect()) == [(0, 9, "Tr0ub4dor&3"), (1, 13, "a b!"), (2, 12, "x;y")]


def test_secret_scan_learns_from_findings(spark, docs, empty):
    """The credentials are made up for this test."""
    random = np.random.default_rng(3)
    rows = []
    for i in range(120):
        key = zlib.crc32(bytes([i])).to_bytes(4, "big").hex() * 3
        value = f'token = "{key}"' if i % 2 else f"order {random.integers(10**16, 10**17)} shipped"
        rows.append((600 + i, f"{prose(i, 20)} {value} {prose(i + 1, 20)}", "site1", 1, "x", "y"))
    mixed = docs.union(spark.createDataFrame(rows, SCHEMA))
    found = secrets.candidates(mixed).where("doc_id >= 600")
    findings = found.where("doc_id < 680").select("doc_id", "start", (F.col("doc_id") % 2 == 1).alias("is_secret"))
    model = secrets.fit(mixed, findings)
    judged = secrets.find_secrets(mixed, model).where("doc_id >= 680").collect()
    assert len(judged) == 40
    assert sum(r["is_secret"] == (r["doc_id"] % 2 == 1) for r in judged) >= 38
    assert secrets.find_secrets(empty, model).count() == 0


def test_assignments_are_found_in_linear_time():
    """Neither repeated names nor values, quotes and spaces make a long text slow."""
    for text in ("key" * 400_000, "key=" * 300_000, 'key="' * 250_000, "key " + " " * 1_000_000, "key='\\" * 200_000):
        start = time.perf_counter()
        secrets.spans(text)
        assert time.perf_counter() - start < 1


def test_secret_scan_without_findings_judges_nothing(spark, docs, empty):
    """The credential is made up for this test."""
    for table in (empty, docs.union(spark.createDataFrame([(1, "token=abc", "x", 1, "x", "y")], SCHEMA))):
        findings = secrets.candidates(table).select("doc_id", "start", F.lit(True).alias("is_secret"))
        found = secrets.find_secrets(table, secrets.fit(table, findings)).collect()
        assert [(r["start"], r["length"], r["is_secret"]) for r in found] == ([] if table is empty else [(6, 3, None)])


def test_licences_are_found_whatever_their_line_breaks(spark):
    known = licences.known_digests(spark.createDataFrame(LICENCE_TEXTS, "licence string, text string"))
    texts = dict(enumerate(text for _, text in LICENCE_TEXTS))
    rows = [
        (number, "\n\n".join(textwrap.fill(part, width) for part in re.split(r"\n\s*\n", text)))
        for number, text in texts.items()
        for width in (60, 100)
    ]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string"), known).where("line = 0")
    assert sorted(r["doc_id"] for r in found.collect()) == sorted(number for number, _ in rows)


def test_other_spellings_of_personal_values_are_replaced(spark):
    """The personal values are made up for this test."""
    values = ["12/25/2023", "1990/05/17", "06 12 34 56 78", "+33 6 12 34 56 78", "01.23.45.67.89"]
    addresses = ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8a2e:0370:7334", "fe80::1", "2001:db8:1:2:3:4:5:6"]
    code = ["a::b std::fade 10:11:12", "13/13/2023", "2001:1:2:3:4:5:6:7::", "2001:1:2:3:4:5::6:7:8"]
    frame = spark.createDataFrame([(i, f"({v}), {v}") for i, v in enumerate(values + addresses + code)], "i int, text string")
    found = [row["text"] for row in pseudonyms.pseudonymise(frame, "key").orderBy("i").collect()]
    for value, text in zip(values, found, strict=False):
        first, second = text[1:].split("), ")
        assert first == second != value and re.sub(r"\d", "0", first) == re.sub(r"\d", "0", value)
    assert int(found[0][4:6]) > 12 and found[2][1] == "0" and found[3][1:5] == "+33 "
    new = [text[1:].split("), ")[0] for text in found[len(values) : len(values) + len(addresses)]]
    assert new[0] == new[1] and len(set(new)) == 3 and all(ipaddress.ip_address(text) for text in new)
    assert found[len(values) + len(addresses) :] == [f"({v}), {v}" for v in code]


def test_dates_are_permuted_within_their_spelling(spark):
    """No two dates get the same pseudonym, whichever part comes first."""
    days = spark.range(1500).select(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    late = days.where(F.dayofmonth("day") > 12).select(F.date_format("day", "MM/dd/yyyy").alias("text"))
    every = days.select(F.date_format("day", "dd/MM/yyyy").alias("text")).union(late)
    assert pseudonyms.pseudonymise(every, "key").distinct().count() == every.count()
