"""Repeated passages, importance resampling and lexical search, against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from logbook_analytics.llm import lexical_search, repeated_bytes, resampling


def sentence(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choices("aeiotnsrhé", k=pick.randrange(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def passages() -> list[tuple[int, str | None]]:
    """Documents that share passages of all lengths: copies, edited copies, parts, repetitions and odd texts."""
    pick = random.Random(21)
    base = [sentence(pick, 120) for _ in range(6)]
    texts = [None, "", "short", "a" * 700, "a" * 199, "ab" * 300, base[0], base[0], base[1] + base[1]]
    for _ in range(60):
        text = pick.choice(base)
        for _ in range(pick.randrange(3)):
            i = pick.randrange(len(text))
            text = text[:i] + pick.choice(["x", "", "other words"]) + text[i + pick.randrange(3):]
        a = pick.randrange(len(text) - 150)
        part = text[a:a + pick.choice([150, 198, 199, 200, 201, 260, 900])]
        texts.append(sentence(pick, 30) + pick.choice([part, text, part + part]) + sentence(pick, pick.randrange(30)))
    texts += [sentence(pick, 60) for _ in range(10)]
    return list(enumerate(texts))


def brute_force(texts: list[str | None], width: int) -> list[tuple[bytes, int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    results = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if seen[d[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        results.append((bytes(b for b, g in zip(d, gone) if not g), len(re.findall(b"\1+", gone))))
    return results


@pytest.mark.parametrize("width, families_a_task", [(200, 20_000), (200, 1), (60, 20_000)])
def test_repeated_passages_match_brute_force(spark, passages, monkeypatch, width, families_a_task):
    monkeypatch.setattr(repeated_bytes, "FAMILIES_A_TASK", families_a_task)
    docs = spark.createDataFrame(passages, "doc_id bigint, text string").repartition(5).withColumn("kept", F.lit("clash"))
    got = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in repeated_bytes.remove_repeated(docs, width).collect()}
    want = brute_force([t for _, t in passages], width)
    assert got == dict(enumerate(want))
    assert sum(n for _, n in want) > 50


def test_long_texts_are_cut_alike_wherever_they_lie(spark, monkeypatch):
    pick = random.Random(5)
    shared = sentence(pick, 30_000)
    texts = [shared, "before " + shared + " after", sentence(pick, 20_000), shared[500:90_000]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    kept = {r.doc_id: bytes(r.kept).decode() for r in repeated_bytes.remove_repeated(docs).collect()}
    assert kept == {0: "", 1: "before  after", 2: texts[2], 3: ""}


def test_rows_without_an_id_and_repeated_rows(spark):
    text = sentence(random.Random(7), 100)
    docs = spark.createDataFrame([(None, text), (None, "x"), (4, text), (4, "y"), (4, "y")], "doc_id bigint, text string")
    rows = [(r.doc_id, bytes(r.kept)) for r in repeated_bytes.remove_repeated(docs).collect()]
    assert sorted(rows, key=str) == sorted([(None, b""), (None, b"x"), (4, b""), (4, b"y"), (4, b"y")], key=str)
    assert repeated_bytes.remove_repeated(docs.limit(0)).count() == 0


WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.fixture(scope="module")
def library() -> tuple[list, list]:
    pick = random.Random(3)
    docs = [(i, sentence(pick, pick.randrange(1, 60))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "--- !"), (203, "Éİx ABC\x85abc 9"), (204, docs[5][1]), (205, docs[5][1])]
    items = [(i, " ".join(pick.choice(docs)[1].split()[:8]) if i < 12 else sentence(pick, 3)) for i in range(14)]
    return docs, items + [(20, None), (21, ""), (22, "abc ABC abc")]


@pytest.mark.parametrize("max_words", [1, 2])
def test_importance_ranks_match_a_plain_version(spark, library, max_words):
    docs, items = library

    def buckets(text):
        ws = words_of(text)
        runs = [" ".join(ws[i:i + n]) for n in range(1, max_words + 1) for i in range(len(ws) - n + 1)]
        return [crc32(r.encode()) % 500 for r in runs]

    s, t = (Counter(b for _, text in rows for b in buckets(text)) for rows in (docs, items))
    n_s, n_t = s.total(), t.total()
    want, eligible = {}, []
    for doc_id, text in docs:
        found = buckets(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 500) / ((s[b] + 1) * (n_t + 500)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[doc_id] = [len(found), weight, score, None]
        if len(words_of(text)) >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[:30 * len(eligible) // 100], 1):
        want[doc_id][3] = rank
    tables = [spark.createDataFrame(rows, f"{key} bigint, text string").withColumn("weight", F.lit("clash"))
              for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    settings = dict(percent=30, max_words=max_words, n_buckets=500)
    got = {r.doc_id: [r.n_features, r.weight, r.score, r.rank]
           for r in resampling.importance_ranks(*tables, **settings).collect()}
    assert got == want
    drawn = resampling.resample(*tables, **settings)
    assert {r.doc_id for r in drawn.collect()} == {d for d, w in want.items() if w[3]} and drawn.columns == tables[0].columns
    assert resampling.importance_ranks(tables[0].limit(0), tables[1]).count() == 0
    assert resampling.importance_ranks(tables[0], tables[1].limit(0)).count() == len(docs)


@pytest.mark.parametrize("max_cells", [1 << 24, 40])
def test_search_matches_scoring_every_document(spark, library, monkeypatch, max_cells):
    monkeypatch.setattr(lexical_search, "MAX_CELLS", max_cells)
    docs, items = library
    found = {d: Counter(words_of(t)) for d, t in docs}
    n = sum(1 for c in found.values() if c)
    total = sum(c.total() for c in found.values())
    df = Counter(w for c in found.values() for w in c)
    want = set()
    for item_id, text in items:
        scores = []
        for doc_id, counts in found.items():
            m = 75 + 25 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * (10**9 * counts[w] // (1000 * counts[w] + 12 * m)) for w in words_of(text))
            if score > 0:
                scores.append((-score, doc_id))
        want |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:5], 1)}
    documents = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4).withColumn("score", F.lit("clash"))
    queries = spark.createDataFrame(items + items[:3], "item_id bigint, text string")
    got = lexical_search.search(documents, queries, k=5).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert lexical_search.search(documents.limit(0), queries).count() == 0
    assert lexical_search.search(documents, queries.limit(0)).count() == 0
