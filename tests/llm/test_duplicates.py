"""Near duplicates, repeated lines, document fingerprints and benchmark passages, against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import time
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logbook_analytics.llm import decontamination, line_dedup, multiset_hash, simhash


def words(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]


def test_fingerprint_bits_are_majorities():
    text = " One two\tTWO three one two two "
    tokens = "one two two three one two two".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + 3]), 42) for i in range(5)]
    assert simhash.simhash(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.simhash("One", 3) == xxhash.xxh64_intdigest("one", 42)
    assert simhash.simhash(None, 3) == simhash.simhash(" \n", 3) == 0


def test_close_pairs_are_all_found(spark):
    pick = random.Random(2)
    prints = {0, 1, 3, 1 << 63}
    for _ in range(150):
        base = pick.getrandbits(64)
        prints.add(base)
        for bits in (1, 2, 2, 3):
            base ^= sum(1 << b for b in pick.sample(range(64), bits))
            prints.add(base)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fp bigint"), 2).collect()
    want = {(a, b) for a, b in combinations(sorted(signed), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(random.Random(4), 400))
    rows = [(5, text, "x"), (3, text, "y"), (9, None, "z"), (8, "", None), (7, "short one", "w")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == {3, 8, 7}
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 8, 8: 8, 7: 7}
    assert simhash.keep_first(docs.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]


def test_repeated_lines_match_brute_force(spark):
    pick = random.Random(6)
    base = ["".join(pick.choices("abé ", k=pick.randrange(15, 30))) for _ in range(25)]
    docs = []
    for doc_id in range(60):
        lines = []
        for _ in range(pick.randrange(0, 7)):
            line = pick.choice(base)
            for _ in range(pick.randrange(0, 3)):
                i = pick.randrange(len(line))
                line = line[:i] + pick.choice(["", "x", "ab"]) + line[i + 1:]
            lines.append(pick.choice([line, line, "", " "]))
        docs.append((doc_id, "\n".join(lines)))
    docs.append((60, None))
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("n_removed", F.lit("clash"))
    earlier, want = [], {}
    for doc_id, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            gone = bool(line.strip()) and any(
                line == e or min(len(line), len(e)) >= 20 and one_edit(line, e) for e in earlier)
            if line.strip():
                earlier.append(line)
            if not gone:
                kept.append(line)
        want[doc_id] = None if text is None else "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(table).collect()} == want


def test_lines_with_one_changed_word_are_repeated(spark):
    pick = random.Random(12)
    base = [words(pick, n) for n in (7, 8, 9, 12, 60)]
    lines = [" ".join(line) for line in base]
    for _ in range(120):
        line = list(pick.choice(base))
        for _ in range(pick.randrange(1, 3)):
            i = pick.randrange(len(line))
            line[i:i + pick.randrange(2)] = words(pick, pick.randrange(2))
        lines.append(" ".join(line))
    want = []
    for i, line in enumerate(lines):
        near = lambda e: (one_edit(line, e) or min(len(line.split()), len(e.split())) >= 8 and one_edit(line.split(), e.split()))
        if not any(line == e or near(e) for e in lines[:i]):
            want.append(line)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    kept = line_dedup.dedup_lines(docs).where("text != ''").orderBy("doc_id")
    assert [r.text for r in kept.collect()] == want
    assert 5 < len(want) < 90


def test_fingerprints_add_up(spark):
    rows = [(1, "one. two\nthree"), (2, "three\n\none. two"), (3, "one. two"), (4, "three"), (5, None), (6, ""), (7, "two. one\nthree"), (8, "three")]
    prints = multiset_hash.fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id")
    found = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert found[1] == found[2] != found[7] and found[4] == found[8]
    assert set(found[5]) == set(found[6]) == {0}
    a, b = (F.lit(None) if 0 else F.array(*[F.lit(x).cast("bigint") for x in found[i]]) for i in (3, 4))
    both = spark.range(1).select(multiset_hash.add(a, b), multiset_hash.remove(multiset_hash.add(a, b), b)).first()
    assert both[0] == found[1] and both[1] == found[3]


def test_likeness_follows_the_shared_part(spark):
    pick = random.Random(9)
    lines = [" ".join(words(pick, 12)) for _ in range(40)]
    other = [" ".join(words(pick, 12)) for _ in range(40)]
    rows = [(k, "\n".join(lines[:40 - k] + other[:k])) for k in (0, 10, 20, 40)]
    prints = multiset_hash.fingerprints(spark.createDataFrame(rows, "k int, text string"), "k")
    first = prints.where("k = 0").select(F.col("fingerprint").alias("first"))
    likeness = {r.k: r[1] for r in prints.join(F.broadcast(first)).select(
        "k", multiset_hash.likeness(F.col("first"), F.col("fingerprint"))).collect()}
    assert likeness[0] == 1
    assert all(likeness[k] == pytest.approx(1 - k / 40, abs=0.25) for k in (10, 20, 40))


def test_likeness_after_an_inserted_character(spark):
    pick = random.Random(13)
    text = " ".join(words(pick, 400))
    docs = spark.createDataFrame([(0, text), (1, "x" + text), (2, text[:1000] + " " + text[1000:])], "k int, text string")
    first, *others = [F.array(*[F.lit(x).cast("bigint") for x in r.fingerprint])
                      for r in multiset_hash.fingerprints(docs, "k").orderBy("k").collect()]
    assert all(spark.range(1).select(multiset_hash.likeness(first, other)).first()[0] > 0.9 for other in others)


def test_likeness_of_long_repetitive_texts(spark):
    pick = random.Random(10)
    text = " ".join(words(pick, 500)) + "."
    edited = text.replace(text[1200:1205], "other", 1)
    docs = spark.createDataFrame([(0, text), (1, edited)], "k int, text string").withColumn("text", F.repeat("text", F.lit(1000)))
    a, b = (r.fingerprint for r in multiset_hash.fingerprints(docs, "k").orderBy("k").collect())
    columns = [F.array(*[F.lit(x).cast("bigint") for x in numbers]) for numbers in (a, b)]
    assert a != b
    assert spark.range(1).select(multiset_hash.likeness(*columns)).first()[0] > 0.9


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    pick = random.Random(8)
    items = [(i, " ".join(words(pick, 30))) for i in range(20)] + [(90, None), (91, ""), (92, "too short")]
    docs, leaks = [], set()
    for doc_id in range(80):
        text = words(pick, 150)
        if doc_id % 4 == 0:
            passage = items[doc_id // 4][1].upper().split()
            for i in pick.sample(range(30), 3):
                passage[i] = "replaced"
            text[70:70] = passage
            leaks.add(doc_id)
        docs.append((doc_id, ", ".join(text)))
    docs += [(100, None), (101, "")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.overlaps(table, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d, d // 4) for d in leaks}
    assert {r.doc_id for r in decontamination.drop_contaminated(table, benchmark).collect()} == {d for d, _ in docs} - leaks
    assert decontamination.drop_contaminated(table, benchmark.limit(0)).count() == len(docs)


def test_overlaps_equal_trying_every_alignment():
    pick = random.Random(14)
    vocabulary = [w.encode() for w in words(pick, 3000)]
    items = [(i, pick.choices(vocabulary, k=n)) for i, n in enumerate([12, 13, 15, 20, 25, 50] * 5)]
    passages = decontamination.Passages(items)
    found = wanted = 0
    for trial in range(400):
        name, passage = pick.choice(items)
        text = list(passage)
        replaced = range(pick.randrange(5), len(text), 5) if trial % 2 else pick.sample(range(len(text)), len(text) // 5)
        for i in replaced:
            text[i] = b"replaced"
        text = pick.choices(vocabulary, k=30) + text + pick.choices(vocabulary, k=30)
        best = 0
        for shift in range(-len(passage) + 1, len(text)):
            first, last = max(0, -shift), min(len(passage), len(text) - shift)
            same = np.array([passage[i] == text[i + shift] for i in range(first, last)])
            start, end = decontamination.best_run(same)
            if end - start >= 12 and same[start:end].sum() >= 0.8 * (end - start):
                best = max(best, end - start)
        hits = [hit for hit in passages.overlaps(text, 12, 0.8) if hit[0] == name]
        assert best or not hits
        wanted, found = wanted + bool(best), found + bool(best and hits)
    assert wanted > 150 and found >= 0.99 * wanted


def test_lines_of_rows_that_share_a_doc_id(spark):
    repeated, own = "a line that both of them hold in full", "a line that nobody else has at all, ever"
    rows = [(1, repeated), (2, f"{own}\n{repeated}"), (2, f"{repeated}\nand {own[:20]}"), (None, f"x\n{repeated}"), (3, "x"), (3, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((str(r.doc_id), r.text) for r in line_dedup.dedup_lines(docs).collect())
    # A row without an id comes first; equal rows are one document.
    assert got == sorted([("None", f"x\n{repeated}"), ("1", ""), ("2", own), ("2", f"and {own[:20]}"), ("3", ""), ("3", "")])
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_keys_of_a_long_line_take_time_in_proportion_to_it(spark):
    letters = "".join(chr(0x4E00 + i) for i in range(20_000))
    table = spark.createDataFrame([(letters,), ("aab",)], "line string")
    started = time.monotonic()
    assert sorted(r.n for r in table.select(F.size(line_dedup._variants(F.col("line"))).alias("n")).collect()) == [3, 20_001]
    assert time.monotonic() - started < 10
