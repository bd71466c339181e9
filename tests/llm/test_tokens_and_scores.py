"""Tokenisation, language-model scores and toxicity grades.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece as library
import xxhash
from pyspark.sql import functions as F

from logbook_analytics.llm import ppm, sentencepiece, toxicity

TEXTS = [None, "", " ", "a", "Hello  world\n\n tabs\tand ▁ marks", "né à l'été, 東京 😀 \0 end ", "x" * 3000, "ab " * 2000, "unbelievable internationalisation"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")


def test_tokens_without_dropout_are_the_model_s_own(texts):
    model = sentencepiece.default_model()
    own = library.SentencePieceProcessor(model_file=model)
    for text, ids in texts.select("text", sentencepiece.encode("text", "doc_id", model, dropout=0.0)).collect():
        if text is None:
            assert ids is None
        elif "▁" not in text and "\0" not in text:  # the library reads a written space mark as a space
            assert ids == own.encode(text)


def test_every_segmentation_decodes_to_the_text(texts):
    model = sentencepiece.default_model()
    seen = set()
    for seed in range(3):
        ids = sentencepiece.encode("text", "doc_id", model, dropout=0.3, seed=seed)
        rows = texts.select("text", ids.alias("ids")).select("text", "ids", sentencepiece.decode("ids", model)).collect()
        assert all(text == back for text, _, back in rows)
        seen.add(tuple(rows[-1][1]))
    assert len(seen) == 3


def test_each_occurrence_of_a_word_is_segmented_on_its_own():
    tool = sentencepiece.Segmenter(sentencepiece.default_model(), 0.1, 0)
    word = "internationalisation"
    ids = np.frombuffer(tool.encode(" ".join([word] * 300), "1"), np.int32).tolist()
    starts = [i for i, token in enumerate(ids) if tool.bytes_of[token].startswith(b" ")] + [len(ids)]
    assert len(starts) == 301
    assert len({tuple(ids[a:b]) for a, b in zip(starts, starts[1:])}) > 20
    assert tool.decode(ids) == " ".join([word] * 300)


def test_remembered_words_equal_segmenting_every_word_anew():
    letters = random.Random(4)
    vocabulary = ["".join(letters.choices("theraiondsl", k=letters.randrange(1, 15))) for _ in range(50)] + ["x" * 60, "internationalisation"]
    for most in (5, 100_000):
        tool = sentencepiece.Segmenter(sentencepiece.default_model(), 0.3, 7, most)
        for key in range(30):
            text = " ".join(letters.choices(vocabulary, k=80))
            anew = b"".join(tool.segment(chunk, xxhash.xxh32_intdigest(f"7/{key}/{i}"))[0] for i, chunk in enumerate(tool.chunks(" " + text)))
            assert tool.encode(text, str(key)) == anew


def test_usual_words_are_segmented_together(monkeypatch):
    tool = sentencepiece.Segmenter(sentencepiece.default_model(), 0.3, 0)
    text = "every word of a usual text, however often it occurs, " * 50
    monkeypatch.setattr(tool, "segment", None)  # splits a single word
    ids = np.frombuffer(tool.encode(text, "1"), np.int32)
    assert tool.decode(ids.tolist()) == text


def test_long_and_short_runs_merge_alike(monkeypatch):
    tool = sentencepiece.Segmenter(sentencepiece.default_model(), 0.3, 0, 1)
    letters = random.Random(3)
    words = [" " + "".join(letters.choice("theraion▁é ") for _ in range(letters.randrange(1, 30))) for _ in range(500)]
    short = [tool.split(w, "k") for w in words]
    monkeypatch.setattr(sentencepiece, "FEW", 0)
    assert [tool.split(w, "k") for w in words] == short


def plain_log(taught: list[bytes], context: bytes, byte: int) -> float:
    """The log10 probability of a byte, counted anew for every context."""
    def chances(context: bytes) -> dict[int, float]:
        n = Counter(t[i + len(context)] for t in taught for i in range(ppm.ORDER - len(context), len(t) - len(context))
                    if t.startswith(context, i))
        weight = sum(n.values()) + len(n)
        shorter = chances(context[1:]) if context else dict.fromkeys(range(256), 1 / 256)
        if not n:
            return shorter
        escape = len(n) / weight / (1 - sum(shorter[b] for b in n))
        return {b: n[b] / weight if b in n else escape * shorter[b] for b in range(256)}

    return np.log10(chances(context)[byte])


def test_byte_scores_match_a_plain_count(spark):
    texts = ["the cat sat on the mat", "The  cat\nate", None, "then the thin hat é", "the hat sat", "zebra cat \u00e9\u00e9", "mat the on sat cat the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    framed = [ppm.START + b" ".join(ppm.tokens_of(t)) for t in texts]
    want = {i: sum(plain_log(framed[:4], f[j - ppm.ORDER:j], f[j]) for j in range(ppm.ORDER, len(f))) for i, f in enumerate(framed)}
    for shared in (0, 10, ppm.SHARED_CODES):  # whatever is sent to the tasks, rare sequences count in full
        got = {r.doc_id: r.score for r in ppm.score(docs, F.col("doc_id") < 4, shared).collect()}
        assert got == pytest.approx(want)
    assert got[0] > got[6]  # the same words in another order


def test_probabilities_of_the_next_byte_add_up_to_one(spark):
    trie = ppm.learn(spark.createDataFrame([("then the there",), ("th\u00e9 the",)], "text string"))
    contexts = [b"\n\n\n\n\n", b"n the", b"zzzzz", b"xxthe", b" ther"]
    codes = [(int.from_bytes(c + bytes([b])),) for c in contexts for b in range(256)]
    logs = {r.code: r.log for r in ppm.look_up(spark.createDataFrame(codes, "code bigint"), *trie).collect()}
    for c in contexts:
        assert sum(10 ** logs[int.from_bytes(c + bytes([b]))] for b in range(256)) == pytest.approx(1), c


def test_long_texts_are_read_in_pieces(monkeypatch):
    texts = [ppm.tokens_of(t) for t in ("ab cd " * 30, None, "x" * 50, "end")]
    whole = [np.concatenate(c) for c in zip(*ppm.predicted(texts))]
    monkeypatch.setattr(ppm, "PIECE", 7)
    assert all((a == np.concatenate(b)).all() for a, b in zip(whole, zip(*ppm.predicted(texts))))


def test_scores_match_a_count_by_hand(spark):
    docs = [(i, t) for i, t in enumerate(["the cat sat", "The  dog\nsat", None, "", "a bird sat on the cat"])]
    rows = ppm.score(spark.createDataFrame(docs, "doc_id bigint, text string"), F.col("doc_id") < 3).collect()
    tokens = {i: (t or "").lower().split() + [ppm.END] for i, t in docs}
    counts = Counter(w for i in range(3) for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == 5
    for r in rows:
        mine = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(w in counts for w in mine), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in mine))
        assert r.score < 0


def test_scores_of_untaught_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id bigint, text string")
    assert [round(r.score, 3) for r in ppm.score(docs, F.lit(False)).orderBy("doc_id").collect()] == [
        round(-4 * np.log10(256), 3), round(-np.log10(256), 3)]
    assert ppm.score(docs.limit(0), F.lit(True)).count() == 0


def test_toxicity_on_texts_it_has_not_seen(spark):
    pick = random.Random(1)
    plain = [f"w{i}" for i in range(400)]

    def text(toxic: int) -> str:
        words = pick.choices(plain, k=pick.randrange(20, 200))
        for _ in range(toxic * pick.randrange(1, 4)):
            words.insert(pick.randrange(len(words)), pick.choice(["blarg", "Snorf!", "grumpels"]))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn(table.select("doc_id", "text"), table.where("doc_id < 800").select("doc_id", "toxic"))
    graded = toxicity.grade_documents(table.drop("toxic"), model).join(table.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    unseen = graded.where("doc_id >= 800")
    assert unseen.where("toxic != (label = 1)").count() <= 4
    clash = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "blarg blarg", "z")], "doc_id bigint, text string, severity string")
    assert [r.doc_id for r in toxicity.drop_toxic(clash, model).orderBy("doc_id").collect()] == [1, 2]


def test_toxicity_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.drop_toxic(docs, model).count() == 1


def test_copies_teach_once():
    first = " ".join(f"w{i}" for i in range(60))
    assert toxicity.distinct_texts([first, first, first.replace("w7 ", "v7 "), "other text here", None, ""]) == [0, 3, 4]
