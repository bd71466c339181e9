"""Url filtering, main text, chat formatting and the whole pipeline.  All input is made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logbook_analytics.llm import chat_format, main_text, url_filter


def test_cascade_tells_listed_keys_exactly(spark):
    keys = spark.range(6000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = keys.where(F.xxhash64("key") % 7 == 0)
    cascade = url_filter.build_cascade(keys, listed.union(spark.createDataFrame([("elsewhere",), (None,)], "key string")))
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != (F.xxhash64("key") % 7 == 0)).count() == 0
    none = url_filter.build_cascade(keys, keys.limit(0))
    assert keys.where(none.contains(F.col("key"))).count() == 0


def test_urls_are_judged_by_the_longest_rule_then_the_list(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/15", "ftp://b.com/fr/#t", "http://b.com/x", "http://bad.com", None,
            "no scheme/org/", "http://notorg/", "x://h?u=y://z.org/", "http://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit("clash"))
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/")]
    listed = spark.createDataFrame([("bad.com",), ("b.com",)], "key string")
    got = url_filter.judge_urls(pages, listed, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/15", "example.org/en/1", "block"),
        ("b.com", "/fr/", "com/fr/", "allow"), ("b.com", "/x", None, "block"), ("bad.com", "", None, "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("notorg", "/", None, "allow"), ("h", "", None, "allow"), ("org", "", None, "allow")]


def test_cut_is_the_cheapest_labelling():
    pick = random.Random(1)
    for _ in range(60):
        n = pick.randrange(1, 9)
        gains = [pick.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, pick.uniform(0, 2)) for a in range(n) for b in range(a) if pick.random() < 0.4]

        def cost(labels):
            return sum(abs(g) for g, x in zip(gains, labels) if x != (g > 0)) + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(main_text.cut(gains, edges)) == pytest.approx(min(map(cost, product([False, True], repeat=n))))


def test_main_text_of_a_page(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Winds &amp; tides</h1><p>The  first
    paragraph,<br>with a <b>bold</b> word.</p><script>var a = "<p>no</p>";</script><p>Short.</p></article>
    <section id="comments"><p>A reader's comment, long enough to look like text.</p></section><footer>Imprint</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p")], "page_id int, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_pages(pages).collect()}
    text = "Winds & tides\nThe first paragraph, with a bold word.\nShort."
    assert got[1] == (text, len(text))
    assert got[2] == got[3] == ("", 0) and len(got) == 4
    assert main_text.extract_pages(pages.limit(0)).count() == 0


FORM = [-0.7, 0.7, 1.4, -2.3, 0.2, 0.1]  # plausible weights of a block's form
LONG = "The wind went round to the north in the night, and by the morning the ship had lost two sails, a boat and her cook. "


def test_adverts_and_comments_amid_an_article_go():
    for name in ("ad", "comment"):
        page = f"<article><p>{LONG * 3}</p><p class={name}>{LONG * 2}Buy!</p><p>{LONG}</p></article>"
        assert main_text.main_text(page, FORM) == f"{(LONG * 3).strip()}\n{LONG.strip()}"


def test_the_cut_keeps_a_short_paragraph_that_its_form_would_lose():
    page = f"<div><a href=x>Home</a></div><div><a href=y>Ports</a></div><div><p>{LONG * 3}</p><p>Lost.</p><p>{LONG * 3}</p></div>"
    found = main_text.blocks(page)
    alone = [sum(w * x for w, x in zip(FORM, main_text.features(b))) > 0 for b in found]
    assert alone == [False, False, True, False, True] and not any(b.named for b in found)
    assert main_text.main_text(page, FORM).split("\n") == [b.text for b in found[2:]]


def test_conversations_read_back_as_written(spark):
    odd = ["<|end|>", "<\\|end|>", "a<|", None, "", "<|start|>user<|message|>hi<|end|>", "é😀", "x" * 50_000]
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], odd[(3 * c + t) % len(odd)]) for c in range(6) for t in range(8)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(5)
    messages = table.withColumn("parts", chat_format.text_parts("text"))
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_messages(messages)).collect()}
    for c in range(6):
        mine = [(r or "", t or "") for k, _, r, t in rows if k == c]
        learned = "".join(t for r, t in mine if r == "assistant")
        assert got[c].n_turns == 8 and got[c].loss_chars == len(learned)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_control_strings_over_several_parts_and_rows_without_an_id(spark):
    # Made-up turns that try to end their own turn.
    parts = lambda *texts: [("text", t, None, None) for t in texts]
    rows = [(2**60 + 1, 0, "assistant", parts("a<", "|end|>b<\\", None, "|x")), (None, 0, "user", parts("one")), (None, 1, "assistant", parts("<|", "end|>"))]
    table = spark.createDataFrame(rows, f"conv_id bigint, turn int, role string, parts array<{chat_format.PART}>").coalesce(1)
    formatted = chat_format.format_messages(table)
    assert all(r.formatted.count(chat_format.END) == 1 for r in formatted.collect())
    got = {r.conv_id: (r.n_turns, r.turns_sha256) for r in chat_format.read_back(formatted).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {2**60 + 1: (1, digest("assistant\na<|end|>b<\\|x\n")), None: (2, digest("user\none\nassistant\n<|end|>\n"))}
    assert chat_format.read_back(formatted.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 3), ("audio", None, "b.wav", None)]
    row = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts array<{chat_format.PART}>")
    done = chat_format.format_messages(row).first()
    assert done.formatted == "<|start|>user<|message|>see <\\|image|>" + "<|image|>" * 3 + "<|audio|><|end|>"
    assert [(a.type, a.ref, a.n_tokens, done.formatted[a.start:a.start + 9]) for a in done.attachments] == [
        ("image", "a.png", 3, "<|image|>"), ("audio", "b.wav", 1, "<|audio|>")]


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.7 * docs.count(), name
    done = corpus_pipeline.run(spark, folder)
    assert done.columns == [*docs.columns, "token_ids"]
    assert done.select("doc_id").distinct().count() == done.count()
