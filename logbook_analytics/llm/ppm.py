"""Language-model scores of documents: prediction by partial matching, and a word-frequency base.

The model predicts every byte of a text from the five before it, across
words.  The contexts form a trie whose counts come from all training texts.
A byte that its context has seen gets its share of the counts; the rest of
the probability, estimated from the number of distinct bytes seen (escape
method C of Moffat, "Implementing the PPM data compression scheme", 1990),
goes to the next shorter context, in which bytes already tried are excluded.

The trie is a pair of tables as large as the training texts make it.  The
most frequent sequences, a bounded number, go to every task, which scores
nearly all bytes on the spot.  All other sequences are looked up by joins.
The base score treats words the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5
SHARED_CODES = 1 << 21  # most sequences that are sent to every task
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE = "[\\x20\\x09-\\x0D]+"
END = "\n"  # stands for the end of a text among its words; no word holds white space
START = b"\n" * ORDER  # what the first bytes of a text are predicted from
# A word is frequent when it makes up this share of all tokens; at most 1 / share words can.
FREQUENT_SHARE = 1 / 500_000
FREQUENT_CHARS = 64  # longer words are always joined
PIECE = 1 << 21  # bytes handled at once
ROWS = 200  # texts handled at once


def tokens_of(text: str | None) -> list[bytes]:
    """A text's words, A-Z in lower case, divided by ASCII white space, and its end."""
    return [*(text or "").encode().lower().split(), b"\n"]


def _codes(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in parts], np.int64)
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    codes = data.copy()
    for back in range(1, ORDER + 1):
        codes[back:] |= data[:-back] << 8 * back
    due = np.ones(len(data), bool)
    due[((np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER)).ravel()] = False
    return codes[due], np.repeat(owners, sizes)[due]


def predicted(texts: Iterable[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All bytes to predict, about ``PIECE`` at a time: each with the ``ORDER`` before it as one number, and its text's place."""
    parts, owners, held = [], [], 0
    for i, tokens in enumerate(texts):
        framed = START + b" ".join(tokens)
        for at in range(0, len(framed) - ORDER, PIECE):
            parts.append(framed[at:at + PIECE + ORDER])
            owners.append(i)
            held += len(parts[-1])
            if held >= PIECE:
                yield _codes(parts, owners)
                parts, owners, held = [], [], 0
    if parts:
        yield _codes(parts, owners)


def _count_codes(batches):
    for batch in batches:
        for codes, _ in predicted(tokens_of(t.as_py()) for t in batch.column(0)):
            codes.sort()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(codes[starts]), pa.array(np.diff(starts, append=len(codes)))], ["code", "n"])


def _last(code: str, n_bytes: str) -> Column:
    return F.expr(f"{code} & (shiftleft(1L, 8 * ({n_bytes})) - 1)")


def learn(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of the column ``text``, as its nodes and its contexts.

    Nodes are ``k, code, n, chance``: how often a byte follows a context of
    ``k`` bytes, and its probability there; ``code`` holds the bytes of both.
    Contexts are ``k, name, escape``: what the probability in the next shorter
    context is multiplied by for a byte that this one has not seen.
    """
    orders = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("k")
    longest = texts.select("text").mapInArrow(_count_codes, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    nodes = longest.select("code", "n", orders).groupBy("k", _last("code", "k + 1").alias("code")).agg(F.sum("n").alias("n"))
    # A context is followed by 256 different bytes at most, and a sequence extended to the left in as many ways.
    context = "OVER (PARTITION BY k, name)"
    nodes = nodes.withColumn("name", F.shiftright("code", 8)).selectExpr(
        "k", "code", "name", "n", f"n / (sum(n) {context} + count(1) {context}) AS chance",
        f"count(1) {context} / (sum(n) {context} + count(1) {context}) AS unseen").checkpoint(eager=True)
    shorter = nodes.select((F.col("k") + 1).alias("k"), F.col("code").alias("suffix"), F.col("chance").alias("tried"))
    contexts = nodes.withColumn("suffix", _last("code", "k")).join(shorter, ["k", "suffix"], "left").groupBy("k", "name").agg(
        (F.first("unseen") / F.greatest(1 - F.sum(F.coalesce("tried", F.lit(1 / 256))), F.lit(1e-12))).alias("escape"))
    return nodes.drop("name", "unseen"), contexts.checkpoint(eager=True)


def look_up(codes: DataFrame, nodes: DataFrame, contexts: DataFrame) -> DataFrame:
    """``code, log``: the log10 probability of the last byte of each distinct ``code`` after the ones before it."""
    each = codes.select("code", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("k")).select(
        "code", "k", _last("code", "k + 1").alias("part")).withColumn("name", F.shiftright("part", 8))
    nodes, found = nodes.select("k", F.col("code").alias("part"), "chance"), None
    # All codes share the few shortest contexts (65,792 nodes at most), so these are sent to them.
    for some, send in (("k < 2", F.broadcast), ("k >= 2", lambda table: table)):
        met = each.where(some).join(send(nodes.where(some)), ["k", "part"], "left").join(send(contexts.where(some)), ["k", "name"], "left")
        found = met if found is None else found.unionByName(met)
    # A sequence that was seen was seen without its first byte, too: the escapes are those of all longer contexts.
    escapes = F.sum(F.when(F.col("chance").isNull(), F.log10(F.coalesce("escape", F.lit(1.0)))).otherwise(0.0))
    seen = F.max_by(F.log10("chance"), F.when(F.col("chance").isNotNull(), F.col("k")))
    return found.groupBy("code").agg((escapes + F.coalesce(seen, F.lit(float(-np.log10(256))))).alias("log"))


def most_frequent(nodes: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The longest sequences in order with the logarithms of their chances: those above a frequency that ``most`` reach."""
    longest = nodes.where(F.col("k") == ORDER)
    sizes = longest.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
    least, held = None, 0
    for size, count in sizes:
        held += count
        if held > most:
            break
        least = 2**size
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0)
    table = longest.where(F.col("n") >= least).select("code", F.log10("chance").alias("log")).toArrow()
    codes, logs = (c.to_numpy() for c in table.columns)
    order = np.argsort(codes)
    return codes[order], logs[order]


class SharedCodes:
    """The logarithms of the sequences that every task knows.

    Most are found at the slot that their hash names; those that share a slot
    with another one are searched for.
    """

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        self.keys, self.logs = keys, logs
        self.shift = np.uint64(64 - max(1, 4 * len(keys)).bit_length())
        self.slots = np.full(1 << 64 - int(self.shift), -1, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logarithm of each code, 0 where it is not known, and whether it is."""
        if not len(self.keys):
            return np.zeros(len(codes)), np.zeros(len(codes), bool)
        at = self.slots[self._slot(codes)]
        found = self.keys[at] == codes
        others = np.flatnonzero(~found & (at >= 0))
        at[others] = np.minimum(np.searchsorted(self.keys, codes[others]), len(self.keys) - 1)
        found[others] = self.keys[at[others]] == codes[others]
        return np.where(found, self.logs[at], 0.0), found


def words(text: Column | str) -> Column:
    """The words of a text, A-Z in lower case, divided by ASCII white space; NULL has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), WHITE), lambda w: w != "")


def score(docs: DataFrame, training: Column, shared_codes: int = SHARED_CODES) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    The rows of which ``training`` is true teach both models.  Both see a text
    as its words in lower case and one end.  ``score`` is the log10
    probability of the text by the byte model.  ``base_score`` adds up
    ``log10((c + 0.1) / (N + 0.1 (V + 1)))`` over the words and the end, where
    ``c`` counts the token, ``N`` all and ``V`` the distinct tokens in
    training; ``n_known`` counts tokens with ``c > 0``.  A NULL text counts as
    empty.  Without training rows every byte is as likely as any other.
    Rows with the same ``doc_id`` are scored each.  ``shared_codes`` bounds
    what is sent to the tasks and has no effect on the result.
    """
    docs = docs.select("doc_id", "text", training.alias("taught"))
    taught = docs.where("taught")
    counts = taught.select(F.explode(F.array_append(words("text"), F.lit(END))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scale = total + 0.1 * (distinct + 1)
    is_frequent = (F.col("n") >= max(1, total * FREQUENT_SHARE)) & (F.char_length("word") <= FREQUENT_CHARS)
    frequent = {w.encode(): float(np.log10((n + 0.1) / scale)) for w, n in counts.where(is_frequent).collect()}
    nodes, contexts = learn(taught)
    shared = docs.sparkSession.sparkContext.broadcast((*most_frequent(nodes, shared_codes), frequent))

    def scored(batches):
        *longest, base = shared.value
        known = SharedCodes(*longest)
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                texts = [tokens_of(t.as_py()) for t in part.column(1)]
                logs, open_codes, open_texts = np.zeros(len(texts)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for codes, owners in predicted(texts):
                    each, found = known.find(codes)
                    logs += np.bincount(owners, each, len(texts))
                    open_codes.append(codes[~found])
                    open_texts.append(owners[~found])
                bounds = np.searchsorted(np.concatenate(open_texts), np.arange(len(texts) + 1)).astype(np.int32)
                rows = []
                for tokens in texts:
                    bases = np.fromiter(map(base.get, tokens, repeat(np.nan)), np.float64, len(tokens))
                    rare = np.flatnonzero(np.isnan(bases)).tolist()
                    rows.append((len(tokens), len(tokens) - len(rare), np.nansum(bases), [tokens[i].decode() for i in rare]))
                n_tokens, n_known, bases, rare = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(bases, pa.float64()),
                     pa.array(logs), pa.array(rare, pa.list_(pa.string())), pa.ListArray.from_arrays(bounds, np.concatenate(open_codes))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "open"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    partly = docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double, rare array<string>, open array<bigint>",
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    n = F.coalesce("n", F.lit(0))
    of_words = partly.select("row", F.explode("rare").alias("word")).join(counts.where(~is_frequent), "word", "left").groupBy("row").agg(
        F.sum(F.log10((n + 0.1) / F.lit(scale))).alias("more_base"), F.count("n").alias("more_known"))
    left = partly.select("row", F.explode("open").alias("code")).groupBy("row", "code").agg(F.count(F.lit(1)).alias("times"))
    of_bytes = left.join(look_up(left.select("code").distinct(), nodes, contexts), "code").groupBy("row").agg(
        F.sum(F.col("times") * F.col("log")).alias("more_score"))
    plus = lambda column, more, none: (F.col(column) + F.coalesce(more, F.lit(none))).alias(column)
    return partly.drop("rare", "open").join(of_words, "row", "left").join(of_bytes, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known", 0), F.lit(total).cast("bigint").alias("train_tokens"),
        plus("base_score", "more_base", 0.0), plus("score", "more_score", 0.0))
