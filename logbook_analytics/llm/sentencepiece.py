"""SentencePiece encoding with seeded merge-dropout, and decoding.

A BPE model of the SentencePiece family joins neighbouring pieces, best
merge first.  Merge-dropout (Provilkov et al., "BPE-Dropout", 2020) skips
some merges, so that a model trained on the tokens sees several
segmentations of a word.  Here each candidate merge is skipped when a keyed
hash of the merge falls below the dropout rate.  The hash depends on the
seed, the document's key, the word's place in the text and the merge's place
in the word, so each occurrence is segmented on its own, and never on a
random generator's state, so a task that runs again gives the same tokens.

Text is cut into words and many words are segmented together, with arrays:
each step makes the best merge of every word.  This equals segmenting the
whole text, because no piece of the model spans the places where the text is
cut; ``_chunk_pattern`` checks that for each model.  Equal words are first
segmented once, without dropout.  An occurrence for which none of these merges
is skipped has the same tokens; the others are segmented anew.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how the model writes a space
LETTERS = "A-Za-zÀ-ɏ"
NO_PIECE = "\0"
WORDS_AT_ONCE = 200_000
FEW = 40  # characters; longer words are segmented one by one
# A merge on the agenda is one number: its order, its place in the word and the piece it gives.
PLACE_BITS, PIECE_BITS = 6, 24
SLOT_BITS = 19
NEVER = np.iinfo(np.int64).max


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _chunk_pattern(pieces: list[str]) -> re.Pattern:
    """Where text may be cut without changing its tokens: before spaces and, if the model allows, after letters."""
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        return re.compile(r"(?s).+")
    if any(re.search(f"[{LETTERS}][^{LETTERS}]", p) for p in pieces):
        return re.compile(r" +[^ ]*|[^ ]+")
    return re.compile(f" *[^ {LETTERS}]*[{LETTERS}]+| *[^ {LETTERS}]+| +")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Segmenter:
    """A model's pieces with the rules to split words into them."""

    def __init__(self, model_path: str, dropout: float, seed: int, at_once: int = WORDS_AT_ONCE):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        plain = [i for i in range(size)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        names = [model.id_to_piece(i) for i in plain]
        self.ids = dict(zip(names, plain))
        self.rank = {name: int(-model.get_score(i)) for name, i in zip(names, plain)}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = [b""] * size
        for name, i in self.ids.items():
            self.bytes_of[i] = name.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.chunks = _chunk_pattern(names).findall
        self.limit = int(dropout * 2**32)
        self.seed, self.at_once, self.size = seed, at_once, size

        # The same as arrays: the piece of each character, the rank of each piece, and which two pieces make a third.
        self.letters = np.full(0x110000, -1, np.int32)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
        self.letters[ord(" ")], self.letters[ord(SPACE)] = self.letters[ord(SPACE)], -1
        self.ranks = np.zeros(size, np.int64)
        self.ranks[plain] = list(self.rank.values())
        order = np.unique(self.ranks, return_inverse=True)[1]
        pairs = sorted((self.ids[name[:k]] * (size + 1) + self.ids[name[k:]], i) for name, i in self.ids.items()
                       for k in range(1, len(name)) if name[:k] in self.ids and name[k:] in self.ids)
        self.pairs, joined = np.array([*pairs, (NEVER, 0)], np.int64).T.copy()
        self.merges = order[joined] << (PLACE_BITS + PIECE_BITS) | joined
        # Where a pair stands in ``pairs``, by its hash; the last of them stands for none.
        slots = self._slot(self.pairs[:-1])
        self.place_of = np.full(1 << SLOT_BITS, len(slots), np.int32)
        self.place_of[slots] = np.arange(len(slots))
        self.place_of[np.bincount(slots, minlength=1 << SLOT_BITS) > 1] = -1  # several pairs: to be searched for

    def split(self, chunk: str, key: str) -> bytes:
        """Token ids of one chunk as packed 32-bit integers, with the merges dropped that ``key`` tells."""
        return self._split_all([chunk], np.array([xxhash.xxh32_intdigest(key)], np.uint64))[0].tobytes()

    def segment(self, chunk: str, salt: int | None) -> tuple[bytes, int]:
        """Token ids of one chunk and their number; without a salt no merge is dropped."""
        # A space mark that the text itself holds stays itself: it is written as bytes.
        parts = [SPACE if c == " " else NO_PIECE if c == SPACE else c for c in chunk]
        ids = array("i")
        for start, part in self._merge(parts, salt):
            if (known := self.ids.get(part)) is not None:
                ids.append(known)
            else:
                ids.extend([self.byte_ids[b] for b in chunk[start].encode()])
        return ids.tobytes(), len(ids)

    def _skipped(self, salted):
        """Whether a merge is dropped, by its mark XOR the salt: one number or an array of them."""
        return salted % 0xFFFFFFFB * 0x85EBCA6B % 0xFFFFFFFB < self.limit

    def _merge(self, parts: list[str], salt: int | None):
        """Merge the parts of one word best first, with a heap."""
        last = len(parts)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        rank = self.rank
        agenda = [(rank[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in rank]
        heapq.heapify(agenda)
        while agenda:
            order, i, joined = heapq.heappop(agenda)
            j = after[i]
            if j >= last or not parts[i] or parts[i] + parts[j] != joined:
                continue  # one of the two has been merged since
            if salt is not None and self._skipped(salt ^ (31 * order + i + 1) * 0x9E3779B1 % 2**64):
                continue
            parts[i], parts[j] = joined, ""
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                if (wider := joined + parts[k]) in rank:
                    heapq.heappush(agenda, (rank[wider], i, wider))
            h = before[i]
            if h >= 0 and (wider := parts[h] + joined) in rank:
                heapq.heappush(agenda, (rank[wider], h, wider))
        return ((i, part) for i, part in enumerate(parts) if part)

    @staticmethod
    def _slot(pair: np.ndarray) -> np.ndarray:
        return (pair * 0x9E3779B1 >> 20) & (1 << SLOT_BITS) - 1

    def _agenda(self, left: np.ndarray, right: np.ndarray, place) -> np.ndarray:
        """The merge of each two neighbours as a number, the best one least."""
        pair = left.astype(np.int64) * (self.size + 1) + right
        at = self.place_of[self._slot(pair)]
        if (several := at < 0).any():
            at[several] = np.searchsorted(self.pairs, pair[several])
        return np.where(self.pairs[at] == pair, self.merges[at] | place << PIECE_BITS, NEVER)

    def _merge_alike(self, letters: np.ndarray, salts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge words of one length, a column of ``letters`` each, best first.

        Gives the pieces (-1 where one was merged into the piece before it),
        and the marks of the merges made with their words.
        """
        n, words = letters.shape
        # The last row stands for both ends of a word; no piece joins with it.
        parts = np.vstack([letters, np.full(words, self.size, np.int32)]).ravel()
        after = np.repeat(np.arange(1, n + 2), words)
        before = np.repeat([n, *range(n)], words)
        agenda = np.full((n + 1, words), NEVER)
        agenda[:n - 1] = self._agenda(letters[:-1], letters[1:], np.arange(n - 1)[:, None])
        word, marks, marked = np.arange(words), [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        while True:
            best = agenda.min(axis=0)
            if not (open_ := best < NEVER).all():
                agenda, word, best = agenda[:, open_], word[open_], best[open_]
            if not len(word):
                return parts.reshape(n + 1, words)[:n], np.concatenate(marks), np.concatenate(marked)
            column, w = np.arange(len(word)), word
            i, joined = best >> PIECE_BITS & (1 << PLACE_BITS) - 1, best & (1 << PIECE_BITS) - 1
            mark = (31 * self.ranks[joined] + i + 1).astype(np.uint64) * np.uint64(0x9E3779B1)
            agenda[i, column] = NEVER
            if salts is None:
                marks.append(mark)
                marked.append(w)
            else:
                made = ~self._skipped(salts[w] ^ mark)
                column, w, i, joined = column[made], w[made], i[made], joined[made]
            j = after[i * words + w]
            k, h = after[j * words + w], before[i * words + w]
            parts[i * words + w], parts[j * words + w] = joined, -1
            after[i * words + w], before[k * words + w] = k, i
            agenda[j, column] = NEVER
            agenda[i, column] = self._agenda(joined, parts[k * words + w], i)
            agenda[h, column] = self._agenda(parts[h * words + w], joined, h)

    def _split_all(self, chunks: list[str], salts: np.ndarray | None):
        """Token ids of all chunks in a row and their number per chunk; without salts also the marks and theirs."""
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        letters = self.letters[np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32)]
        starts = np.cumsum(sizes) - sizes
        alone = (np.minimum.reduceat(letters, starts) < 0) | (sizes > FEW)
        found, counts, owners = [np.empty(0, np.int32)], np.zeros(len(chunks), np.int64), [np.empty(0, np.int64)]
        marks, marked = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for size in np.unique(sizes[~alone]).tolist():
            mine = np.flatnonzero((sizes == size) & ~alone)
            parts, mark, word = self._merge_alike(letters[starts[mine] + np.arange(size)[:, None]], None if salts is None else salts[mine])
            kept = parts.T >= 0
            found.append(parts.T[kept])
            counts[mine] = kept.sum(axis=1)
            owners.append(np.repeat(mine, counts[mine]))
            marks.append(mark)
            marked.append(mine[word])
        for i in np.flatnonzero(alone).tolist() if salts is not None or not self.limit else []:
            ids, counts[i] = self.segment(chunks[i], None if salts is None else int(salts[i]))
            found.append(np.frombuffer(ids, np.int32))
            owners.append(np.full(counts[i], i))
        ids = np.concatenate(found)[np.argsort(np.concatenate(owners), kind="stable")]
        marked = np.concatenate(marked)
        return ids, counts, np.concatenate(marks)[np.argsort(marked, kind="stable")], np.bincount(marked, minlength=len(chunks)), alone

    def _encode_chunks(self, chunks: list[str], places: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all chunks in a row and their number per chunk; ``places`` tells occurrences apart."""
        words = list(dict.fromkeys(chunks))
        word = np.fromiter(map(dict(zip(words, range(len(words)))).__getitem__, chunks), np.int64, len(chunks))
        ids, counts, marks, n_marks, alone = self._split_all(words, None)
        starts, sizes = (np.cumsum(counts) - counts)[word], counts[word]
        if self.limit:
            salts = np.fromiter(map(xxhash.xxh32_intdigest, places), np.uint64, len(places))
            of = np.repeat(np.arange(len(word)), n_marks[word])
            dropped = self._skipped(salts[of] ^ marks[_ranges((np.cumsum(n_marks) - n_marks)[word], n_marks[word])])
            anew = alone[word]
            anew[of[dropped]] = True
            if len(again := np.flatnonzero(anew)):
                more, counts, *_ = self._split_all([chunks[i] for i in again.tolist()], salts[again])
                starts[again], sizes[again] = len(ids) + np.cumsum(counts) - counts, counts
                ids = np.concatenate([ids, more])
        return ids[_ranges(starts, sizes)], sizes

    def encode_all(self, texts: list[str], keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and their number per text."""
        found, counts = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        chunks, places, n_chunks = [], [], np.zeros(len(texts), np.int64)
        first, numbers = 0, []
        for t, (text, key) in enumerate(zip(texts, keys), 1):
            mine = self.chunks(" " + text) if text else []
            n_chunks[t - 1] = len(mine)
            chunks += mine
            numbers += map(str, range(len(numbers), len(mine)))
            places += map(f"{self.seed}/{key}/".__add__, numbers[:len(mine)])
            if chunks and (len(chunks) >= self.at_once or t == len(texts)):
                ids, sizes = self._encode_chunks(chunks, places)
                found.append(ids)
                ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(n_chunks[first:t])]
                counts[first:t] = np.diff(ends, prepend=0)
                chunks, places, first = [], [], t
        return np.concatenate(found), counts

    def encode(self, text: str, key: str) -> bytes:
        return self.encode_all([text], [key])[0].tobytes()

    def decode(self, ids) -> str:
        return b"".join([self.bytes_of[i] for i in ids])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def segmenter(model_path: str, dropout: float, seed: int) -> Segmenter:
    return Segmenter(model_path, dropout, seed)


def _encode_all(tool: Segmenter, texts: pa.Array, keys: pa.Array) -> pa.Array:
    ids, counts = tool.encode_all(texts.to_pylist(), [k or "" for k in keys.to_pylist()])
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=texts.is_null())


def _decode_all(tool: Segmenter, lists: pa.Array) -> pa.Array:
    pieces = pa.array(tool.bytes_of, pa.large_binary()).take(lists.values)
    joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, pieces, mask=lists.is_null()), pa.scalar(b"", pa.large_binary()))
    texts = pc.binary_replace_slice(joined.cast(pa.binary()), 0, 1, b"")
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:  # tokens that were not made from a text
        return pa.array([t and t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def _text_key(key: Column | str) -> Column:
    return (F.col(key) if isinstance(key, str) else key).cast("string")


def encode(text: Column | str, key: Column | str, model_path: str, dropout: float = 0.1,
           seed: int = 0) -> Column:
    """Token ids of ``text`` as ``array<int>``.

    ``key`` (a document's id) decides which merges are dropped; another
    ``seed`` gives other segmentations, and ``dropout=0`` the model's own.  A
    NULL text gives NULL, an empty text an empty array, a NULL key counts as
    an empty one.
    """

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return _encode_all(segmenter(model_path, dropout, seed), texts, keys)

    return tokens(text, _text_key(key))


def decode(ids: Column | str, model_path: str) -> Column:
    """The text that ``ids`` stand for; every segmentation of a text gives it back exactly.  NULL gives NULL."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return _decode_all(segmenter(model_path, 0.0, 0), lists)

    return texts(ids)


def encode_and_decode(text: Column | str, key: Column | str, model_path: str, dropout: float = 0.1,
                      seed: int = 0) -> Column:
    """``token_ids`` as from ``encode`` and ``decoded``, the text they give, as a struct.

    Both steps run in the same Python process, which saves sending the tokens
    to another one.
    """

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def both(texts: pa.Array, keys: pa.Array) -> pa.Array:
        tool = segmenter(model_path, dropout, seed)
        ids = _encode_all(tool, texts, keys)
        return pa.StructArray.from_arrays([ids, _decode_all(tool, ids)], ["token_ids", "decoded"])

    return both(text, _text_key(key))
