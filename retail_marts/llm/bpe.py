"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

Every word is a row of symbols, at first its bytes. The leaves of its segment
tree hold the rank of each pair of neighbours together with its place, so the
root names the leftmost pair of lowest rank. That pair is merged, the three
leaves it touches are set anew and their ancestors with them, which takes time
logarithmic in the word's length, until the root finds no pair that merges. The
trees of many words of like length advance together, one merge in each at a
time, as rows of NumPy arrays.

A very long word has a tree to itself and merges all places of the root's rank
at once, from left to right. Merging them one by one gives the same result if a
merge never makes a pair of lower or equal rank, which holds where every symbol
is made before it is merged further; in other vocabularies one place merges at a time.

A word is encoded once and then remembered by the Python worker. What is
remembered is only a saving of time: when it takes more than about
``REMEMBERED_BYTES`` it is dropped and starts anew.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.batches import sliced
from retail_marts.llm.vocabulary import WORDS, parse

REMEMBERED_BYTES = 1 << 27
WORD_OVERHEAD = 180  # bytes that Python takes to remember a word and its ids, besides their own
CELLS = 1 << 20
LONG_WORD = 1 << 12  # bytes


class SegmentTreeEncoder:
    """Encodes words to ids; both sides of the merge table are sorted arrays."""

    def __init__(self, definition: str):
        vocabulary = parse(definition)
        self.pieces = vocabulary.pieces
        self.special = vocabulary.special
        self.size = len(self.pieces)
        number = {piece: n for n, piece in enumerate(self.pieces) if n not in self.special.values()}
        self.byte_ids = np.array([number[bytes([b])] for b in range(256)], np.int64)
        left, right = np.array(vocabulary.merges, np.int64).reshape(-1, 2).T
        self.merged = np.array([number[self.pieces[a] + self.pieces[b]] for a, b in vocabulary.merges], np.int64)
        pairs = left * self.size + right
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        self.words = regex.compile(WORDS)
        self.newer = _newer_letters()
        self.between = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        made = np.full(self.size, -1)
        np.maximum.at(made, self.merged, np.arange(len(self.merged)))
        self.in_order = bool((np.maximum(made[left], made[right]) < np.arange(len(left))).all())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two neighbours merge, or -1."""
        if not len(self.pairs):
            return np.full(left.shape, -1)
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_of[at], -1)

    def merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes (a power of two), each as little-endian 32-bit integers."""
        count, kind = len(words), np.int32 if width * len(self.merged) < 1 << 31 else np.int64
        no_pair = np.iinfo(kind).max
        lengths = np.fromiter(map(len, words), np.int64, count)
        places = np.arange(width)
        filled = places < lengths[:, None]
        symbols = np.zeros((count, width), np.int64)
        symbols[filled] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.broadcast_to(places + 1, symbols.shape).copy()
        before = np.broadcast_to(places - 1, symbols.shape).copy()

        tree = np.full((count, 2 * width), no_pair, kind)
        paired = filled[:, 1:]
        rank = self.ranks(symbols[:, :-1][paired], symbols[:, 1:][paired])
        tree[:, width:-1][paired] = np.where(rank < 0, no_pair, rank * width + np.nonzero(paired)[1])
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        rows = np.nonzero(tree[:, 1] < no_pair)[0]
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            symbols[rows, at] = self.merged[rank]
            filled[rows, gone] = False
            after[rows, at] = following
            inner = following < width
            before[rows[inner], following[inner]] = at[inner]

            tree[rows, width + gone] = no_pair
            for first, second in ((at, following), (previous, at)):
                # The place past the end and the place before the start hold no symbol.
                real = (first >= 0) & (second < lengths[rows])
                r, a, b = rows[real], first[real], second[real]
                rank = self.ranks(symbols[r, a], symbols[r, b])
                tree[r, width + a] = np.where(rank < 0, no_pair, rank * width + a)
                tree[rows[~real & (first >= 0)], width + first[~real & (first >= 0)]] = no_pair
            nodes = width + np.stack([at, gone, np.maximum(previous, 0)])
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] < no_pair]

        ids = symbols[filled].astype("<u4").tobytes()
        ends = np.cumsum(filled.sum(1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one long word as little-endian 32-bit integers."""
        length, no_pair = len(word), np.iinfo(np.int32).max
        width = 1 << (length - 1).bit_length()
        symbols = self.byte_ids[np.frombuffer(word, np.uint8)]
        after, before = np.arange(1, length + 1), np.arange(-1, length - 1)
        left_over = np.ones(length, bool)

        def ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            rank = self.ranks(symbols[left], symbols[right])
            return np.where(rank < 0, no_pair, rank)

        tree = np.full(2 * width, no_pair, np.int32)
        tree[width : width + length - 1] = ranks(np.arange(length - 1), np.arange(1, length))
        level = width
        while level > 1:
            tree[level // 2 : level] = np.minimum(tree[level : 2 * level : 2], tree[level + 1 : 2 * level : 2])
            level //= 2

        while tree[1] < no_pair:
            rank, nodes = tree[1], np.ones(1, np.int64)
            while nodes[0] < width:
                nodes = np.stack([2 * nodes, 2 * nodes + 1], axis=1).ravel()
                nodes = nodes[tree[nodes] == rank]
            at = nodes - width
            if self.in_order:
                # Where places overlap, as in "aaaa", every second one of their chain merges.
                place = np.arange(len(at))
                first = np.concatenate([[True], after[at[:-1]] != at[1:]])
                at = at[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
            else:
                at = at[:1]
            gone = after[at]
            following = after[gone]
            symbols[at] = self.merged[rank]
            left_over[gone] = False
            after[at] = following
            inner = following < length
            before[following[inner]] = at[inner]
            tree[width + gone] = no_pair
            tree[width + at[~inner]] = no_pair
            start = np.concatenate([at[inner], before[at][before[at] >= 0]])
            tree[width + start] = ranks(start, after[start])
            nodes = np.unique(width + np.concatenate([at, gone, start])) >> 1
            while nodes[0]:
                nodes = nodes[np.concatenate([[True], nodes[1:] != nodes[:-1]])]
                tree[nodes] = np.minimum(tree[2 * nodes], tree[2 * nodes + 1])
                nodes >>= 1
        return symbols[left_over].astype("<u4").tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that are not known yet, those of like length together."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            size = len(word.encode())
            self.known_bytes += 5 * size + WORD_OVERHEAD
            if size > LONG_WORD:
                self.known[word] = self.merge_long(word.encode())
            else:
                by_width.setdefault(max(2, 1 << (size - 1).bit_length()), []).append(word)
        for width, group in by_width.items():
            step = max(1, CELLS // width)
            for start in range(0, len(group), step):
                some = group[start : start + step]
                self.known.update(zip(some, self.merge_rows([w.encode() for w in some], width)))

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if self.newer is None or _is_latin(text) or not self.newer.search(text):
            return self.words.findall(text)
        # Stand-ins without a letter's or digit's part, put back after the split.
        plain = self.newer.sub("�", text)
        words, start = [], 0
        for word in self.words.findall(plain):
            words.append(text[start : start + len(word)])
            start += len(word)
        return words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = []
        for text in texts:
            pieces = self.between.split(text) if self.between else [text]
            parts.append([[p] if n % 2 else self.split(p) for n, p in enumerate(pieces)])
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        known = self.known
        new = {w for text in parts for piece in text[::2] for w in piece if w not in known}
        self.learn(new)
        special = {t: np.array([n], "<u4").tobytes() for t, n in self.special.items()}
        return [
            b"".join(special[p[0]] if n % 2 else b"".join(map(known.__getitem__, p)) for n, p in enumerate(text))
            for text in parts
        ]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.pieces.__getitem__, numbers)).decode("utf-8", "replace")


def _is_latin(text: str) -> bool:
    """Whether every character is below U+0100, told faster than by a search."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _newer_letters():
    """Letters and digits that the splitting rules don't know: those added after Unicode 15.

    The regex module may follow a later Unicode version than Python's own tables.
    """
    letter = regex.compile(r"[\p{L}\p{N}]+")
    runs, start = [], None
    text = "".join(chr(c) if unicodedata.category(chr(c)) == "Cn" else " " for c in range(0x110000))
    runs = [(m.start(), m.end() - 1) for m in letter.finditer(text)]
    return regex.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in runs) + "]") if runs else None


@lru_cache(maxsize=2)
def encoder(definition: str) -> SegmentTreeEncoder:
    """One encoder for each vocabulary and Python worker."""
    return SegmentTreeEncoder(definition)


def encode_texts(df: DataFrame, definition: str, text: str, keys: list[str]) -> DataFrame:
    """The ``keys`` columns of every row and ``token_ids`` of its whole text.

    ``token_ids`` is binary, four little-endian bytes for each id. A null or
    empty text has none. Special tokens written in a text get their own id.
    """
    selected = df.select(*keys, F.col(text).alias("_text"))
    schema = df.select(*keys, F.lit(b"").alias("token_ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        for batch in sliced(batches, "_text"):
            ids = own.encode([t or "" for t in batch.column("_text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], [*keys, "token_ids"])

    return selected.mapInArrow(run, schema)


def decode_tokens(df: DataFrame, definition: str, token_ids: str, keys: list[str]) -> DataFrame:
    """The ``keys`` columns of every row and ``decoded``, the text of its ``token_ids``; null ids give ''."""
    selected = df.select(*keys, F.col(token_ids).alias("_ids"))
    schema = df.select(*keys, F.lit("").alias("decoded")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        for batch in sliced(batches, "_ids"):
            texts = [own.decode(ids or b"") for ids in batch.column("_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keys, "decoded"])

    return selected.mapInArrow(run, schema)
