"""Packing token sequences for training: vector bin packing with the dot-product heuristic.

A training sequence has room for so many tokens, so many segments and so many
tokens that bear loss. What is placed takes some of each. A sequence is filled
by placing, again and again, the piece that fits and whose demand has the
largest dot product with the room that is left, so that whichever room is
scarce for the pieces at hand is spent with care. When no piece fits whole, one
is cut to fill the gap.

Each task packs the rows of its own partition through a pool of bounded size,
so nothing is shuffled, and only the last sequence of a partition may have much
padding. A rerun task reads the same rows and makes the same sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_marts.llm.batches import sliced
from retail_marts.llm.vocabulary import WORDS, parse


@dataclass(frozen=True)
class Room:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` up to ``stop`` of the row ``row``; those before ``prompt`` bear no loss."""

    row: int
    ids: bytes
    start: int
    stop: int
    prompt: int

    def demand(self) -> tuple[int, int, int]:
        return self.stop - self.start, 1, max(0, self.stop - max(self.start, self.prompt))

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """How many of its first tokens fit into so much room."""
        silent = max(0, self.prompt - self.start)
        return min(self.stop - self.start, tokens, silent + loss_tokens)


class Packer:
    """Fills one sequence after another from a pool of pieces."""

    def __init__(self, room: Room, shortest_cut: int):
        self.room = np.array([room.tokens, room.segments, room.loss_tokens], np.int64)
        self.shortest_cut = shortest_cut
        self.pieces: list[Piece] = []
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.tokens += piece.stop - piece.start

    def sequences(self, leave: int) -> Iterator[list[Piece]]:
        """Sequences filled from the pool while it holds more than ``leave`` tokens."""
        if self.tokens <= leave:
            return
        pieces, self.pieces = self.pieces, []
        demands = np.array([p.demand() for p in pieces], np.int64)
        waiting = np.ones(len(pieces), bool)
        # A kind of room weighs by how much of it the pool asks for.
        weights = demands.mean(0) / self.room**2
        while self.tokens > leave:
            free, placed = self.room.copy(), []
            while free[1] > 0 and free[0] > 0:
                fits = waiting & (demands <= free).all(1)
                if fits.any():
                    best = int(np.where(fits, demands @ (weights * free), -1.0).argmax())
                    size = int(demands[best, 0])
                else:
                    best = int(np.where(waiting, demands[:, 0], -1).argmax())
                    size = pieces[best].longest(int(free[0]), int(free[2])) if waiting[best] else 0
                    if not size or (placed and size < self.shortest_cut):
                        break
                piece = pieces[best]
                part = Piece(piece.row, piece.ids, piece.start, piece.start + size, piece.prompt)
                placed.append(part)
                free -= part.demand()
                self.tokens -= size
                piece.start += size
                demands[best] = piece.demand()
                waiting[best] = piece.start < piece.stop
            yield placed
        self.pieces = [p for p, still in zip(pieces, waiting) if still]


@lru_cache(maxsize=2)
def _encoding(definition: str) -> tiktoken.Encoding:
    vocabulary = parse(definition)
    ordinary = {p: n for n, p in enumerate(vocabulary.pieces) if n not in vocabulary.special.values()}
    made = [ordinary[vocabulary.pieces[a] + vocabulary.pieces[b]] for a, b in vocabulary.merges]
    if made != sorted(made):
        raise ValueError("the ids of merged pairs are not in the order of their merges")
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ordinary, special_tokens=vocabulary.special)


@lru_cache(maxsize=2)
def _patient_encoding(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _ids(definition: str, text: str) -> np.ndarray:
    """The ids of a text; the fast encoder gives up on a run of millions of spaces, the other one doesn't."""
    try:
        return _encoding(definition).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        return np.array(_patient_encoding(definition).encode(text, add_special_tokens=False).ids, "<u4")


@dataclass(frozen=True)
class Tokenizing:
    """Gives the token ids of whole texts, each closed by ``end_id``; null is an empty text."""

    definition: str
    end_id: int

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        end = np.array([self.end_id], "<u4").tobytes()
        return [_ids(self.definition, t or "").tobytes() + end for t in texts]


def pack(
    df: DataFrame,
    content: str,
    key: str,
    encode: Callable[[list], list[bytes]] | None = None,
    room: Room = Room(),
    prompt_tokens: str | None = None,
    shortest_cut: int = 32,
    pool_tokens: int = 1 << 20,
) -> DataFrame:
    """One row for each piece: where it comes from and where it lies.

    ``content`` is a text column that ``encode`` turns into token ids, four
    little-endian bytes for each, or holds such ids itself. ``prompt_tokens``
    says how many of the first ones bear no loss (none if not given). The
    result has ``key``, ``start`` (the row's tokens before the piece),
    ``length``, ``token_ids`` of the piece, ``doc_tokens`` (of the whole row),
    ``loss_tokens``, ``sequence_id`` and ``offset`` (in the sequence). Every
    token lies in exactly one piece; a row without tokens has none. Rows are
    told apart by place, so repeated keys do no harm.
    """
    if min(room.tokens, room.segments, room.loss_tokens) < 1:
        raise ValueError("a sequence needs room for at least one token, segment and loss-bearing token")
    prompt = F.coalesce(F.col(prompt_tokens).cast("long"), F.lit(0)) if prompt_tokens else F.lit(0).cast("long")
    selected = df.select(F.col(key).alias("_key"), F.col(content).alias("_content"), prompt.alias("_prompt"))
    key_type = selected.schema["_key"].dataType.simpleString()
    schema = (
        f"`{key}` {key_type}, start long, length long, token_ids binary, doc_tokens long, "
        "loss_tokens long, sequence_id long, offset long"
    )
    names = [key, "start", "length", "token_ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(room, shortest_cut), TaskContext.get().partitionId() << 33
        keys: dict[int, object] = {}
        key_kind, row = None, 0

        def rows(leave: int) -> Iterator[pa.RecordBatch]:
            nonlocal number
            out: list[tuple] = []
            for sequence in packer.sequences(leave):
                offset = 0
                for p in sequence:
                    length, _, loss = p.demand()
                    ids = p.ids[4 * p.start : 4 * p.stop]
                    out.append((keys[p.row], p.start, length, ids, len(p.ids) // 4, loss, number, offset))
                    offset += length
                number += 1
            if out:
                columns = list(zip(*out))
                kinds = [key_kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            held = {p.row for p in packer.pieces}
            for r in [r for r in keys if r not in held]:
                del keys[r]

        for batch in sliced(batches, "_content"):
            key_kind = batch.schema.field("_key").type
            own, contents, silences = (c.to_pylist() for c in batch.columns)
            for k, ids, silent in zip(own, encode(contents) if encode else contents, silences):
                if ids:
                    keys[row] = k
                    packer.add(Piece(row, ids, 0, len(ids) // 4, silent))
                    row += 1
            if packer.tokens > pool_tokens:
                yield from rows(pool_tokens // 2)
        if packer.tokens:
            yield from rows(0)

    return selected.mapInArrow(run, schema)
