"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Every bit of a fingerprint is the majority of that bit over the hashes of all
word shingles, so similar texts differ in few bits. All pairs within the given
distance are found exactly: a vantage-point tree splits the fingerprints by
their Hamming distance to a chosen one, and by the triangle inequality a search
needs a side only if its border lies within reach. The upper levels of one tree,
built on a sample, deal the fingerprints out to shards. A fingerprint lives in
one shard and also asks in every later shard within reach of it, so each pair
meets at least once. In its shard, a tree of its own is searched the same way.
Far more fingerprints may ask in a shard than live there, so they are dealt out
to portions, each with a copy of those that live there.

Documents with one fingerprint count as one throughout, so a text copied a
million times costs no more here than a single one, and shards report
components, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.batches import sliced
from retail_marts.llm.unions import united
from retail_marts.operators.components import connected_components
from retail_marts.session import written

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Only A to Z are lower-cased, and only ASCII white space parts words. A text
    of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    hashed = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((hashed(joined[a:b], SEED) for a, b in pairs), np.uint64, len(words) - last)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        some = hashes[start : start + (1 << 14)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(df: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``key`` and ``bits`` of every row: the fingerprint as a signed 64-bit number."""
    selected = df.select(F.col(key), F.col(text).alias("_text"))
    schema = df.select(F.col(key), F.lit(0).cast("long").alias("bits")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "_text"):
            bits = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], [key, "bits"])

    return selected.mapInArrow(run, schema)


class VantageTree:
    """Nodes in heap order: the children of node ``n`` are ``2n`` (near) and ``2n + 1`` (far).

    All leaves lie at the same depth and are numbered from 0.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.vantage = np.zeros(1 << depth, np.uint64)
        self.border = np.zeros(1 << depth, np.int64)
        groups = {1: points}
        for node in range(1, 1 << depth):
            own = groups.pop(node)
            distances = np.zeros(0, np.int64)
            if len(own):
                # Of a few points, the one whose distances spread most parts the others best.
                some = own[:: max(1, len(own) // 256)]
                spread = [np.bitwise_count(some ^ p).std() for p in some[:8]]
                self.vantage[node] = some[int(np.argmax(spread))]
                distances = np.bitwise_count(own ^ self.vantage[node])
                self.border[node] = np.median(distances)
            near = distances <= self.border[node]
            groups[2 * node], groups[2 * node + 1] = own[near], own[~near]

    def leaves(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(place of the point, leaf) for every leaf that may hold something within ``reach`` of it."""
        place, node = np.arange(len(points)), np.ones(len(points), np.int64)
        for _ in range(self.depth):
            beyond = np.bitwise_count(points[place] ^ self.vantage[node]).astype(np.int64) - self.border[node]
            near, far = beyond <= reach, beyond > -reach
            place = np.concatenate([place[near], place[far]])
            node = np.concatenate([2 * node[near], 2 * node[far] + 1])
        return place, node - (1 << self.depth)


def close_pairs(asking: np.ndarray, home: np.ndarray, reach: int, leaf_points: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (place in ``asking``, place in ``home``) within ``reach`` bits, in portions."""
    tree = VantageTree(home, max(0, (len(home) // leaf_points).bit_length()))
    own, own_leaf = tree.leaves(home, 0)
    order = np.argsort(own_leaf, kind="stable")
    own, bounds = own[order], np.searchsorted(own_leaf[order], np.arange((1 << tree.depth) + 1))
    for start in range(0, len(asking), 1 << 14):
        place, leaf = tree.leaves(asking[start : start + (1 << 14)], reach)
        order = np.argsort(leaf, kind="stable")
        place, leaf = place[order] + start, leaf[order]
        visits = np.searchsorted(leaf, np.arange((1 << tree.depth) + 1))
        for n in range(1 << tree.depth):
            here = own[bounds[n] : bounds[n + 1]]
            for first in range(visits[n], visits[n + 1] if len(here) else visits[n], 1 << 10):
                some = place[first : min(first + (1 << 10), visits[n + 1])]
                a, b = np.nonzero(np.bitwise_count(asking[some, None] ^ home[here]) <= reach)
                yield some[a], here[b]


def _later_leaves(tree: VantageTree, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the point, leaf, whether it lives there) for its own leaf and all later ones within ``reach``."""
    home = np.zeros(len(points), np.int64)
    place, leaf = tree.leaves(points, 0)
    home[place] = leaf
    place, leaf = tree.leaves(points, reach)
    later = leaf >= home[place]
    place, leaf = place[later], leaf[later]
    return place, leaf, leaf == home[place]


def linked_fingerprints(
    points: DataFrame, reach: int, shard_points: int = 1 << 16, least_depth: int = 4, sample_points: int = 1 << 14
) -> DataFrame:
    """``bits`` and ``label`` of distinct fingerprints that others lie within ``reach`` of.

    The label is the least fingerprint (as a signed number) connected to it.
    ``sample_points`` fingerprints choose the borders of the shards and the number
    of portions; they decide how even these are, not what is found.
    """
    total = points.count()
    depth = max(least_depth, (total // shard_points).bit_length())
    some = F.pmod(F.xxhash64("bits"), F.lit(1 << 30)) <= (1 << 30) * min(1.0, sample_points / max(total, 1))
    sample = points.where(some).limit(2 * sample_points).toArrow().column("bits").to_numpy()
    tree = VantageTree(np.sort(sample.view(np.uint64)), depth)
    visits = np.bincount(_later_leaves(tree, sample.view(np.uint64), reach)[1], minlength=1 << depth)
    portions = 1 + (visits * (total / max(len(sample), 1)) / shard_points).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy()
            place, leaf, lives = _later_leaves(tree, bits.view(np.uint64), reach)
            portion = (bits.view(np.uint64)[place] % np.uint64(8191)).astype(np.int64) % portions[leaf]
            # Those that live in a shard go to all its portions, but ask in one.
            copies = np.where(lives, portions[leaf], 1)
            row = np.repeat(np.arange(len(place)), copies)
            number = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            given = np.where(lives[row], number, portion[row])
            columns = [leaf[row], given, bits[place[row]], lives[row], given == portion[row]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "portion", "bits", "lives", "asks"])

    def search(table: pa.Table) -> pa.Table:
        bits, lives, asks = (table.column(c).to_numpy() for c in ("bits", "lives", "asks"))
        order = np.argsort(bits)  # so that the least place is the least fingerprint
        bits, homes, asking = bits[order], np.nonzero(lives[order])[0], np.nonzero(asks[order])[0]
        points = bits.view(np.uint64)
        root = united(len(bits), ((asking[a], homes[b]) for a, b in close_pairs(points[asking], points[homes], reach)))
        linked = np.bincount(root, minlength=len(root))[root] > 1
        return pa.table({"bits": bits[linked], "link": bits[root[linked]]})

    found = (
        points.select("bits")
        .mapInArrow(deal, "shard long, portion long, bits long, lives boolean, asks boolean")
        .groupBy("shard", "portion")
        .applyInArrow(search, "bits long, link long")
    )
    return connected_components(found, "bits", "link")


def _grouped(df: DataFrame, key: str, text: str, shingle_words: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """``key`` and ``bits`` of every row; ``label`` and ``component_id`` of all distinct ``bits``."""
    own = written(fingerprints(df, key, text, shingle_words).withColumnRenamed(key, "key"), "simhash")
    groups = written(own.groupBy("bits").agg(F.min("key").alias("least_key")), "simhash")
    labels = linked_fingerprints(groups, most_bits)
    labelled = groups.join(labels, "bits", "left").withColumn("label", F.coalesce("label", "bits"))
    least = labelled.groupBy("label").agg(F.min("least_key").alias("component_id"))
    return own, written(labelled.join(least, "label").select("bits", "label", "component_id"), "simhash")


def near_duplicates(df: DataFrame, key: str, text: str, shingle_words: int, most_bits: int) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Rows link if their fingerprints differ in at most ``most_bits`` bits;
    ``component_id`` is the smallest key reachable over links, the row's own
    included. A null text counts as empty; all texts without words share
    fingerprint 0, which links like any other. Repeated rows stay repeated.
    """
    own, components = _grouped(df, key, text, shingle_words, most_bits)
    return own.join(components, "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(df: DataFrame, key: str, text: str, shingle_words: int, most_bits: int) -> DataFrame:
    """One row of each component stays, one with the smallest key; rows without a key stay too.

    Different texts under one key are judged each for itself.
    """
    own, components = _grouped(df.select(key, text), key, text, shingle_words, most_bits)
    keys = own.join(components, "bits").where("key IS NOT NULL").groupBy("key").agg(
        (F.count(F.lit(1)) > 1).alias("shared"), F.max("component_id").alias("component_id")
    )
    gone = written(keys.where("shared OR key != component_id").select(F.col("key").alias(key), "shared"), "simhash")
    kept = df.join(gone.select(key), key, "left_anti").select(*df.columns)
    shared = gone.where("shared").select(key)
    if shared.isEmpty():
        return kept
    # Rows that share a key need their own fingerprints to be told apart.
    rows = df.join(shared, key, "left_semi").select(F.struct(*df.columns).alias("row"), F.col(text).alias("text"))
    least = fingerprints(rows, "row", "text", shingle_words).join(components, "bits").where(F.col("row")[key] == F.col("component_id"))
    one = least.groupBy("label").agg(F.min_by("row", F.coalesce(F.col("row")[text], F.lit(""))).alias("row"))
    return kept.unionByName(one.select("row.*"))
