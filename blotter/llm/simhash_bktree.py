"""SimHash near-duplicates, found with BK-trees over the fingerprints.

A text's fingerprint has a bit for each bit position of a 64-bit hash: one if over
half of the text's word shingles have it set. Near copies differ in few bits.

Fingerprints that differ in at most ``d`` bits agree in one of ``d + 1`` pieces of
their bits, so they are dealt to shards by the value of each piece. Every shard
holds a BK-tree: a node's children are keyed by their Hamming distance to it, and
a search follows only the edges whose distance lies within the radius of its own.
Shards with very many fingerprints are cut into several trees of bounded size, and
each fingerprint of the shard is sent to every one of them. A shard reports its
groups, not its pairs; connected components then join the groups across shards.

Defined results: null and empty texts have fingerprint zero and are linked like any
other; a text of fewer words than a shingle is one shingle; rows with equal texts
share a fingerprint; rows that repeat a ``doc_id`` are rows of one document; a
component without any ``doc_id`` has a null ``component_id``. Columns besides
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.groups import column, spread, whole_groups
from blotter.llm.storage import written
from blotter.llm.words import slices

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Fingerprints in one tree, at most.
TREE_SIZE = 1 << 14
#: Pairs of fingerprint and node that a search holds at once.
_FRONTIER = 1 << 20


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            bits = np.array([simhash(text or b"", shingle) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long"
    )


class BkForest:
    """BK-trees over 64-bit numbers, one tree for each value of ``tree``.

    Values of a tree must differ. Trees are built and searched level by level, all
    of them at once.
    """

    def __init__(self, values: np.ndarray, tree: np.ndarray):
        self.values = values
        _, roots = np.unique(tree, return_index=True)
        self.roots, root_of = roots, np.searchsorted(tree[roots], tree)
        waiting = np.setdiff1d(np.arange(len(values)), roots, assume_unique=True)
        at = roots[root_of[waiting]]
        keys, children = [], []
        while len(waiting):
            edge = at * 65 + np.bitwise_count(values[waiting] ^ values[at])
            found, first, back = np.unique(edge, return_index=True, return_inverse=True)
            keys.append(found)
            children.append(waiting[first])
            at = waiting[first][back]
            stays = np.ones(len(waiting), bool)
            stays[first] = False
            waiting, at = waiting[stays], at[stays]
        keys = np.concatenate([*keys, np.zeros(0, np.int64)])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.children = np.concatenate([*children, np.zeros(0, np.int64)])[order].astype(np.int64)

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of queries and of nodes within ``radius``, block by block."""
        stack = [(np.arange(len(queries)), roots)]
        while stack:
            query, node = stack.pop()
            if len(query) > _FRONTIER:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            if near.any():
                yield query[near], node[near]
            low = node * 65 + np.maximum(distance - radius, 0)
            high = node * 65 + np.minimum(distance + radius, 64)
            edges, which = spread(
                np.searchsorted(self.keys, low), np.searchsorted(self.keys, high, side="right")
            )
            if len(edges):
                stack.append((query[which], self.children[edges]))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give nodes joined by the pairs the smallest label among them."""
    while True:
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))


def link_fingerprints(
    distinct: DataFrame, max_distance: int = MAX_DISTANCE, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    ``distinct`` has each ``fingerprint`` once. The links form the same groups as all
    pairs within the distance would, but are no more than the rows of the shards.
    """
    pieces = max_distance + 1
    edges = [64 * k // pieces for k in range(pieces + 1)]
    shards = distinct.select(
        "fingerprint",
        F.explode(
            F.array(
                *(
                    F.xxhash64(
                        F.lit(k),
                        F.shiftrightunsigned("fingerprint", low).bitwiseAND(
                            (1 << (high - low)) - 1 if high - low < 64 else -1
                        ),
                    )
                    for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
                )
            )
        ).alias("shard"),
    )
    large = (
        shards.groupBy("shard")
        .count()
        .where(F.col("count") > tree_size)
        .select("shard", F.ceil(F.col("count") / tree_size * 1.25).cast("int").alias("trees"))
    )
    # Part i of a large shard is a tree, and every part j >= i is searched in it by a
    # task of its own: no task gets more than two parts.
    own = F.pmod(F.xxhash64(F.lit("tree"), "fingerprint"), F.col("trees")).cast("int")
    dealt = (
        shards.join(large, "shard", "left")
        .withColumn("trees", F.coalesce("trees", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        .select(
            "fingerprint",
            F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("tree"),
            (F.col("own") <= F.col("other")).alias("node"),
            (F.col("own") >= F.col("other")).alias("asks"),
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tree"):
            tree, bits = column(table, "tree"), column(table, "fingerprint").view(np.uint64)
            node = np.flatnonzero(column(table, "node"))
            if not len(node) or len(tree) < 2:
                continue
            forest = BkForest(bits[node], tree[node])
            root_trees = tree[node][forest.roots]
            at = np.minimum(np.searchsorted(root_trees, tree), len(root_trees) - 1)
            # A part without nodes has no tree, and queries to it find nothing.
            asks = np.flatnonzero(column(table, "asks") & (root_trees[at] == tree))
            labels = np.arange(len(tree))
            for query, found in forest.search(bits[asks], forest.roots[at[asks]], max_distance):
                _merge(labels, asks[query], node[found])
            moved = np.flatnonzero(labels != np.arange(len(tree)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bits[moved].view(np.int64)), pa.array(bits[labels[moved]].view(np.int64))],
                names=["a", "b"],
            )

    return (
        dealt.repartition("tree").sortWithinPartitions("tree").mapInArrow(run, "a long, b long")
    )


def near_duplicate_groups(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_distance`` differing bits, the document itself included.
    """
    marked = written(fingerprints(documents, shingle), "fingerprints")
    classes = written(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes"
    )
    joined = connected_components(
        link_fingerprints(classes.select("fingerprint"), max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = classes.join(joined, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    kept = (
        near_duplicate_groups(documents)
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("doc_id").alias("kept_id"))
        .distinct()
    )
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
