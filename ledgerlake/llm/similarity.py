"""Groups of near-identical documents: an exact Jaccard join of word shingles by signature trees.

Documents are compared by their sets of five-word shingles. Equal sets collapse
into one class first, so thousands of exact copies cost one comparison.

Comparing all classes with each other is out of the question, so each class
enters a few blocks, named by the shingle that is smallest under one of
``BLOCKS`` random orders. Two sets with a similarity of s agree on each name with
probability s: at 0.8, they share fewer than three of sixteen names once in 75
million pairs. So classes that share fewer with any others are done, and only
blocks with several classes go on. Within a block, a signature tree finds the
links: every node holds the union of its members' shingle bitmaps and the range
of their sizes, and a walk over pairs of nodes drops a pair as soon as no members
can overlap enough. Sets are compared exactly at the leaves.

A block keeps only the links that join its members together, never all pairs of
a group, and connected components over those links give the groups.

No block grows without bound. A class with enough names of its own stays out of
blocks named by very common shingles (a licence line, say), and the blocks that
remain large are split into tiles that still see every pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import mix, shingles, slices
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.staging import materialize

#: Names that each class takes, one under each random order of the shingles.
BLOCKS = 16
#: A class with this many names outside crowded blocks needs no crowded block.
ENOUGH = 12
#: Names that a class with all :data:`BLOCKS` of them must share with others to have a link.
LEAST_SHARED = 3
#: Classes in a tile of a crowded block, at most about twice as many.
TILE = 1024

_ORDERS = mix(np.arange(1, BLOCKS + 1, dtype=np.uint64))
_LEAF, _FANOUT = 32, 4
_LEAF_SHINGLES = 1 << 18  # very long documents get leaves of their own, so that a leaf's matrix stays small
_SET_BYTES = 5  # of each 64-bit shingle hash, in a set that travels


def near_duplicates(
    documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80, width: int = 5
) -> DataFrame:
    """Per document its number of distinct shingles and the smallest id among all it is linked to.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, one row per input
    row. Two documents are linked when 100 times their common shingles are at
    least ``percent`` times all their shingles; links chain. Null, empty and
    blank texts have no shingle and stay alone. Rows that repeat an id count as
    one document; a row without an id is never linked and has a null component.
    """
    sketches = materialize(
        documents.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
            lambda batches: _sketches(batches, width),
            "doc_id long, n_shingles long, set_key binary, names array<long>",
        )
    )
    classes = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("class_id"), F.first("names").alias("names"))
    )
    sets = (
        documents.select(F.col(id).cast("long").alias("class_id"), F.col(text).alias("text"))
        .join(_blocks(materialize(classes.select("class_id", "names"))), "class_id")
        .mapInArrow(lambda batches: _members(batches, width), "block long, class_id long, blocks binary, shingles binary")
    )
    links = (
        sets.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(lambda batches: _links(batches, percent), "a long, b long")
    )
    # Copies of one set are linked by sharing a class; ids that repeat tie their classes together.
    same = sketches.join(classes.select("set_key", "class_id"), "set_key").select("doc_id", "class_id")
    same = same.where("doc_id <> class_id").distinct()
    components = connected_components(
        links.unionByName(same.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b")))
    )
    return (
        sketches.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit digest of the set, and its names, for each document."""
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            hashes, at = shingles(texts, width)
            sizes, digests, names = [], [], []
            for k in range(len(texts)):
                own = np.unique(hashes[at[k] : at[k + 1]])
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                names.append(_names(own))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(texts)),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(names, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "names"],
            )


def _names(shingle_set: np.ndarray) -> np.ndarray:
    """The distinct shingles that come first under each of the random orders; small sets give all they have."""
    if len(shingle_set) > BLOCKS:
        shuffled = (shingle_set[:, None] ^ _ORDERS) * np.uint64(0xD6E8FEB86659FD93)
        shuffled ^= shuffled >> np.uint64(32)
        shuffled *= np.uint64(0xD6E8FEB86659FD93)
        shingle_set = np.unique(shingle_set[shuffled.argmin(axis=0)])
    return shingle_set.view(np.int64)


def _blocks(classes: DataFrame) -> DataFrame:
    """Per class the blocks it enters, as an array; classes that meet no other are left out."""
    names = classes.select("class_id", F.size("names").alias("taken"), F.explode("names").alias("name"))
    shared = names.groupBy("name").agg(F.count("*").alias("members")).where("members > 1")
    crowded = F.col("members") > TILE
    met = (
        names.join(shared, "name")
        .groupBy("class_id")
        .agg(
            F.collect_list(F.struct("name", "members")).alias("met"),
            F.max("taken").alias("taken"),
            (F.max("taken") - F.sum(crowded.cast("int")) >= ENOUGH).alias("aloof"),
        )
        .where((F.col("taken") < BLOCKS) | (F.size("met") >= LEAST_SHARED))
        .select("class_id", "aloof", F.inline("met"))
        .where(~(crowded & F.col("aloof")))
    )
    # A crowded block is dealt into tiles, one for each two parts of it.
    parts = F.ceil(F.col("members") / TILE).cast("int")
    part = F.pmod(F.xxhash64("class_id"), parts).cast("int")
    tile = F.when(parts < 3, F.array(F.col("name"))).otherwise(
        F.transform(
            F.array_remove(F.sequence(F.lit(0), parts - 1), part),
            lambda other: F.xxhash64("name", F.least(part, other), F.greatest(part, other)),
        )
    )
    return met.select("class_id", F.explode(tile).alias("block")).groupBy("class_id").agg(
        F.sort_array(F.collect_set("block")).alias("blocks")
    )


def _members(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """One row per class and block, with the class's shingle set."""
    for batch in batches:
        batch = batch.select(["class_id", "text", "blocks"])
        for first, texts in slices(batch.column(1)):
            hashes, at = shingles(texts, width)
            for k in range(len(texts)):
                own = np.unique(hashes[at[k] : at[k + 1]] & np.uint64((1 << 8 * _SET_BYTES) - 1))
                packed = own.view(np.uint8).reshape(-1, 8)[:, :_SET_BYTES].tobytes()
                blocks = batch.column(2)[first + k].values
                n = len(blocks)
                listed = np.asarray(blocks, np.int64).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        blocks.cast(pa.int64()),
                        pa.array([batch.column(0)[first + k].as_py()] * n, pa.int64()),
                        pa.array([listed] * n, pa.binary()),
                        pa.array([packed] * n, pa.binary()),
                    ],
                    ["block", "class_id", "blocks", "shingles"],
                )


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The links within each block of a partition that is sorted by block."""
    held: list[pa.RecordBatch] = []

    def close(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        found: list[tuple[int, int]] = []
        table = pa.Table.from_batches(rows).combine_chunks()
        block = table["block"].to_numpy()
        bounds = np.flatnonzero(np.diff(block, prepend=block[0] - 1, append=block[-1] - 1))
        ids = table["class_id"].to_numpy()
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            if hi - lo > 1:
                others = [np.frombuffer(x.as_buffer(), np.int64) for x in table["blocks"][lo:hi]]
                sets = [_unpacked(x.as_buffer()) for x in table["shingles"][lo:hi]]
                found += block_links(ids[lo:hi], sets, [x[x < block[lo]] for x in others], percent)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column(0).to_numpy()
        last = int(np.searchsorted(block, block[-1]))
        if held and (last or held[-1].column(0)[0].as_py() != block[0]):
            # The last block of this batch may go on in the next; all before it are complete.
            yield close([*held, batch.slice(0, last)] if last else held)
            held = [batch.slice(last)]
        elif held or not last:
            held.append(batch)
        else:
            yield close([batch.slice(0, last)])
            held = [batch.slice(last)]
    if held:
        yield close(held)


def _unpacked(buffer: pa.Buffer) -> np.ndarray:
    packed = np.frombuffer(buffer, np.uint8).reshape(-1, _SET_BYTES)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :_SET_BYTES] = packed
    return out.view(np.uint64).ravel()


class _Rows:
    """A few sets as a 0/1 matrix over the values they hold."""

    def __init__(self, sets: list[np.ndarray]):
        self.values, column = np.unique(np.concatenate(sets), return_inverse=True)
        self.matrix = np.zeros((len(sets), len(self.values)), np.float32)
        self.matrix[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), column] = 1

    def common(self, other: _Rows) -> np.ndarray:
        """How many values each set here shares with each set there."""
        if self is other:
            return (self.matrix @ self.matrix.T).astype(np.int64)
        _, i, j = np.intersect1d(self.values, other.values, assume_unique=True, return_indices=True)
        return (self.matrix[:, i] @ other.matrix[:, j].T).astype(np.int64)


class _Node:
    """Part of a signature tree: the members from ``lo`` to ``hi``.

    ``bitmap`` is the union of the members' bitmaps, ``least`` and ``most`` the
    range of their sizes, ``hidden`` the most shingles that one member loses by
    two falling on one bit.
    """

    def __init__(self, lo: int, hi: int, children: list[_Node], bitmap, least: int, most: int, hidden: int):
        self.lo, self.hi, self.children = lo, hi, children
        self.bitmap, self.least, self.most, self.hidden = bitmap, least, most, hidden
        self.shingles = self.elsewhere = None


def _leaf(lo: int, sets: list[np.ndarray], bits: int) -> _Node:
    bitmap, hidden = np.zeros(bits, bool), 0
    for s in sets:
        at = np.unique(s & np.uint64(bits - 1)).astype(np.int64)
        bitmap[at] = True
        hidden = max(hidden, len(s) - len(at))
    sizes = [len(s) for s in sets]
    return _Node(lo, lo + len(sets), [], np.packbits(bitmap), min(sizes), max(sizes), hidden)


def _leaves(sets: list[np.ndarray], bits: int) -> list[_Node]:
    """Runs of up to ``_LEAF`` sets that hold ``_LEAF_SHINGLES`` together, or of one larger set."""
    found, lo, held = [], 0, 0
    for k, s in enumerate(sets):
        if k > lo and (k - lo == _LEAF or held + len(s) > _LEAF_SHINGLES):
            found.append(_leaf(lo, sets[lo:k], bits))
            lo, held = k, 0
        held += len(s)
    return [*found, _leaf(lo, sets[lo:], bits)]


def _tree(nodes: list[_Node]) -> _Node:
    while len(nodes) > 1:
        groups = [nodes[i : i + _FANOUT] for i in range(0, len(nodes), _FANOUT)]
        nodes = [
            _Node(
                g[0].lo, g[-1].hi, g, np.bitwise_or.reduce([x.bitmap for x in g]),
                min(x.least for x in g), max(x.most for x in g), max(x.hidden for x in g),
            )
            for g in groups
        ]
    return nodes[0]


def _can_link(x: _Node, y: _Node, percent: int) -> bool:
    """Whether any member of ``x`` and any of ``y`` could be similar enough."""
    if 100 * x.most < percent * y.least or 100 * y.most < percent * x.least:
        return False
    overlap = int(np.bitwise_count(x.bitmap & y.bitmap).sum()) + min(x.hidden, y.hidden)
    return (100 + percent) * overlap >= percent * (x.least + y.least)


def block_links(
    ids: np.ndarray, sets: list[np.ndarray], elsewhere: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links that connect all members of a block which similar sets connect.

    ``elsewhere`` names the earlier blocks of each member; a pair that also
    meets in one of them is left to it. Members that are connected already are
    not compared again.
    """
    order = sorted(range(len(ids)), key=lambda k: (elsewhere[k][:4].tolist(), len(sets[k])))
    ids, sets, elsewhere = ids[order], [sets[k] for k in order], [elsewhere[k] for k in order]
    bits = 1 << int(8 * max(len(s) for s in sets)).bit_length()
    root = _tree(_leaves(sets, bits))
    sizes, group = np.array([len(s) for s in sets]), np.arange(len(ids))
    found, open_pairs = [], [(root, root)]
    while open_pairs:
        x, y = open_pairs.pop()
        if x is not y and not _can_link(x, y, percent):
            continue
        if x.children or y.children:
            if x is y:
                open_pairs += [(a, b) for i, a in enumerate(x.children) for b in x.children[i:]]
            elif len(x.children) and (not y.children or x.hi - x.lo >= y.hi - y.lo):
                open_pairs += [(a, y) for a in x.children]
            else:
                open_pairs += [(x, b) for b in y.children]
            continue
        apart = group[x.lo : x.hi, None] != group[None, y.lo : y.hi]
        if not apart.any():
            continue
        for node in (x, y):
            if node.shingles is None:
                node.shingles = _Rows(sets[node.lo : node.hi])
                node.elsewhere = _Rows(elsewhere[node.lo : node.hi])
        apart &= x.elsewhere.common(y.elsewhere) == 0
        if not apart.any():
            continue
        common = x.shingles.common(y.shingles)
        total = sizes[x.lo : x.hi, None] + sizes[None, y.lo : y.hi] - common
        for i, j in zip(*np.nonzero(apart & (100 * common >= percent * total)), strict=True):
            i, j = x.lo + i, y.lo + j
            if group[i] != group[j]:
                found.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return found
