"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A signature needs many hash functions. Here two permutations stand for all of
them: the first scatters a text's shingles over a ring, the second gives each
place on the ring a rank, and coordinate k of the signature is the smallest
rank after the ring is turned by k places. Texts that share a band of
coordinates are candidates; every link is then confirmed by the exact overlap
of the two full sets.

Groups of copies are never expanded into all pairs. Texts with equal sets
become one node. In each band's bucket every node is compared with the
smallest one; only nodes that this leaves in different groups are compared
further, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.graph import components
from fleetlake.llm.text_arrays import ascii_words, blocks, mix, shingles
from fleetlake.session import reuse
from fleetlake.sources.tables import read_table

RING = 1 << 20
BANDS, ROWS = 32, 4  # a pair at 0.8 shares no band with a probability of 5e-8
COORDINATES = BANDS * ROWS
LEFT_BLOCK, RIGHT_BLOCK = 256, 512  # nodes compared at once inside a large bucket


def shingle_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none for a text without words."""
    for block in blocks(texts):
        starts, _, hashes = ascii_words(block)
        at = block.per_text(starts)
        for i in range(len(at) - 1):
            yield np.unique(shingles(hashes[at[i] : at[i + 1]], words))


class CirculantSigner:
    """All signature coordinates from two permutations of the ring."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(RING).astype(np.int32)
        ranks = rng.permutation(RING).astype(np.int32)
        self.turned = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES]]), COORDINATES)

    def signature(self, items: np.ndarray) -> np.ndarray:
        places = self.scatter[(items >> np.uint64(44)).astype(np.int64)]
        parts = [self.turned[places[i : i + 8192]].min(axis=0) for i in range(0, len(places), 8192)]
        return parts[0] if len(parts) == 1 else np.min(parts, axis=0)

    def bands(self, items: np.ndarray) -> np.ndarray:
        """One key for each band of the signature, different from band to band."""
        rows = self.signature(items).reshape(BANDS, ROWS).astype(np.uint64)
        key = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k] + np.uint64(1))
        return key.view(np.int64)


def _sign(words: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signer = CirculantSigner()
        place = np.uint64(0x9E3779B97F4A7C15)
        for frame in frames:
            out = []
            for items in shingle_sets(frame["text"], words):
                both = mix(items + place)
                out.append((
                    len(items),
                    int(np.bitwise_xor.reduce(items).view(np.int64)) if len(items) else 0,
                    int(both.sum(dtype=np.uint64).view(np.int64)) if len(items) else 0,
                    signer.bands(items) if len(items) else [],
                ))
            yield pd.DataFrame({"doc_id": frame["doc_id"], **dict(zip(("n_shingles", "d1", "d2", "bands"), map(list, zip(*out))))}) if out else pd.DataFrame(
                {"doc_id": [], "n_shingles": [], "d1": [], "d2": [], "bands": []}
            )

    return run


def _sets(words: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"node": frame["node"], "items": [s.tobytes() for s in shingle_sets(frame["text"], words)]})

    return run


def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Number of items that two sorted sets of distinct 64-bit items share."""
    shared = np.zeros(len(a), dtype=np.int64)
    for i, (x, y) in enumerate(zip(a, b)):
        both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
        both.sort(kind="stable")
        shared[i] = np.count_nonzero(both[1:] == both[:-1])
    return pd.Series(shared)


def _counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Exact overlap of each left set with each right one, as products of 0/1 matrices."""
    items = np.concatenate(left + right)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    fresh = np.r_[True, items[1:] != items[:-1]]
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    total = np.zeros((len(left), len(right)), dtype=np.float64)
    if len(column):
        column = np.cumsum(np.r_[0, column[1:] != column[:-1]])
        for start in range(0, int(column[-1]) + 1, 4096):
            lo, hi = np.searchsorted(column, [start, start + 4096])
            cells = np.zeros((len(left) + len(right), 4096), dtype=np.float32)
            cells[owner[lo:hi], column[lo:hi] - start] = 1
            total += cells[: len(left)] @ cells[len(left) :].T
    return total


def _block_links(percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        left, right = frame[frame["is_left"]], frame[~frame["is_left"]]
        if left.empty or right.empty:
            return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
        sets = [[np.frombuffer(x, np.uint64) for x in side["items"]] for side in (left, right)]
        shared = _counts(*sets)
        union = np.add.outer([len(x) for x in sets[0]], [len(x) for x in sets[1]]) - shared
        groups = [side["component"].to_numpy() for side in (left, right)]
        i, j = np.nonzero((100 * shared >= percent * union) & (groups[0][:, None] != groups[1][None, :]))
        found = pd.DataFrame({"a": groups[0][i], "b": groups[1][j]})
        return found.drop_duplicates()  # links between groups: any one joins the two

    return run


def _by_band(rows: DataFrame, of_bands: DataFrame) -> DataFrame:
    """Join by ``band``, with a second key that gives both sides their own exchange: only then can Spark split a large bucket."""
    spot = F.xxhash64("band")
    return rows.withColumn("spot", spot).join(of_bands.withColumn("spot", spot), ["spot", "band"]).drop("spot")


def _node_sets(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the texts of ``nodes``; rows that repeat a document give one set."""
    rows = texts.withColumnRenamed("doc_id", "node").join(nodes, "node", "left_semi").dropDuplicates(["node", "text"])
    return rows.mapInPandas(_sets(words), "node long, items binary")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its group of near-duplicates.

    ``docs`` needs ``doc_id`` (long) and ``text``. A document's set holds its
    distinct shingles of ``words`` words (A-Z lower-cased, split at ASCII white
    space); a shorter text is one shingle. Two documents are linked when their
    sets overlap by ``percent`` of the union or more. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest doc_id reachable over links) and
    ``kept`` (true for that document).

    Null and wordless texts have an empty set and are linked with nothing.
    Rows that repeat a doc_id count as one document. Rows without a doc_id
    join groups but never lead them; a group of such rows alone has a null
    ``component_id`` and its rows are kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = reuse(texts.mapInPandas(_sign(words), "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>"))
    key = ["n_shingles", "d1", "d2"]
    # equal sets have equal bands, so any row of a set can give them
    nodes = reuse(signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))

    # the buckets that hold more than one set, each with its smallest node
    banded = nodes.where("node is not null").select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    members = reuse(_by_band(banded, hubs.select("band", "hub")).where("node != hub"))

    pairs = reuse(members.select("hub", "node").distinct())
    sets = reuse(_node_sets(texts, pairs.select("node").union(pairs.select("hub")).distinct(), words))

    overlap = F.pandas_udf(_overlap, "long")
    size = (F.length("x.items") + F.length("y.items")) / 8
    links = reuse(
        pairs.join(sets.withColumnRenamed("node", "hub").alias("x"), "hub").join(sets.alias("y"), "node")
        .where(F.least(F.length("x.items"), F.length("y.items")) * 100 >= F.greatest(F.length("x.items"), F.length("y.items")) * percent)
        .select("hub", "node", size.alias("size"), overlap("x.items", "y.items").alias("shared"))
        .where(f"100 * shared >= {percent} * (size - shared)")
        .select("hub", "node")
    )
    groups = reuse(components(links, "hub", "node"))
    more = reuse(_between_groups(members, groups, sets, percent))
    if not more.isEmpty():
        groups = reuse(components(links.select("hub", "node").union(more), "hub", "node"))

    led = nodes.join(groups, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    return signed.join(led, key, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id")))


def _between_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes of one bucket that comparing with the bucket's hub left in different groups."""
    placed = reuse(
        members.select("band", "node").join(groups, "node", "left")
        .select("band", "node", F.coalesce("component", "node").alias("component"))
    )
    # buckets of several bands often hold the same nodes: compare those once
    once = (
        placed.groupBy("band")
        .agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("digest"))
        .where("lo != hi").groupBy("n", "digest").agg(F.min("band").alias("band"))
    )
    sizes = placed.join(once.select("band"), "band", "left_semi").groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n_right"), F.max("n").alias("n_main"))
    rows = _by_band(placed, main).select(
        "band", "node", "component", "main",
        F.ceil((F.col("n_right") - F.col("n_main")) / LEFT_BLOCK).cast("int").alias("lefts"),
        F.ceil(F.col("n_right") / RIGHT_BLOCK).cast("int").alias("rights"),
    )
    spot = F.xxhash64("node")
    left = rows.where("component != main").select(
        "band", "node", "component", F.lit(True).alias("is_left"),
        F.pmod(spot, "lefts").cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col("rights") - 1)).alias("j"),
    )
    right = rows.select(
        "band", "node", "component", F.lit(False).alias("is_left"),
        F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)).alias("i"), F.pmod(spot, "rights").cast("int").alias("j"),
    )
    return (
        left.union(right).join(sets, "node")
        .groupBy("band", "i", "j").applyInPandas(_block_links(percent), "a long, b long")
        .distinct()
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=80)
