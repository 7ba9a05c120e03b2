"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's 64-bit fingerprint takes, bit by bit, the majority of the hashes of
its word shingles, so texts that share most shingles differ in few bits. All
pairs of fingerprints within a Hamming radius are found exactly:

* The fingerprint is cut into bands. With ``radius // 2 + 1`` bands, two
  fingerprints within the radius differ by at most one bit in some band.
* Each band has a vantage-point tree. A level holds one vantage point, and its
  median distance splits every node into an inner and an outer branch. Where two
  values are at most ``r`` bits apart, their distances to the vantage point differ
  by at most ``r`` (triangle inequality), so only inner values within ``r`` of the
  boundary are also sent to the outer branch; all other branches are pruned.
* The leaves are the shards that Spark groups and searches. A leaf above
  ``leaf_rows`` is dealt out as pairs of parts, so no task grows with it.

Each leaf returns a spanning forest of its links, never all pairs, and the links
of all leaves are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm.components import connected_components
from rechargeflow.llm.corpus import free_name, read_table, stored

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
LEAF_ROWS = 4096
# A level keeps about this share of a node's rows in each branch, boundary rows included.
_BRANCH_SHARE = 0.58
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; 0 if it has no words."""
    words = (text or "").encode("utf-8").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist())), "<u8", len(starts)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        rows = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(values.view(np.int64))

    return docs.withColumn(out, fingerprints(F.col(text)))


class _BandTree:
    """A vantage-point tree over one band of the fingerprint, one vantage point a level."""

    def __init__(self, shift: int, bits: int, radius: int, points: np.ndarray, medians: list[int]):
        self.shift, self.radius, self.points, self.medians = shift, radius, points, medians
        self.mask = np.uint64((1 << bits) - 1)

    def leaves(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``values``, leaf) for each leaf that a value belongs to or must visit."""
        band = (values >> np.uint64(self.shift)) & self.mask
        rows, leaf = np.arange(len(values)), np.zeros(len(values), np.int64)
        for point, median in zip(self.points, self.medians):
            distance = np.bitwise_count(band[rows] ^ point).astype(np.int64)
            visits = (distance <= median) & (distance > median - self.radius)
            leaf = np.concatenate([2 * leaf + (distance > median), 2 * leaf[visits] + 1])
            rows = np.concatenate([rows, rows[visits]])
        return rows, leaf


def _band_trees(prints: DataFrame, rows: int, max_bits: int, leaf_rows: int) -> list[_BandTree]:
    """One tree a band, deep enough that an even spread fills leaves of ``leaf_rows``."""
    bands = max_bits // 2 + 1
    levels = max(0, math.ceil(math.log(max(rows, 1) / leaf_rows) / -math.log(_BRANCH_SHARE)))
    levels = min(levels, 60)
    cuts = [64 * i // bands for i in range(bands + 1)]
    draw = np.random.default_rng(20)
    points = [draw.integers(0, 1 << (b - a), levels, dtype=np.uint64, endpoint=False) if b - a < 64
              else draw.integers(0, np.iinfo(np.uint64).max, levels, dtype=np.uint64) for a, b in zip(cuts, cuts[1:])]
    medians = [[0] * levels for _ in range(bands)]
    if levels:
        distances = [
            F.bit_count(F.shiftrightunsigned("fingerprint", a).bitwiseAND(
                F.lit(-1 if b - a == 64 else (1 << (b - a)) - 1).cast("long")
            ).bitwiseXOR(F.lit(int(p.astype(np.int64))).cast("long")))
            for (a, b), band in zip(zip(cuts, cuts[1:]), points) for p in band
        ]
        found = prints.agg(*[F.percentile_approx(d, 0.5).alias(f"m{i}") for i, d in enumerate(distances)]).first()
        medians = [list(found[i * levels : (i + 1) * levels]) for i in range(bands)]
    return [_BandTree(a, b - a, max_bits // bands, p, m) for a, b, p, m in zip(cuts, cuts[1:], points, medians)]


def _forest(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(value, root) of a spanning forest over the links within ``left``, or between it and ``right``."""
    values = left if right is None else np.concatenate([left, right])
    label = np.arange(len(values))
    others, offset = (left, 0) if right is None else (right, len(left))
    step = max(1, 2_000_000 // max(1, len(others)))
    for at in range(0, len(left), step):
        near = np.bitwise_count(left[at : at + step, None] ^ others[None, :]) <= max_bits
        i, j = np.nonzero(near)
        a, b = label[i + at], label[j + offset]
        apart = a != b
        if not apart.any():
            continue
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.get(x, x) != x:
                parent[x] = parent.get(parent[x], parent[x])
                x = parent[x]
            return x

        for x, y in np.unique(np.stack([a[apart], b[apart]], axis=1), axis=0).tolist():
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
        moved = np.arange(len(values))
        for x in parent:
            moved[x] = root(x)
        label = moved[label]
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """(a, b) links that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct values in one column, ``fingerprint``. Not every pair
    is returned, but two fingerprints within the radius are always connected.
    """
    trees = _band_trees(prints, prints.count(), max_bits, leaf_rows)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for band, tree in enumerate(trees):
                rows, leaf = tree.leaves(values)
                yield pd.DataFrame({"band": band, "leaf": leaf, "fingerprint": values[rows].view(np.int64)})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        values = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
        first, last = int(frame["first"].iloc[0]), int(frame["last"].iloc[0])
        part = frame["part"].to_numpy()
        a, b = _forest(values, None, max_bits) if first == last else _forest(
            values[part == first], values[part == last], max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = prints.mapInPandas(route, "band int, leaf long, fingerprint long")
    crowded = (
        routed.groupBy("band", "leaf").count().where(F.col("count") > 2 * leaf_rows)
        .select("band", "leaf", F.ceil(F.col("count") / leaf_rows).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    dealt = (
        routed.join(crowded, ["band", "leaf"], "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("band", "leaf", "part", "fingerprint",
                F.least("part", "other").alias("first"), F.greatest("part", "other").alias("last"))
    )
    return dealt.groupBy("band", "leaf", "first", "last").applyInPandas(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, row_hash, fingerprint, root, component_id) for every row of ``docs``.

    ``root`` is the smallest fingerprint of the document's group as a signed
    number, ``component_id`` the smallest id in the group, ``row_hash`` the hash of
    the id and the text. Null, empty and blank texts have fingerprint 0 and form a
    group like any other; repeated rows stay repeated; null ids are grouped too but
    are never the smallest. Other columns are left out, whatever their names. An
    empty table gives an empty table.
    """
    prints = stored(
        with_fingerprint(
            docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_hash"),
                        F.col(text).alias("text")), shingle_words=shingle_words).drop("text"),
        "fingerprints",
    )
    known = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(near_links(known.select("fingerprint"), max_bits))
    rooted = known.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return (
        prints.join(rooted.select("fingerprint", "root").join(groups, "root"), "fingerprint")
        .select("doc_id", "row_hash", "fingerprint", "root", "component_id")
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id, with all its columns.

    Null ids come last. Of rows that repeat an id or a whole row within a group one stays.
    """
    row_hash = free_name(docs, "row_hash")
    kept = (
        near_duplicate_groups(docs, doc_id, text, shingle_words, max_bits)
        .groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")).alias("first"))
        .select(F.col("first.row_hash").alias(row_hash))
    )
    return (
        docs.withColumn(row_hash, F.xxhash64(doc_id, text)).join(kept, row_hash, "left_semi")
        .dropDuplicates([row_hash]).select(*docs.columns)
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
