"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Where a token of either ends at the same byte, the
text splits into groups, and the tokens of a group are linked with each other. The cuts
are found in lockstep: one vector of pointers into either token stream moves on for all
documents of a batch at once, and documents that are done leave the vector.

Links are then weighed by the number of documents in the corpus that hold the same pair
of ids linked. Pairs are counted per batch first. The weights of frequent pairs, whose
number is bounded, are sent to all executors; those of all other pairs are joined.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargeflow.llm.byte_level import BYTE_OF
from rechargeflow.llm.corpus import read_table, stored
from rechargeflow.session import work_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# How byte-level tokenizers split a text before merging bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE_MARK = "▁"
# The most pairs of ids whose weights every executor gets: 16 bytes each.
SHARED_PAIRS = 1_000_000
# Groups with more links than this are linked by their distinct ids.
_WIDE_GROUP = 256


class ByteTokens:
    """Byte-level BPE of a tokenizer file; strings of special tokens are ordinary text."""

    def __init__(self, content: str):
        file = json.loads(content)
        splitter, model = file["pre_tokenizer"] or {}, file["model"]
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
        if file["normalizer"] or not plain:
            raise ValueError("the tokenizer file must split texts by the byte-level pattern and not change them")
        ranks = {bytes(BYTE_OF[c] for c in entry): i for entry, i in model["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        if [model["vocab"]["".join(m)] for m in merges] != list(range(256, len(ranks))):
            raise ValueError("the ids of the tokenizer file must follow the order of its merges")
        self.encoding = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [t for t, _ in sorted(ranks.items(), key=lambda entry: entry[1])]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A piece model, which puts a space before the text by itself."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(_SPACE_MARK, " ").encode()
                      for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class TokenizerPair:
    """The two tokenizers of an alignment, with the byte length of every token."""

    def __init__(self, a: str, b: bytes):
        self.a, self.b = ByteTokens(a), PieceTokens(b)
        self.lengths = [np.array([len(t) for t in side.bytes]) for side in (self.a, self.b)]

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Each text's ids of either kind; none where the text is empty or a side doesn't give its bytes back."""
        known = [t or "" for t in texts]
        found = []
        for text, a, b in zip(known, self.a.encode(known), self.b.encode(known)):
            whole = b" " + text.encode()
            same = text and all(b"".join(map(side.bytes.__getitem__, ids)) == whole for side, ids in ((self.a, a), (self.b, b)))
            found.append((a, b) if same else ([], []))
        return found


@lru_cache(1)
def tokenizer_pair(a: str, b: bytes) -> TokenizerPair:
    """The pair of two files' contents, kept as long as the Python worker lives."""
    return TokenizerPair(a, b)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, documents: np.ndarray, lane: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """How many A tokens and B tokens lie before each byte at which tokens of both end.

    ``ends_a`` and ``ends_b`` hold the end of every token in the documents' bytes, one document
    behind the other, and ``documents`` the number of A tokens before each document. All move on
    together; long documents are cut into lanes of so many A tokens, to end with the others.
    """
    i = np.unique(np.concatenate([documents[documents < len(ends_a)], np.arange(0, len(ends_a), lane)])).astype(np.int64)
    stop = np.append(i[1:], len(ends_a))
    begin = np.where(i > 0, ends_a[i - 1], 0) if len(i) else i
    j = np.searchsorted(ends_b, begin, "right")
    found_a, found_b = [i[:0]], [j[:0]]
    while len(i):
        end_a, end_b = ends_a[i], ends_b[j]
        cut = end_a == end_b
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        found_a.append(i[cut])
        found_b.append(j[cut])
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


class AlignedBatch:
    """Documents with the ids of both tokenizers and their groups.

    ``a`` and ``b`` are the ids of all documents one behind the other, ``cuts_a`` and ``cuts_b``
    how many of them lie before the end of each group, and ``sizes_a`` the A ids of each document.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, sizes_a: np.ndarray):
        self.a, self.b, self.cuts_a, self.cuts_b = a, b, cuts_a, cuts_b
        self.from_a, self.from_b = (np.concatenate([[0], c[:-1]])[: len(c)].astype(np.int64) for c in (cuts_a, cuts_b))
        self.size_a, self.size_b = cuts_a - self.from_a, cuts_b - self.from_b
        # A ids, groups and B ids before each document, and behind the last one.
        self.doc_a = np.concatenate([[0], np.cumsum(sizes_a)]).astype(np.int64)
        self.doc_groups = np.searchsorted(cuts_a, self.doc_a, "right")
        self.doc_b = np.concatenate([[0], cuts_b]).astype(np.int64)[self.doc_groups]

    def document_of(self, group: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_groups, group, "right") - 1

    def links(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The linked pairs of ids, as ``a * width + b``, with their group and how often they are linked there."""
        count = self.size_a * self.size_b
        narrow = np.flatnonzero(count <= _WIDE_GROUP)
        group = np.repeat(narrow, count[narrow])
        first = np.repeat(np.cumsum(count[narrow]) - count[narrow], count[narrow])
        step, size = np.arange(len(group)) - first, self.size_b[group]
        pairs = self.a[self.from_a[group] + step // size] * width + self.b[self.from_b[group] + step % size]
        parts = [(pairs, group, np.ones(len(pairs), np.int64))]
        for g in np.flatnonzero(count > _WIDE_GROUP):
            (a, n_a), (b, n_b) = (np.unique(ids[start : start + n], return_counts=True) for ids, start, n in (
                (self.a, self.from_a[g], self.size_a[g]), (self.b, self.from_b[g], self.size_b[g])))
            parts.append(((a[:, None] * width + b).ravel(), np.full(len(a) * len(b), g), np.outer(n_a, n_b).ravel()))
        return tuple(np.concatenate(column) for column in zip(*parts))

    def documents_per_pair(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked pairs and how many of the documents hold each."""
        pairs, group, _ = self.links(width)
        n = len(self.doc_a)
        return np.unique(np.unique(pairs * n + self.document_of(group)) // n, return_counts=True)

    def texts(self) -> list[str]:
        """Each document's groups, like ``12,7|30;5|8,9``: A ids, a bar, B ids."""
        order = np.empty(len(self.a) + len(self.b), np.int64)
        width = int(max(self.a.max(initial=0), self.b.max(initial=0))) + 1
        mark_a, mark_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        mark_b[self.from_b], mark_a[self.from_a] = 1, 2
        order[np.arange(len(self.a)) + np.repeat(self.from_b, self.size_a)] = 3 * self.a + mark_a
        order[np.arange(len(self.b)) + np.repeat(self.cuts_a, self.size_b)] = 3 * self.b + mark_b
        words = list(map(_marked_ids(1 << (width - 1).bit_length()).__getitem__, order.tolist()))
        bounds = (self.doc_a + self.doc_b).tolist()
        return ["".join(words[i:j])[1:] for i, j in zip(bounds, bounds[1:])]


@lru_cache(1)
def _marked_ids(width: int) -> list[str]:
    """The ids below ``width`` as text, each behind a comma, a bar and a semicolon."""
    return [mark + str(i) for i in range(width) for mark in ",|;"]


def aligned_batch(pair: TokenizerPair, texts: list[str | None]) -> AlignedBatch:
    """Tokenises texts with both tokenizers and finds their groups."""
    found = pair.encode(texts)
    a, b = (np.fromiter((i for ids in found for i in ids[side]), np.int64) for side in (0, 1))
    sizes = np.array([len(ids[0]) for ids in found], np.int64)
    ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(pair.lengths, (a, b))]
    return AlignedBatch(a, b, *common_ends(*ends, np.cumsum(sizes) - sizes), sizes)


def _slices(sizes: pd.Series, limit: int) -> Iterator[slice]:
    """Runs of rows whose sizes add up to about the limit, or one larger row."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        total += size
        if total >= limit or i == len(sizes) - 1:
            yield slice(start, i + 1)
            start, total = i + 1, 0


def _id_type(size: int) -> str:
    """How ids of a vocabulary are stored: little-endian, with as few bytes as its size allows."""
    return "<u2" if size <= 1 << 16 else "<u4"


def align_documents(docs: DataFrame, a: str, b: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids of both tokenizers and its groups, stored in the shared work folder.

    ``a`` is the content of a byte-level tokenizer file, ``b`` that of a piece model. One row a
    document: row (a number of its own), doc_id, ids_a and ids_b (little-endian, two bytes an id, or
    four if the vocabulary needs them), ends_a and ends_b (a byte an id: 1 if it is the last of its
    group). Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no
    ids. Repeated rows stay apart, and an empty table gives no rows. Other columns are left out,
    whatever their names. Some rows also carry ``pairs`` and ``documents`` for all rows of their
    batch: linked pairs of ids, and how many documents hold them.
    """
    files = docs.sparkSession.sparkContext.broadcast((a, b))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = tokenizer_pair(*files.value)
        width = len(pair.b.bytes)
        for whole in batches:
            for part in _slices(whole["text"].str.len().fillna(0), 1_000_000):
                rows = whole.iloc[part]
                batch = aligned_batch(pair, rows["text"].tolist())
                out = {"row": rows["row"], "doc_id": rows["doc_id"]}
                for side, ids, cuts, bounds, size in (("a", batch.a, batch.cuts_a, batch.doc_a.tolist(), len(pair.a.bytes)),
                                                      ("b", batch.b, batch.cuts_b, batch.doc_b.tolist(), width)):
                    ends = np.zeros(len(ids), np.uint8)
                    ends[cuts - 1] = 1
                    ids = ids.astype(_id_type(size))
                    out[f"ids_{side}"] = [ids[i:j].tobytes() for i, j in zip(bounds, bounds[1:])]
                    out[f"ends_{side}"] = [ends[i:j].tobytes() for i, j in zip(bounds, bounds[1:])]
                nothing = [None] * (len(rows) - 1)
                pairs, documents = batch.documents_per_pair(width)
                yield pd.DataFrame(out | {"pairs": [pairs, *nothing], "documents": [documents, *nothing]})

    # Ids travel as text: pandas would round large numbers beside a null.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text"))
    found = rows.mapInPandas(align, "row long, doc_id string, ids_a binary, ends_a binary, ids_b binary, ends_b binary, "
                             "pairs array<long>, documents array<long>")
    path = work_dir(docs.sparkSession, "aligned-tokens")
    found.write.option("compression", "zstd").parquet(path)
    kept = docs.sparkSession.read.schema(found.schema).parquet(path)
    return kept.withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType))


def pair_weights(aligned: DataFrame, width: int) -> DataFrame:
    """(pair, documents, is_best): how many documents hold each pair of ids linked.

    A pair is ``a * width + b``, with the size of the B vocabulary as ``width``. It is best if no
    other pair of its A id is in more documents. An A id has at most ``width`` pairs.
    """
    counted = aligned.where(F.col("pairs").isNotNull()).select(F.inline(F.arrays_zip("pairs", "documents")))
    weights = counted.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    return stored(weights.select("pair", "documents", (F.col("documents") == most).alias("is_best")), "pair-weights")


def weighed_links(aligned: DataFrame, weights: DataFrame, sizes: tuple[int, int], shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """Groups and links of :func:`align_documents`, weighed by the documents that hold the same pairs.

    ``sizes`` are those of the two vocabularies. One row a document: row, doc_id, n_a, n_b, n_groups,
    n_links, n_best (links whose pair is best), count_sum (documents that hold the pair, summed over the
    links) and groups, like ``12,7|30;5|8,9``. The two weights leave out pairs in few documents, so that at
    most ``shared_pairs`` go to the executors; those links are in ``rare_pairs`` and ``rare_links``, and
    :func:`with_rare_links` adds them.
    """
    total = weights.agg(F.sum("documents")).first()[0] or 0
    frequent = weights.where(F.col("documents") > total // shared_pairs).toPandas().sort_values("pair")
    known = aligned.sparkSession.sparkContext.broadcast(
        (frequent["pair"].to_numpy(np.int64), frequent["documents"].to_numpy(np.int64), frequent["is_best"].to_numpy(bool)))
    types = [_id_type(size) for size in sizes]

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, documents, is_best = known.value
        for whole in batches:
            for part in _slices(whole["ends_a"].str.len(), 500_000):
                rows = whole.iloc[part]
                ids = [np.frombuffer(b"".join(rows[c]), t).astype(np.int64) for c, t in zip(("ids_a", "ids_b"), types)]
                cuts = [np.flatnonzero(np.frombuffer(b"".join(rows[c]), np.uint8)) + 1 for c in ("ends_a", "ends_b")]
                batch = AlignedBatch(*ids, *cuts, rows["ends_a"].str.len().to_numpy())
                linked, group, times = batch.links(sizes[1])
                document = batch.document_of(group)
                at = np.minimum(np.searchsorted(pairs, linked), max(len(pairs) - 1, 0))
                shared = pairs[at] == linked if len(pairs) else np.zeros(len(linked), bool)
                sums = np.zeros((3, len(rows)), np.int64)
                np.add.at(sums[0], document, times)
                np.add.at(sums[1], document[shared], (times * is_best[at])[shared] if len(pairs) else 0)
                np.add.at(sums[2], document[shared], (times * documents[at])[shared] if len(pairs) else 0)
                rare = np.flatnonzero(~shared)
                rare = rare[np.argsort(document[rare], kind="stable")]
                bounds = np.searchsorted(document[rare], np.arange(len(rows) + 1)).tolist()
                rest = [rare[i:j] for i, j in zip(bounds, bounds[1:])]
                yield pd.DataFrame({
                    "row": rows["row"], "doc_id": rows["doc_id"], "n_a": np.diff(batch.doc_a), "n_b": np.diff(batch.doc_b),
                    "n_groups": np.diff(batch.doc_groups), "n_links": sums[0], "n_best": sums[1], "count_sum": sums[2],
                    "groups": batch.texts(), "rare_pairs": [linked[r] for r in rest], "rare_links": [times[r] for r in rest]})

    found = aligned.select("row", F.col("doc_id").cast("string"), "ids_a", "ends_a", "ids_b", "ends_b").mapInPandas(
        weigh, "row long, doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
        "groups string, rare_pairs array<long>, rare_links array<long>")
    return found.withColumn("doc_id", F.col("doc_id").cast(aligned.schema["doc_id"].dataType))


def with_rare_links(linked: DataFrame, weights: DataFrame) -> DataFrame:
    """Rows of :func:`weighed_links`, stored, with the weights of their rare pairs added; only these are shuffled."""
    linked = stored(linked, "weighed-links")
    rare = linked.select("row", F.inline(F.arrays_zip("rare_pairs", "rare_links")))
    added = rare.join(weights, rare["rare_pairs"] == weights["pair"]).groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("rare_links")).otherwise(0)).alias("more_best"),
        F.sum(F.col("rare_links") * F.col("documents")).alias("more_count"))
    full = linked.drop("rare_pairs", "rare_links").join(added, "row", "left")
    return full.withColumns({"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
                             "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0))}).drop("more_best", "more_count", "row")


def aligned_documents(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer align on all documents, with each document's groups as a digest.

    ``vocabularies`` is the folder of the two tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
        files = a.read(), b.read()
    sizes = tuple(len(side.bytes) for side in (ByteTokens(files[0]), PieceTokens(files[1])))
    aligned = align_documents(read_table(spark, tables, "documents"), *files)
    weights = pair_weights(aligned, sizes[1])
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    linked = weighed_links(aligned, weights, sizes).select("*", digest).drop("groups")
    return with_rare_links(linked, weights)
