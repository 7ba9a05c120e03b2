"""Packing of documents into training sequences along a space-filling curve.

Every document is tokenised once. Its hashed token counts are projected to a few
dimensions, and the Hilbert index of that point is its sort key, so documents
with similar vocabulary lie close on the curve. The curve is cut into ranges of
about equal size, each range is sorted on its own, and the running token count
gives every document its place in the stream of sequences. Documents follow each
other without gaps, so only the last sequence is padded.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rechargeflow.llm.corpus import read_table, stored
from rechargeflow.llm.western_texts import WesternTexts

SEQUENCE_TOKENS = 2048
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
RANGE_TOKENS = 4_000_000

_COUNT_DIMS = 1024
_CURVE_DIMS = 3
_CURVE_BITS = 14
_TIE_BITS = 20
# Separators that Python's split() knows and the tokenizer does not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")


class TokenIds:
    """Token ids of texts, with the ids of known words kept.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its words one after another. Texts in western letters have a faster way.
    """

    def __init__(self, tokenizer: str, kept_words: int = 100_000):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.western = WesternTexts(tokenizer, self.code)
        self.kept: dict[str, bytes] = {}
        self.kept_words = kept_words

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.code, e.ids).tobytes() for e in found]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes, two or four an id."""
        known = [self.western.encode(t) if t and self.western.covers(t) else None for t in texts]
        others = iter(self._by_words([t for t, ids in zip(texts, known) if ids is None]))
        return [next(others) if ids is None else ids for ids in known]

    def _by_words(self, texts: list[str | None]) -> list[bytes]:
        words = [[t] if t and _ODD_SPACE.search(t) else (t or "").split() for t in texts]
        if len(self.kept) > self.kept_words:
            self.kept.clear()
        new = set()
        for text in words:
            new.update(text)
        new = list(new.difference(self.kept))
        self.kept.update(zip(new, self._encode(new)))
        ids = [b"".join(map(self.kept.__getitem__, text)) for text in words]
        for word in new:
            if len(word) > 40:
                del self.kept[word]
        return ids


@lru_cache(1)
def token_ids(tokenizer: str) -> TokenIds:
    """The encoder of a tokenizer file's content, kept as long as the Python worker lives."""
    return TokenIds(tokenizer)


def _slices(texts: list[str | None], characters: int = 2_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists that stay near a size."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def curve_point(ids: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """A document's hashed token counts, scaled to length 1 and projected."""
    slots = (ids.astype(np.uint64) * np.uint64(0x9E3779B1) >> np.uint64(7)) % np.uint64(_COUNT_DIMS)
    counts = np.sqrt(np.bincount(slots.astype(np.int64), minlength=_COUNT_DIMS))
    return counts @ projection / max(1e-9, float(np.sqrt(counts @ counts)))


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Hilbert curve positions of integer points, one row each, with coordinates below ``2**bits``.

    Undoes the curve's rotations from the coarsest cell to the finest, then reads
    the Gray-coded cell numbers with the coordinates' bits interleaved.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            flip = (axis >> level) & 1 == 1
            swap = np.where(flip, 0, (axes[0] ^ axis) & below)
            axes[i] = axis ^ swap
            axes[0] = np.where(flip, axes[0] ^ below, (axes[0] ^ swap) if i else axes[0])
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ turn) >> level) & 1
    return index


def tokenized_along_curve(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, place, n_tokens, ids): every document's ids with its place on the curve.

    ``docs`` has doc_id, tie (a number that orders documents on the same point) and text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = token_ids(vocabulary.value)
        end = array(ids_of.code, [end_id]).tobytes()
        projection = np.random.default_rng(7).standard_normal((_COUNT_DIMS, _CURVE_DIMS))
        top = (1 << _CURVE_BITS) - 1
        for batch in batches:
            ids = [i + end for part in _slices(batch["text"].tolist()) for i in ids_of(part)]
            points = np.array([curve_point(np.frombuffer(i, ids_of.code), projection) for i in ids]).reshape(-1, _CURVE_DIMS)
            cells = np.clip((points + 4) / 8 * top, 0, top).astype(np.int64)
            place = hilbert_index(cells, _CURVE_BITS) << _TIE_BITS | batch["tie"].to_numpy(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "place": place, "n_tokens": [len(i) // len(end) for i in ids],
                                "ids": ids})

    return docs.select("doc_id", "tie", "text").mapInPandas(
        encode, f"doc_id {doc_type}, place long, n_tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``sequence_tokens`` ids, neighbours on the curve together.

    ``tokenizer`` is the content of a tokenizer file. One row a piece: doc_id,
    start (ids of the document before the piece), length, ids (binary, little-endian),
    doc_tokens, sequence_id and offset in the sequence. Each document ends with
    ``end_id``; a null or empty text is that id alone. Repeated rows are packed each.
    Other columns are left out, whatever their names. An empty table gives no pieces.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tie = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _TIE_BITS))
    tokens = stored(tokenized_along_curve(named.withColumn("tie", tie), tokenizer, end_id), "tokens")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / RANGE_TOKENS))
    cuts = tokens.agg(
        F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], max(10_000, 20 * ranges))
    ).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(), side="left").astype(np.int32))

    ranged = tokens.withColumn("range", range_of("place"))
    sizes = {r["range"]: r["tokens"] for r in ranged.groupBy("range").agg(F.sum("n_tokens").alias("tokens")).collect()}
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(len(cuts) + 1)])
    in_range = Window.partitionBy("range").orderBy("place", "doc_id", "ids")
    placed = ranged.withColumn(
        "till", F.sum("n_tokens").over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    width = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for row in batch.itertuples(index=False):
                at, done = int(before[row.range]) + row.till - row.n_tokens, 0
                while done < row.n_tokens:
                    size = min(row.n_tokens - done, sequence_tokens - at % sequence_tokens)
                    ids = np.frombuffer(row.ids, f"<u{width}", size, done * width).astype("<u4")
                    pieces.append((row.doc_id, done, size, ids.tobytes(), row.n_tokens,
                                   at // sequence_tokens, at % sequence_tokens))
                    done, at = done + size, at + size
            yield pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "range", "till", "n_tokens", "ids").mapInPandas(
        cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack_with_vocabulary(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Packs ``docs`` with a tokenizer file; the pieces are those of :func:`pack_documents`.

    ``vocabulary`` is the file's path, by default the word vocabulary in the
    folder that TOKENIZER_DIR names. It is read here and sent to the executors.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return pack_documents(docs, file.read())


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where all documents lie in sequences of 2,048 tokens, with each piece's ids as their CRC32."""
    return pack_with_vocabulary(read_table(spark, tables, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
