"""Benchmark decontamination: finds and removes test passages in training documents.

Texts are compared as sequences of lower-case words. Every benchmark text is cut
into windows of consecutive words; the set of windows is broadcast, and each
document is scanned once. The scan slides a rolling hash over all windows of the
document at the same time, and every hash hit is verified word for word.

Only a benchmark of at most ``block_bytes`` is broadcast at once. A larger one is
cut into blocks of that size, which are scanned one after another over all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm.corpus import free_name, read_table, stored
from rechargeflow.llm.word_windows import NORMAL, WordWindows, words_of

WINDOW_WORDS = 10
BLOCK_BYTES = 16_000_000

_FILTER_BITS = 22


class WindowIndex:
    """The windows of a block of benchmark texts, with the items each occurs in."""

    def __init__(self, items: list[tuple[object, str | None]], window_words: int):
        self.items: dict[int, dict[bytes, set[str]]] = {}
        for item_id, text in items:
            words = words_of(text)
            size = min(window_words, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                found = self.items.setdefault(size, {}).setdefault(b" ".join(words[i : i + size]), set())
                if item_id is not None:
                    found.add(str(item_id))
        self._maybe = {}
        for size, windows in self.items.items():
            self._maybe[size] = np.zeros(1 << _FILTER_BITS, bool)
            for window in windows:
                self._maybe[size][self._slots(WordWindows(window.split()), size)] = True

    @staticmethod
    def _slots(words: WordWindows, size: int) -> np.ndarray:
        return words.hashes(size) >> np.uint64(64 - _FILTER_BITS)

    def scan(self, text: str | None) -> tuple[int, list[int], list[int], list[str]]:
        """Word count, first and last words of the hit ranges, and the items whose windows occur."""
        words = words_of(text)
        hit, found = None, set()
        text_windows = WordWindows(words) if words else None
        for size, windows in self.items.items() if words else ():
            for i in np.flatnonzero(self._maybe[size][self._slots(text_windows, size)]).tolist():
                items = windows.get(text_windows.window(i, size))
                if items is not None:
                    hit = np.zeros(len(words) + 2, np.int8) if hit is None else hit
                    hit[i + 1 : i + 1 + size] = 1
                    found |= items
        if hit is None:
            return len(words), [], [], []
        edges = np.diff(hit)
        return len(words), np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - 1).tolist(), sorted(found)


def _scanner(docs: DataFrame, items: list[tuple[object, str | None]], window_words: int):
    index = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("n_words long, firsts array<int>, lasts array<int>, items array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = WindowIndex(index.value, window_words)
        for texts in batches:
            yield pd.DataFrame([windows.scan(t) for t in texts], columns=["n_words", "firsts", "lasts", "items"])

    return scan


def _covered(ranges: Column) -> Column:
    """The number of words in a union of (first, last) ranges."""
    return F.aggregate(
        F.array_sort(ranges), F.struct(F.lit(0).alias("till"), F.lit(0).cast("long").alias("words")),
        lambda s, r: F.struct(
            F.greatest(s["till"], r["last"] + 1).alias("till"),
            (s["words"] + F.greatest(F.lit(0), r["last"] + 1 - F.greatest(s["till"], r["first"]))).alias("words"),
        ),
        lambda s: s["words"],
    )


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, out: str = "hits", text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds a struct ``out``: n_words, n_hit, items and ranges (first and last word) of the hits.

    A benchmark text shorter than the window is one window of its own length; one
    without words has none. Null texts have no words. Items with a null id count as
    hits but are not listed; repeated items are listed once. A column that has the
    name ``out`` already is replaced.
    """
    benchmark = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    names = []
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct()
        names.append(free_name(docs, f"benchmark_block_{block}"))
        scan = _scanner(docs, [(r["item"], r["text"]) for r in part.toLocalIterator()], window_words)
        docs = docs.withColumn(names[-1], scan(F.col(text)))
        if blocks > 1:
            docs = stored(docs, "benchmark-hits")
    ranges = F.flatten(F.array(*[
        F.transform(F.arrays_zip(F.col(n)["firsts"].alias("a"), F.col(n)["lasts"].alias("b")),
                    lambda r: F.struct(r["a"].alias("first"), r["b"].alias("last"))) for n in names]))
    return docs.withColumn(out, F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        _covered(ranges).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names])))).alias("items"),
        ranges.alias("ranges"),
    )).drop(*[n for n in names if n != out])


def cut_words(text: str | None, ranges: list[tuple[int, int]]) -> str | None:
    """The text without the words in the given (first, last) ranges."""
    if text is None or not ranges:
        return text
    raw = text.encode("utf-8")
    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(NORMAL))]
    kept, at = [], 0
    for first, last in sorted(ranges):
        kept.append(raw[at : max(at, words[first][0])])
        at = max(at, words[last][1])
    return b"".join([*kept, raw[at:]]).decode("utf-8")


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text: str = "text",
                  **options) -> DataFrame:
    """The documents without benchmark passages, with their columns.

    ``remove="documents"`` leaves out every document with a hit; ``remove="spans"``
    keeps all documents and cuts the hit words out of their texts. Null texts stay.
    """
    hits = free_name(docs, "benchmark_hits")
    marked = with_benchmark_hits(docs, benchmark, hits, text, **options)
    if remove == "documents":
        return marked.where(F.col(hits)["n_hit"] == 0).select(*docs.columns)
    if remove != "spans":
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, [(r["first"], r["last"]) for r in rs]) for t, rs in zip(texts, ranges)], dtype=object)

    return marked.withColumn(text, cut(F.col(text), F.col(hits)["ranges"])).select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    hits = with_benchmark_hits(docs, read_table(spark, tables, "benchmark"))
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )
