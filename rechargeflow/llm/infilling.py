"""Fill-in-the-middle examples: documents cut in three, with the middle part moved to the end.

A model that reads the prefix and the suffix first learns to write what belongs
between them. Cuts are made at line ends or between any two characters. Texts are
handled as UTF-8 bytes, a whole batch at a time. An index of the characters that take
more than one byte turns cuts counted in characters into byte offsets and back; all
stretches between those characters are plain arithmetic.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm.corpus import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class InfillPlan:
    """How documents are cut and put together; the same plan and id always give the same cuts.

    ``unit`` is ``lines`` or ``characters``. ``percent`` of the documents are cut, the others
    stay as they are. Of those cut, ``suffix_first_percent`` start with the suffix.
    """

    unit: str = "lines"
    seed: int = 7
    percent: int = 100
    suffix_first_percent: int = 50


class WideCharacters:
    """The characters of a UTF-8 buffer that take several bytes: their places and the excess up to them."""

    def __init__(self, data: np.ndarray):
        self.offsets = np.flatnonzero(data >= 0xC0)
        lead = data[self.offsets]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.places = self.offsets - self.excess[:-1]

    def characters(self, offsets: np.ndarray) -> np.ndarray:
        """How many characters lie before byte offsets that are character bounds."""
        return offsets - self.excess[np.searchsorted(self.offsets, offsets)]

    def bytes(self, places: np.ndarray) -> np.ndarray:
        """How many bytes the first so many characters take."""
        return places + self.excess[np.searchsorted(self.places, places)]


def draws(seed: int, doc_id: str) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def unit_cuts(data: np.ndarray, bounds: np.ndarray, numbers: np.ndarray, wide: WideCharacters, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of units, and the byte offsets of its two cuts in rising order.

    Text i takes the bytes from ``bounds[i]`` to ``bounds[i + 1]``. Each of its two ``numbers``,
    modulo one more than its units, says how many units lie before a cut.
    """
    first, last = bounds[:-1], bounds[1:]
    if unit == "characters":
        start = wide.characters(first)
        n = wide.characters(last) - start
        taken = np.sort(numbers % (n + 1)[:, None], axis=1)
        return n, wide.bytes(start[:, None] + taken)
    ends = np.flatnonzero(data == ord("\n")) + 1
    before = np.searchsorted(ends, first, "right")
    whole = np.searchsorted(ends, last, "right") - before
    open_line = (last > first) & (data[np.maximum(last, 1) - 1] != ord("\n")) if len(data) else np.zeros(len(first), bool)
    n = whole + open_line
    taken = np.sort(numbers % (n + 1)[:, None], axis=1)
    # A cut behind the last unit is the text's end, whether or not a line feed stands there.
    ends = np.concatenate([[0], ends])
    inner = ends[np.minimum(before[:, None] + taken, len(ends) - 1)]
    return n, np.where(taken == 0, first[:, None], np.where(taken == n[:, None], last[:, None], inner))


def infill_batch(ids: list[str], texts: pa.Array, plan: InfillPlan) -> dict[str, list]:
    """The columns that :func:`infilled` adds, for the texts of one Arrow array."""
    raw = [t.as_buffer() for t in texts.fill_null("").cast(pa.large_binary())]
    bounds = np.cumsum([0] + [b.size for b in raw])
    joined = b"".join(raw)
    data = np.frombuffer(joined, np.uint8)
    wide = WideCharacters(data)
    numbers = np.array([draws(plan.seed, i) for i in ids], np.int64).reshape(-1, 4)
    n, cuts = unit_cuts(data, bounds, numbers[:, :2], wide, plan.unit)
    sizes = np.diff(wide.characters(np.column_stack([bounds[:-1], cuts])), axis=1).tolist()
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
    found = {"n": n, "form": [], "prefix_chars": [], "middle_chars": [], "output": []}
    for i, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        text = joined[first:last]
        form, output, size = "plain", text, (None, None)
        if text and numbers[i, 2] % 100 < plan.percent and not any(m in text for m in (prefix_mark, suffix_mark, middle_mark)):
            low, high = cuts[i].tolist()
            prefix, middle, suffix = (joined[a:b] for a, b in ((first, low), (low, high), (high, last)))
            size = sizes[i]
            if numbers[i, 3] % 100 < plan.suffix_first_percent:
                form, output = "spm", b"".join((suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle))
            else:
                form, output = "psm", b"".join((prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle))
        for name, value in (("form", form), ("prefix_chars", size[0]), ("middle_chars", size[1]), ("output", output)):
            found[name].append(value)
    return found


def infilled(docs: DataFrame, plan: InfillPlan = InfillPlan(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document as a fill-in-the-middle example: doc_id, n, form, prefix_chars, middle_chars, output.

    ``n`` is the text's number of units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``, the text unchanged. Null texts count as empty, and empty
    texts and texts that hold one of the marks are plain; their part sizes are null. A null id is
    cut like the id ''. Rows with equal ids and texts give equal results. Other columns are left
    out, whatever their names, and an empty table gives no rows.
    """
    if plan.unit not in ("lines", "characters"):
        raise ValueError(f"unknown unit {plan.unit!r}")
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                # A part of the batch of about 8 MB, or one longer text.
                size = int(np.searchsorted(np.cumsum(batch["size"].slice(at).to_numpy()), 8_000_000)) + 1
                part = batch.slice(at, size)
                found = infill_batch(part["id_text"].to_pylist(), part["text"], plan)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(found[c], pa.int64()) if c != "form" else pa.array(found[c])
                                       for c in ("n", "form", "prefix_chars", "middle_chars")),
                     pa.array(found["output"], pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
                at += size

    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id_text"),
        F.col(text).alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"))
    return rows.mapInArrow(cut, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "|".join(re.escape(m) for m in (PREFIX, SUFFIX, MIDDLE)), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)


def infilled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents cut at line ends, with digests of the examples and of the texts put together again."""
    return infilled(read_table(spark, tables, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
