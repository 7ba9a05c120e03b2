"""Secrets in texts: fixed patterns, and values that would be hard to guess.

Three patterns find credential assignments, access keys and long hexadecimal
runs. Beside them, every value in a wider credential context is rated by its
guess cost: the cheapest way to put it together from dictionary words, dates,
repeats, keyboard walks and single characters, found by dynamic programming over
the value's positions. Values that cost much are passwords or keys, even where
they hold characters that the patterns stop at; everyday words cost little.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm.corpus import read_table

VOCABULARY = "word_bpe_49k.json"
# Values that take 10 to this power guesses or more are reported.
HARD_TO_GUESS = 8.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)"""
    r"""["']?[ \t]*[:=][ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>]+))""", re.I | re.A)

KINDS = ("assign", "access", "hex", "guess")

_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_WALKS = tuple(walk for row in _ROWS for walk in (row, row[::-1]))
_YEAR = re.compile(r"(?:19|20)\d\d")
_DATES = (re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"),
          re.compile(r"(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\1(?:19|20)\d\d"))
_LEET = str.maketrans("0134578@$!", "oleastbasi")
_LONGEST_WORD = 24


def word_ranks(vocabulary: str) -> dict[str, int]:
    """Frequency ranks of the whole words in a tokenizer file's vocabulary, whose ids follow frequency."""
    entries = json.loads(vocabulary)["model"]["vocab"]
    words = sorted((i, w[:-4]) for w, i in entries.items() if w.endswith("</w>") and w[:-4].isalpha() and len(w) > 6)
    return {w: rank for rank, (_, w) in enumerate(words, 1)}


def _character_cost(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def _word_cost(word: str, low: str, plain: str, ranks: dict[str, int]) -> float:
    """The cost of a dictionary word, also with capitals or with digits for letters."""
    case = 0.0 if word == low else 0.3 if word[1:] == low[1:] or word.isupper() else 1.0
    return min(math.log10(ranks[text] + 1) + case + extra for text, extra in ((low, 0.0), (plain, 0.3)) if text in ranks)


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Log10 of the guesses for the cheapest segmentation of ``value``.

    The segments are single characters, words, years and dates, walks along a
    keyboard row or the alphabet, and repeats of one to four characters; all but
    the first have three characters or more and may start and end anywhere.
    ``best[i]`` is the cheapest cost of the first ``i`` characters.
    """
    low = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    plain = low.translate(_LEET)
    size = len(value)
    best = [0.0] + [math.inf] * size
    # Starts of the repeats that reach the present place, by length of the unit and place within it.
    repeats: dict[tuple[int, int], list[int]] = {}

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for at in range(size + 1):
        for block in (1, 2, 3, 4):
            unit, run = low[max(0, at - block) : at], (block, at % block)
            if at < 2 * block or not low.startswith(unit, at - 2 * block):
                repeats.pop(run, None)
                continue
            price, lowest, kept = sum(map(_character_cost, unit)), math.inf, []
            for start in [*repeats.get(run, ()), at - 2 * block]:
                cost = best[start] + price + math.log10((at - start) // block)
                # A later start that costs no less than an earlier one never will: both grow, the later one faster.
                if cost < lowest:
                    lowest = cost
                    kept.append(start)
                    if at - start >= 3:
                        reach(at, cost)
            repeats[run] = kept
        if at == size:
            break
        so_far = best[at]
        reach(at + 1, so_far + _character_cost(value[at]))
        for end in range(at + 3, min(size, at + _LONGEST_WORD) + 1):
            if low[at:end] in ranks or plain[at:end] in ranks:
                reach(end, so_far + _word_cost(value[at:end], low[at:end], plain[at:end], ranks))
        if low[at].isdigit():
            if _YEAR.match(low, at):
                reach(at + 4, so_far + 2.0)
            for date in filter(None, (d.match(low, at) for d in _DATES)):
                reach(date.end(), so_far + 4.6)
        end = at + 3
        while end <= size and any(low[at:end] in walk for walk in _WALKS):
            reach(end, so_far + math.log10(47) + math.log10(end - at) + 0.3)
            end += 1
    return best[size]


def find_secrets(text: str | None, ranks: dict[str, int]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and kind; positions count characters."""
    if not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            known = any(a <= start and end <= b for _, a, b in spans)
            if not known and end - start >= 6 and guess_cost(text[start:end], ranks) >= HARD_TO_GUESS:
                spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _digest_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[redacted]") -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def _broadcast_ranks(spark: SparkSession, vocabulary: str | None):
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(word_ranks(file.read()))


def with_secrets(docs: DataFrame, text: str = "text", out: str = "secrets", vocabulary: str | None = None) -> DataFrame:
    """Adds a struct ``out``: counts by kind, and all spans as ``kind:start:end``, comma-joined.

    ``base`` leaves out the spans found by guess cost. ``vocabulary`` is the path of
    the tokenizer file that ranks the words. Null and empty texts have no spans.
    An existing column ``out`` is replaced.
    """
    ranks = _broadcast_ranks(docs.sparkSession, vocabulary)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                spans = find_secrets(value, ranks.value)
                kinds = [s[0] for s in spans]
                base = _digest_text([s for s in spans if s[0] != "guess"])
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), _digest_text(spans)))
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.withColumn(out, scan(F.col(text)))


def redacted(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> Column:
    """The text column with every secret replaced; null stays null."""
    ranks = _broadcast_ranks(docs.sparkSession, vocabulary)

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([t and redact(t, find_secrets(t, ranks.value)) for t in texts], dtype=object)

    return clean(F.col(text))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets in every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return with_secrets(docs).select("doc_id", "secrets.n_assign", "secrets.n_access", "secrets.n_hex",
                                     "secrets.base_sha256", "secrets.spans", "secrets.n_guess")
