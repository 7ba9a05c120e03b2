"""Toxicity scores by weak supervision.

Many simple voters look at a text: lexicon voters, each with a list of word stems,
and pattern voters for shouting, insistence and address. A generative label model
sees only their votes. By expectation maximisation it estimates how often each
voter fires on toxic and on clean texts, and from the correlation that the two
classes leave unexplained how far voters repeat each other; their weights shrink
accordingly. Its posterior labels then train a linear classifier on hashed words
and stems, which also knows toxic words that no voter lists.

The lexicons are the stems most typical of texts labelled toxic. Voters, label
model and classifier are fitted on a bounded sample; scoring covers every text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm.corpus import held_out, read_table, settle

TRAINING_DOCUMENTS = 12_000
LEXICON_STEMS = 240
LEXICONS = 24
FEATURES = 1 << 18

_WORD = re.compile(r"[^\W\d_]+")
_PATTERNS = (
    re.compile(r"\b[^\W\d_a-zà-ÿ]{4,}\b(?:\W+[^\W\d_a-zà-ÿ]{2,}\b){3}"),
    re.compile(r"[!?]{2,}"),
    re.compile(r"\b(?:you|your|du|dein|tu|ton|vous|usted)\b", re.I),
    re.compile(r"(\b\w{3,}\b)(?:\W+\1\b){2}", re.I),
)


def stems(text: str | None) -> set[str]:
    """The distinct words of a text, and with a trailing ``-`` their proper beginnings of 4 to 8 letters."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(w[:n] + "-" for w in words for n in range(4, min(len(w), 9)))


def feature_slots(found: set[str]) -> np.ndarray:
    """The hashed features of a set of stems."""
    return np.unique(np.fromiter((zlib.crc32(s.encode()) for s in found), np.int64, len(found)) % FEATURES)


class LabelModel:
    """Class share, firing rates and weights of binary voters, fitted without labels."""

    def __init__(self, votes: np.ndarray, toxic_share: float = 0.1, rounds: int = 50):
        votes = votes.astype(np.float64)
        # Start from the texts on which the most voters fire, each voter counted by its rarity.
        rarity = votes * -np.log(np.clip(votes.mean(axis=0), 1e-6, 1))
        strength = rarity.sum(axis=1)
        posterior = np.where(strength > np.quantile(strength, 1 - toxic_share), 0.9, 0.02)
        self.weights = np.ones(votes.shape[1])
        for step in range(rounds):
            self.share = float(np.clip(posterior.mean(), 1e-4, 1 - 1e-4))
            self.fires = np.stack([
                (side @ votes + 0.1) / (side.sum() + 1) for side in (1 - posterior, posterior)]).clip(1e-4, 1 - 1e-4)
            if step == rounds // 2:
                self.weights = self._independence(votes, posterior)
            posterior = self.posterior(votes)

    def _independence(self, votes: np.ndarray, posterior: np.ndarray) -> np.ndarray:
        """1 for a voter on its own, towards 1/n for one of n that vote alike within the classes."""
        expected = np.outer(1 - posterior, self.fires[0]) + np.outer(posterior, self.fires[1])
        rest = votes - expected
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = (rest.T @ rest / len(votes)) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 1)
        return 1 / np.where(np.abs(correlation) > 0.1, np.abs(correlation), 0).sum(axis=1)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that each row of votes is for a toxic text."""
        clean, toxic = self.fires
        fired = self.weights * np.log(toxic / clean)
        silent = self.weights * np.log((1 - toxic) / (1 - clean))
        log_odds = np.log(self.share / (1 - self.share)) + votes @ fired + (1 - votes) @ silent
        return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def telling_features(rows: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Which features occur in 5 texts or more, and with the targets far more or less often than chance."""
    slots, sizes = np.concatenate(rows), [len(r) for r in rows]
    texts = np.bincount(slots, minlength=FEATURES)
    found = np.bincount(slots, np.repeat(targets, sizes), FEATURES)
    mean = targets.mean()
    return (texts >= 5) & (np.abs(found - texts * mean) > 3 * np.sqrt(texts * mean * (1 - mean)))


def fit_linear(rows: list[np.ndarray], targets: np.ndarray, rounds: int = 30, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier on sets of features; targets are probabilities.

    Adaptive gradient steps over shuffled batches, on the telling features alone.
    """
    telling = telling_features(rows, targets)
    rows = [r[telling[r]] for r in rows]
    weights, bias, seen = np.zeros(FEATURES), -2.0, np.full(FEATURES, 1e-6)
    draw = np.random.default_rng(5)
    for _ in range(rounds):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            slots = np.concatenate([rows[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            raw = np.bincount(owner, weights[slots], len(batch)) + bias
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - targets[batch]
            touched, place = np.unique(slots, return_inverse=True)
            slope = np.bincount(place, error[owner], len(touched)) + 0.01 * weights[touched]
            seen[touched] += slope**2
            weights[touched] -= rate * slope / np.sqrt(seen[touched])
            bias -= 0.05 * error.mean()
    return weights, bias


class ToxicityModel:
    """The trained classifier."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = dict(zip(np.flatnonzero(weights).tolist(), weights[weights != 0].tolist())), bias
        self.known: dict[str, list[int]] = {}

    def _telling(self, word: str) -> list[int]:
        """The features of a word that have a weight."""
        if len(self.known) > 300_000:
            self.known.clear()
        found = self.known[word] = [s for s in feature_slots(stems(word)).tolist() if s in self.weights]
        return found

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        known, slots = self.known, set()
        for word in set(_WORD.findall((text or "").lower())):
            found = known.get(word)
            slots.update(self._telling(word) if found is None else found)
        raw = sum(map(self.weights.__getitem__, slots)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def find_lexicons(labelled: DataFrame) -> list[list[str]]:
    """Lists of stems typical of toxic texts; ``labelled`` has text and toxic."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                found = [list(stems(t)) for t in part["text"]]
                yield pd.DataFrame({"stem": sum(found, []), "toxic": np.repeat(part["toxic"].to_numpy(), list(map(len, found)))})

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1
    typical = (
        labelled.select("text", "toxic").mapInPandas(count, "stem string, toxic int")
        .groupBy("stem").agg(F.sum("toxic").alias("hits"), F.count("*").alias("all"))
        .withColumn("lift", (F.col("hits") + 0.5) / toxic / ((F.col("all") - F.col("hits") + 0.5) / clean))
        .where((F.col("hits") >= 4) & (F.col("lift") > 6))
        .orderBy(F.desc(F.col("hits") * F.log("lift")), "stem").limit(LEXICON_STEMS).collect()
    )
    return [[r["stem"] for r in typical[i::LEXICONS]] for i in range(min(LEXICONS, len(typical)))]


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fits the model on up to about ``max_documents`` labelled documents, chosen by the hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). Rows without
    a label are left out. With no labelled toxic text every score is low.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(1_000_000)) < share * 1_000_000)
    sample = settle(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    lexicons = [set(words) for words in find_lexicons(sample)]

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = stems(text)
                votes = [not found.isdisjoint(words) for words in lexicons] + [bool(p.search(text or "")) for p in _PATTERNS]
                rows.append((bytes(votes), feature_slots(found).astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["votes", "slots"])

    seen = sample.select("text").mapInPandas(look, "votes binary, slots binary").collect()
    if not seen or not lexicons:
        return ToxicityModel(np.zeros(FEATURES), -3.0)
    votes = np.array([np.frombuffer(r["votes"], np.uint8) for r in seen])
    rows = [np.frombuffer(r["slots"], "<i4") for r in seen]
    return ToxicityModel(*fit_linear(rows, LabelModel(votes).posterior(votes)))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Adds the toxicity score, 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.score).astype(float)

    return docs.withColumn(out, score(F.col(text)))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from labels that are not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~held_out(F.col("doc_id")))
    return with_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
