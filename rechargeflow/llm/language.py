"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product of
its letters' vectors, each rotated by its position, and a document is the sum of
its trigrams' vectors. A language's prototype is the sum of its documents'
vectors, scaled to length 1; the prediction is the prototype with the greatest
cosine. Prototypes are trained on a bounded sample, the same share of documents
of one language everywhere in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm.corpus import free_name, held_out, read_table

DIMENSIONS = 1024
TRAINING_DOCUMENTS = 3000
UNDETERMINED = "und"
# A text with this many letters that is this far from every prototype is in no known language.
FOREIGN_LETTERS = 100
FOREIGN_COSINE = 0.1

# Letters: 0 is any run of other characters, a to z are 1 to 26, the rest share the codes up to 63.
_CODES = 64


@lru_cache(1)
def _letter_codes() -> np.ndarray:
    """The letter code of every character of the basic plane."""
    codes = np.zeros(1 << 16, np.uint8)
    for point in range(1 << 16):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + (low * 40503 >> 4) % (_CODES - 27)
    return codes


@lru_cache(1)
def _rotated_letters() -> list[np.ndarray]:
    """The letters' vectors, rotated for the first, second and third place."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (_CODES, DIMENSIONS))
    return [np.ascontiguousarray(np.roll(letters, 2 - place, axis=1)) for place in range(3)]


def document_vector(text: str | None) -> tuple[np.ndarray, int]:
    """The sum of a text's trigram vectors, and its number of letters."""
    points = np.frombuffer((text or "").encode("utf-32-le"), "<u4")
    codes = _letter_codes()[np.minimum(points, (1 << 16) - 1)]
    for at in np.flatnonzero(points >= 1 << 16).tolist():
        codes[at] = 27 + int(points[at]) % (_CODES - 27) if chr(points[at]).isalpha() else 0
    letters = int(np.count_nonzero(codes))
    total = np.zeros(DIMENSIONS, np.float32)
    if not letters:
        return total, 0
    padded = np.r_[np.uint8(0), codes, np.uint8(0)]
    padded = padded[np.r_[True, (padded[1:] != 0) | (padded[:-1] != 0)]].astype(np.int32)
    grams, counts = np.unique(padded[:-2] << 12 | padded[1:-1] << 6 | padded[2:], return_counts=True)
    first, second, third = _rotated_letters()
    for at in range(0, len(grams), 4096):
        g = grams[at : at + 4096]
        bound = first[g >> 12] * second[g >> 6 & 63] * third[g & 63]
        total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total, letters


class LanguageProfiles:
    """Language prototypes, as trained by :func:`train_profiles`."""

    def __init__(self, languages: list[str], prototypes: np.ndarray):
        self.languages, self.prototypes = languages, prototypes

    def predict(self, text: str | None) -> tuple[str, float, int]:
        """(language, cosine, number of letters); ``und`` if the text has no letter or nothing was learned."""
        vector, letters = document_vector(text)
        norm = float(np.linalg.norm(vector))
        if not letters or not self.languages or not norm:
            return UNDETERMINED, 0.0, letters
        cosines = self.prototypes @ vector / norm
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), letters


def train_profiles(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                   documents_per_language: int = TRAINING_DOCUMENTS) -> LanguageProfiles:
    """Prototypes of every language in ``docs``, from about ``documents_per_language`` documents of each.

    Rows without text or language are left out. Which documents are used depends
    on the hash of ``key`` alone, so repeated runs learn the same.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).alias("language"), F.col(key).alias("key"), F.col(text).alias("text"))
    large = known.groupBy("language").count().where(F.col("count") > documents_per_language).collect()
    share = F.lit(1.0)
    for row in large:
        share = F.when(F.col("language") == row["language"], documents_per_language / row["count"]).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("key", F.lit(3)), F.lit(1_000_000)) < share * 1_000_000)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch["language"], batch["text"]):
                vector, _ = document_vector(value)
                norm = np.linalg.norm(vector)
                if norm:
                    sums[name] = sums.get(name, 0) + vector / norm
        if sums:
            yield pd.DataFrame({"language": list(sums), "total": [v.tolist() for v in sums.values()]})

    found = (
        sample.select("language", "text").mapInPandas(bundle, "language string, total array<double>")
        .select("language", F.posexplode("total")).groupBy("language", "pos").agg(F.sum("col").alias("value"))
        .groupBy("language").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("total"))
        .orderBy("language").select("language", "total.value").collect()
    )
    prototypes = np.array([r["value"] for r in found], np.float32).reshape(-1, DIMENSIONS)
    return LanguageProfiles(
        [r["language"] for r in found], prototypes / np.maximum(1e-9, np.linalg.norm(prototypes, axis=1, keepdims=True)))


def with_language(docs: DataFrame, profiles: LanguageProfiles, text: str = "text", out: str = "language") -> DataFrame:
    """Adds a struct ``out``: lang, score (cosine, 0 to 1) and letters; null and letterless texts are ``und``."""

    @F.pandas_udf("lang string, score double, letters long")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang", "score", "letters"])

    return docs.withColumn(out, predict(F.col(text)))


def keep_known_languages(docs: DataFrame, profiles: LanguageProfiles, text: str = "text") -> DataFrame:
    """The documents in one of the learned languages, with their columns.

    Left out are texts without letters, null texts, and texts of 100 letters or
    more whose cosine with every prototype is under 0.1.
    """
    guess = free_name(docs, "language_guess")
    found = F.col(guess)
    foreign = (found["letters"] >= FOREIGN_LETTERS) & (found["score"] < FOREIGN_COSINE)
    return with_language(docs, profiles, text, guess).where(
        (found["lang"] != UNDETERMINED) & ~foreign).select(*docs.columns)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables, "documents")
    profiles = train_profiles(docs.where(~held_out(F.col("doc_id"))))
    return with_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
