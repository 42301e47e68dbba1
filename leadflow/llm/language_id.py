"""Language identification with error-correcting output codes.

Each language has a codeword. For each of its bits a binary classifier reads the letter
n-grams of a text, and the language whose codeword costs least, each bit weighted by the
loss of its classifier's margin, is the answer. Close calls are marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.common import documents, labelled_sample

BUCKETS = 2048
UNKNOWN = "und"


def ngram_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed 3-byte sequences in the whole lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    hashes = (data[:-2] * 2654435761 ^ data[1:-1] * 2246822519 ^ data[2:] * 3266489917) >> np.uint32(21)
    counts = np.bincount(hashes, minlength=BUCKETS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(languages: int, most_bits: int = 31) -> np.ndarray:
    """A row of -1 and 1 for each language: all ways to part them in two, or many of these."""
    if languages <= 5:
        parts = range(1, 1 << max(1, languages - 1))
        return np.array([[1 if part >> language & 1 else -1 for part in parts] for language in range(languages)], np.float32)
    draw = np.random.default_rng(languages)
    while True:
        sides = draw.integers(0, 2, (4 * most_bits, languages))
        sides ^= sides[:, -1:]  # the last language is always on side 0, so that no part mirrors another
        parts = [part for part in dict.fromkeys(map(tuple, sides.tolist())) if any(part)][:most_bits]
        codes = np.array(parts, np.float32).T * 2 - 1
        if len(np.unique(codes, axis=0)) == languages:
            return codes
        most_bits += 1


def fit_bits(features: np.ndarray, targets: np.ndarray, steps: int = 150, rate: float = 0.5) -> np.ndarray:
    """Logistic classifiers for all columns of `targets` (-1 or 1) at once; the last row is their bias."""
    features = np.hstack([features, np.ones((len(features), 1), np.float32)])
    weights, speed, scale = (np.zeros((features.shape[1], targets.shape[1]), np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        slope = -features.T @ (targets / (1 + np.exp(np.clip(targets * (features @ weights), -30, 30)))) / len(features)
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        weights -= rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-6)
    return weights


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str, close: float = 0.6) -> tuple[str, float, bool]:
        """The language, its probability, and whether that is below `close`."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        margins = ngram_features(text) @ self.weights[:-1] + self.weights[-1]
        losses = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        chances = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        share = float(chances[best] / chances.sum())
        return self.languages[best], share, share < close


def learn_languages(docs: DataFrame, sample_rows: int = 4_000) -> LanguageModel:
    """A model from the whole texts of at most `sample_rows` of `docs` (`doc_id`, `text`, `lang`).

    Only the features of these texts go to the driver. Rows without a language or letters
    teach nothing; a model without any languages answers `und`.
    """

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_features(text.as_py()).tobytes() for text in texts], pa.binary())

    labels = docs.select("doc_id", "lang").where("lang IS NOT NULL")
    sample = labelled_sample(documents(docs, "doc_id", "text").where(F.col("text").rlike(r"\p{L}")), labels, sample_rows)
    rows = sample.select("lang", features("text").alias("features")).toArrow()
    names = rows["lang"].to_pylist()
    languages = tuple(sorted(set(names)))
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel((), codes, np.zeros((BUCKETS + 1, 1), np.float32))
    matrix = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(len(names), BUCKETS)
    place = {name: i for i, name in enumerate(languages)}
    return LanguageModel(languages, codes, fit_bits(matrix, codes[[place[name] for name in names]]))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       out_col: str = "language") -> DataFrame:
    """`docs` with the language of each whole text as struct `out_col` (`name`, `score`, `ambiguous`).

    A text that is null or has no letter is `und` with score 0. Equal texts get equal
    answers, and an input column named `out_col` is replaced.
    """
    fields = {"name": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}

    @F.arrow_udf("struct<name: string, score: double, ambiguous: boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            answers = [model.predict(text.as_py() or "") for text in texts]
            yield pa.StructArray.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*answers), fields.values())]
                                             if answers else [pa.array([], kind) for kind in fields.values()], [*fields])

    return docs.withColumn(out_col, identify(F.col(f"`{text_col}`")))
