"""Language identification with hyperdimensional letter profiles.

Every letter class has a fixed random vector of +1 and -1.  A trigram is
bound from its letters: the vector of the first letter rotated by two, times
that of the second rotated by one, times that of the third.  A text's vector
is the bundle (the sum) of its trigram vectors, a language's prototype is the
bundle of all its training texts, and a text belongs to the language whose
prototype has the largest cosine with it.

Training covers every labelled row.  Tasks bundle their own rows, so what is
shuffled and sent to the tasks that predict is one vector per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 1024
#: Letter classes: 0 is the gap between words, 1 to 26 are a to z, the rest is shared by all other letters.
CLASSES = 64
MAX_LANGUAGES = 1000


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """Class of every code point; 0 for what is not a letter."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    codes = np.arange(0x110000, dtype=np.uint64)
    classes = np.where(letters, 27 + (codes * np.uint64(2654435761) >> np.uint64(7)) % np.uint64(CLASSES - 27), 0)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return classes.astype(np.int32)


@lru_cache(maxsize=2)
def _vectors(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Bound vectors of every letter pair, and the plain vector of every letter."""
    letters = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (CLASSES, dimensions))
    pairs = np.roll(letters, 2, axis=1)[:, None, :] * np.roll(letters, 1, axis=1)[None, :, :]
    return pairs.reshape(CLASSES * CLASSES, dimensions), letters


def trigrams(text: str) -> np.ndarray:
    """Codes of the trigrams around every letter; a run of other characters is one gap."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    classes = _letter_classes()[points]
    classes = classes[(classes != 0) | np.append(True, classes[:-1] != 0)]
    if classes[-1] != 0:
        classes = np.append(classes, 0)
    codes = (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]
    return codes[classes[1:-1] != 0]


def bundle(distinct: np.ndarray, counts: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum of the vectors of counted trigrams, exact in double precision."""
    pairs, letters = _vectors(dimensions)
    total = np.zeros(dimensions)
    for start in range(0, len(distinct), 2048):
        part = distinct[start : start + 2048]
        vectors = pairs[part // CLASSES] * letters[part % CLASSES]
        counted = counts[start : start + 2048]
        exact = np.float32 if counted.sum() < 2**24 else np.float64
        total += counted.astype(exact) @ vectors.astype(exact)
    return total


def learn_prototypes(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    dimensions: int = DIMENSIONS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, np.ndarray]:
    """One bundled vector per language over every row that has a text and a label, as the mean over its trigrams.

    Only these vectors come to the driver.  More than ``max_languages``
    labels raise a ValueError, since such a column does not hold languages.
    """

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("lang"):
                counts = np.zeros(CLASSES**3, np.int64)
                for text in rows["text"]:
                    distinct, found = np.unique(trigrams(text), return_counts=True)
                    counts[distinct] += found
                distinct = np.flatnonzero(counts)
                # The number of trigrams follows the vector.
                vector = np.append(bundle(distinct, counts[distinct], dimensions), counts.sum())
                yield pd.DataFrame({"lang": [label], "vector": [vector.astype(np.int64)]})

    labelled = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    parts = labelled.mapInPandas(bundled, "lang string, vector array<bigint>")
    sums = parts.select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    vectors = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("vector"))
    rows = vectors.select("lang", F.col("vector.value").alias("vector")).limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"more than {max_languages} distinct values in the language column {lang!r}")
    return {r["lang"]: np.array(r["vector"][:-1], float) / max(r["vector"][-1], 1) for r in sorted(rows, key=lambda r: r["lang"])}


def identify_languages(
    documents: DataFrame,
    prototypes: dict[str, np.ndarray],
    text: str = "text",
    lang_pred: str = "lang_pred",
    score: str = "score",
    least_likeness: float = 0.0,
) -> DataFrame:
    """Append the predicted language and its cosine to every row.

    A text's likeness is the mean inner product of its trigrams with the
    prototype, 1 on average for texts in that language of any length and
    lower for others.  A text that stays below ``least_likeness`` even with
    the error of so few distinct trigrams added is in no known language and gives ``und``.

    A null text, a text without any letter and a call without prototypes
    give ``und`` and 0.  Equal cosines go to the first language by name.
    Existing columns of the two output names are replaced; all others,
    whatever they are called, are kept.
    """
    names = sorted(prototypes)
    dimensions = len(prototypes[names[0]]) if names else DIMENSIONS
    norms = np.array([max(np.linalg.norm(prototypes[n]), 1e-9) for n in names])
    matrix = np.array([prototypes[n] for n in names]).reshape(-1, dimensions) / norms[:, None]

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for value in texts:
            codes = trigrams(value) if value is not None else ()
            if not len(codes) or not names:
                found.append((UNDETERMINED, 0.0))
                continue
            distinct, counts = np.unique(codes, return_counts=True)
            vector = bundle(distinct, counts, dimensions)
            cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-9)
            best = int(np.argmax(cosines))
            likeness = cosines[best] * np.linalg.norm(vector) / norms[best] / len(codes)
            alike = not least_likeness or likeness + len(distinct) ** -0.5 >= least_likeness
            found.append((names[best] if alike else UNDETERMINED, float(min(max(cosines[best], 0.0), 1.0))))
        return pd.DataFrame(found, columns=["lang", "score"])

    # Spark would otherwise predict again for a filter on the result.
    guess = predict.asNondeterministic()(F.col(text))
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in (lang_pred, score)]
    guessed = documents.select(*kept, guess.alias("_guess"))
    return guessed.select(*kept, F.col("_guess.lang").alias(lang_pred), F.col("_guess.score").alias(score))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fixed third of all documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))
