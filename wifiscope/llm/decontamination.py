"""Finding benchmark items in training texts by spaced seeds.

A seed is a fixed mask over a run of words; its hash covers the words under the
mask and ignores the rest, so a replaced word between them doesn't hide a match.
The masks are chosen so that any 13 aligned words with up to two replaced ones
leave at least one mask whole.  Seeds of items and texts are joined by hash, and
every hit is verified word by word along its alignment.

Texts are scanned once.  A bitmap of fixed size keeps seeds away that no item
has, so only texts with a hit go on, with their words as hashes.  The bitmap is
the only data sent to all tasks; more items fill it and let more texts through,
but never hide one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiscope.llm.prefilter import key_bitmap, may_hold
from wifiscope.llm.words import BASE, PUNCTUATION, mixed, small_batches, word_hashes
from wifiscope.sources.tables import stage_table

WINDOW = 13
SUBSTITUTIONS = 2
#: Word positions under each mask: with up to two of 13 words replaced, one of these fits somewhere in between.
MASKS = ((0, 2, 5, 6, 7, 8, 9), (0, 1, 2, 3, 5, 7, 8), (0, 2, 4, 5, 8, 9, 10))


def folded(column: pa.Array) -> pa.Array:
    """Texts in lower case, with ß as ss, since capitals have it so."""
    return pc.replace_substring(pc.utf8_lower(column.fill_null("")), "ß", "ss")


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Seed hash at every position where the mask fits."""
    count = max(0, len(words) - mask[-1])
    total = np.full(count, mask[-1] * len(MASKS) + sum(mask), np.uint64)
    for place in mask:
        total = total * BASE + words[place : place + count]
    return mixed(total)


def _item_words(items: DataFrame, shortest: int) -> DataFrame:
    """(item_id, length, words): the word hashes of every item of ``shortest`` words or more."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in word_hashes(folded(batch.column("text")), PUNCTUATION):
                ids = batch.column("item_id").slice(first, len(bounds) - 1)
                own = pa.array([words[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds), pa.int32()), own], ["item_id", "length", "words"])

    return items.mapInArrow(hashed, "item_id long, length int, words binary").where(F.col("length") >= max(shortest, 1))


def _item_seeds(item_words: DataFrame) -> DataFrame:
    """(item_id, seed, place) of every seed of every item."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, data in zip(batch.column("item_id").to_pylist(), batch.column("words").to_pylist()):
                words = np.frombuffer(data, np.uint64)
                for mask in MASKS if len(words) >= WINDOW else (tuple(range(len(words))),):
                    own = seeds(words, mask).view(np.int64)
                    columns = [np.full(len(own), item), own, np.arange(len(own), dtype=np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "seed", "place"])

    return item_words.select("item_id", "words").mapInArrow(found, "item_id long, seed long, place int")


def matched_words(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int]:
    """First word and the word after the last of the text that match the item, which begins at ``shift``; (0, 0) if none do.

    The match is the union of all windows of WINDOW aligned words with at most
    SUBSTITUTIONS different ones, without differing words at its ends.
    """
    start, end = max(0, shift), min(len(text), shift + len(item))
    window = min(WINDOW, len(item))
    if end - start < window:
        return 0, 0
    equal = text[start:end] == item[start - shift : end - shift]
    sums = np.append(0, np.cumsum(equal))
    good = np.flatnonzero(sums[window:] - sums[:-window] >= window - SUBSTITUTIONS * (len(item) >= WINDOW))
    if not len(good):
        return 0, 0
    same = np.flatnonzero(equal[good[0] : good[-1] + window]) + good[0]
    return int(start + same[0]), int(start + same[-1] + 1)


def benchmark_matches(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", shortest: int = 1) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, first_word, last_word, matched_share.

    A word is a run of letters and digits, compared without case.  An item is
    found where 13 aligned words differ in at most two; items of up to 12 words
    must occur whole.  Items of fewer than ``shortest`` words are not looked for.  Of
    several places of one item in one document the longest, then the first is
    returned; ``matched_share`` is its part of the item's words.  Null and empty texts match
    nothing, rows with null ids are left out, other columns are ignored.
    """
    spark = documents.sparkSession
    given = items.select(F.col(f"`{item_id}`").cast("long").alias("item_id"), F.col(f"`{item_text}`").alias("text")).dropna()
    item_words, _ = stage_table(spark, _item_words(given, shortest), "benchmark-words")
    item_seeds, _ = stage_table(spark, _item_seeds(item_words), "benchmark-seeds")
    bitmap = key_bitmap(item_seeds.select(F.col("seed").alias("key")))
    short = [r[0] for r in item_words.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    masks = [*MASKS, *(tuple(range(n)) for n in sorted(short))]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("words", pa.binary()), ("hits", pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))])
        for batch in small_batches(batches):
            ids = batch.column("doc_id").to_pylist()
            for first, words, bounds in word_hashes(folded(batch.column("text")), PUNCTUATION):
                places, hashes = [], []
                for mask in masks:
                    own = seeds(words, mask)
                    hit = np.flatnonzero(may_hold(bitmap, own))
                    inside = np.searchsorted(bounds, hit, "right") == np.searchsorted(bounds, hit + mask[-1], "right")
                    hit = hit[inside]
                    if len(mask) == mask[-1] + 1:
                        # A short item matches whole or not at all, so its first place in a text is enough.
                        of_text = np.stack([np.searchsorted(bounds, hit, "right").astype(np.uint64), own[hit]])
                        hit = hit[np.unique(of_text, axis=1, return_index=True)[1]]
                    places.append(hit)
                    hashes.append(own[hit])
                at, seed = np.concatenate(places), np.concatenate(hashes).view(np.int64)
                owner = np.searchsorted(bounds, at, "right") - 1
                rows = []
                for i in np.unique(owner).tolist():
                    own = owner == i
                    hits = [{"seed": s, "at": a} for s, a in zip(seed[own].tolist(), (at[own] - bounds[i]).tolist())]
                    rows.append({"doc_id": ids[first + i], "words": words[bounds[i] : bounds[i + 1]].tobytes(), "hits": hits})
                yield pa.RecordBatch.from_pylist(rows, schema)

    texts = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).dropna()
    schema = "doc_id long, words binary, hits array<struct<seed: long, at: int>>"
    suspects, _ = stage_table(spark, texts.mapInArrow(scanned, schema), "benchmark-suspects")

    @F.pandas_udf("first int, last int")
    def verified(text: pd.Series, item: pd.Series, shift: pd.Series) -> pd.DataFrame:
        read = lambda data: np.frombuffer(data, np.uint64)
        return pd.DataFrame([matched_words(read(t), read(i), s) for t, i, s in zip(text, item, shift)], columns=["first", "last"])

    hits = suspects.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")
    aligned = hits.join(item_seeds, "seed").select("doc_id", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct()
    pairs = aligned.join(suspects.select("doc_id", "words"), "doc_id").join(item_words.withColumnRenamed("words", "item_words"), "item_id")
    found = pairs.select("doc_id", "item_id", "length", verified("words", "item_words", "shift").alias("match")).where("match.last > 0")
    best = found.groupBy("doc_id", "item_id", "length").agg(F.max_by("match", F.struct(F.expr("match.last - match.first"), -F.col("match.first"))).alias("match"))
    share = (F.col("match.last") - F.col("match.first")) / F.col("length")
    return best.select("doc_id", "item_id", F.col("match.first").alias("first_word"), (F.col("match.last") - 1).alias("last_word"), share.alias("matched_share"))
