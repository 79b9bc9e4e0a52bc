"""Removal of long byte strings that occur more than once, after the difference-cover method.

Suffixes are compared to a depth of ``length`` bytes only, which decides whether
a string of that length occurs again:

1. A sample of positions is taken such that equal strings have a sampled
   position at the same offset.  A difference cover does this by position
   alone; here the text chooses, as the smallest name among all seeds (81
   bytes) of a string.  That samples under one position in a hundred.
2. Names come from triples, recursively: three names of neighbouring parts give
   the name of a part three times as long.  They are hashes instead of ranks,
   so the recursion needs no sorting across tasks.
3. The names of samples are sorted by parts of the key space.  Samples of a
   unique name drop out with all strings that hang on them.
4. The other positions are merged in by the names of their whole strings.  In
   sorted order neighbours of equal name are repeats.

Runs of positions that hang on one sample are compared as wholes first.  Of
equal runs one goes on for all, so large groups of copies are handled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiscope.llm.prefilter import by_likely_partner
from wifiscope.llm.repeated_places import Keyed, repeated_places
from wifiscope.llm.words import BASE, mixed, utf8
from wifiscope.sources.tables import stage_table

LENGTH = 400
#: Strings that begin in this many bytes are looked at together; their places need 20 bits.
PIECE_BYTES = 1 << 19
PLACE_BITS = np.uint64((1 << 20) - 1)
PART_KEYS = 1 << 20
EXACT_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
FACTORS = [np.uint64(x | 1) for x in np.random.default_rng(12).integers(1, 2**63, 3).tolist()]


def names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Names of the seeds and of the strings of ``length`` bytes at every position, and the length of a seed."""

    def triple(parts: np.ndarray, one: int, two: int) -> np.ndarray:
        joined = parts[: len(parts) - two] * FACTORS[0]
        joined += parts[one : len(parts) - two + one] * FACTORS[1]
        joined += parts[two:] * FACTORS[2]
        return joined ^ (joined >> np.uint64(29))

    found, span, seeds, seed = EXACT_BYTES[data], 1, None, 1
    while True:
        if 12 * span > length and seeds is None:
            seeds, seed = found, span
        if 3 * span > length:
            break
        found = triple(found, span, 2 * span)
        span *= 3
    return mixed(seeds), mixed(triple(found, (length - span) // 2, length - span)), seed


def chosen_samples(seeds: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` seeds the place of the one with the smallest name, the first of equal ones."""
    count = len(seeds)
    placed = np.full(-(-count // width) * width, ~np.uint64(0))
    placed[:count] = (seeds & ~PLACE_BITS) | np.arange(count, dtype=np.uint64)
    rows = placed.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()[width - 1 : count]
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[: count - width + 1]
    return (np.minimum(ahead, behind) & PLACE_BITS).astype(np.int64)


def pieces(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of texts of at least ``length`` bytes in pieces: data, rows, where each row's part begins, and its offset in the text.

    ``begins`` has one more entry, the end of the data.  A long text comes in
    parts that overlap, so that every string lies in one of them.
    """
    data, offsets = utf8(column)
    parts, size = [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows, starts, own = zip(*parts)
        return np.concatenate(own), np.array(rows), np.cumsum([0, *map(len, own)]), np.array(starts)

    for row in np.flatnonzero(np.diff(offsets) >= length).tolist():
        text = data[offsets[row] : offsets[row + 1]]
        for start in range(0, len(text) - length + 1, PIECE_BYTES):
            own = text[start : start + PIECE_BYTES + length - 1]
            if parts and size + len(own) > PIECE_BYTES:
                yield joined()
                parts, size = [], 0
            parts.append((row, start, own))
            size += len(own)
    if parts:
        yield joined()


def _runs(batch: pa.RecordBatch, length: int) -> Iterator[Keyed]:
    """Runs of strings with a common sample, keyed by the sample's name (even places) and by all they cover (odd places)."""
    ids = batch.column("doc_id").to_numpy()
    for data, rows, begins, starts in pieces(batch.column("text"), length):
        seeds, strings, seed = names(data, length)
        samples = chosen_samples(seeds, length - seed + 1)
        at = np.arange(len(samples))
        owner = np.searchsorted(begins, at, "right") - 1
        inside = at + length <= begins[owner + 1]
        at, owner, samples = at[inside], owner[inside], samples[inside]
        heads = np.flatnonzero(np.diff(samples, prepend=-1))
        tails = np.append(heads[1:], len(at)) - 1
        first, last, owner = at[heads], at[tails], owner[heads]
        place = ((first - begins[owner] + starts[owner]) << 10 | (last - first)) << 1
        covered = mixed((strings[first] * BASE + strings[last]) * BASE + (last - first).astype(np.uint64))
        yield np.tile(ids[rows[owner]], 2), np.concatenate([place, place | 1]), np.concatenate([seeds[samples[heads]], covered])


def _open_runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From a document's answers: runs to look into, which of them stand for equal ones elsewhere, and runs repeated as wholes."""
    runs, first = places >> 1, places & 1 == 1
    whole = runs & 1 == 1
    repeated = runs[whole] >> 1
    sampled = runs[~whole] >> 1
    standing = np.isin(sampled, runs[whole & first] >> 1)
    return sampled[standing | ~np.isin(sampled, repeated)], standing[standing | ~np.isin(sampled, repeated)], repeated


def _strings(batch: pa.RecordBatch, length: int) -> Iterator[Keyed]:
    """Single strings of open runs, keyed by name; place 0 only tells others of the string."""
    ids, answers = batch.column("doc_id").to_numpy(), batch.column("places").to_pylist()
    for data, rows, begins, starts in pieces(batch.column("text"), length):
        _, strings, _ = names(data, length)
        for row, begin, end, start in zip(rows.tolist(), begins[:-1].tolist(), begins[1:].tolist(), starts.tolist()):
            runs, standing, _ = _open_runs(np.frombuffer(answers[row], np.int64))
            own = (runs >> 10 >= start) & (runs >> 10 < start + PIECE_BYTES)
            runs, standing = runs[own], standing[own]
            counts = (runs & 1023) + 1
            at = np.repeat((runs >> 10) - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield np.full(len(at), ids[row]), np.where(np.repeat(standing, counts), 0, at + 1), strings[at - start + begin]


def repeated_spans(n_bytes: int, runs: bytes | None, strings: bytes | None, length: int) -> list[tuple[int, int]]:
    """Maximal spans of a document of ``n_bytes`` that its repeated runs and strings cover."""
    _, _, whole = _open_runs(np.frombuffer(runs or b"", np.int64))
    single = (np.frombuffer(strings or b"", np.int64) >> 1) - 1
    single = single[single >= 0]
    steps = np.zeros(n_bytes + 1, np.int64)
    np.add.at(steps, np.concatenate([whole >> 10, single]), 1)
    np.add.at(steps, np.concatenate([(whole >> 10) + (whole & 1023), single]) + length, -1)
    edges = np.flatnonzero(np.diff((np.cumsum(steps) > 0).astype(np.int8), prepend=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def remove_long_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Documents without the bytes of any string of ``length`` bytes that also begins elsewhere.

    Returns doc_id, n_bytes, spans (start and end of what was removed, in bytes
    of the UTF-8 text) and kept (the other bytes).  All copies go, the first
    one too; overlapping copies count, and copies never cross documents.
    Null texts count as empty.  Ids must be unique longs; rows with a null
    id are left out, and other columns are ignored.  ``length`` is at most 1000;
    a larger one raises a ValueError.
    """
    if length > 1000:
        raise ValueError(f"strings of {length} bytes are too long to compare; 1000 is the most")
    spark = documents.sparkSession
    texts = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).where("doc_id is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    long = texts.where(F.octet_length("text") >= length)

    in_batches = lambda find: lambda batches: (found for batch in batches for found in find(batch, length))
    runs, _ = stage_table(spark, repeated_places(long, in_batches(_runs), 1 + total // (40 * PART_KEYS)), "repeated-runs")
    likely, _ = by_likely_partner(long, runs, "doc_id")
    suspects = likely.join(runs, "doc_id")
    strings, _ = stage_table(spark, repeated_places(suspects, in_batches(_strings), 1 + total // (4 * PART_KEYS)), "repeated-strings")

    found = runs.join(strings.withColumnRenamed("places", "strings"), "doc_id", "full")

    @F.pandas_udf("array<struct<start: long, end: long>>")
    def spans(sizes: pd.Series, runs: pd.Series, strings: pd.Series) -> pd.Series:
        found = [repeated_spans(size, run, string, length) for size, run, string in zip(sizes, runs, strings)]
        return pd.Series([[{"start": a, "end": b} for a, b in own] for own in found], dtype=object)

    likely, other = by_likely_partner(texts, found, "doc_id")
    other = other.select("doc_id", F.col("text").cast("binary").alias("data"), F.array().cast("array<struct<start: long, end: long>>").alias("spans"))
    joined = likely.join(found, "doc_id", "left").withColumn("data", F.col("text").cast("binary"))
    every = joined.select("doc_id", "data", spans(F.octet_length("data"), "places", "strings").alias("spans")).union(other)
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    starts = F.concat(F.col("spans.start"), F.array(F.octet_length("data").cast("long")))
    part = lambda end, start: F.substring(F.col("data"), (end + 1).cast("int"), (start - end).cast("int")).cast("string")
    kept = F.array_join(F.zip_with(ends, starts, part), "").cast("binary")
    kept = F.when(F.size("spans") == 0, F.col("data")).otherwise(kept)
    return every.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), "spans", kept.alias("kept"))
