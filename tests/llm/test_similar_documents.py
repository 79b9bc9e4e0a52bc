"""The similarity join against brute force, in one tile and in many."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wifiscope.llm import similar_documents
from wifiscope.llm.components import connected_components


def _expected(rows, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()
    parent = {key: key for key in sets}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {key: (len(own), root(key)) for key, own in sets.items()}


def _documents():
    rng = random.Random(9)
    passage = " ".join(rng.choices("abcdefghij", k=60))
    rows, key = [], 0
    for _ in range(12):
        words = [str(rng.random()) for _ in range(rng.randint(3, 90))]
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = str(rng.random())
            rows.append((key := key + 7, " ".join(copy) + (" " + passage if key % 3 else "")))
    return [*rows, (1, None), (2, " \t"), (3, "A b"), (4, "a B"), (5, "a"), (6, "x " * 4000), (8, "x " * 3000), (-9, rows[0][1])]


@pytest.mark.parametrize("tile", [300, similar_documents.TILE_SHINGLES])
def test_brute_force(spark, tile):
    rows = _documents()
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n_shingles int, shingle string")
    found = similar_documents.similarity_components(table, tile=tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _expected(rows, 75)


def test_empty_table(spark):
    empty = spark.createDataFrame([(None, "text")], "doc_id long, text string")
    assert similar_documents.similarity_components(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_copies_are_not_counted(spark, monkeypatch):
    """Many copies of a few texts: only one of each has its shingles counted."""
    texts = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(6)]
    texts.append(texts[0].rsplit(" ", 1)[0] + " end")
    rows = [(100 * copy + k, text) for copy in range(10) for k, text in enumerate(texts)]
    counted, count = [], similar_documents.rare_repeated_shingles
    monkeypatch.setattr(similar_documents, "rare_repeated_shingles", lambda documents, *rest: counted.append(documents.count()) or count(documents, *rest))
    found = similar_documents.similarity_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (16, i % 100 % 6) for i, _ in rows}
    assert counted == [len(texts)]


def test_counting_a_part_takes_little_memory():
    """A full part of shingles is counted in at most 45 bytes for each, and the counts are right."""
    rng = np.random.default_rng(4)
    counts = rng.integers(1, 60, 10_000).astype(np.int32)
    docs, prints = np.arange(10_000) * 3 - 500, rng.integers(0, 400_000, counts.sum()).astype(np.uint32)
    columns = [5], [docs.tobytes()], [(4 * counts).astype(np.int64).tobytes()], [counts.tobytes()], [prints.tobytes()], [b""]
    table = pa.table([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(columns)], [c.split()[0] for c in similar_documents.PACKED.split(", ")])
    tracemalloc.start()
    found = similar_documents.repeated_in_part(table, 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 45 * len(prints)
    times = Counter(prints.tolist())
    expected = sorted((doc, 5 << 32 | x, times[x]) for doc, x in zip(np.repeat(docs, counts).tolist(), prints.tolist()) if times[x] > 1)
    rows = []
    for row in found.to_pylist():
        own = np.repeat(np.frombuffer(row["docs"], np.int64), np.frombuffer(row["counts"], np.int32))
        assert set(np.abs(own) % 4) == {row["part"]}
        rows += zip(own.tolist(), np.frombuffer(row["shingles"], np.uint64).tolist(), np.frombuffer(row["times"], np.int32).tolist())
    assert sorted(rows) == expected


def test_few_candidates_are_joined_without_a_filter(spark, monkeypatch):
    """A small table of candidates is sent to all tasks; a large one shuffles, after a filter, and gives the same rows."""
    text = " ".join(f"w{i}" for i in range(40))
    table = spark.createDataFrame([(1, text), (2, text + " end"), (3, "other words stand in this text")], "doc_id long, text string")
    filtered, keep = [], similar_documents.by_likely_partner
    monkeypatch.setattr(similar_documents, "by_likely_partner", lambda *args: filtered.append(args) or keep(*args))
    for most, filters in ((similar_documents.BROADCAST_BYTES, 0), (0, 1)):
        monkeypatch.setattr(similar_documents, "BROADCAST_BYTES", most)
        found = similar_documents.similarity_components(table).collect()
        assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3}
        assert len(filtered) == filters
