"""Removal of long repeated strings against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from wifiscope.llm import long_repeats


def _expected(rows, length):
    texts = {key: (text or "").encode() for key, text in rows}
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    found = {}
    for key, text in texts.items():
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        found[key] = (len(text), bytes(b for i, b in enumerate(text) if i not in gone), len(gone))
    return found


def test_brute_force(spark):
    rng = random.Random(3)
    blocks = ["".join(rng.choices("ab", k=300)) for _ in range(6)]
    rows = [(i, "".join(rng.choice(blocks)[rng.randint(0, 50) : rng.randint(100, 300)] for _ in range(rng.randint(0, 12)))) for i in range(40)]
    own = "".join(rng.choices("abcd", k=3000))
    rows += [(50, "a" * 3000), (51, "é" * 900), (52, None), (53, ""), (54, own), (55, "x" + own * 2), (56, "y" * 59), (-7, own[:60])]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, places string")
    found = long_repeats.remove_long_repeats(table, length=60).collect()
    spans = {r.doc_id: sum(s.end - s.start for s in r.spans) for r in found}
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), spans[r.doc_id]) for r in found} == _expected(rows, 60)


def test_every_string_lies_in_one_piece(monkeypatch):
    monkeypatch.setattr(long_repeats, "PIECE_BYTES", 100)
    texts = ["a" * 350, "", "b" * 39, "c" * 40, "d" * 139]
    starts = Counter()
    for data, rows, begins, offsets in long_repeats.pieces(pa.array(texts), 40):
        for row, begin, end, offset in zip(rows, begins[:-1], begins[1:], offsets):
            assert (data[begin:end] == ord(texts[row][0])).all()
            starts.update((row, offset + i) for i in range(end - begin - 39))
    assert starts == Counter((row, i) for row, text in enumerate(texts) for i in range(len(text) - 39))


def test_sample_is_the_first_smallest_seed():
    seeds = np.random.default_rng(1).integers(0, 9, 500).astype(np.uint64) << np.uint64(30)
    assert long_repeats.chosen_samples(seeds, 17).tolist() == [i + int(np.argmin(seeds[i : i + 17])) for i in range(484)]


def test_empty_table(spark):
    assert long_repeats.remove_long_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
