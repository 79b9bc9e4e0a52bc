"""Word and shingle hashes against plain Python."""

import random

import pyarrow as pa

from wifiscope.llm import words


def test_equal_sequences_have_equal_hashes(monkeypatch):
    monkeypatch.setattr(words, "BATCH_BYTES", 200)
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", *("".join(rng.choices("aAbB \t\x0bé\xa0", k=rng.randint(0, 90))) for _ in range(300))]
    found = list(words.shingle_sets(pa.array(texts).slice(1), 3))
    known = {}
    for text, hashes in zip(texts[1:], found, strict=True):
        own = text.encode().lower().split()
        runs = {tuple(own[i : i + 3]) for i in range(len(own) - 2)} if len(own) > 2 else {tuple(own)} if own else set()
        assert len(hashes) == len(runs)
        for run in runs if len(runs) == 1 else ():
            assert known.setdefault(run, int(hashes[0])) == hashes[0]
    assert len(set(known.values())) == len(known) > 20
