"""Benchmark decontamination: planted items, replaced words and clean texts."""

import itertools
import random

from wifiscope.llm import decontamination


def test_masks_survive_any_two_substitutions():
    for gone in itertools.combinations(range(decontamination.WINDOW), decontamination.SUBSTITUTIONS):
        fits = (set(x + shift for x in mask) for mask in decontamination.MASKS for shift in range(decontamination.WINDOW - mask[-1]))
        assert any(not own & set(gone) for own in fits)


def test_planted_items(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = [(i, [word() for _ in range(size)]) for i, size in enumerate([60, 25, 13, 12, 8, 7])]
    rows, expected = [], set()
    for i, own in items:
        for changed in range(4):
            words = list(own)
            for at in rng.sample(range(len(words)), changed) if len(words) <= 13 else range(5, 5 + changed * 7, 7):
                words[at] = word()
            key = 10 * i + changed
            rows.append((key, " ".join([word() for _ in range(30)] + [w.upper() + "," for w in words] + [word()])))
            if len(own) > 13 or len(own) == 13 and changed <= 2 or len(own) < 13 and not changed:
                expected.add((key, i))
    rows += [(900 + i, " ".join(word() for _ in range(200))) for i in range(50)] + [(990, None), (991, ""), (None, rows[0][1])]
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(77, None), (None, "x"), (78, "")], "item_id long, text string")
    found = decontamination.benchmark_matches(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert [(r.first_word, r.last_word, r.matched_share) for r in found if r.doc_id == 0] == [(30, 89, 1.0)]
    assert decontamination.benchmark_matches(documents.limit(0), benchmark).count() == 0
    assert decontamination.benchmark_matches(documents, benchmark.limit(0)).count() == 0


def found_in(text, item):
    """Whether an item matches a text at any alignment, tried one by one."""
    window, allowed = (13, 2) if len(item) >= 13 else (len(item), 0)
    pairs = ((text[a : a + window], item[b : b + window]) for a in range(len(text) - window + 1) for b in range(len(item) - window + 1))
    return any(sum(x != y for x, y in zip(*pair)) <= allowed for pair in pairs)


def test_equals_trying_every_alignment(spark):
    rng = random.Random(3)
    words = lambda size: rng.choices("abc", k=size)
    items = [(i, words(size)) for i, size in enumerate([1, 2, 3, 5, 8, 12, 13, 14, 20, 30] * 2)] + [(30, ["d"])]
    texts = [(i, words(rng.randint(0, 60))) for i in range(80)] + [(90, ["d", "d"])]
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{key} long, text string")
    found = decontamination.benchmark_matches(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((d, i) for d, t in texts for i, w in items if found_in(t, w))
    longer = decontamination.benchmark_matches(frame(texts, "doc_id"), frame(items, "item_id"), shortest=8).collect()
    assert {r.item_id for r in longer} <= {i for i, w in items if len(w) >= 8}
