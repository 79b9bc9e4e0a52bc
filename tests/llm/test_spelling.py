"""Spelling variants against a comparison of every word with every other."""

import random
import re
from collections import Counter

from wifiscope.llm import spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _brute(counts):
    forms, found = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if _near(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        found[word] = (n, len(near))
    rows = set()
    for word, (n, n_near) in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, n_near, counts.get(forms[word])))
    return rows


def test_variants_equal_brute_force(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aabÿé", k=rng.randint(3, 7))) for _ in range(250)]
    counts = {word: 2 ** rng.randint(0, 9) for word in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    found = [tuple(r) for r in spelling.group_variants(rows).collect()]
    assert len(found) == len(counts) and set(found) == _brute(counts)


def test_long_chains_lead_to_their_end(spark):
    forms = [(f"w{i}", f"w{i + 1}") for i in range(37)] + [("x", "w3")]
    found = spelling.last_forms(spark.createDataFrame(forms, "word string, form string")).collect()
    assert {r.word: r.root for r in found} == dict.fromkeys([w for w, _ in forms], "w37")


def test_words_of_texts(spark):
    texts = [None, "", "Straße STRASSE straße Straße", "ÀBCDE àbcde Àbcde Àbcde", "abcd abcd abcd", "under_score under score", "house " * 5000, "house"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    expected = {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert {r.word: r.n for r in spelling.word_counts(rows).collect()} == expected
    assert spelling.group_variants(spelling.word_counts(rows.limit(0))).collect() == []
