"""Personal data: proven spans against Python's regular expressions, and learned additions.

All addresses and numbers are made up for the test.
"""

import random
import re

from wifiscope.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NASTY = [
    "a@b.c._x@d.e", "a@b", "me@x.org, you@y.org", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.1.1.1", "4111 1111-1111 1111", "4111  1111 1111 1111", "4111111111111112",
    "+49 (30) 123-4567", "+1 2", "+12345678901234567890", "é😀 x@y.zz \x01+49 30 1234567\x02", "1 2 3 4 5 6 7 8 9", "x@y.z" * 3, "++49 30 123456 7+49 30 1234567",
]


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def _expected(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            right = {"email": True, "ip": all(int(x.lstrip("0")[:4] or 0) <= 255 for x in re.findall("[0-9]+", match[0])), "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}
            if right[kind]:
                found.append((kind, match.start(), match.end()))
    return sorted(found)


def test_proven_spans(spark):
    rng = random.Random(2)
    texts = [*NASTY, *(" ".join(rng.sample(NASTY, 4)) for _ in range(60)), *("".join(rng.choices("0123456789 -.+@a", k=200)) for _ in range(200))]
    texts += [None, "", "9" * 50_000, "a" * 5_000, "1 " * 20_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a@b.cc", "x")], "doc_id long, text string, kind string")
    found = {i: [] for i in range(len(texts))}
    for r in personal_data.personal_spans(table).where("proven").collect():
        found[r.doc_id].append((r.kind, r.start, r.end))
    assert {i: sorted(own) for i, own in found.items()} == {i: _expected(t) for i, t in enumerate(texts)}


def test_candidates_like_proven_ones_are_accepted(spark):
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    # Proven and unproven numbers share a format; those after a cue are nearly always proven.
    rows = [(i, f"call phone +49 30 {digits(7)} now") for i in range(800)] + [(i + 800, f"total 30 {digits(7)} units") for i in range(400)]
    spans = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert spans.where("proven").count() == 800
    assert spans.where("not proven").count() == 0


def test_national_numbers_and_spelled_out_addresses(spark):
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    name = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(4, 9)))
    number = lambda: f"{rng.randint(10, 99)} {digits(7)}"
    texts = [f"call phone +49 {number()} now or write to {name()}@{name()}.org today" for _ in range(600)]
    texts += [f"total {number()} units, meet (at) noon. Then go" for _ in range(300)]
    wanted = {}
    for i in range(len(texts), len(texts) + 500):
        phone, address = f"0{number()}", f"{name()} (at) {name()} (dot) org"
        texts.append(f"call phone {phone} now or write to {address} today")
        wanted[i] = {("phone", phone), ("email", address)}
    spans = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {}
    for r in spans.where("not proven").collect():
        found.setdefault(r.doc_id, set()).add((r.kind, texts[r.doc_id][r.start : r.end]))
    hits = sum(len(own & found.get(i, set())) for i, own in wanted.items())
    assert hits >= 0.98 * 2 * len(wanted)
    assert sum(map(len, found.values())) <= 1.01 * hits


def test_empty_table(spark):
    assert personal_data.personal_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
