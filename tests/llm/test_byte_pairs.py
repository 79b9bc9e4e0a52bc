"""Byte-pair encoding against a plain search for the lowest rank, and round trips."""

import base64
import random

import pytest
import tiktoken

from wifiscope.llm import byte_pairs


def _plainly_merged(piece, ranks):
    parts = [bytes([b]) for b in piece]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def _random_ranks(rng, size):
    """Ranks of all bytes and of random strings of a, b and c, in random order."""
    longer = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(size)}
    return {token: i for i, token in enumerate(rng.sample(sorted(longer | {bytes([b]) for b in range(256)}), k=len(longer) + 256))}


def _file(folder, ranks):
    path = f"{folder}/ranks"
    with open(path, "wb") as file:
        file.writelines(base64.b64encode(token) + b" %d\n" % rank for token, rank in ranks.items())
    return path


def test_merges_equal_those_of_a_plain_search():
    """Random ranks also hold pairs that rank below the parts they are made of."""
    rng = random.Random(5)
    for size in (1, 10, 60, 200) * 5:
        ranks = _random_ranks(rng, size)
        vocabulary = byte_pairs.Vocabulary(ranks)
        pieces = [bytes(rng.choices(b"abcd", k=length)) for length in [1, 2, 3, *range(4, 90, 3)]] + [b"a" * 9, b"ab" * 20]
        for some in (pieces, pieces[:1], []):
            tokens, counts = byte_pairs.merge_pieces(some, vocabulary)
            expected = [_plainly_merged(piece, ranks) for piece in some]
            assert (tokens.tolist(), counts.tolist()) == (sum(expected, []), [*map(len, expected)])


def test_texts_equal_those_of_another_encoder(spark, scratch_dir):
    rng = random.Random(6)
    ranks = _random_ranks(rng, 80)
    data = byte_pairs.read_ranks(_file(scratch_dir, ranks))
    other = tiktoken.Encoding("other", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["", None, " ", "abcab  cab\n\n ab", "it's 42 Äpfel <|endoftext|> 　x 😀", "abc" * 3000, "abcab", "abcab", "a\x00b", " " * 500 + "b"]
    texts += ["".join(rng.choices("abc  ,1é\n", k=50)) for _ in range(50)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, tokens string")
    encoded = rows.select("id", byte_pairs.encoded("text", data).alias("found"))
    found = encoded.select("id", "found", byte_pairs.decoded("found", data).alias("bytes")).collect()
    assert {r.id: r.found for r in found} == {i: other.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.id: bytes(r.bytes) for r in found} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert encoded.limit(0).select(byte_pairs.decoded("found", data)).collect() == []


def test_odd_tokens_and_ranks(spark, scratch_dir):
    data = byte_pairs.read_ranks(_file(scratch_dir, {bytes([b]): b for b in range(256)}))
    rows = spark.createDataFrame([(None,), ([],), ([104, None, 105],)], "tokens array<int>")
    assert [bytes(r[0]) for r in rows.select(byte_pairs.decoded("tokens", data)).collect()] == [b"", b"", b"hi"]
    with pytest.raises(ValueError, match="every single byte"):
        byte_pairs.parse_ranks(base64.b64encode(b"a") + b" 0\n")


def test_results_are_handed_on_in_parts():
    """A task holds about one array of results at a time, not those of all its texts."""
    taken = []
    rows = (taken.append(i) or b"x" * (byte_pairs.ARRAY_LENGTH // 2) for i in range(5))
    arrays = byte_pairs._in_arrays(rows, list)
    assert len(next(arrays)) == 2 and taken == [0, 1]
    assert [len(found) for found in arrays] == [2, 1]
