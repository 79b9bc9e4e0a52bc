"""Repeated line runs against brute force."""

import random

import pytest

from wifiscope.llm import line_runs


def _expected(rows, length, words=50):
    seen, found = set(), {}
    for key, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        lines, gone = text.split("\n") if text is not None else [], set()
        for i in range(len(lines)):
            for size in range(1, min(length, len(lines) - i) + 1):
                run = tuple(lines[i : i + size])
                if run in seen and (size == length or len(" ".join(run).split()) > words):
                    gone.update(range(i, i + size))
                seen.add(run)
        found[key] = (None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone))
    return found


@pytest.mark.parametrize("length", [1, 2, 3, 5])
def test_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(i, "\n".join(rng.choices("abcde", k=rng.randint(0, 25)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "x\n" * 3000), (103, "x\n" * 3000), (-5, rows[3][1])]
    table = spark.createDataFrame([(i, t, 1, "kept") for i, t in rows], "doc_id long, text string, n_lines int, line string")
    found = line_runs.remove_repeated_runs(table, min_lines=length).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in found} == _expected(rows, length)
    assert {r.line for r in found} == {"kept"}


@pytest.mark.parametrize("length", [1, 3, 5])
def test_short_runs_of_many_words(spark, length):
    rng = random.Random(length)
    lines = ["a", "", "b c", "d e  f g ", "h i j k l m n"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for i in range(60)]
    found = line_runs.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_lines=length, max_words=6).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in found} == _expected(rows, length, 6)


def test_long_passage_on_one_or_two_lines(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    halves = passage.replace(" word30", "\nword30")
    rows = [(1, f"same\none\n{passage}"), (2, f"same\ntwo\n{passage}"), (3, f"same\nthree\n{halves}"), (4, f"same\nfour\n{halves}")]
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "same\ntwo", 3: rows[2][1], 4: "same\nfour"}


def test_null_id_and_empty_table(spark):
    table = spark.createDataFrame([(None, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(table).collect()}
    assert found == {None: "a\nb\nc", 1: "a\nb\nc", 2: ""}
    assert line_runs.remove_repeated_runs(table.limit(0)).count() == 0
