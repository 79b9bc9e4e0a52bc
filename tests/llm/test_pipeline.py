"""The corpus pipeline: every stage keeps clean documents and acts on its target."""

import random

from corpus_pipeline import STAGES, run


def test_stages(spark, scratch_dir):
    rng = random.Random(6)
    words = {"en": ["the", "thing", "with", "other", "ening"], "fr": ["le", "éloi", "queau", "dans", "leçon"]}
    text = lambda lang: "\n".join(" ".join(rng.choice(words[lang]) + str(rng.randint(0, 999)) for _ in range(12)) for _ in range(6))
    clean = [(i, text(lang), lang, f"src{i % 3}") for i, lang in enumerate(["en", "fr"] * 15)]
    item = " ".join(f"question{i}" for i in range(20))
    near = clean[0][1].replace(" ", " extra ", 1)
    lines = "\n".join(f"same line {i} {rng.random()}" for i in range(4))
    rest = [(100, "1234 !!", "en", "src1"), (101, near.replace("\n", " "), "en", "src1"), (102, f"{text('en')} {item}", None, None), (103, lines, "en", "src0"), (104, f"{lines}\n{text('fr')}", "fr", "src2"), (105, None, None, None), (106, "это короткий рассказ про погоду в северном лесу " * 5, "en", "src1")]
    rows = [(i, t, lang, source, len(t or "")) for i, t, lang, source in clean + rest]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left, gone = {r.doc_id for r in docs.collect()}, []
    columns = docs.columns
    for name, stage in STAGES[:-1]:
        path = f"{scratch_dir}/{name}"
        stage(spark, docs, scratch_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        now = {r.doc_id for r in docs.collect()}
        gone.append(left - now)
        left = now
    assert gone == [{100, 105, 106}, set(), {101}, {102}]
    changed = {r.doc_id: r for r in docs.collect()}
    assert not changed[104].text.startswith("same line") and changed[104].n_chars == len(changed[104].text)
    assert all(changed[i].text == t for i, t, _, _ in clean)
    mixed = run(spark, scratch_dir)
    assert mixed.columns == [*columns, "epoch"] and {r.doc_id for r in mixed.collect()} <= left
