"""The corpus pipeline end to end on a small corpus that the test builds. All texts are made up."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    question = prose(40)
    rows = [(i, prose(80), "en", "a", 0) for i in range(60)]
    rows += [(i, " ".join(w + "###" for w in prose(80).split()), "en", "a", 0) for i in range(60, 90)]
    rows += [(90, rows[3][1], "en", "b", 0), (91, f"{prose(40)} {question} {prose(40)}", "en", "b", 0), (92, f"{prose(60)} write to ana@mail.example.com {prose(20)}", "en", "b", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(60), 92} and "@" not in kept[92]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept)
