"""The corpus pipeline from documents to token ids, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_clean_text_survives_and_planted_cases_go(spark, tmp_path):
    rnd = random.Random(3)

    def words(count):
        return " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(count))

    shared, item, clean, long_text = words(60), words(40), [words(80) for _ in range(4)], words(20_000)
    before, after = words(50), words(50)
    texts = {1: None, 2: "", 3: clean[0], 4: clean[1], 5: clean[2], 6: clean[3], 7: clean[0], 10: long_text}
    texts |= {8: f"{before} {shared}", 9: f"{shared} {after}", 11: f"{words(30)} {item} {words(30)}"}
    rows = [(i, t, "made up", len(t or ""), i) for i, t in texts.items()]
    columns = "doc_id long, text string, source string, n_chars long, component_id long"
    tables = {
        "documents": spark.createDataFrame([*rows, rows[3]], columns),
        "labels": spark.createDataFrame([(i, 1) for i in texts], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = sorted((r["doc_id"], r["text"].strip()) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert got == [
        (1, ""), (3, clean[0]), (4, clean[1]), (5, clean[2]), (6, clean[3]), (8, before), (9, after), (10, long_text)
    ]


def test_stages_accept_an_empty_table(spark, tmp_path):
    columns = "doc_id long, text string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
