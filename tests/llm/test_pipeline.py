"""The corpus pipeline over a small folder of tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_decontamination import sentence


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: " ".join(sentence(rng, 60)) for i in range(120)}
    item = " ".join(sentence(rng, 30))
    for i in range(40, 60):
        texts[i] = " ".join(w.upper() + "!!" for w in texts[i].split())
    texts[61] = texts[62] = texts[60]
    texts[71] = texts[70] + " more words"
    texts[80] += " " + item
    texts[90] = None
    rows = [(i, t, "en", f"s{i % 3}", 0) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not 40 <= i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, str(tmp_path)))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or name == "mix"
    every = set(texts)
    assert kept[0] == every - {*range(40, 60)}
    assert len(kept[0] - kept[1]) == 2 and kept[0] - kept[1] < {60, 61, 62}
    assert len(kept[1] - kept[2]) == 1 and kept[1] - kept[2] < {70, 71}
    assert kept[2] - kept[3] == {80}
    assert kept[4] <= kept[3]
    again = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)


def test_odd_rows_and_columns(spark, tmp_path):
    text = " ".join(sentence(random.Random(3), 60))
    rows = [(1, text, "a", 1, 1, "x"), (1, text, "a", 1, 1, "x"), (None, text + " more", "a", 2, 2, "x"), (None, None, None, 3, 3, None), (2, "", None, 4, 4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row long, row_0 long, size string")
    for folder, some in ((tmp_path / "odd", docs), (tmp_path / "empty", docs.limit(0))):
        some.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()
    # Of the three copies one stays; texts without words have no size, so the mix may take them or not.
    assert len({r.row for r in left if r.text}) == 1
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).collect() == []
