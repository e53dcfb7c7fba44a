"""The stages one after another on small documents."""

from __future__ import annotations

from corpus import documents, empty

import corpus_pipeline


def folder_with(spark, tmp_path, docs) -> str:
    docs.drop("rank", "kept").write.parquet(str(tmp_path / "documents.parquet"))
    text = docs.filter("text is not null and length(text) > 300").first()
    item = " ".join((text.text if text else "none").split()[5:30])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_keep_the_columns_and_end_in_tokens(spark, tmp_path):
    folder = folder_with(spark, tmp_path, documents(spark))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        assert 0 < docs.count() < before, name
        before = docs.count()
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "start", "n_tokens", "ids"]


def test_an_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder_with(spark, tmp_path, empty(spark))).count() == 0
