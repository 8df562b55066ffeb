"""The pipeline's stages one after another on small made-up documents."""

import corpus_pipeline

from complaintlens.session import work_path
from tests.llm.test_operators import docs, empty, texts


def test_stages_keep_columns_and_drop_copies(spark, docs, texts):
    folder = work_path(spark, "pipeline-test")
    docs.drop("n_words").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, texts[8])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = docs.drop("n_words")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, folder)
        assert kept.columns == rows.columns and kept.count() <= rows.count()
        rows = kept
    left = {r.doc_id for r in rows.collect()}
    assert not left & {0, 3, 6, 18}  # null, empty and blank texts, and a copy
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == left


def test_empty_documents(spark, empty):
    folder = work_path(spark, "pipeline-test")
    empty.drop("n_words").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
