import os

import corpus_pipeline
from lexspark.sources.tables import read_table


def test_stages_on_odd_rows(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns
        assert docs.count() <= kept
        kept = docs.count()
    packed = corpus_pipeline.pack_tokens(spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_labelled_good_documents_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, good = read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, folder).checkpoint()
        before, after = (d.join(good, "doc_id").count() for d in (docs, kept))
        assert after >= 0.98 * before
        docs = kept


def test_no_documents(spark, odd):
    docs = read_table(spark, odd, "documents").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd).checkpoint()
    assert docs.count() == 0
