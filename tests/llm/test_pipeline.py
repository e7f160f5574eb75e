"""The stages one after the other, on a small table."""

import corpus_pipeline
from keelson.sources.tables import read_table


def test_stages_keep_columns_and_shrink(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sample_dir).cache()
        assert docs.columns == read_table(spark, sample_dir, "documents").columns
        assert 0 < docs.count() <= before
        before = docs.count()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert encoded.count() == before and encoded.where("not exact").count() == 0
