"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from marketlens.sources.tables import read_table


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, ids = docs.dtypes, {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        kept = {r.doc_id for r in docs.collect()}
        assert docs.dtypes == columns and kept <= ids and len(kept) > 0.8 * len(ids)
        ids = kept
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.collect()} == ids
