import os

import corpus_pipeline
from marketmart.sources.tables import read_table


def test_stages_keep_columns_and_take_effect(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, root, "documents")
    # Made-up rows: no letters, repeated rows, and a passage of the benchmark.
    passage = read_table(spark, root, "benchmark").orderBy("item_id").first().text
    copy = docs.orderBy("doc_id").first().text
    odd = spark.createDataFrame([(-1, "12 ## 34", None, None, 3), (-2, None, None, None, None), (-3, copy, None, None, 1),
                                 (-3, copy, None, None, 1), (-4, passage, "en", "x", 1), (None, copy, None, None, 1)], docs.schema)
    docs = docs.union(odd)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).checkpoint()
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        sizes.append(kept.count())
        docs = kept
    ids = [r.doc_id for r in docs.select("doc_id").collect()]
    assert sizes == sorted(sizes, reverse=True) and len(set(sizes)) == len(sizes)
    assert not {-1, -2, -4, 0} & set(ids) and ids.count(-3) == 1 and ids.count(None) == 1
    placed = corpus_pipeline.packed(spark, docs, root).collect()
    assert {r.doc_id for r in placed} == set(ids)


def test_empty_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).collect() == []
