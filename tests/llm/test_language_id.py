import os

from marketmart.llm import language_id
from marketmart.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    found = language_id.document_languages(spark, root)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.join(read_table(spark, root, "documents").select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == read_table(spark, root, "documents").count()
    held_out = [r for r in rows if r.held_out]
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.97 * len(held_out) > 100
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    train = spark.createDataFrame(
        [(i, t, lang, "") for i in range(20) for t, lang in ((f"the cat and {i} the hat", "en"), (f"der hund und {i} das", "de"))]
        + [(None, "x", "en", ""), (1, None, "en", ""), (2, "y", None, "")], schema)
    model = language_id.fit_languages(train)
    assert model.languages == ["de", "en"]
    docs = spark.createDataFrame(
        [(1, None, "", ""), (2, "", "", ""), (3, "12 %% \U0001f600\U0001f44d", "", ""), (4, "THE HAT and the cat " * 20000, "", ""),
         (4, "das und der", "", ""), (None, "und das", "", "")], schema)
    out = sorted(((str(r.doc_id), r.lang_pred, r.score > 0.5)
                  for r in language_id.predict_languages(spark, docs, model).collect()))
    assert out == [("1", "und", False), ("2", "und", False), ("3", "und", False), ("4", "de", True),
                   ("4", "en", True), ("None", "de", True)]
    assert language_id.predict_languages(spark, docs.limit(0), model).collect() == []
    empty = language_id.fit_languages(train.limit(0))
    assert {r.lang_pred for r in language_id.predict_languages(spark, docs, empty).collect()} == {"und"}
