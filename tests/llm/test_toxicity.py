import os

from marketmart.llm import toxicity
from marketmart.sources.tables import read_table


def test_held_out_quality(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    found = toxicity.document_toxicity(spark, root)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.join(read_table(spark, root, "labels"), "doc_id", "left").collect()
    assert len(rows) == read_table(spark, root, "documents").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    toxic, clean = ([r.predicted for r in rows if r.held_out and r.toxic == k] for k in (1, 0))
    assert sum(toxic) > 0.85 * len(toxic)
    assert sum(clean) < 0.005 * len(clean)


def test_misspelling_quotation_and_odd_rows(spark):
    # Made-up sentences with a mild insult stand for toxic documents.
    lines = [(i, f"you are an idiot number {i}" if i % 2 else f"you are an oak tree number {i}", i % 2)
             for i in range(200)]
    docs = spark.createDataFrame([(i, t, "") for i, t, _ in lines], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in lines] + [(None, 1), (3, None), (5, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark, docs, labels)
    abuse, misspelled, quoted, clean = model.score(
        ["what an idiot", "what an idjot", 'they wrote "idiot" here', "what a tree"])
    assert abuse >= toxicity.TOXIC_FROM and misspelled > 0.5
    assert quoted < 0.5 and clean < 0.1
    odd = spark.createDataFrame([(1, None, ""), (1, None, ""), (None, "", ""), (2, "tree " * 50000, "")], docs.schema)
    assert [r.predicted for r in toxicity.score_toxicity(spark, odd, model).collect()] == [0, 0, 0, 0]
    assert toxicity.score_toxicity(spark, odd.limit(0), model).collect() == []
    empty = toxicity.fit_toxicity(spark, docs, labels.limit(0))
    assert toxicity.score_toxicity(spark, docs, empty).where("predicted = 1").count() == 0


def test_misspelling_of_a_word_with_several_forms(spark):
    # Made-up sentences with forms of a mild insult stand for toxic documents.
    forms = ["idiot", "idiots", "idiotic"]
    lines = [(i, f"what {forms[i // 2 % 3]} talk number {i}" if i % 2 else f"what oak talk number {i}", i % 2)
             for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in lines], "doc_id long, text string")
    model = toxicity.fit_toxicity(spark, docs, spark.createDataFrame([(i, y) for i, _, y in lines], "doc_id long, toxic int"))
    assert "idiot" not in model.lexicon.weights and model.lexicon.exact("idiotically") > 0
    assert all(model.lexicon.misspelled(w) > 0 for w in ("idjot", "idot", "idjots", "idjotic"))
    assert model.score(["what an idjot"])[0] > 0.5 > model.score(["what an oak"])[0]
