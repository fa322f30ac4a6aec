import os
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketmart.llm import mixing
from marketmart.llm.mixing import mix_sources, mixed_documents, permuted
from marketmart.sources.tables import read_table


def targets(sizes):
    """Target of every source, by handing on the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    fixed = {}
    while True:
        open_ = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in over}


def check(spark, docs, **options):
    rows = docs.select("doc_id", "source", "text").collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += words(r.text)
    expected = targets(sizes)
    mixture = mix_sources(spark, docs, **options)
    found = {r.row: r for r in mixture.documents.collect()}
    assert len(found) == len(rows)
    source = {r.doc_id: r.source for r in rows}
    assert Counter((r.doc_id, r.size, r.source_size, round(r.target, 3)) for r in found.values()) == Counter(
        (r.doc_id, words(r.text), sizes[r.source], round(expected[r.source], 3)) for r in rows)
    times = defaultdict(Counter)
    for span in mixture.spans.collect():
        assert 0 <= span.first_word and span.first_word + span.n_words <= found[span.row].size
        times[span.row].update(range(span.first_word, span.first_word + span.n_words))
    taken = Counter()
    for row, doc in found.items():
        passes = expected[source[doc.doc_id]] / max(1, doc.source_size)
        assert all(int(passes + 1e-9) <= times[row][w] <= 3 for w in range(doc.size))
        taken[source[doc.doc_id]] += sum(times[row].values())
    assert all(abs(taken[s] - expected[s]) <= 0.5 + 1e-6 for s in sizes)
    return {(r.doc_id, r.size): sum(times[row].values()) for row, r in found.items()}


def test_targets_are_met_exactly(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents")
    found = check(spark, docs)
    # Neither the number of tasks nor the order of rows matters.
    assert check(spark, docs.repartition(7)) == found
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        rows = mixed_documents(spark, os.path.join(data_root, "sf0.001")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert {(r.doc_id, r.size): r.taken for r in rows} == found


def test_odd_rows_and_small_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 50)
    data = [(i, "big" if i % 3 else "other", "w " * (i % 11), "x") for i in range(300)]
    data += [(1000, "a", "one two", ""), (1001, None, "one", ""), (1002, None, None, ""), (1003, "empty", "", ""),
             (1004, "Z", "\t\x0b\x1c \n", ""), (1005, "\U0001f600", "x　y z", ""), (1006, "￮", "long " * 2000, "")]
    docs = spark.createDataFrame(data, "doc_id long, source string, text string, number string")
    for block_words in (1, 7, 512):
        check(spark, docs, block_words=block_words)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x y"), (1, "a", "x y"), (None, "a", "z"), (2, "b", "v w")],
                                 "doc_id long, source string, text string")
    found = mix_sources(spark, docs)
    assert found.documents.count() == 4 and found.spans.agg(F.sum("n_words")).first()[0] == 7
    for some in (docs.limit(0), docs.withColumn("text", F.lit(None).cast("string"))):
        found = mix_sources(spark, some)
        assert found.documents.count() == some.count() and found.spans.collect() == []


def test_permutation(spark):
    for size in (1, 2, 3, 10, 1000):
        rows = spark.range(size).select(permuted(F.col("id"), F.lit(size), 5).alias("p")).collect()
        assert sorted(r.p for r in rows) == list(range(size))
    # Neighbours part: about one in a thousand follows its neighbour by chance.
    assert sum(b.p == a.p + 1 for a, b in zip(rows, rows[1:])) < 10
