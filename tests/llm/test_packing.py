import os
import random
from collections import defaultdict

from marketmart.llm import packing


def check_bins(rows, lengths, capacities):
    """Every token is placed once, bins do not overflow and none could be smaller."""
    bins, docs = defaultdict(list), defaultdict(list)
    for r in rows:
        bins[r.bin_id].append(r)
        docs[r.doc_id].append(r)
    for content in bins.values():
        end = 0
        for r in sorted(content, key=lambda r: (r.bin_offset, r.n_tokens)):
            assert r.bin_offset == end
            end += r.n_tokens
        assert {r.capacity for r in content} == {min(c for c in capacities if c >= end)}
    for doc_id, n in lengths.items():
        end = 0
        for r in sorted(docs[doc_id], key=lambda r: r.piece):
            assert r.start == end
            end += r.n_tokens
        assert end == n
        assert len(docs[doc_id]) == max(1, -(-n // max(capacities)))
    return sum(c[0].capacity for c in bins.values())


def test_bins_are_exact_and_well_filled(spark):
    rng = random.Random(1)
    lengths = {i: int(rng.lognormvariate(6.5, 1.2)) + 1 for i in range(5000)} | {7: 0, 8: 8192, 9: 8193, 10: 100_000}
    frame = spark.createDataFrame(list(lengths.items()), "doc_id long, n_tokens long")
    used = check_bins(packing.pack_documents(spark, frame).collect(), lengths, packing.CAPACITIES)
    assert sum(lengths.values()) > 0.99 * used


def test_opens_the_cheapest_size_and_downsizes():
    place, offset, sizes = packing.pack_pieces([100, 90, 60], [128, 256, 512])
    assert (place, offset, sizes) == ([0, 0, 0], [0, 100, 190], [256])
    assert packing.pack_pieces([100], [128, 512])[2] == [128]


def test_odd_rows(spark):
    frame = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 5, "b"), (None, 3, "c")],
                                  "doc_id long, n_tokens long, capacity string")
    rows = packing.pack_documents(spark, frame).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in rows) == [("1", 0), ("1", 5), ("1", 5), ("None", 3)]
    assert packing.pack_documents(spark, frame.limit(0)).collect() == []


def test_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = packing.read_table(spark, root, "documents")
    lengths = {r.doc_id: r.n_tokens for r in
               packing.token_lengths(docs, packing.default_tokenizer_file()).collect()}
    check_bins(packing.packed_documents(spark, root).collect(), lengths, packing.CAPACITIES)
