import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from marketmart.llm import token_alignment
from marketmart.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, align_tokens, aligned_documents
from marketmart.sources.tables import read_table

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (BYTE_TOKENIZER, PIECE_TOKENIZER)]


def brute_force(rows):
    """All columns of every row, from whole texts encoded at once and all pairs of ends."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    byte_of = token_alignment._byte_characters()
    found, counts = [], Counter()
    for doc_id, text in rows:
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(parts_a) != f" {text}".encode() or b"".join(parts_b) != f" {text}".encode():
            found.append((doc_id, [], [], [], ""))
            continue
        ends_a = [sum(map(len, parts_a[:i + 1])) for i in range(len(ids_a))]
        ends_b = [sum(map(len, parts_b[:i + 1])) for i in range(len(ids_b))]
        cuts = sorted(set(ends_a) & set(ends_b))
        links = [(ids_a[ends_a.index(c)], ids_b[ends_b.index(c)]) for c in cuts]
        counts.update(links)
        groups = [f"{','.join(str(i) for i, e in zip(ids_a, ends_a) if low < e <= high)}|"
                  f"{','.join(str(i) for i, e in zip(ids_b, ends_b) if low < e <= high)}"
                  for low, high in zip([0, *cuts], cuts)]
        found.append((doc_id, ids_a, ids_b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return sorted((doc_id, len(x), len(y), len(links), len(links), sum(counts[p] == best[p[1]] for p in links),
                   sum(counts[p] for p in links), digest) for doc_id, x, y, links, digest in found), counts


def test_matches_whole_texts(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    texts = read_table(spark, root, "documents").select("doc_id", "text").where("length(text) < 4000")
    expected, _ = brute_force([tuple(r) for r in texts.collect()])
    rows = align_tokens(spark, texts, *FILES).documents.collect()
    assert sorted(tuple(r) for r in rows) == expected
    assert aligned_documents(spark, root).columns == [
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_odd_texts(spark, monkeypatch):
    # Texts that are made up to hold every kind of white space, control strings and lossy characters.
    texts = [None, "", " ", "  ", "a ", " a", "a  b", "a   b  ", "a\tb", "a\n b \n\n c", "a\x1c b", "a\x85 b", "a　 b  c",
             "<s> x</s>", "<|endoftext|> <|endoftext|>", "a▁b", "▁", "a\x00b", "café café ﬁ", "\U0001f600 \U0001f600‍",
             "don't we'LL it's", "1234 12,345.67", "word " * 3000, "x" * 5000, "你好世界 " * 20, "สวัสดี", "a  b\r\n c"]
    data = [(t, i, "x") for i, t in enumerate(texts)] + [("don't we'LL it's", 10, "x")]
    docs = spark.createDataFrame(data, "text string, doc_id long, links string")
    expected, counts = brute_force([(i, t) for t, i, _ in data])
    for share in (token_alignment.FREQUENT_SHARE, 0.01, 1):
        monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
        found = align_tokens(spark, docs, *FILES)
        assert sorted(tuple(r) for r in found.documents.collect()) == expected
    pairs = found.pairs.collect()
    assert {(r.a_id, r.b_id): r.links for r in pairs} == counts and len(pairs) == len(counts)
    assert {r.b_id for r in pairs if r.best} == {b for _, b in counts}


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_a) for r in align_tokens(spark, docs, *FILES).documents.collect()) == [(None, 0), (None, 2)]
    found = align_tokens(spark, docs.limit(0), *FILES)
    assert found.documents.collect() == [] and found.pairs.collect() == []
