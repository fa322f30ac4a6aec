import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from marketmart.llm import recurrent_scores as rs
from marketmart.sources.tables import read_table


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def test_documents_against_word_frequencies(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    docs = {r.doc_id: r.text for r in read_table(spark, root, "documents").collect()}
    held_out = {i for i in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, text in docs.items() if i not in held_out for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    rows = rs.document_scores(spark, root).collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    for r in rows:
        own = tokens(docs[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held_out, len(own), total)
        assert r.n_known == sum(t in counts for t in own)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    assert sum(r.score for r in rows if r.held_out) > 0.96 * sum(r.base_score for r in rows if r.held_out)


def test_probabilities_sum_to_one_and_windows_do_not_matter(spark, monkeypatch):
    train = spark.createDataFrame([(i, "the cat sat on a mat", "") for i in range(30)], "doc_id long, text string, score string")
    counts, _ = rs.fit_counts(spark, train)
    model = rs.fit_network(train, counts)
    h = np.random.default_rng(1).normal(size=(1, rs.HIDDEN)).astype(np.float32)
    symbols = np.arange(rs.CLASSES * rs.CLASS_WORDS + rs.SPELLINGS)
    assert np.exp(model.network.log_likelihood(np.repeat(h, len(symbols), 0), symbols)).sum() == pytest.approx(1, abs=1e-4)
    texts = ["the cat " * 200, None, "a mat", "the", "on a mat " * 77]
    whole = model.score(texts).score
    monkeypatch.setattr(rs, "WINDOW", 7)
    assert np.allclose(whole, model.score(texts).score, rtol=1e-5)
    assert np.allclose(whole[4], model.score(texts[4:]).score[0], rtol=1e-5)


def test_gradients_match_small_changes_of_the_weights():
    rng = np.random.default_rng(3)
    network = rs.Network.untrained(rng.integers(1, 50, rs.CLASSES * rs.CLASS_WORDS + rs.SPELLINGS).astype(float))
    network = rs.Network(network.weights.astype(np.float64))
    h, targets = rng.normal(size=(6, rs.HIDDEN)), np.array([0, 5, 70, 70, 4095, 4100])
    slope = np.zeros_like(network.weights)
    network.log_likelihood(h, targets, rs.parts_of(slope))
    for at in np.argsort(-np.abs(slope))[[0, 5, 50, 500]]:
        loss = []
        for change in (1e-5, -1e-5):
            moved = network.weights.copy()
            moved[at] += change
            loss.append(-rs.Network(moved).log_likelihood(h, targets).mean())
        assert (loss[0] - loss[1]) / 2e-5 == pytest.approx(slope[at], rel=1e-4)


def test_texts_scored_together_match_each_text_read_symbol_by_symbol():
    rng = np.random.default_rng(5)
    symbols = rs.CLASSES * rs.CLASS_WORDS + rs.SPELLINGS
    network = rs.Network.untrained(rng.integers(1, 50, symbols).astype(float))
    texts = [rng.integers(0, symbols, size) for size in (1, rs.WINDOW, 3, 2 * rs.WINDOW + 5, rs.WINDOW + 1, 3)]
    for text, found in zip(texts, network.score(texts, 7)):
        h, alone = np.zeros((1, rs.HIDDEN), np.float32), 0.0
        for before, symbol in zip([7, *text], text):
            h = network.step(np.array([before]), h)[0]
            alone += network.log_likelihood(h, np.array([symbol]))[0]
        assert found == pytest.approx(alone, rel=1e-5)


def test_later_parts_of_long_texts_and_all_learners_are_learned(spark, monkeypatch):
    # Made-up texts: only after 3,000 words does "left" always follow "turn".
    text = "some other words " * 1000 + "turn left " * 1500
    train = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    counts, _ = rs.fit_counts(spark, train)
    monkeypatch.setattr(rs, "LEARNER_TOKENS", 40_000)
    model = rs.fit_network(train, counts)
    found = model.score(["turn left " * 50])
    assert found.score[0] > 0.7 * found.base_score[0]


def test_every_training_text_reaches_the_network(spark):
    # Made-up texts: each pair of words occurs in a few documents only.
    pairs = [f"first{i} second{i} " for i in range(30)]
    train = spark.createDataFrame([(i, pairs[i % 30] * 300) for i in range(180)], "doc_id long, text string")
    counts, _ = rs.fit_counts(spark, train)
    found = rs.fit_network(train, counts).score([pair * 50 for pair in pairs])
    assert (found.score > 0.75 * found.base_score).all()


def test_codes_tell_exactly_the_different_words_apart():
    # Made-up texts with long words, odd spaces and letters beyond ASCII.
    texts = ["A b\tB\x0bc\x0cC\rd\ne\x1cf\x85g\xa0h", None, "", " \n", "ab ba aab aba baa \x00 \x00\x00 \x00a", "Ä ä é 漢字 字漢 漢",
             " ".join(c * n for c in "xy" for n in (1, 63, 64, 65, 66, 200)), "x" * 200 + "y " + "y" + "x" * 200, *map(str, range(3000))]
    words = [t for text in texts for t in tokens(text)]
    codes = rs.word_codes(texts).tolist()
    assert len(codes) == len(words) and len(set(codes)) == len(set(words)) == len(set(zip(codes, words)))
    assert {c for c, w in zip(codes, words) if w is None} == {rs.END}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, ""), (1, None, ""), (None, "a b", ""), (2, "x " * 30000, "")],
                                 "doc_id long, text string, score string")
    rows = rs.score_documents(spark, docs, docs).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 3, 30001]
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert rs.score_documents(spark, docs.limit(0), docs).collect() == []
    assert {r.n_known for r in rs.score_documents(spark, docs, docs.limit(0)).collect()} == {0}
