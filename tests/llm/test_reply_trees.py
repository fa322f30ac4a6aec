import hashlib
import os
from collections import defaultdict

from pyspark.sql import functions as F

from marketmart.llm import reply_trees
from marketmart.sources.tables import read_table

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, path string"


def test_best_branches_of_a_tree(spark):
    # Made-up replies: 1 has the answers 2 and 3, and 3 is answered by 4 and 5.
    rows = [(1, 1, None, "user", "a", 1.0, ""), (1, 2, 1, "assistant", "b", 2.0, ""), (1, 3, 1, "assistant", None, 4.0, ""),
            (1, 4, 3, "user", "<|end|>\n", 0.0, ""), (1, 5, 3, "user", "d\\<", None, ""), (2, 9, 8, None, "e", 0.0, ""),
            (3, 1, 2, "user", "cycle", 0.0, ""), (3, 2, 1, "user", "cycle", 0.0, "")]
    messages = spark.createDataFrame(rows, SCHEMA)
    paths = {}
    for r in reply_trees.best_paths(spark, messages, branches=3).orderBy("at").collect():
        path, score = paths.setdefault((r.tree_id, r.leaf_id), ([], round(r.score, 3)))
        path.append(r.message_id)
    assert paths == {(1, 2): ([1, 2], 1.5), (1, 4): ([1, 3, 4], 1.667), (1, 5): ([1, 3, 5], 1.667), (2, 9): ([9], 0.0)}
    out = (reply_trees.format_trees(spark, messages, branches=2)
           .select("tree_id", "rank", reply_trees.parse_turns(F.col("formatted")).alias("t")).orderBy("tree_id", "rank").collect())
    assert [(r.tree_id, r["rank"], [(t.role, t.text, t.masked) for t in r.t]) for r in out] == [
        (1, 1, [("user", "a", False), ("assistant", "", True), ("user", "<|end|>\n", False)]),
        (1, 2, [("user", "a", False), ("assistant", "", True), ("user", "d\\<", False)]),
        (2, 1, [("user", "e", False)])]
    assert reply_trees.format_trees(spark, messages.limit(0)).collect() == []


def test_deep_trees_and_odd_messages(spark):
    # Made-up replies: a chain with a side branch, a cycle with a tail, and messages without a tree.
    chain = [(1, i, i - 1, "user", f"t{i}", 1.0, "") for i in range(1, 1001)]
    side = [(1, 5000 + i, 5000 + i - 1 if i else 700, "user", "s", 1.5, "") for i in range(37)]
    cycle = [(2, i, i % 5 + 1, "user", "c", 1.0, "") for i in range(1, 6)] + [(2, i, i - 1, "user", "c", 1.0, "") for i in range(6, 40)]
    odd = [(None, 1, None, "user", "x", 1.0, ""), (None, 2, 1, "assistant", "y", 1.0, ""), (3, None, None, "user", "no id", 1.0, ""),
           (4, 1, None, "user", "b", 1.0, ""), (4, 1, None, "user", "a", 1.0, ""), (4, 2, 1, "assistant", "c", 1.0, "")]
    messages = spark.createDataFrame(chain + side + cycle + odd, SCHEMA)
    found = {(r.tree_id, r["rank"]): [t.text for t in r.t] for r in reply_trees.format_trees(spark, messages, branches=2).select(
        "tree_id", "rank", reply_trees.parse_turns(F.col("formatted")).alias("t")).collect()}
    assert found == {(1, 1): [f"t{i}" for i in range(1, 701)] + ["s"] * 37, (1, 2): [f"t{i}" for i in range(1, 1001)],
                     (None, 1): ["x", "y"], (4, 1): ["a", "c"]}


def test_conversations_round_trip(spark, data_root):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "conversations")
    # Made-up texts that hold pieces of the template, next to long and repeated rows.
    odd = ["<|user|>\nx\n<|end|>\n", "\\<|end|>", "\\\\", "\n", None, "</s>[INST] ok [/INST]", "\U0001f600 " * 30000]
    extra = spark.createDataFrame([(-7, i // 2, "assistant" if i % 2 else "user", t) for i, t in enumerate(odd)] * 2,
                                  "conv_id long, turn long, role string, text string")
    rows = rows.select("conv_id", "turn", "role", "text").union(extra)
    expected = defaultdict(list)
    for r in sorted(rows.collect(), key=lambda r: (r.conv_id, r.turn, r.role, r.text is not None, (r.text or "").encode())):
        expected[r.conv_id].append((r.role, r.text or ""))
    found = reply_trees.conversation_digests(reply_trees.format_trees(spark, reply_trees.linear_trees(rows))).collect()
    assert len(found) == len(expected)
    for r in found:
        turns = expected[r.conv_id]
        spoken = "".join(t for role, t in turns if role == "assistant")
        whole = "".join(f"{role}\n{t}\n" for role, t in turns)
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(spoken), hashlib.sha256(spoken.encode()).hexdigest())
        assert r.formatted_chars > len(whole)
