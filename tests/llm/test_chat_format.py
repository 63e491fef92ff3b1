"""Reply trees and the chat format against plain recursion.  All chat turns here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from pitflow.llm import chat_format as chat

NODES = "tree bigint, node bigint, parent bigint, role string, text string, score double"


def trees():
    rng = random.Random(8)
    odd = [None, "", "<turn>", "</turn>\n", "<\\/turn> <\\\\turn>", "\\", "<", "é𝒳\n\n", "plain words", "<turn>user\nhi</turn>\n"]
    rows = [(0, i, i - 1 if i else None, "user", f"t{i}", 0.5) for i in range(70)]
    for tree in range(1, 25):
        for node in range(rng.randrange(1, 15)):
            rows.append((tree, node, rng.randrange(node) if node else rng.choice([None, 99]), rng.choice(["user", "assistant", None, "a <turn>\n%20+"]), rng.choice(odd), rng.choice([None, 1.0, 2.0])))
    return rows


def branches(rows):
    """{(tree, leaf): nodes from the root down}, by walking up from every leaf."""
    at = {(r[0], r[1]): r for r in rows}
    parents = {(r[0], r[2]) for r in rows}
    out = {}
    for key in at:
        if key not in parents:
            path = [at[key]]
            while (up := at.get((key[0], path[0][2]))) is not None:
                path.insert(0, up)
            out[key] = path
    return out


@pytest.mark.parametrize("best", [1, 100])
def test_branches_formatted_and_read_back(spark, best):
    rows = trees()
    out = chat.format_conversations(spark.createDataFrame(rows, NODES), best)
    got = out.select("tree", "leaf", "rank", chat.read_turns(out.formatted).alias("turns"), chat.read_trained_texts(out.formatted, out.loss_spans).alias("trained")).collect()
    want = branches(rows)
    by_tree = {}
    for (tree, leaf), path in want.items():
        by_tree.setdefault(tree, []).append((-sum(n[5] or 0 for n in path) / len(path), leaf))
    chosen = {(t, leaf): i + 1 for t, found in by_tree.items() for i, (_, leaf) in enumerate(sorted(found)) if i < best}
    assert {(r.tree, r.leaf): r["rank"] for r in got} == chosen
    for r in got:
        path = want[r.tree, r.leaf]
        assert [(t.role, t.text) for t in r.turns] == [(n[3] or "", n[4] or "") for n in path]
        assert r.trained == [n[4] or "" for n in path if n[3] == "assistant"]


def test_only_chosen_branches_are_listed(spark):
    """A made-up thread of 60 replies with a side reply at each: 61 branches, of which one is formatted."""
    rows = [(1, i, i - 1 if i else None, "user", "main", 1.0) for i in range(60)] + [(1, 100 + i, i, "user", "side", 0.0) for i in range(60)]
    nodes = spark.createDataFrame(rows, NODES)
    steps = chat.reply_steps(nodes)
    scores = {r.leaf: r.score for r in chat.leaf_scores(nodes, steps).collect()}
    assert scores == pytest.approx({100 + i: (i + 1) / (i + 2) for i in range(60)})
    assert chat.reply_paths(spark.createDataFrame([(1, 159)], "tree bigint, leaf bigint"), steps).count() == 61
    assert [r.leaf for r in chat.format_conversations(nodes).collect()] == [159]


def test_circles_are_refused(spark):
    with pytest.raises(ValueError):
        chat.format_conversations(spark.createDataFrame([(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)], NODES))


def test_plain_conversations(spark):
    turns = spark.createDataFrame([(1, 2, "assistant", "c"), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, None, None, None), (None, 0, "user", "x")],
                                  "conv_id bigint, turn bigint, role string, text string")
    out = chat.format_conversations(chat.linear_replies(turns))
    assert [r.formatted for r in out.collect()] == ["<turn>user\na</turn>\n<turn>user\na</turn>\n<turn>assistant\nc</turn>\n<turn>\n</turn>\n"]
    assert chat.format_conversations(chat.linear_replies(turns.limit(0))).count() == 0
