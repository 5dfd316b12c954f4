"""The trie of conversation beginnings against one built in plain Python."""

import hashlib
import random

import pytest

from payline.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """Rows by (smallest member, depth) from {id: [(role, text), ...]}."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        saved[p] = sum(saved[q] for q in children[p]) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
    return {(min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                               hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest())
            for p, m in members.items()}


def assert_trie(spark, conversations, partitions=4):
    turns = [(c, i, r, t, "n") for c, x in conversations.items() for i, (r, t) in enumerate(x)]
    random.Random(1).shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, key1 string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(frame.repartition(partitions), ids).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(conversations)
    assert len(found) == len(plain_trie(conversations))


def random_conversations(seed, n, letters, longest):
    rng = random.Random(seed)
    return {i: [(rng.choice("ua"), rng.choice(letters)) for _ in range(rng.randint(0, longest))] for i in rng.sample(range(-50, 5 * n), n)}


# Made-up chat turns: few texts, so that many conversations begin alike.
@pytest.mark.parametrize("seed,n,letters,longest", [(1, 150, ["a", "é"], 5), (2, 100, ["a"], 12), (3, 60, ["a", "b", "c", ""], 9)])
def test_random_conversations(spark, seed, n, letters, longest):
    assert_trie(spark, random_conversations(seed, n, letters, longest))


def test_a_conversation_saved_after_each_turn(spark):
    """Each start continues the one before, so paths hang below each other 20 deep."""
    turns = [("u", f"turn {i}") for i in range(20)]
    assert_trie(spark, {i: turns[:i] for i in range(21)} | {100 - i: turns[:i] + [("u", "other")] for i in range(0, 20, 3)})


def test_many_equal_and_one_long_conversation(spark):
    same = [("system", "be kind"), ("user", "hello")]
    assert_trie(spark, {i: same for i in range(300)} | {1000: same + [("user", f"more {i}") for i in range(200)], 1001: []})


def test_order_and_missing_values(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", "b"), (2, 5, "", "a"), (2, 7, "user", "b"), (3, 1, "user", None),
            (None, 1, "user", "nobody's")]
    found = {(r.conv_id, r.depth): r for r in prefix_trie(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: r.n_convs for k, r in found.items()} == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (1, 3): 1, (3, 1): 1}
    assert found[1, 0].saved_tokens == 2


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
