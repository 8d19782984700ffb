import hashlib
import random

import pytest

from weekcast.llm.conversations import prefix_tree


def plain_tree(conversations):
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    out = {}
    for node, ids in members.items():
        under = [m for m in members if m[: len(node)] == node]
        children = [m for m in under if len(m) == len(node) + 1]
        leaves = [m for m in under if not any(x[: len(m)] == m and len(x) > len(m) for x in under)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in under if m)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out[min(ids), len(node)] = (parent, len(ids), len(children), len(leaves), saved, digest)
    return out


def tree_of(spark, conversations, **options):
    # Made-up chat turns, dealt in random order.
    rows = [(c, 10 * i if i else None, r or None, t or None, "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    found = prefix_tree(turns, ids, **options).collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in found}
    assert len(got) == len(found)
    return got


@pytest.mark.parametrize("piece", [50_000, 6])
def test_tree_equals_one_built_turn_by_turn(spark, piece):
    rng = random.Random(3)
    turns = [(role, text) for role in ("user", "") for text in ("hi", "", "why?", "é" * 40)]
    some = {2**60 + i: [turns[min(int(rng.expovariate(0.7)), 7)] for _ in range(rng.randint(0, 7))] for i in range(60)}
    # One very long conversation, another that leaves it late, and copies of one conversation.
    some |= {5: [turns[i % 5] for i in range(90)], 7: [turns[i % 5] for i in range(80)] + [turns[7]]}
    some |= {i: [turns[0], turns[1]] for i in range(100, 130)}
    assert tree_of(spark, some, piece=piece) == plain_tree(some)


def test_conversations_without_turns_and_no_conversations(spark):
    assert tree_of(spark, {3: [], 4: []}) == plain_tree({3: [], 4: []})
    assert tree_of(spark, {}) == {}
