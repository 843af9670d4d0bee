import random

from paperlake.llm.chat import escape, format_trees, format_turns, parse_turns, reply_paths, threads, unescape
from paperlake.llm.queries import formatted_conversations

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, turns int"


def test_control_strings_in_texts_come_back():
    # made-up turns that hold the template's own marks
    parts = ["<", "|", "\\", "<|", "<\\|", "<|im_end|>", "<|im_start|>assistant\n", "\n", "text"]
    rng = random.Random(1)
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "odd|\\\n<|role"]), "".join(rng.choices(parts, k=rng.randint(0, 8)))) for _ in range(rng.randint(0, 4))]
        text, spans = format_turns(turns)
        assert parse_turns(text) == turns
        assert [unescape(text[s["start"]:s["end"]]) for s in spans] == [t for role, t in turns if role == "assistant"]
        assert all("<|" not in escape(t) for _, t in turns)


def tree(parents):
    return [(1, m, p, "user", f"m{m}", 0.0, 1) for m, p in parents.items()]


def test_paths_equal_a_walk_up_from_each_leaf(spark):
    rng = random.Random(2)
    parents = {m: None if m == 0 else rng.randrange(max(0, m - 4), m) for m in range(200)}
    found = reply_paths(spark.createDataFrame(tree(parents), SCHEMA)).collect()
    want = set()
    for leaf in set(parents) - set(parents.values()):
        at, above = leaf, 0
        while at is not None:
            want.add((1, leaf, at, above))
            at, above = parents[at], above + 1
    assert len(found) == len(want) and {(r.tree_id, r.leaf_id, r.message_id, r.above) for r in found} == want


def test_best_branch_is_formatted(spark):
    # made-up replies: 1 -> 2 -> 4 scores less than 1 -> 3; 7 and 8 answer each other; 9 answers a missing message
    rows = [(1, 1, None, "user", "q", 1.0, 0), (1, 2, 1, "assistant", "weak", 0.1, 0), (1, 4, 2, "user", "so?", None, 0), (1, 3, 1, "assistant", "good", 0.9, 0),
            (2, 7, 8, "user", "x", 1.0, 0), (2, 8, 7, "user", "y", 1.0, 0), (3, 9, 5, None, None, 1.0, 0), (3, None, None, "user", "lost", 1.0, 0), (3, 9, 5, None, None, 1.0, 0)]
    best = {r.tree_id: r for r in format_trees(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: parse_turns(r.text) for k, r in best.items()} == {1: [("user", "q"), ("assistant", "good")], 3: [("", "")]}
    both = format_trees(spark.createDataFrame(rows, SCHEMA), branches=2).where("tree_id = 1").orderBy("score").collect()
    assert [r.leaf_id for r in both] == [4, 3]


def test_conversations_keep_every_turn(spark):
    rows = [(5, t, "user" if t % 2 == 0 else "assistant", f"turn {t}") for t in range(40)] + [(5, 3, "assistant", "turn 3"), (6, 0, None, None), (7, None, "assistant", "")]
    conversations = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, leaf_id string")
    found = {r.conv_id: r for r in formatted_conversations(conversations).collect()}
    assert {k: r.n_turns for k, r in found.items()} == {5: 41, 6: 1, 7: 1}
    assert found[5].loss_chars == sum(len(t) for _, _, role, t in rows[:41] if role == "assistant")
    assert formatted_conversations(conversations.limit(0)).count() == 0
    assert threads(conversations).count() == len(rows)


def test_messages_without_a_tree_are_one_tree(spark):
    """Made-up turns."""
    rows = [(None, 1, None, "user", "hello", 1.0), (None, 2, 1, "assistant", "good day", 1.0), (7, 1, None, "user", "hi", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = {r.tree_id: (r.leaf_id, parse_turns(r.text)) for r in format_trees(messages).collect()}
    assert got == {None: (2, [("user", "hello"), ("assistant", "good day")]), 7: (1, [("user", "hi")])}
