"""Tool calls: links, order, checks and canonical JSON, on chats made up for the tests."""

import random

from cohortlens.llm.tool_calls import link_tool_calls

SCHEMA = "conv_id long, turn long, kind string, call_id string, tool string, arguments string, needs array<string>, " \
         "content string, step string"
TOOLS = {"find": {"q": ("string", True), "n": ("integer", False)}, "ping": {}}


def test_calls(spark):
    rows = [
        (1, 5, "call", "c", "find", '{"q": "x", "n": 2.5, "z": 1}', ["a", "b", "a"], None),
        (1, 1, "call", "a", "find", '{ "q" : "ü\\n", "n": 3 }', None, None),
        (1, 3, "call", "b", "ping", "{}", ["a"], None), (1, 3, "call", "b", "ping", "{}", ["a"], None),
        (1, 4, "result", "b", None, None, None, "later"), (1, 2, "result", "b", None, None, None, "first"),
        (2, 1, "result", "a", None, None, None, "another chat"),
        (3, 1, "call", "x", "find", '{"n": null, "q": {"b": [1, {"d": 1, "c": 2}], "a": 1}}', ["y"], None),
        (3, 1, "call", "y", "find", "{broken", ["x"], None), (3, 2, "call", "w", "none", "[1]", ["gone"], None),
        (4, 1, "call", "v", "ping", None, [None], None), (None, 1, "call", "v", "ping", "{}", None, None),
    ]
    got = {(r.conv_id, r.call_id): (r.step, r.arguments, r.problems, r.result)
           for r in link_tool_calls(spark.createDataFrame([(*r, "old") for r in rows], SCHEMA), TOOLS).collect()}
    assert got == {
        (1, "a"): (0, '{"n":3,"q":"ü\\n"}', [], None),
        (1, "b"): (1, "{}", [], "first"),
        (1, "c"): (2, '{"n":2.5,"q":"x","z":1}', ["n: not integer", "z: unknown"], None),
        (3, "x"): (None, '{"n":null,"q":{"a":1,"b":[1,{"c":2,"d":1}]}}', ["q: not string"], None),
        (3, "y"): (None, None, ["not JSON"], None),
        (3, "w"): (None, "[1]", ["unknown tool"], None),
        (4, "v"): (0, None, ["not JSON"], None),
    }


def test_empty_table(spark):
    assert link_tool_calls(spark.createDataFrame([], SCHEMA), TOOLS).collect() == []


def test_equal_numbers_are_written_alike(spark):
    same = [["1", "1.0", "1e0", "10E-1", "0.1e+1"], ["100", "1E2", "100.00"], ["0", "-0", "0.0", "-0e5"], ["-2.5", "-25e-1"],
            ["0.001", "1e-3"], ["12345678901234567890.5", "1.23456789012345678905e19"], ["1e40", "1" + "0" * 40, "10.0E39"],
            ["1e-50", "0.1e-49"]]
    texts = [n for group in same for n in group]
    broken = ["1.", "1.0.5", "01", "1e", "--1", "+1", "1e5e5", ".5"]
    long = "x1.0\\\\ \\\" 1e0 " * 50_000
    rows = [(1, 1, "call", n, "ping", f'{{"n": [{n}, "1.0 \\" 1e0"]}}', None, None, "") for n in texts + broken]
    rows.append((1, 1, "call", "long", "ping", f'{{"n": 1.0, "t": "{long}"}}', None, None, ""))
    got = {r.call_id: r.arguments for r in link_tool_calls(spark.createDataFrame(rows, SCHEMA), TOOLS).collect()}
    assert all(got[n] is None for n in broken)
    assert got["long"] == f'{{"n":1,"t":"{long}"}}'
    assert [len({got[n] for n in group}) for group in same] == [1] * len(same)
    assert len({got[group[0]] for group in same}) == len(same)
    assert got["1e0"] == '{"n":[1,"1.0 \\" 1e0"]}' and got["1e-3"] == '{"n":[0.001,"1.0 \\" 1e0"]}'


def longest_paths(needs):
    """Steps by going through all calls again and again; None for those that can't be met."""
    steps = {}
    for _ in needs:
        steps |= {c: 1 + max((steps[n] for n in need), default=-1) for c, need in needs.items() if all(n in steps for n in need)}
    return {c: steps.get(c) for c in needs}


def test_steps_of_long_chains_and_made_up_graphs(spark):
    rng = random.Random(3)
    chats = {1: {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(40)}}
    for chat in range(2, 30):  # mostly earlier calls, sometimes a later or a missing one
        chats[chat] = {f"c{i}": [f"c{rng.randrange(i) if rng.random() < 0.97 else rng.randrange(14)}"
                                 for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))] if i else [] for i in range(12)}
    rows = [(chat, 1, "call", c, "ping", "{}", need, None, "") for chat, calls in chats.items() for c, need in calls.items()]
    got = {(r.conv_id, r.call_id): r.step for r in link_tool_calls(spark.createDataFrame(rows, SCHEMA), TOOLS).collect()}
    assert got == {(chat, c): step for chat, calls in chats.items() for c, step in longest_paths(calls).items()}
