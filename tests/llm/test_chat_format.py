"""Cheapest repairs against trying every repair, and rendered transcripts made up for the test."""

from collections import defaultdict
from itertools import product

import pytest

from replaylens.llm import chat_format
from replaylens.llm.chat_format import INSERT, MERGE, NEXT, RELABEL, ROLES, START, render_conversations

TURNS = "conv_id long, turn int, role string, text string"


def cheapest(roles):
    """Lowest cost over every choice of new role and repair for every turn."""
    best = float("inf")
    for choice in product(product(range(3), (0, 1, 3, 4)), repeat=len(roles)):
        state, cost = START, 0.0
        for given, (new, kind) in zip(roles, choice):
            cost += RELABEL * (given != new)
            if kind == 1:
                cost += MERGE if state == new else float("inf")
            elif kind:
                cost += INSERT if kind - 2 in NEXT[state] and new in NEXT[kind - 2] else float("inf")
            else:
                cost += 0 if new in NEXT[state] else float("inf")
            state = new
        best = min(best, cost + {0: float("inf"), 1: INSERT, 2: 0.0}[state])
    return best


def transcripts(turns):
    """{conv_id: rows in order}."""
    found = defaultdict(list)
    for row in sorted(render_conversations(turns).collect(), key=lambda r: r.at):
        found[row.conv_id].append(row)
    return found


def cost_of(roles, rows):
    """Cost of what was done, read from the rendered text; also checks that its order of roles is legal."""
    seen = [line[2:-2] for line in "".join(r.rendered for r in rows).split("\n") if line.startswith("<|") and line != "<|end|>"]
    assert seen[-1] == "assistant" and all(ROLES.index(b) in NEXT[ROLES.index(a)] for a, b in zip(seen, seen[1:]))
    assert seen[0] != "assistant"
    merges = sum(r.rendered.startswith("\n") and not r.rendered.startswith("\n<|end|>") for r in rows)
    return RELABEL * sum(START == g or ROLES[g] != r.role for g, r in zip(roles, rows)) + MERGE * merges + INSERT * (len(seen) - len(rows) + merges)


@pytest.mark.parametrize("span", [2, 128])
def test_repairs_cost_no_more_than_any_other(spark, monkeypatch, span):
    """With a small span, conversations are spread over several levels of blocks."""
    monkeypatch.setattr(chat_format, "SPAN", span)
    cases = [r for n in (1, 2, 3) for r in product(range(4), repeat=n)]
    rows = [(i, k, (*ROLES, "narrator")[role], "x") for i, roles in enumerate(cases) for k, role in enumerate(roles)]
    found = transcripts(spark.createDataFrame(rows, TURNS))
    assert len(found) == len(cases)
    for i, roles in enumerate(cases):
        assert cost_of(roles, found[i]) == cheapest(roles), roles


def test_a_long_conversation_is_repaired_as_a_whole(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "SPAN", 4)
    rows = [(None, k, "assistant" if k % 2 else "user", str(k)) for k in range(300)] + [(None, 300, "user", "300")]
    found = transcripts(spark.createDataFrame(rows, TURNS).repartition(5))[None]
    assert [r.turn for r in found] == list(range(301))
    assert [r.turn for r in found if r.repaired] == [300]


def test_transcripts(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "Assistant", "hello"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "assistant", None),
            (None, None, None, "x"), (None, None, None, "x")]
    found = transcripts(spark.createDataFrame(rows, TURNS))
    text = {conv: "".join(r.rendered for r in rows) for conv, rows in found.items()}
    assert text[1] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n"
    assert text[2] == "<|user|>\na\nb\n<|end|>\n<|assistant|>\n\n<|end|>\n"
    assert [r.repaired for r in found[2]] == [False, True, False]
    assert text[None].count("x") == 2
    assert render_conversations(spark.createDataFrame([], TURNS)).collect() == []


def test_rows_of_files_need_no_copy(spark, tmp_path):
    rows = [(i % 7, i // 7, ROLES[i % 3], str(i)) for i in range(70)]
    turns = spark.createDataFrame(rows, TURNS)
    turns.repartition(3).write.parquet(f"{tmp_path}/conversations.parquet")
    order = lambda df: sorted(map(tuple, df.collect()))
    assert order(chat_format.chat_report(spark, str(tmp_path))) == order(render_conversations(turns))
