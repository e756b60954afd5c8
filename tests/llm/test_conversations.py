"""Chats as training text and back, and the trie of conversation prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from creditwh.llm.chat_format import PART, format_chats, read_chats, text_messages
from creditwh.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, formatted string"

#: Made-up texts that hold control strings, escapes and odd characters.
TEXTS = [None, "", "<", "|>", "<|im_end|>", "<\\|im_start|>\n", "a <\\\\| b", "<<||>>", "100 %0A \n", "é\U0001f600 <|image|>"]


def test_chats_come_back_from_their_text(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "sys\ntem%0A", None, "<|im_start|>"]
    chats = {c: [(rng.choice(roles), rng.choice(TEXTS)) for _ in range(rng.randint(1, 9))] for c in range(60)}
    rows = [(c, n, role, text, "clash") for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = read_chats(format_chats(text_messages(spark.createDataFrame(rows, TURNS)))).collect()
    assert len(found) == len(chats)
    for row in found:
        turns = [(role or "", text or "") for role, text in chats[row.conv_id]]
        assert [(m.role, "".join(p.text for p in m.parts)) for m in row.messages] == turns
        assert row.learned == [text if role == "assistant" else "" for role, text in turns]
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == len(turns)
        for at, (role, _) in zip(row.turns, turns):
            assert row.formatted[at.start :].startswith("<|im_start|>")
            assert row.formatted[at.loss_to :].startswith("<|im_end|>") or role != "assistant"


def test_attachments_become_ordered_placeholders(spark):
    def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
        return (kind, text, ref, width, height, seconds, pages)

    rows = [
        (1, 2, "assistant", [part("document", ref="c", pages=3), part(None, "plain"), None]),
        (1, 1, "user", [part("text", "see <|image|>"), part("image", ref="a", width=28, height=15), part("audio", ref="b", seconds=1.5)]),
        (2, None, None, None),
    ]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART}>")
    first, second = read_chats(format_chats(messages)).orderBy("conv_id").collect()
    assert [tuple(a) for a in first.attachments] == [(0, "image", "a", 4), (0, "audio", "b", 38), (1, "document", "c", 1536)]
    assert [[tuple(p) for p in m.parts] for m in first.messages] == [
        [("text", "see <|image|>"), ("image", ""), ("audio", "")],
        [("document", ""), ("text", "plain")],
    ]
    assert second.formatted == "<|im_start|>\n<|im_end|>\n" and second.attachments == []
    assert format_chats(messages.limit(0)).count() == 0


def expected_trie(chats: dict[int, list[tuple]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(chats):
        path = tuple(chats[conv_id])
        ends[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        digest = hashlib.sha256(",".join(ends[path]).encode()).hexdigest()
        parent = members[path[:-1]][0] if path else None
        leaves = sum(1 for p in below if not children[p])
        out.add((ids[0], len(path), parent, len(ids), children[path], leaves, saved, digest))
    return out


def test_trie_equals_brute_force(spark):
    """Conversations of up to 40 turns that share openings of every length, with copies."""
    rng = random.Random(5)
    chats: dict[int, list[tuple]] = {}
    for conv_id in rng.sample(range(100_000), 150):
        opening = chats[rng.choice(list(chats))] if chats else []
        opening = opening[: rng.randint(0, len(opening))]
        new = [(rng.choice("ua"), rng.choice(["", "a", "bé", "long " * 9])) for _ in range(rng.choice([0, 0, 1, 2, 20]))]
        chats[conv_id] = (opening + new)[:40]
    rows = [(c, n * 3000, role, text or None, "clash") for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows + [(None, 1, "u", "a", "")], TURNS), every).collect()
    assert {tuple(row) for row in found} == expected_trie(chats)
    assert len(found) == len(expected_trie(chats))


def test_trie_of_no_conversation_is_empty(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_trie(nothing).count() == 0
    turnless = prefix_trie(nothing, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(row)[:7] for row in turnless] == [(7, 0, None, 1, 0, 1, 0)]
