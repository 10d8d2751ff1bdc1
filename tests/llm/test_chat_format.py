"""Chat records of many layouts, formatted and read back.

All conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import json
import random
from collections import defaultdict

from eventide.llm.chat_format import canonical_turns, conversation_digests, format_turns, read_turns

ASKED, SAID = "How do magnets work?", "They attract iron."
PAIR = [("user", ASKED), ("assistant", SAID)]


def test_layouts_become_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": ASKED}, {"role": "assistant", "content": SAID, "weight": 1}]},
        {"prompt": ASKED, "messages": [{"role": "user", "content": ASKED}, {"role": "assistant", "content": SAID}]},
        {"conversations": [{"from": "human", "value": ASKED}, {"from": "gpt", "value": SAID}], "id": "x", "meta": {"a": [1]}},
        {"prompt": ASKED, "response": SAID, "n_tokens": 4},
        {"prompt": ASKED, "completion": SAID},
        {"question": ASKED, "answer": SAID},
        {"instruction": ASKED, "output": SAID},
        {"instruction": ASKED, "input": "", "output": SAID},
        {"instruction": "How do they work?", "input": "Magnets", "output": SAID},
        {"system": "Be brief.", "prompt": ASKED, "response": None},
    ]
    odd = ['{"messages": []}', '{"words": 1}', "{broken", "", None, "[1, 2]"]
    rows = [(i, json.dumps(r), "clash") for i, r in enumerate(records)] + [(100 + i, r, "clash") for i, r in enumerate(odd)]
    turns = canonical_turns(spark.createDataFrame(rows, "id long, record string, role string"), "id", "record").collect()
    got = defaultdict(list)
    for r in sorted(turns, key=lambda r: (r["id"], r["part"] or 0)):
        got[r["id"]].append((r["role"], r["text"]))
    assert all(got[i] == PAIR for i in range(8))
    assert got[8] == [("user", "How do they work?\n\nMagnets"), ("assistant", SAID)]
    assert got[9] == [("system", "Be brief."), ("user", ASKED), ("assistant", None)]
    assert all(got[100 + i] == [(None, None)] for i in range(len(odd)))
    assert {r["layout"] for r in turns if r["id"] in (101, 102, 103, 104, 105)} == {None}


def test_formatted_turns_read_back(spark):
    rng = random.Random(5)
    pieces = ["<|im_start|>", "<|im_end|>\n", "</s>", "[INST]", "[/INST]", "<\\/s>", "<\\\\|im_end|>", "[\\INST]", "<<SYS>>", "<", "[",
              "\\", "\n", "é😀", "<|é|>", "word", "user\n", " ", "$1", ">"]
    rows = [(i // 7, i % 7, rng.choice(["user", "assistant", "system", "odd\\n\nrole</s>"]),
             "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))), 0) for i in range(1400)]
    rows += [(300, 0, None, None, 0), (300, None, "user", "last", 0), (300, 1, "assistant", "same", 0), (300, 1, "assistant", "same", 0),
             (None, 0, "user", "no id", 0), (301, 0, "assistant", "long " * 100_000, 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int")
    formatted = format_turns(canonical_turns(frame, "conv_id", order_col="turn"), "conv_id")
    expected, whole, loss = defaultdict(list), defaultdict(str), defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        expected[conv].append((role or "", text or ""))
    for r in sorted(formatted.collect(), key=lambda r: r["position"]):
        assert r["starts_at"] == len(whole[r["conv_id"]])
        whole[r["conv_id"]] += r["formatted"]
        if r["loss_start"] is not None:
            loss[r["conv_id"]].append((r["loss_start"], r["loss_end"]))
    assert {c: read_turns(text) for c, text in whole.items()} == expected
    for text in whole.values():  # no marks but those of the template
        assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(read_turns(text))
        assert "</s>" not in text and "[INST]" not in text

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    digests = conversation_digests(formatted, "conv_id").collect()
    assert len(digests) == len(expected)
    for r in digests:
        turns = expected[r["conv_id"]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert tuple(r)[1:] == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)), len(learned), sha(learned),
                                len(whole[r["conv_id"]]))
        assert len(loss[r["conv_id"]]) == sum(role == "assistant" for role, _ in turns)


def test_no_conversations(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_digests(format_turns(canonical_turns(rows, "conv_id", order_col="turn"), "conv_id"), "conv_id").count() == 0
