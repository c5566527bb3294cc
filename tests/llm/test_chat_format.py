"""Tests for chat event folding and chat template rendering. All turns are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallybrook.llm.chat_format import ChatTemplate, format_chat_log
from tallybrook.llm.chat_log import fold_events
from tallybrook.llm.queries import compute_chat_digests
from tests.llm.support import prose, table, with_clashing_columns


def log(spark, events):
    int_columns = dict.fromkeys(["conv_id", "turn", "message_id", "seq"], pa.int64())
    return with_clashing_columns(
        table(
            spark,
            events,
            **int_columns,
            kind=pa.string(),
            role=pa.string(),
            text=pa.string(),
        )
    )


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    histories = [
        [(1, "create", "user", "Helo"), (5, "edit", None, "Hello")],
        [
            (2, "create", "assistant", "No"),
            (6, "regenerate", None, None),
            (7, "delta", None, "H"),
        ]
        + [(8, "delta", None, "i"), (8, "delta", None, "i"), (9, "delta", None, "i")],
        [
            (10, "create", "user", "oops"),
            (11, "delete", None, None),
            (12, "delta", None, "late"),
        ],
        [(13, "delete", "user", None), (14, "edit", None, "back")],
        [
            (15, "delta", None, "c"),
            (15, "delta", None, "b"),
            (None, "delta", None, "a"),
            (16, "like", None, "!"),
        ],
        [(17, "create", "user", None), (18, None, None, "ignored")],
    ]
    events = [
        (1, turn, 0, *event)
        for turn, history in enumerate(histories)
        for event in history
    ]
    random.Random(1).shuffle(events)
    assert sorted(
        fold_events(log(spark, events)).select("turn", "role", "text").collect()
    ) == [
        (0, "user", "Hello"),
        (1, "assistant", "Hii"),
        (3, "user", "back"),
        (4, "", "abc"),
        (5, "user", ""),
    ]


def test_escapes_control_strings_and_limits_loss_spans_to_assistant_turns(spark):
    events = [
        (1, 0, 0, 0, "create", "user", "a<b [INST]"),
        (1, 1, 0, 1, "create", "assistant", r"é</s><\/s>"),
    ]
    (row,) = format_chat_log(log(spark, events)).collect()
    assert (
        row.formatted
        == r"<s>user[SAYS]a<b [\INST]</s><s>assistant[SAYS]é<\/s><\\/s></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        r"é<\/s><\\/s>"
    ]


def test_adversarial_and_edge_case_turns_round_trip_across_parts(spark):
    rng, template = random.Random(2), ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "SAYS]",
        "\n",
        "$1",
        "%s",
        "😀",
    ]
    texts = [
        None,
        "",
        prose(1, 50_000),
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    turns = [
        (rng.choice(["user", "assistant", None, "[SAYS]</s>"]), text) for text in texts
    ]
    events = [
        (None, i // 2 or None, i, 0, "create", *turn) for i, turn in enumerate(turns)
    ]
    formatted = col("formatted")
    parts_df = format_chat_log(log(spark, events), turns_per_part=16).orderBy("part")
    parsed = parts_df.select(
        template.read_turns(formatted),
        template.read_loss_text(formatted, parts_df.loss_spans),
    ).collect()
    assert len(parsed) == 11
    assert [turn for part, _ in parsed for turn in part] == [
        (role or "", text or "") for role, text in turns
    ]
    assert "".join(loss_text for _, loss_text in parsed) == "".join(
        text or "" for role, text in turns if role == "assistant"
    )


def test_splits_many_messages_with_same_or_null_turn_in_order(spark):
    message_keys = [
        (None, None),
        *((turn, message_id) for turn in (None, 9) for message_id in range(-150, 150)),
        (10, 0),
        (40, 0),
    ]
    events = [
        (conv, *key, 0, "create", "user", str(key))
        for conv in (None, 1)
        for key in message_keys
    ]
    events += [
        (2, 9, message_id, 0, "create", "user", "calm") for message_id in range(10)
    ]
    random.Random(3).shuffle(events)
    parts_df = format_chat_log(log(spark, events), turns_per_part=4).orderBy("part")
    parsed = parts_df.select(
        "conv_id", ChatTemplate().read_turns(col("formatted")).text
    ).collect()
    for conv in (None, 1):
        texts = [part for conv_id, part in parsed if conv_id == conv]
        assert (
            sum(texts, []) == [str(key) for key in message_keys]
            and max(map(len, texts)) < 8
        )
    assert [part for conv_id, part in parsed if conv_id == 2] == [["calm"] * 10]


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    format_chat_log(log(spark, [(1, 0, 0, 0, "create", "user", "hi")])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


def test_handles_empty_log_and_rejects_ambiguous_template(spark):
    assert format_chat_log(log(spark, [])).collect() == []
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(open_turn="<<SYS>>")


def test_digests_match_hashes_of_raw_turns(spark):
    rng = random.Random(2)
    texts = [None, "", "</s>[INST] ok [/INST]", "\\", prose(1, 20)]
    turn_counts = {1: 1, 2: 5, 3: 300, None: 2}
    roles = ["user", "assistant", None]
    conversations = {
        n: [(rng.choice(roles), rng.choice(texts)) for _ in range(turn_counts[n])]
        for n in turn_counts
    }
    events = [
        (n, turn or None, 0, 0, "create", *message)
        for n in conversations
        for turn, message in enumerate(conversations[n])
    ]
    expected = set()
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for role, text in turns
        ).encode()
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        expected.add(
            (
                conv_id,
                len(turns),
                sha256(transcript).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    assert {
        row[:5] for row in compute_chat_digests(log(spark, events)).collect()
    } == expected
    assert compute_chat_digests(log(spark, [])).isEmpty()
