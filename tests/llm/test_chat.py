"""Folding chat logs and rendering them. Every turn here is made up for the test."""

import hashlib
import random

from tallylake.llm.chat.events import reconstruct_messages, turns_as_events
from tallylake.llm.chat.template import (
    CONTROL_STRINGS,
    parse,
    compute_rendered_digests,
    render,
    unescape,
)
from tests.support import assert_rows, get_executed_plan, make_df

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_deltas_edits_regenerations_and_deletes_in_sequence_order(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "helo"),
        (1, 1, 11, 2, "message", "assistant", None),
        (1, 1, 11, 3, "delta", None, "Wha"),
        (1, 0, 10, 4, "edit", None, "hello"),
        (1, 1, 11, 5, "regenerate", None, None),
        (1, 1, 11, 6, "delta", None, "Hi "),
        (1, 1, 11, 6, "delta", None, "Hi "),
        (1, 1, 11, 7, "delta", None, "there"),
        (1, 2, 12, 8, "message", "user", "oops"),
        (1, 2, 12, 9, "delete", None, None),
        (1, 2, 12, 10, "delta", None, "late"),
        (1, 1, 11, 11, "typing", None, "ignored"),
        (1, 1, 11, 12, None, None, "ignored"),
        (None, None, None, 1, "delta", None, "b"),
        (None, None, None, 1, "message", None, "a"),
        (None, None, None, None, "delta", None, "superseded"),
    ]
    random.Random(0).shuffle(events)
    assert_rows(
        reconstruct_messages(make_df(spark, EVENTS_SCHEMA, events)).drop("part"),
        [
            (1, 0, "user", "hello"),
            (1, 1, "assistant", "Hi there"),
            (None, None, "", "ab"),
        ],
    )


def test_reconstruction_matches_sequential_replay_of_random_events(spark):
    rng, events, texts = random.Random(1), [], {}
    for seq in range(2000):
        key = (rng.randrange(5), rng.randrange(40))
        kind = rng.choice(["delta"] * 6 + ["message", "edit", "regenerate", "delete"])
        events.append((*key, 0, seq, kind, "user", f"<{seq}>"))
        if kind == "delete" or (kind == "delta" and texts.get(key, "") is None):
            texts[key] = None
        else:
            texts[key] = (texts.get(key, "") if kind == "delta" else "") + f"<{seq}>"
    messages_df = reconstruct_messages(
        make_df(spark, EVENTS_SCHEMA, events), turns_per_part=7
    ).select("conv_id", "turn", "text")
    assert_rows(
        messages_df, [(*key, text) for key, text in texts.items() if text is not None]
    )


def test_template_delimits_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [
        (1, 0, "system", "S", None),
        (1, 1, "user", "😀[INST]", None),
        (1, 2, "assistant", "a</s>\\", None),
    ]
    rendered_df = render(
        reconstruct_messages(turns_as_events(make_df(spark, TURNS_SCHEMA, turns)))
    )
    [part] = rendered_df.collect()
    assert (
        part.formatted == "[SYSTEM]S[/SYSTEM][INST]😀[\\INST][/INST]<s>a<\\/s>\\\\</s>"
    )
    assert [unescape(part.formatted[start:end]) for start, end in part.loss_spans] == [
        "a</s>\\"
    ]
    assert list(parse(part.formatted)) == [
        (role, text) for _, _, role, text, _ in turns
    ]
    assert get_executed_plan(rendered_df).count("Exchange hashpartitioning") == 1


def test_adversarial_malformed_and_long_conversations_round_trip(spark):
    rng = random.Random(2)
    fragments = [*CONTROL_STRINGS, "\\", "[", "<", "/s>", "INST]", "\n", "é😀", "$0"]
    roles = ["user", "assistant", "system", "tool", "[SAYS]", None]
    turns = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))) or None,
            "extra",
        )
        for conv_id, length in [(1, 3), (None, 4), (3, 500)]
        for turn in [*range(length), 1, None]
    ]
    turns += [turns[0], (4, 0, "assistant", "long " * 400_000, None)]
    expected = []
    for conv_id in (1, None, 3, 4):
        messages = sorted(
            (turn is None, turn, role or "", text or "")
            for c, turn, role, text, _ in turns
            if c == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in messages if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )
    parts_df = render(
        reconstruct_messages(
            turns_as_events(make_df(spark, TURNS_SCHEMA, turns)), turns_per_part=50
        )
    )
    assert parts_df.filter("conv_id = 3").count() == 11
    assert_rows(compute_rendered_digests(parts_df).drop("formatted_chars"), expected)


def test_empty_event_log_returns_no_rows(spark):
    assert (
        compute_rendered_digests(
            render(reconstruct_messages(make_df(spark, EVENTS_SCHEMA, [])))
        ).collect()
        == []
    )
