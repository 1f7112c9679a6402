from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm import chat

pieces = st.lists(st.sampled_from([*chat.CONTROLS, "\\", "<", "<|im", "[", "é", "\n", "a"])).map("".join)


@settings(max_examples=500, deadline=None)
@given(pieces, pieces)
def test_rendered_messages_parse_back(role, text):
    formatted, start, end = chat.render(role, text)
    assert chat.parse(formatted) == (role, text)
    assert chat.unescape(formatted[start:end]) == text


def test_events_fold_into_final_messages(spark):
    # A made-up log: an edited question, a regenerated answer, a null text and a repeated event.
    log = [
        (1, 1, 0, "delta", "user", "helo"), (1, 1, 1, "edit", "user", "hello"),
        (1, 2, 0, "delta", "assistant", "dra"), (1, 2, 1, "regenerate", "assistant", None),
        (1, 2, 2, "delta", "assistant", "</s>hi "), (1, 2, 3, "delta", None, "there"),
        (2, 1, 0, "delta", None, None), (2, 2, 0, "delta", "assistant", "x"), (2, 2, 0, "delta", "assistant", "x"),
    ]
    events = spark.createDataFrame(log[::-1], "conv_id long, message long, seq long, kind string, role string, text string")
    folded = chat.fold_events(events)
    assert [chat.parse(r.formatted) for r in folded.orderBy("conv_id", "message").collect()] == [
        ("user", "hello"), ("assistant", "</s>hi there"), ("", ""), ("assistant", "xx"),
    ]
    one, two = chat.read_back(folded).orderBy("conv_id").collect()
    assert one.turns_sha256 == hashlib.sha256(b"user\nhello\nassistant\n</s>hi there\n").hexdigest()
    assert (one.n_turns, one.loss_chars, one.loss_sha256) == (2, 12, hashlib.sha256(b"</s>hi there").hexdigest())
    assert (two.n_turns, two.loss_chars) == (2, 2)
    assert chat.read_back(chat.fold_events(events.limit(0))).count() == 0
