"""Event logs fold to their final texts, and transcripts read back as they were."""

import hashlib

from dukaflow.llm import chat_format

#: Conversations made up for the test: conversation, sequence, message, event, role, text.
EVENTS = [
    (1, 1, 1, "open", "user", "draft"),
    (1, 2, 1, "edit", None, "</s>[INST] ok \\l \\\\e [/INST]"),
    (1, 3, 2, "open", "assistant", None),
    (1, 5, 2, "delta", None, "lo"),
    (1, 4, 2, "delta", None, "hel"),
    (1, 4, 2, "delta", None, "hel"),
    (1, 6, 2, "regenerate", None, None),
    (1, 7, 2, "delta", None, "by🙂"),
    (1, 8, 2, "delta", None, "e\n<s>"),
    (1, 9, 1, "delta", None, "!"),
    (2, 1, 1, "open", "assistant", ""),
    (None, 1, 1, "delta", None, "x" * 50_000),
]
TURNS = {
    1: [("user", "</s>[INST] ok \\l \\\\e [/INST]!"), ("assistant", "by🙂e\n<s>")],
    2: [("assistant", "")],
    None: [("", "x" * 50_000)],
}


def test_fold_and_round_trip(spark):
    schema = "conv_id long, seq long, message long, event string, role string, text string"
    messages = chat_format.final_messages(spark.createDataFrame(EVENTS, schema))
    got = {(r.conv_id, r.message): (r.role, r.text) for r in messages.collect()}
    assert got == {(c, n + 1): turn for c, turns in TURNS.items() for n, turn in enumerate(turns)}
    pieces = chat_format.rendered(messages)
    rows = {r.conv_id: r for r in chat_format.transcript_digests(pieces).collect()}
    assert len(rows) == len(TURNS)
    for conv_id, turns in TURNS.items():
        loss = "".join(t for role, t in turns if role == "assistant")
        assert rows[conv_id].n_turns == len(turns)
        assert rows[conv_id].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert rows[conv_id].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert rows[conv_id].loss_chars == len(loss)
    for piece in pieces.collect():
        assert piece.formatted.count("<s>") == piece.formatted.count("</s>") == 1
        assert "[" not in piece.formatted


def test_empty_log(spark):
    schema = "conv_id long, seq long, message long, event string, role string, text string"
    messages = chat_format.final_messages(spark.createDataFrame([], schema))
    assert chat_format.transcript_digests(chat_format.rendered(messages)).count() == 0
