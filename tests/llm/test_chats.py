"""Formatting conversations with typed parts, on small made-up turns."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from trafficlens.llm import chats

# Made-up turns: texts that look like the template's own marks, nulls, repeated rows and null turn numbers.
TURNS = [
    (1, 1, "assistant", "<|end|>\n<|turn|>user<|text|>"), (1, 0, "user", r"<\|turn|> <\\|x|> <"), (1, None, "system", "|> first"),
    (2, 0, None, None), (2, 1, "assistant", ""), (2, 2, "assistant", r"ends in <\ "[:-1]), (2, 3, "<|text|>", "é<|é"),
    (3, 5, "assistant", "same"), (3, 5, "assistant", "same"), (-7, 0, "assistant", "\\### Assistant: </turn> ok"),
    (4, 0, "user", "long <|" * 50_000),
]


def frame(spark):
    return spark.createDataFrame([(*t, "extra", 1) for t in TURNS], "conv_id long, turn long, role string, text string, segments string, tokens int")


def test_texts_come_back_exactly(spark):
    turns = frame(spark).repartition(3)
    found = {r["conv_id"]: r for r in chats.chat_report(chats.format_chats(turns)).collect()}
    assert set(found) == {t[0] for t in TURNS}
    for conv_id, row in found.items():
        own = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: -1 if t[1] is None else t[1])
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (row["n_turns"], row["turns_sha256"], row["loss_chars"], row["loss_sha256"]) == (len(own), digest(said), len(learned), digest(learned))
        assert row["formatted_chars"] > len(said)
    assert chats.chat_report(chats.format_chats(turns.limit(0))).count() == 0


def test_parts_become_placeholders_in_order(spark):
    part = lambda kind, **fields: {"kind": kind, **fields}
    rows = [
        (1, 0, "user", "not this", [part("text", text="See <|image|>: "), part("image", ref="a.png", width=280, height=57), part("audio", ref="b.wav", seconds=2.01)]),
        (1, 1, "assistant", None, [part("text", text="Fine"), part("document", ref="c.pdf", pages=2), part("text", text="."), part("image"), part("note", text="!")]),
        (1, 2, "user", "Thanks", None),
        (2, 0, "user", "none", []),
    ]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, parts array<{chats.PART}>")
    formatted = chats.format_chats(turns)
    one, two = formatted.withColumns({"whole": chats.formatted(F.col("segments")), "learned": chats.learned_text(F.col("segments"))}).orderBy("conv_id").collect()
    assert one["whole"] == (
        "<|turn|>user<|text|>See <\\|image|>: <|image|><|audio|><|end|>\n<|turn|>assistant<|text|>Fine<|document|>.<|image|>!<|end|>\n<|turn|>user<|text|>Thanks<|end|>\n"
    )
    assert one["learned"] == "Fine.!"
    assert [tuple(a) for a in one["attachments"]] == [("image", "a.png", 30), ("audio", "b.wav", 51), ("document", "c.pdf", 1536), ("image", None, 1)]
    assert (one["attached_tokens"], two["attached_tokens"], two["whole"]) == (1618, 0, "<|turn|>user<|text|><|end|>\n")
