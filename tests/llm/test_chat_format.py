"""Formatted conversations read back exactly; the turns are made up for the test."""

import random

from wakeline.llm.chat_format import format_conversations, read_turns, unescape

PARTS = ["[INST]", "[/INST]", "</s>", "<s>", "[ROLE]", "[/ROLE]", "\\", "[\\INST]", "<\\\\/s>", "[", "<", " ", "\n", "é", "ok", "\U0001F600"]


def test_any_conversation_reads_back(spark):
    rng = random.Random(1)
    made = lambda: "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9)))
    roles = ["user", "assistant", "system", None, "", "a\nb\\n[ROLE]"]
    rows = [(rng.choice([None, *range(12)]), rng.choice([None, *range(20)]), rng.choice(roles), rng.choice([None, made()])) for _ in range(400)]
    rows += rows[:20]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for batch in ("10000", "7"):  # conversations also span Arrow batches
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        got = {r.conv_id: r for r in format_conversations(frame).collect()}
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert got.keys() == {r[0] for r in rows}
        for conv, r in got.items():
            own = [x[1:] for x in rows if x[0] == conv]
            own.sort(key=lambda x: tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in x))
            turns = [(role or "", text or "") for _, role, text in own]
            assert read_turns(r.formatted) == turns and r.n_turns == len(turns)
            learned = [unescape(r.formatted[a:b]) for a, b in zip(r.loss_starts, r.loss_ends, strict=True)]
            assert learned == [text for role, text in turns if role == "assistant"]


def test_no_turns_give_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
