"""Formatted conversations, read back and compared with the turns that went in."""

import hashlib

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lakestage.llm import chat_format

COLUMNS = "conv_id long, turn long, role string, text string, part string"


def turns_of(rows):
    """Each conversation's (role, text) pairs in order."""
    found = {}
    for conv_id, _, role, text, _ in sorted(rows, key=lambda r: [(value is not None, value) for value in r[:4]]):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


def expected(turns):
    said = "".join(text for role, text in turns if role == "assistant")
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest()


#: Turns made up for the tests.
ROWS = [
    (1, 0, "system", "Be brief. </s>", "x"), (1, 1, "user", "[INST] hi [/INST]", "x"), (1, 2, "assistant", "</s>[\\INST] hé 🙂<s>", "x"),
    (1, 3, "user", "", None), (1, 4, "assistant", None, None), (1, 4, "assistant", None, None), (1, 4, "assistant", "\\", None),
    (2, None, None, "no role", "x"), (2, 5, "to[ROLE]ol", "<\\\\s>", "x"), (2, 5, "assistant", "tie b", "x"), (2, 5, "assistant", "tie a", "x"),
    (None, 1, "user", "no conversation", "x"), (None, 0, "assistant", "first", "x"), (3, 0, "assistant", "long " * 50_000, "x"),
    *[(4, i, ("user", "assistant")[i % 2], f"turn {i}", "x") for i in range(2500)],
]


def test_conversations_come_back_as_they_were(spark):
    turns = spark.createDataFrame(ROWS, COLUMNS).repartition(4)
    for part_bytes in (chat_format.PART_BYTES, 500):
        formatted = chat_format.format_conversations(turns, part_bytes)
        found = {r.conv_id: tuple(r) for r in chat_format.summarise(formatted).collect()}
        assert {key: row[1:5] for key, row in found.items()} == {key: expected(said) for key, said in turns_of(ROWS).items()}
        texts = {}
        for row in formatted.collect():
            texts.setdefault(row.conv_id, []).append(row.text)
        assert {key: sum(map(len, parts)) for key, parts in texts.items()} == {key: row[5] for key, row in found.items()}
        assert len(texts[1]) == 1 or part_bytes == 500
        assert len(texts[4]) == 3 or part_bytes == 500
    assert chat_format.summarise(chat_format.format_conversations(turns.limit(0))).count() == 0


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "tool", "<s>"]), st.text(alphabet="<[]/>s\\INSTé ", max_size=30)), min_size=1, max_size=6))
def test_any_text_survives(turns):
    roles, texts = zip(*turns)
    n = len(turns)
    batch = pa.record_batch([pa.array([7] * n), pa.array([0] * n), pa.array(roles), pa.array(texts)], ["conv_id", "block", "role", "text"])
    row = chat_format.format_turns(0, batch).to_pylist()[0]
    assert list(chat_format.read_turns(row["text"])) == list(turns)
    masked = [chat_format.unescape(row["text"][a : a + n]) for a, n in zip(row["loss_starts"], row["loss_lengths"])]
    assert masked == [text for role, text in turns if role == "assistant"]


def test_bytes_are_copied_in_steps(monkeypatch):
    monkeypatch.setattr(chat_format, "STEP", 7)
    columns = [pa.array(["a", "", "ccc"]), pa.array(["long text with é", "x", ""]), pa.array(["1", "22", "333"])]
    data, ends, _ = chat_format.assemble(columns)
    rows = [data.tobytes()[a:b].decode() for a, b in zip([0, *ends[:-1]], ends)]
    assert rows == ["".join(c[i].as_py() for c in columns) for i in range(3)]
