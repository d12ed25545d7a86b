"""Conversations as token ids, compared with the tokenizers library and read back.
All conversations are made up."""

import os

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer

from blendline.llm.bpe import read_vocabulary
from blendline.llm.chat import MARKERS, format_conversations, read_conversations

TURNS = "conv_id long, turn int, role string, text string"
HARD = ["", "</s>", r"[\INST] [\\INST] [INST]", "<|endoftext|>", "a\\", "[[INST]]", "Łódź 日本\n", "<</s>s>",
        r"\</s>", "<\\"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def read_back(spark, rows, vocabulary):
    formatted = format_conversations(spark.createDataFrame(rows, TURNS), vocabulary)
    return {r.conv_id: ([tuple(t) for t in r.turns], r.loss_texts)
            for r in read_conversations(formatted, vocabulary).collect()}


def test_any_text_reads_back(spark, vocabulary):
    roles = ["user", "assistant", "system", "", "[INST]"]
    rows = [(c, t, roles[(c + t) % 5], HARD[(c * t + t) % len(HARD)]) for c in range(10) for t in range(6)]
    got = read_back(spark, rows[::-1], vocabulary)
    for c in range(10):
        own = [(role, text) for conv, _, role, text in rows if conv == c]
        assert got[c] == (own, [text for role, text in own if role == "assistant" and text])


def test_ids_are_those_of_the_formatted_text(spark, vocabulary):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", " Hi </s> there"), (1, 2, "assistant", "Hello [INST] you")]
    row = format_conversations(spark.createDataFrame(rows, TURNS), vocabulary).first()
    assert row.text == (r"[ROLE]system[INST]Be kind.[/INST][INST] Hi <\/s> there[/INST]"
                        r"<s>Hello [\INST] you</s>")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.add_special_tokens([AddedToken(m, normalized=False) for m in MARKERS])
    ids = np.frombuffer(row.token_ids, dtype="<u4")
    assert ids.tolist() == library.encode(row.text, add_special_tokens=False).ids
    inside = ids[np.frombuffer(row.loss_mask, dtype=np.uint8) == 1]
    assert library.decode(inside.tolist()) == r"Hello [\INST] you"


def test_odd_rows(spark, vocabulary):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (None, 1, "user", "b"),
            (None, 2, "assistant", "c"), (2, 0, "assistant", "x" * 50_000)]
    formatted = format_conversations(spark.createDataFrame(rows, TURNS), vocabulary)
    got = sorted((str(r.conv_id), [tuple(t) for t in r.turns])
                 for r in read_conversations(formatted, vocabulary).collect())
    assert got == [("1", [("", ""), ("user", "a"), ("user", "a")]), ("2", [("assistant", "x" * 50_000)]),
                   ("None", [("assistant", "c")]), ("None", [("user", "b")])]
    assert read_back(spark, [], vocabulary) == {}
