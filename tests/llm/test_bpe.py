"""Encoding and decoding against the tokenizers library."""

import os
import sys
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blendline.llm.bpe import BytePairCodec, decode_tokens, encode_texts, read_vocabulary


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(read_vocabulary())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def same(codec, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    packed = codec.encode(text)
    assert np.frombuffer(packed, dtype="<u4").tolist() == ids, text[:80]
    assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", [
    "", " ", "\n\n  x", "it's  we'll\t\tgo  　now", "a<|endoftext|> b <|endoftext|>",
    "x" * 5000, "!?" * 3000, "Größe 12345 naïve 漢字 😀👍🏽", "\x1c\x1d a\x85b\x00c",
    "abc" * 40 + " " + "ab1" * 90])
def test_hand_picked_texts(codec, library, text):
    same(codec, library, text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs", "Cn"]), max_size=60))
def test_any_text(codec, library, text):
    same(codec, library, text)


def test_every_assigned_character(codec, library):
    chars = [chr(c) for c in range(sys.maxunicode + 1)
             if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co")]
    for start in range(0, len(chars), 5000):
        same(codec, library, "a" + "b a".join(chars[start:start + 5000]))


def test_long_and_short_merges_agree(codec):
    parts = [codec.byte_ids[b] for b in b"thereinthationedthe" * 12]
    assert codec.merge_piece(list(parts)) == codec.merge_long_piece(list(parts))


def test_tables_with_odd_rows(spark, documents):
    df = documents([(1, None), (2, ""), (2, ""), (None, "one two"), (5, "word " * 50_000)])
    df = df.selectExpr("*", "'clash' as token_ids", "'clash' as decoded")
    out = decode_tokens(encode_texts(df, read_vocabulary()), read_vocabulary())
    rows = [(r.doc_id, r.text or "", r.decoded) for r in out.collect()]
    assert len(rows) == 5 and all(text == decoded for _, text, decoded in rows)
    assert decode_tokens(encode_texts(df.limit(0), read_vocabulary()),
                         read_vocabulary()).count() == 0
