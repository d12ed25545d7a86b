"""Byte-pair encoding of whole texts to token ids, and decoding back to text.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library. A text is
split into pieces (words with their leading space, numbers, punctuation, white
space) and each piece is merged on its own:

- A short piece keeps two parallel arrays, its parts and the rank of each
  adjacent pair. The lowest rank is found by a scan, the boundary at it is
  deleted and the ranks on both sides are looked up again.
- A long piece would make those scans quadratic, so its pairs wait in a heap.

Token ids travel as binary, each an unsigned 32-bit little-endian integer.
Null texts are encoded as empty ones; empty texts have no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from blendline.llm.tables import add_text_columns, read_table

PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_RANK = 1 << 40
LONG_PIECE = 100
#: Pieces whose ids a worker remembers; the memory starts anew when it is full.
REMEMBERED_PIECES = 400_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder of one vocabulary file's text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model, splitter = parsed["model"], parsed["pre_tokenizer"]
        if (parsed["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]
                or not splitter["use_regex"] or model.get("ignore_merges")):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        vocab = model["vocab"]
        letters = byte_letters()
        self.byte_ids = [vocab[letter] for letter in letters]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.special = {}
        for token in parsed["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError("added tokens with matching options are not supported")
            self.special[token["content"]] = np.uint32(token["id"]).tobytes()
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *(
            token["id"] for token in parsed["added_tokens"])]))
        for token, number in vocab.items():
            self.token_bytes[number] = bytes(byte_of[c] for c in token if c in byte_of) \
                if all(c in byte_of for c in token) else token.encode()
        for token in parsed["added_tokens"]:
            self.token_bytes[token["id"]] = token["content"].encode()
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ).split if self.special else lambda text: [text]
        self.pieces = regex.compile(PIECES).findall
        self.known: dict[str, bytes] = {}

    def merge_piece(self, parts: list[int]) -> list[int]:
        """Merge a short piece's byte tokens by its array of adjacent ranks."""
        find = self.ranks.get
        ranks = [find(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_RANK:
                break
            at = ranks.index(lowest)
            parts[at] = self.merged[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = find((parts[at - 1], parts[at]), NO_RANK)
            if at < len(ranks):
                ranks[at] = find((parts[at], parts[at + 1]), NO_RANK)
        return parts

    def merge_long_piece(self, parts: list[int]) -> list[int]:
        """The same merges with pairs in a heap and parts in a linked list."""
        find, size = self.ranks.get, len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(find(pair, NO_RANK), at, *pair) for at, pair in enumerate(zip(parts, parts[1:]))]
        heap = [entry for entry in heap if entry[0] != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            other = after[at]
            if parts[at] != left or other >= size or parts[other] != right:
                continue
            parts[at], parts[other] = self.merged[rank], -1
            after[at] = after[other]
            if after[at] < size:
                before[after[at]] = at
            for first in (before[at], at):
                second = after[first] if first >= 0 else size
                if second < size:
                    pair = parts[first], parts[second]
                    if (found := find(pair, NO_RANK)) != NO_RANK:
                        heapq.heappush(heap, (found, first, *pair))
        return [part for part in parts if part >= 0]

    def piece_ids(self, piece: str) -> bytes:
        parts = [self.byte_ids[b] for b in piece.encode()]
        merge = self.merge_piece if len(parts) <= LONG_PIECE else self.merge_long_piece
        return np.array(merge(parts), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as packed 32-bit integers."""
        known, out = self.known, []
        for at, part in enumerate(self.split_special(text)):
            if at % 2:
                out.append(self.special[part])
                continue
            pieces = self.pieces(part)
            try:
                out.extend([known[piece] for piece in pieces])
            except KeyError:
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
                for piece in pieces:
                    ids = known.get(piece)
                    if ids is None:
                        ids = self.piece_ids(piece)
                        if len(piece) <= LONG_PIECE:
                            known[piece] = ids
                    out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; broken UTF-8 becomes replacement characters."""
        table = self.token_bytes
        return b"".join([table[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]
                        ).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def load_codec(spec: str) -> BytePairCodec:
    """One codec per worker process and vocabulary, with its memory of pieces."""
    return BytePairCodec(spec)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file, by default the 50k one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text",
                 output: str = "token_ids") -> DataFrame:
    """Add the packed token ids of a text column."""
    spec = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = load_codec(spec.value)
        return [pa.array([codec.encode(value or "") for value in texts.to_pylist()],
                         type=pa.binary())]

    return add_text_columns(df, text, [StructField(output, BinaryType())], encode)


def decode_tokens(df: DataFrame, vocabulary: str, token_ids: str = "token_ids",
                  output: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for; null ids give an empty text."""
    spec = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.Array) -> list[pa.Array]:
        codec = load_codec(spec.value)
        return [pa.array([codec.decode(value or b"") for value in ids.to_pylist()],
                         type=pa.string())]

    return add_text_columns(df, token_ids, [StructField(output, StringType())], decode)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the
    text decoded from them."""
    vocabulary = read_vocabulary()
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, vocabulary).select("doc_id", "token_ids")
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
