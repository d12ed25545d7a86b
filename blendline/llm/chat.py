r"""Conversations as training text: one text, its token ids and a loss mask each.

A turn of the assistant stands between ``<s>`` and ``</s>``, one of a user between
``[INST]`` and ``[/INST]``; any other role is named before that, after ``[ROLE]``. Each
marker is one reserved id that no text can produce:

- Texts are encoded segment by segment and the reserved ids are put between them, so no
  token spans a border, and the ids of a turn do not depend on its neighbours.
- A text that contains a marker, or a special token of the vocabulary, has a backslash put
  after its first character (``[\INST]``); where there are backslashes already, one more.
  Taking one away again gives the text back, whatever it was.
- Running sums of the opening and closing ids tell which tokens lie inside an assistant's
  text. Only these count for the loss, without the markers.

Turns are ordered by ``turn``, those with equal numbers by role and text; repeated rows stay
repeated turns. A null role or text is an empty one. A row without a conversation id is a
conversation of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from blendline.llm.bpe import encode_texts, load_codec, read_vocabulary
from blendline.llm.tables import add_text_columns, read_table

MARKERS = ("[ROLE]", "[INST]", "[/INST]", "<s>", "</s>")
ROLE, ASK, ASKED, ANSWER, ANSWERED = range(len(MARKERS))
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


class Template:
    """The markers' reserved ids for one vocabulary, and how texts are kept apart from them."""

    def __init__(self, vocabulary: str):
        codec = load_codec(vocabulary)
        self.first_id = len(codec.token_bytes)
        self.controls = sorted({*MARKERS, *codec.special})
        place = r"(?<={}){}(?=\\*{})"
        self.to_escape, self.escaped = ("|".join(place.format(
            re.escape(c[0]), slash, re.escape(c[1:])) for c in self.controls) for slash in ("", r"\\"))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self.to_escape), F.lit(r"\\"))

    def token(self, marker: int) -> Column:
        return F.lit(np.uint32(self.first_id + marker).tobytes())


def format_turns(turns: DataFrame, template: Template, vocabulary: str) -> DataFrame:
    """Add each turn's part of the formatted text (``shown``) and its ``ids``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    escaped = turns.select("conv_id", "turn", template.escape(role).alias("role"),
                           template.escape(text).alias("text"))
    encoded = encode_texts(encode_texts(escaped, vocabulary, "role", "role_ids"),
                           vocabulary, "text", "text_ids")

    def put_together(marker, role: str, text: str) -> Column:
        asked = [marker(ASK), F.col(text), marker(ASKED)]
        return F.when(F.col("role") == "assistant", F.concat(
            marker(ANSWER), F.col(text), marker(ANSWERED))).when(
            F.col("role") == "user", F.concat(*asked)).otherwise(
            F.concat(marker(ROLE), F.col(role), *asked))

    return encoded.withColumns({
        "shown": put_together(lambda m: F.lit(MARKERS[m]), "role", "text"),
        "ids": put_together(template.token, "role_ids", "text_ids")})


def loss_masks(conversations: DataFrame, template: Template) -> DataFrame:
    """Add ``loss_mask``, a byte per token: 1 inside an assistant's text."""
    opening, closing = template.first_id + ANSWER, template.first_id + ANSWERED

    def mask(column: pa.Array) -> list[pa.Array]:
        packed = column.to_pylist()
        ids = np.frombuffer(b"".join(packed), dtype="<u4")
        opened = ids == opening
        inside = (np.cumsum(opened) - np.cumsum(ids == closing) - opened).astype(np.uint8).tobytes()
        ends = np.cumsum([len(p) // 4 for p in packed]).tolist()
        return [pa.array([inside[a:b] for a, b in zip([0, *ends], ends)], pa.binary())]

    return add_text_columns(conversations, "token_ids", [StructField("loss_mask", BinaryType())], mask)


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conversation of the turns (``conv_id``, ``turn``, ``role``, ``text``): its
    ``text``, ``token_ids`` (packed 32-bit integers) and ``loss_mask``.

    Turns are encoded where they lie; only then are a conversation's turns brought together.
    """
    template = Template(vocabulary)
    own = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    parts = format_turns(turns, template, vocabulary).select(
        "conv_id", own.alias("own"), F.struct("turn", "role", "shown", "ids").alias("part"))
    whole = parts.groupBy("conv_id", "own").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return loss_masks(whole.select(
        "conv_id", F.array_join("parts.shown", "").alias("text"),
        F.unhex(F.array_join(F.transform("parts.ids", F.hex), "")).alias("token_ids")), template)


def read_conversations(conversations: DataFrame, vocabulary: str,
                       keep: tuple[str, ...] = ("conv_id",)) -> DataFrame:
    """Read formatted conversations back from their tokens: the ``turns`` with role and text,
    and ``loss_texts``, the texts under the loss mask, both as they were before formatting.
    ``keep`` names the input columns to return."""
    spec = conversations.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, template = load_codec(spec.value), Template(spec.value)
        unescape = re.compile(template.escaped).sub

        def text_of(ids: np.ndarray) -> str:
            return unescape("", codec.decode(ids.tobytes()))

        for batch in batches:
            turns, losses = [], []
            for packed, mask in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(packed, dtype="<u4")
                marks = np.flatnonzero(ids >= template.first_id)
                read, role = [], "user"
                for at, end in zip(marks[:-1], marks[1:]):
                    marker = ids[at] - template.first_id
                    if marker == ROLE:
                        role = text_of(ids[at + 1:end])
                    elif marker in (ASK, ANSWER):
                        read.append({"role": "assistant" if marker == ANSWER else role,
                                     "text": text_of(ids[at + 1:end])})
                        role = "user"
                turns.append(read)
                edges = np.flatnonzero(np.diff(np.frombuffer(mask, dtype=np.int8), prepend=0, append=0))
                losses.append([text_of(ids[a:b]) for a, b in edges.reshape(-1, 2)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(turns, TURNS), pa.array(losses, pa.list_(pa.string()))],
                names=[*keep, "turns", "loss_texts"])

    kept = "".join(f"`{c}` {conversations.schema[c].dataType.simpleString()}, " for c in keep)
    return conversations.select("token_ids", "loss_mask", *keep).mapInArrow(
        read, kept + "turns array<struct<role string, text string>>, loss_texts array<string>")
