"""Short fingerprints of whole texts whose agreement estimates their likeness.

The five-word shingles of a text are hashed once and dealt to bins, and each bin
keeps its smallest hash (one-permutation MinHash). Bins that stay empty borrow from
bins that a fixed random sequence names, the same for all texts (optimal
densification). A fingerprint packs the lowest four bits of every bin, in hexadecimal.
Four bits also agree by chance, for which the likeness is corrected.

Null texts and texts without words have an empty fingerprint; two such texts are
alike, and unlike every other. Texts of fewer than five words are one shingle.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from blendline.llm.tables import add_text_columns
from blendline.llm.words import mix, shingles, word_hashes

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
EMPTY = np.uint64(2**64 - 1)


@lru_cache(maxsize=1 << 12)
def lender(attempt: int) -> np.ndarray:
    """The bin that each empty bin asks in an attempt."""
    numbers = np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS + 1)
    return (mix(numbers) >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def smallest_hashes(values: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of each row; rows without hashes stay empty."""
    bins = np.full(len(runs) * BINS, EMPTY)
    row = np.repeat(np.arange(len(runs)) * BINS, runs)
    np.minimum.at(bins, row + (values >> np.uint64(64 - BIN_BITS)).astype(np.int64), values)
    bins = bins.reshape(-1, BINS)
    full = bins.copy()
    rows, places = np.nonzero((bins == EMPTY) & (runs > 0)[:, None])
    attempt = 0
    while len(rows):
        borrowed = bins[rows, lender(attempt)[places]]
        full[rows, places] = borrowed
        left = borrowed == EMPTY
        rows, places, attempt = rows[left], places[left], attempt + 1
    return full


def fingerprints(texts: pa.Array) -> list[str]:
    values, runs = shingles(*word_hashes(texts), SHINGLE_WORDS)
    low = (smallest_hashes(values, runs) & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)
    packed = low[:, ::2] << 4 | low[:, 1::2]
    return [row.tobytes().hex() if n else "" for row, n in zip(packed, runs)]


def add_fingerprints(df: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column."""
    return add_text_columns(df, text, [StructField(output, StringType())],
                            lambda texts: [pa.array(fingerprints(texts), pa.string())])


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated share of common shingles of two fingerprinted texts, from 0 to 1."""
    one, other = one.fillna(""), other.fillna("")
    result = (one == other).astype(float).to_numpy(copy=True)
    both = ((one != "") & (other != "")).to_numpy()
    letters = [np.frombuffer("".join(side[both]).encode(), np.uint8).reshape(-1, BINS)
               for side in (one, other)]
    agreeing = (letters[0] == letters[1]).mean(axis=1)
    chance = 2.0 ** -KEPT_BITS
    result[both] = np.clip((agreeing - chance) / (1 - chance), 0, 1)
    return pd.Series(result)
