"""Bitmaps of fixed size that Spark fills from any number of rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_BITS = 20


def pack_segment(rows: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(1 << SEGMENT_BITS, bool)
    bits[rows["bit"].to_numpy()] = True
    return pd.DataFrame({"segment": rows["segment"].head(1), "bits": [np.packbits(bits).tobytes()]})


def fill_bitmap(rows: DataFrame, size_bits: int) -> np.ndarray:
    """A bitmap of 2^size_bits bits with those set that the `bit` column names.

    Tasks fill segments of 128 KB each; only these come together, so the size is the
    same for any number of rows.
    """
    segments = (
        rows.select(
            F.shiftright("bit", SEGMENT_BITS).alias("segment"),
            F.col("bit").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).alias("bit"),
        )
        .distinct()
        .groupBy("segment")
        .applyInPandas(pack_segment, "segment long, bits binary")
    )
    bitmap = np.zeros((1 << (size_bits - SEGMENT_BITS), 1 << (SEGMENT_BITS - 3)), np.uint8)
    for row in segments.toLocalIterator():
        bitmap[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def is_set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of the bits (unsigned 64-bit numbers) are set."""
    shifts = (7 - (bits & np.uint64(7))).astype(np.uint8)
    return (bitmap[bits >> np.uint64(3)] >> shifts & 1).astype(bool)
