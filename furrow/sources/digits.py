"""Handwritten digit images stored as 784 grey bytes each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDTH = 784
N_CLASSES = 10

DECODED_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("subset", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.FloatType(), containsNull=False)),
])


def _reason():
    return (
        F.when(F.length("pixels") != WIDTH, F.lit("bad_pixel_count"))
        .when(F.col("label").isNull() | (F.col("label") < 0) | (F.col("label") >= N_CLASSES), F.lit("bad_label"))
    )


def quarantine_images(raw: DataFrame) -> DataFrame:
    """Images that fail a check, with the first failed check."""
    return raw.select("image_id", "subset", F.length("pixels").alias("n_bytes"), "label",
                      _reason().alias("reason")).where(F.col("reason").isNotNull())


def _decode_batches(batches):
    for b in batches:
        n = b.num_rows
        pix = b.column("pixels")
        if n == 0:
            flat = np.zeros(0, dtype=np.float32)
        else:
            offs = np.frombuffer(pix.buffers()[1], dtype=np.int32)[pix.offset: pix.offset + n + 1]
            data = np.frombuffer(pix.buffers()[2], dtype=np.uint8)
            flat = data[offs[0]: offs[-1]].astype(np.float32) / np.float32(255.0)
        feats = pa.ListArray.from_arrays(
            pa.array(np.arange(0, n * WIDTH + 1, WIDTH, dtype=np.int32)), pa.array(flat, pa.float32())
        )
        yield pa.RecordBatch.from_arrays(
            [b.column("image_id"), b.column("subset"), b.column("label"), feats],
            schema=pa.schema([("image_id", pa.int64()), ("subset", pa.string()),
                              ("label", pa.int32()), ("features", pa.list_(pa.float32(), ))]),
        )


def decode_images(raw: DataFrame) -> DataFrame:
    """Valid images with pixels decoded to 784 floats in [0, 1], row-major.

    Decoding runs as an Arrow batch function: the byte buffer of a batch is
    reinterpreted in place, so no per-row Python work happens.
    """
    valid = raw.where(_reason().isNull()).select(
        "image_id", "subset", F.col("label").cast("int").alias("label"), "pixels"
    )
    return valid.mapInArrow(_decode_batches, DECODED_SCHEMA)
