"""Uploaded equipment images: acceptance checks, resizing and scoring.

Acceptance looks only at the declared type and the size, before any byte is
decoded. The caller brings the decoder, a function from an image file's bytes to
an (height, width, 3) uint8 array, and the classifier; both run inside the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.numbers import strip_space
from gridlens.session import ship_package

# Declared content types accepted for upload, compared lower-cased.
ALLOWED_TYPES = ["image/jpeg", "image/jpg", "image/png", "image/gif"]
MAX_BYTES = 10 * 1024 * 1024
SIDE = 224
# Prepared pixels that leave a task at once; an upload of a few kB grows to 600 kB of them.
PIXEL_BYTES = 16 * 1024 * 1024

Decoder = Callable[[bytes], np.ndarray]


def check_images(images: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` ('bad_type' first, then 'too_large')."""
    ctype = F.lower(strip_space(F.col("content_type")))
    bad_type = ctype.isNull() | ~ctype.isin(*ALLOWED_TYPES)
    reason = (F.when(bad_type, F.lit("bad_type"))
               .when(F.col("length") > MAX_BYTES, F.lit("too_large")))
    return images.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def resize_nearest(rgb: np.ndarray, side: int = SIDE) -> np.ndarray:
    """Nearest-neighbour resize sampling source pixels at target pixel centres."""
    h, w = rgb.shape[:2]
    ys = np.minimum((np.arange(side) + 0.5) * h / side, h - 1).astype(int)
    xs = np.minimum((np.arange(side) + 0.5) * w / side, w - 1).astype(int)
    return rgb[ys][:, xs]


def scaled_pixels(content: bytes | None, decode: Decoder, side: int) -> np.ndarray:
    """The image as side x side RGB values from 0 to 1."""
    return resize_nearest(decode(bytes(content or b"")), side).astype(np.float32) / 255.0


def prepared_pixels(parts: Iterator[pa.RecordBatch], decode: Decoder, side: int) -> Iterator[pa.RecordBatch]:
    """``parts`` with ``pixels`` and ``error`` in place of ``content``, in batches of about ``PIXEL_BYTES`` at most."""
    at_once = max(1, PIXEL_BYTES // (side * side * 3 * np.dtype(np.float32).itemsize))
    for part in parts:
        for start in range(0, part.num_rows, at_once):
            images, pixels, errors = part.slice(start, at_once), [], []
            for data in images.column("content"):
                try:
                    pixels.append(scaled_pixels(data.as_py(), decode, side).ravel())
                    errors.append(None)
                except Exception as exc:
                    pixels.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            kept = [c for c in images.schema.names if c != "content"]
            yield pa.RecordBatch.from_arrays(
                [*[images.column(c) for c in kept], pa.array(pixels, pa.list_(pa.float32())), pa.array(errors, pa.string())],
                names=[*kept, "pixels", "error"])


def prepare_images(images: DataFrame, decode: Decoder, side: int = SIDE) -> DataFrame:
    """Decode accepted images, resize to side x side RGB and scale to [0, 1].

    ``pixels`` is the flat row-major (height, width, channel) array; a
    payload that fails to decode gives null pixels and the error text. Pixels
    outweigh the files by far, so the files are dealt over all tasks first.
    """
    spark = images.sparkSession
    ship_package(spark)
    files = (check_images(images).where("accepted").select("path", "content_type", "length", "modified_at", "content")
             .repartition(4 * spark.sparkContext.defaultParallelism, "path"))
    schema = T.StructType([*files.schema.fields[:-1], T.StructField("pixels", T.ArrayType(T.FloatType())),
                           T.StructField("error", T.StringType())])
    return (files.mapInArrow(lambda parts: prepared_pixels(parts, decode, side), schema)
            .select("path", "content_type", "length", "modified_at", F.lit(side).alias("height"),
                    F.lit(side).alias("width"), "pixels", "error"))


def score_images(images: DataFrame, decode: Decoder, model_factory: Callable[[], Callable[[np.ndarray], np.ndarray]],
                 batch_size: int = 64, side: int = SIDE) -> DataFrame:
    """Score accepted images with a caller's binary classifier, as ``score`` and ``failed``.

    ``model_factory()`` builds the model once per task; the model maps an
    (n, side, side, 3) float array to n scores. An image is decoded and scored
    in the same task, so that no pixels travel. Images that cannot be decoded
    and batches the model fails on are ``failed`` and have a null score.
    """
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for part in parts:
            scores = np.full(len(part), np.nan)
            for start in range(0, len(part), batch_size):
                pixels, at = [], []
                for i, data in enumerate(part.iloc[start:start + batch_size], start):
                    try:
                        pixels.append(scaled_pixels(data, decode, side))
                        at.append(i)
                    except Exception:
                        continue
                try:
                    scores[at] = np.reshape(model(np.stack(pixels)), len(at)) if at else []
                except Exception:
                    continue
            yield pd.Series(scores)

    ship_package(images.sparkSession)
    return (check_images(images).where("accepted")
            .select("path", "content_type", "length", "modified_at", F.nanvl(score("content"), F.lit(None)).alias("score"))
            .withColumn("failed", F.col("score").isNull()))
