"""Images, inspections and vector search against their DuckDB statements."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from gridlens.sources import images as IMG


@pytest.fixture
def grey():
    """Decoder of an image format made up for the test: height, width and one grey value."""
    def decode(content: bytes) -> np.ndarray:
        height, width, value = content
        return np.full((height, width, 3), value, np.uint8)
    return decode


def uploads(spark, *contents):
    rows = [(f"{i}.png", "image/png", len(c or b""), bytearray(c) if c is not None else None) for i, c in enumerate(contents)]
    return (spark.createDataFrame(rows, "path string, content_type string, length long, content binary")
            .withColumn("modified_at", F.lit("2024-01-01").cast("timestamp_ntz")))


def test_nearest_resize_keeps_corners():
    rgb = (np.arange(5 * 7 * 3) % 256).astype(np.uint8).reshape(5, 7, 3)
    big = IMG.resize_nearest(rgb, 224)
    assert big.shape == (224, 224, 3)
    assert np.array_equal(big[0, 0], rgb[0, 0]) and np.array_equal(big[-1, -1], rgb[-1, -1])


def test_prepared_pixels_and_whole_error_text(spark, grey):
    good, bad, none = IMG.prepare_images(uploads(spark, b"\x02\x03\xff", b"x" * 300, None), grey, side=4).orderBy("path").collect()
    assert good.pixels == [1.0] * 48 and good.error is None
    assert bad.pixels is None and bad.error.startswith("ValueError") and none.pixels is None and none.error


def test_prepared_pixels_leave_in_small_batches(grey):
    """A task never holds the pixels of all images that reach it together."""
    files = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(101)], "content": [b"\x02\x03\xff"] * 100 + [b"broken"]})
    parts = list(IMG.prepared_pixels(iter([files, files.slice(0, 0)]), grey, IMG.SIDE))
    assert max(p.column("pixels").nbytes for p in parts) <= 1.01 * IMG.PIXEL_BYTES
    rows = pa.Table.from_batches(parts)
    assert rows.column("path").to_pylist() == files.column("path").to_pylist()
    assert rows.column("pixels").null_count == 1 and rows.column("error").null_count == 100


def test_scores_of_good_and_broken_images(spark, grey):
    """A broken image fails alone; a batch fails whole where the model does."""
    def model():
        def mean(batch):
            if batch.max() > 0.9:
                raise RuntimeError("made-up failure of the model")
            return batch.mean(axis=(1, 2, 3))
        return mean

    images = uploads(spark, b"\x02\x03\x33", b"broken", b"\x01\x01\x66", b"\x01\x01\xff", b"\x05\x01\x00").coalesce(1)
    rows = IMG.score_images(images, grey, model, batch_size=3).orderBy("path").collect()
    assert [r.score and round(r.score, 6) for r in rows] == [0.2, None, 0.4, None, None]
    assert [r.failed for r in rows] == [False, True, False, True, True]
