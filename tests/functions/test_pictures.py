import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelmill.functions import pictures
from modelmill.functions.tensors import to_binary_array, to_matrix


@pytest.fixture
def pixels(monkeypatch):
    """Return enough random images to fill an Arrow batch, and patch `arrow_udf` to expose the raw function."""
    monkeypatch.setattr(
        F, "arrow_udf", lambda function, return_type: lambda *columns: function
    )
    return np.random.default_rng(0).integers(
        0, 256, (10_000, pictures.PIXEL_BYTES), np.uint8
    )


def _measure_peak_bytes(function, batch, expected):
    """Run `function` on `batch`, assert the output equals `expected` and return peak memory in bytes."""
    tracemalloc.start()
    try:
        offset = 0
        for chunk in function(iter([batch])):
            assert np.array_equal(
                to_matrix(chunk), expected[offset : offset + len(chunk)]
            )
            offset += len(chunk)
        assert offset == len(expected)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_normalized_tensor_peak_memory_is_below_input_size(pixels):
    expected = pictures.normalize(
        pixels.reshape(len(pixels), -1, 3).transpose(0, 2, 1).reshape(pixels.shape)
    )
    assert (
        _measure_peak_bytes(
            pictures.normalized_tensor("pixels"), to_binary_array(pixels), expected
        )
        < pixels.nbytes
    )


def test_resized_crop_peak_memory_is_below_input_size(pixels):
    full_crop = {"crop_top": 0, "crop_left": 0, "crop_height": 32, "crop_width": 32}
    crops = pa.array([{**full_crop, "flipped": i % 3 == 0} for i in range(len(pixels))])
    crops = pa.StructArray.from_arrays(
        [crops.field(name) for name in (*full_crop, "flipped")], [*full_crop, "flipped"]
    )
    expected = pixels.reshape(-1, 32, 32, 3).copy()
    expected[::3] = expected[::3, :, ::-1]
    resample = pictures.resized_crop("pixels", "crop")
    batch = (to_binary_array(pixels), crops)
    assert (
        _measure_peak_bytes(resample, batch, expected.reshape(pixels.shape))
        < pixels.nbytes
    )
