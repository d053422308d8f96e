"""Tests for worker memory usage during encoding. All texts are synthetic."""

import tracemalloc
from random import Random
from unittest.mock import Mock

import pyarrow as pa

from stakescope.llm import frames, pieces
from stakescope.llm.arrays import MEGABYTE, to_list_array, slices, get_text_buffers
from tests.llm.corpus import generate_random_text


def bytes_as_ids(texts: pa.Array) -> pa.ListArray:
    offsets, data = get_text_buffers(texts)
    return to_list_array(offsets, data.astype("int32"))


def measure_peak_encoding_memory(texts: list[str]) -> int:
    """Encode and verify all texts, and return peak memory usage in bytes, excluding the input."""
    batch = pa.record_batch({"text": texts})
    baseline_bytes = pa.total_allocated_bytes()
    peak_arrow_bytes = 0
    tracemalloc.start()
    try:
        encoder = pieces.PieceEncoder(bytes_as_ids, pieces.word_start_byte_mask([]))
        for batch_slice in slices([batch], pieces.SLICE_BYTES):
            assert encoder.encode(batch_slice["text"]).equals(
                bytes_as_ids(batch_slice["text"])
            )
            peak_arrow_bytes = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
        return tracemalloc.get_traced_memory()[1] + peak_arrow_bytes
    finally:
        tracemalloc.stop()


def test_small_input_uses_little_memory():
    assert (
        measure_peak_encoding_memory([generate_random_text(Random(0), 1_000)])
        < 12 * MEGABYTE
    )


def test_memory_is_bounded_for_high_cardinality_input():
    texts = [" ".join(f"w{row}x{n}" for n in range(500)) for row in range(3_000)]
    assert measure_peak_encoding_memory(texts) < 72 * MEGABYTE


def test_task_releases_unused_memory_after_last_batch(monkeypatch):
    mock_pools = Mock()
    mock_df = Mock()
    batch = pa.record_batch({"n": [1]})
    monkeypatch.setattr(frames, "supply_package", Mock())
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pools.arrow)
    monkeypatch.setattr(pa, "system_memory_pool", lambda: mock_pools.system)
    frames.map_batches(mock_df, iter, "n long")
    output_batches = mock_df.mapInArrow.call_args.args[0]([batch])
    assert next(output_batches) is batch and not mock_pools.mock_calls
    assert list(output_batches) == []
    mock_pools.arrow.release_unused.assert_called_once()
    mock_pools.system.release_unused.assert_called_once()
