"""Helpers for applying Python functions to Arrow text batches in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.llm.columns import text_or_empty

SLICE_BYTES = 1 << 21


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield the slices from `compute_text_slices`, then release unused memory."""
    yield from compute_text_slices(texts, slice_bytes)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS so the process doesn't retain it through later stages.

    Arrow arrays use the default memory pool, while NumPy arrays use the system allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def compute_text_slices(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Split a batch at text boundaries. Each slice exceeds `slice_bytes` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = (np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1).tolist()
    return list(map(slice, [0, *boundaries], [*boundaries, len(texts)]))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` slice by slice as a scalar Arrow UDF. Nulls are passed as empty strings."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[text_slice])
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return F.arrow_udf(compute_batch, return_type)(text_or_empty(text))


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary).astype(np.int32)
