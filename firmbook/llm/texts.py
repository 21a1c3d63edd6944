"""Process Arrow text batches as flat NumPy arrays, in slices of bounded size.

Individual texts are never split, so a task's memory use is proportional to its longest text.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from firmbook.frames import register_module_by_value
from firmbook.llm.arrays import lengths_to_offsets, find_runs, xxh64

register_module_by_value(__name__)

# Sized so that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256


class Spans(NamedTuple):
    """Ordered byte ranges, such as words. The spans of text `i` are `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


class TextBatch:
    """The UTF-8 bytes of several texts in one array, each terminated by a line feed.

    Text `i` is `data[offsets[i]:offsets[i + 1] - 1]`. Null text is treated as empty.
    """

    def __init__(self, column: pa.Array):
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.offsets = flatten_bytes(terminated)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> Spans:
        """Return word spans, splitting on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
        in_word = (self.data != 32) & (self.data - 9 > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return self._spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return line spans, splitting on line feeds and including empty lines."""
        stops = np.flatnonzero(self.data == 10)
        return self._spans(np.concatenate([[0], stops + 1])[:-1], stops)

    def _spans(self, starts: np.ndarray, stops: np.ndarray) -> Spans:
        return Spans(starts, stops, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans, seed: int = 42) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return xxh64(self.data, spans.starts, spans.stops, seed)

    def codes(self, spans: Spans) -> np.ndarray:
        """Dictionary-encode spans. Two spans share a code if and only if their bytes are equal."""
        values = byte_slices(self.data, spans.starts, spans.stops)
        return values.dictionary_encode().indices.to_numpy()

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return `data[start:stop]` for each range. Ranges must be sorted and non-overlapping."""
    bounds = np.concatenate([[0], np.column_stack([starts, stops]).ravel()])
    return to_binary_array(data, bounds).take(np.arange(1, len(bounds), 2))


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into code points, replacing invalid bytes with U+FFFD."""
    return np.frombuffer(
        data.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32
    )


def _slice_bounds(column: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    sizes = length_fn(column).fill_null(0).to_numpy() + _ROW_BYTES
    return zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit), strict=True)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with under `limit` bytes of text, excluding each one's last row."""
    for batch in batches:
        for start, length in _slice_bounds(batch[column], limit):
            yield batch.slice(start, length)


def sliced_udf(
    function: Callable[..., pa.Array], result_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `function` to input slices sized by the first column."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            function(*(column.slice(start, length) for column in columns))
            for start, length in _slice_bounds(columns[0], limit)
        )

    return arrow_udf(apply, result_type)
