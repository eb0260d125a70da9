"""Ragged arrays: variable-length rows stored in one flat array, for vectorized processing of text batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


@dataclass(frozen=True, eq=False)
class Ragged:
    """Row `i` is `values[offsets[i]:offsets[i + 1]]`. The offsets start at 0 and end at `len(values)`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]]) -> "Ragged":
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), np.int32), list(map(len, rows))
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged array of bytes from an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array, treating null lists as empty."""
        return cls.of_lengths(
            list_array.flatten().to_numpy(),
            list_array.value_lengths().fill_null(0).to_numpy(),
        )

    @classmethod
    def stack(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls.of_lengths(
            np.concatenate([array.values for array in arrays]), lengths
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        offsets = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return Ragged(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate consecutive rows, so that output row `i` holds input rows `bounds[i]:bounds[i + 1]`."""
        return Ragged(self.values, self.offsets[bounds])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
