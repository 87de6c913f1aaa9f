"""Vectorized word splitting for batches of UTF-8 encoded text."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from marginloom.llm.columns import to_binary_array, flatten_bytes, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_ASCII_LOWER = bytes(range(256)).lower()


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous buffer. Text ``i`` is ``content[offsets[i]:offsets[i + 1]]``."""

    content: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow array, replacing nulls with empty text and each invalid UTF-8 byte with ``?``."""
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            texts = pa.array(
                [
                    text.decode(errors="surrogateescape").encode(errors="replace")
                    for text in raw
                ]
            )
        content, offsets = flatten_bytes(texts)
        return cls(content.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.content.translate(table), np.uint8)

    def is_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask indicating which bytes are in ``byte_values``."""
        return self.translate(bytes(byte in byte_values for byte in range(256))).view(
            bool
        )

    def split(self, separators: bytes = WHITE_SPACE) -> "Words":
        """Split each text into words, defined as maximal runs of non-separator bytes."""
        is_separator = self.is_among(separators)
        is_boundary = np.ones(len(is_separator) + 1, bool)
        is_boundary[1:-1] = is_separator[1:] | is_separator[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
        ends = np.flatnonzero(is_boundary[1:] & ~is_separator) + 1
        return Words(
            self, separators, starts, ends, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in ``texts``. Text ``i`` contains the words at indices ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def spellings(self, lower: bool = False) -> pa.Array:
        """Return the words as a binary array, lowercasing ASCII letters if ``lower`` is set."""
        content = self.texts.content.translate(
            _ASCII_LOWER if lower else None, self.separators
        )
        return to_binary_array(content, lengths_to_offsets(self.ends - self.starts))

    def encode(self, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary of distinct words."""
        encoded = self.spellings(lower).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def compute_histograms(
    row_indices: np.ndarray, bin_indices: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Count the occurrences of each (row, bin) pair."""
    return np.bincount(
        row_indices * shape[1] + bin_indices, minlength=shape[0] * shape[1]
    ).reshape(shape)
