"""Flat-array representations of the bytes and tokens in a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from firmatlas.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_64,
    as_byte_strings,
    flag_run_starts,
    mix,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    sliding_uint64,
)

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Translation tables that map every separator byte to a space; the LOWER variants also lowercase A-Z.
WHITE_SPACE_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
WHITE_SPACE_LOWER_TABLE = WHITE_SPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = bytes.maketrans(
    _PUNCTUATION, b" " * len(_PUNCTUATION)
).lower()


@dataclass(frozen=True)
class Texts:
    """Byte strings stored as one contiguous buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string."""
        lengths = self.lengths
        chunk_counts = (lengths + 7) // 8
        chunk_idx = concat_ranges(0, chunk_counts)
        chunks = sliding_uint64(self.data)[
            np.repeat(self.offsets[:-1], chunk_counts) + 8 * chunk_idx
        ]
        chunks &= LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths, chunk_counts) - 8 * chunk_idx, 8)
        ]
        return mix(
            segment_sums(mix(chunks ^ mix(chunk_idx)), lengths_to_offsets(chunk_counts))
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )


@dataclass(frozen=True)
class Words:
    """The tokens in a batch of texts, dictionary-encoded against a batch-local vocabulary."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize a column, splitting on the bytes that ``translation_table`` maps to spaces."""
        texts = Texts.of(column)
        data = np.frombuffer(
            texts.data.tobytes().translate(translation_table), np.uint8
        )
        return cls.from_runs(data, data != SPACE, texts.offsets)

    @classmethod
    def from_runs(
        cls, characters: np.ndarray, char_classes: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Tokenize each text into runs of characters of the same class. Class 0 marks separators."""
        is_boundary = np.append(flag_run_starts(char_classes), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(char_classes[boundaries[:-1]])
        encoded = (
            as_byte_strings(characters, boundaries).take(token_runs).dictionary_encode()
        )
        starts = boundaries[token_runs]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)
