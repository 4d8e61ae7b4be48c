"""Tokenise batches of text into dictionary-encoded arrays, so tasks can use vectorised operations."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate number of bytes a task processes at a time. Rows are never split, so a large row can exceed this.
SLICE_BYTES = 4 << 20

# Byte translation tables applied before splitting. Both lowercase A-Z; the second maps non-alphanumeric ASCII to spaces.
LOWERCASE_TABLE = bytes(range(256)).lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a text batch. Text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as (text index, word code, count) arrays, ordered by text."""
        packed_keys, counts = np.unique(
            self.owners() << 32 | self.codes, return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `SLICE_BYTES` in their `text` column."""
    for batch in batches:
        yield from slice_by_bytes(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )


def slice_by_bytes(
    batch: pa.RecordBatch, row_bytes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(row_bytes)[:-1] // SLICE_BYTES)
    ):
        yield batch.slice(start, end - start)


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of a string array. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_array(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from data and offsets buffers. The inverse of `strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.Array, translation_table: bytes | None = None) -> Words:
    """Apply an optional byte translation table, then split on ASCII whitespace. Null texts have no words."""
    data, offsets = strings_to_buffers(texts)
    tokens = pc.ascii_split_whitespace(
        buffers_to_array(data.tobytes().translate(translation_table), offsets)
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(pa.array(is_word)).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram, indexed by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.full(num_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
