"""Hashed words and word n-grams of an Arrow batch of texts, computed inside tasks without a loop over words."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text handled at once. The arrays made from it are about twenty times as large.
CHUNK_BYTES = 1 << 21

WHITE_SPACE = string.whitespace
NON_WORD = string.whitespace + string.punctuation

_LANE_BYTES = 8
_LONG_WORD_BYTES = 4 * _LANE_BYTES
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of one hashed item followed by another."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second + np.uint64(1))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of all runs, one run after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value in the sorted ``keys``, or ``len(keys)`` if it is absent."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64)
    found = np.searchsorted(keys, wanted)
    return np.where(keys[np.minimum(found, len(keys) - 1)] == wanted, found, len(keys))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Runs of whole texts of about ``chunk_bytes`` each, so that memory does not follow the batch size."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    firsts = np.unique(starts // chunk_bytes, return_index=True)[1].tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def iter_row_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their ``text`` column. Memory that a chunk freed goes back to the system."""
    for batch in batches:
        for rows in iter_text_chunks(batch["text"], chunk_bytes):
            yield batch[rows]
            pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """The words of several texts, in order: runs of bytes between separators. Null has no words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = True, separators: str = WHITE_SPACE
    ) -> "Words":
        """Split at ``separators``, ASCII characters that include the space. ``lower`` applies to A-Z only."""
        encoded = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
        joined = b" ".join([b"", *encoded, b" " * _LANE_BYTES])
        data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
        blank = np.frombuffer(
            joined.translate(bytes(chr(byte) in separators for byte in range(256))),
            dtype=bool,
        )
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        starts, ends = edges[0::2].copy(), edges[1::2]
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], dtype=np.int64)
        )
        return cls(
            data, starts, ends - starts, np.diff(np.searchsorted(starts, text_starts))
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Words are read eight bytes at a time; the few long ones go to XXH3."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, dtype="<u8", buffer=self.data, strides=1
        )
        first = lanes[self.starts] & _LANE_MASKS[np.minimum(self.lengths, _LANE_BYTES)]
        hashes = combine_hashes(self.lengths.astype(np.uint64), first)
        longer = np.flatnonzero(self.lengths > _LANE_BYTES)
        for done in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
            left = self.lengths[longer] - done
            lane = (
                lanes[self.starts[longer] + done]
                & _LANE_MASKS[np.minimum(left, _LANE_BYTES)]
            )
            hashes[longer] = combine_hashes(hashes[longer], lane)
            longer = longer[left > _LANE_BYTES]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] :][: self.lengths[word]]
            )
        return hashes

    def previous(self, values: np.ndarray, at_start: int = 0) -> np.ndarray:
        """Given a value for each word, that of the word before it, or ``at_start`` for a text's first word."""
        before = np.roll(values, 1)
        before[lengths_to_offsets(self.per_text)[:-1][self.per_text > 0]] = at_start
        return before

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Per text, the sorted distinct hashes of its runs of ``size`` words. A shorter text is one run."""
        offsets = lengths_to_offsets(self.per_text)
        sets = [self.hashes[:0]] * len(self.per_text)
        runs = self.hashes
        for length in range(1, size):
            for text in np.flatnonzero(self.per_text == length):
                sets[text] = runs[offsets[text] : offsets[text] + 1]
            runs = combine_hashes(runs[:-1], self.hashes[length:])
        for text in np.flatnonzero(self.per_text >= size):
            ordered = np.sort(runs[offsets[text] : offsets[text + 1] - size + 1])
            sets[text] = ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
        return sets
