"""Vectorised word tokenisation and n-gram hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all, replace

# Word character classes: non-whitespace; letters, digits and any non-ASCII character; letters only.
NOT_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
LETTER = r"[\p{L}\p{M}]"

# The increment and the two multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(text: Column | str, char_class: str = NOT_SPACE) -> Column:
    """Split text into maximal runs of ``char_class``. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"{char_class}++"), 0)


def count_words(text: Column | str) -> Column:
    """Count the whitespace-delimited words in a text."""
    return F.size(split_words(text)).cast("bigint")


def split_letters(text: Column | str) -> Column:
    """Split text into lowercased runs of letters, consistent with ``letter_words``."""
    return split_words(lower(replace(text, lit("İ"), lit("i"))), LETTER)


def byte_class(char_class: str) -> Callable[[bytes], np.ndarray]:
    """Build a function that returns a boolean mask of the bytes matching ``char_class``."""
    table = bytes(
        re.fullmatch(char_class, chr(value)) is not None for value in range(256)
    )
    return lambda data: np.frombuffer(data.translate(table), dtype=bool)


_is_not_space = byte_class(NOT_SPACE)
_is_alphanumeric = byte_class(ALPHANUMERIC)
_is_ascii_letter = byte_class("[a-z]")
_is_non_ascii = byte_class(r"[\x80-\xFF]")
_is_continuation_byte = byte_class(r"[\x80-\xBF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each hash in ``left`` with ``right`` into an order-sensitive hash."""
    return mix64(left * _GOLDEN_GAMMA + np.asarray(right).astype(np.uint64, copy=False))


def group_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given contiguous group sizes."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - group_offsets(counts)[groups]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    lengths = ends - starts
    span_idx, chunk_idx = group_positions((lengths + 7) // 8)
    offsets = starts[span_idx] + 8 * chunk_idx
    excess_bits = (8 * np.maximum(offsets + 8 - ends[span_idx], 0)).astype(np.uint64)
    chunks = (
        np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))[offsets]
        << excess_bits
    )
    chunk_hashes = mix64(chunks + chunk_idx.astype(np.uint64) * _GOLDEN_GAMMA)
    return hash_pairs(
        np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_idx == 0)), lengths
    )


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    ``data`` holds the texts, each followed by a line feed, and text ``t`` begins at byte
    ``origins[t]``. Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``rows[i]``.
    """

    def __init__(
        self, texts: Sequence[bytes], is_word_byte: Callable[[bytes], np.ndarray]
    ) -> None:
        self.data = b"\n".join([*texts, b""])
        self.origins = group_offsets([len(text) + 1 for text in texts])
        boundaries = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, self.origins))
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self._hashes = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        if self._hashes is None:
            self._hashes = hash_spans(self.data, self.starts, self.ends)
        return self._hashes

    def windows(self, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words within a text."""
        hashes = hash_pairs(self.hashes, seed) if seed else self.hashes
        width = 1
        while width < length:
            step = min(width, length - width)
            hashes = hash_pairs(hashes[:-step], hashes[step:])
            width = width + step
        first_idx = np.flatnonzero(self.rows[: len(hashes)] == self.rows[length - 1 :])
        return first_idx, hashes[first_idx]

    def covered(self, first_idx: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a mask of the words covered by any of the given n-grams."""
        size = len(self) + 1
        deltas = np.bincount(first_idx, minlength=size) - np.bincount(
            first_idx + lengths, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def repeated(self, length: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that repeats within the same text."""
        first_idx, hashes = self.windows(length)
        keys = hash_pairs(hashes, self.rows[first_idx])
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return self.covered(first_idx[counts[inverse] > 1], length)

    def stretches(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word of each contiguous run in sorted ``indices``, per text."""
        is_boundary = np.ones(len(indices) + 1, dtype=bool)
        is_boundary[1:-1] = (np.diff(indices) > 1) | (np.diff(self.rows[indices]) > 0)
        return indices[is_boundary[:-1]], indices[is_boundary[1:]]

    def quote(self, first_idx: np.ndarray, last_idx: np.ndarray) -> list[bytes]:
        """Extract the text of each inclusive word range."""
        ranges = zip(
            self.starts[first_idx].tolist(), self.ends[last_idx].tolist(), strict=True
        )
        return [self.data[start:end] for start, end in ranges]

    def locate(
        self, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the ``start`` and ``end`` character offsets of each word range within its text."""
        continuation_offsets = np.flatnonzero(_is_continuation_byte(self.data))
        offsets = np.stack(
            [
                self.origins[self.rows[first_idx]],
                self.starts[first_idx],
                self.ends[last_idx],
            ]
        )
        origin, start, end = offsets - np.searchsorted(continuation_offsets, offsets)
        return {"start": start - origin, "end": end - origin}

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words and each word's index into that vocabulary."""
        unique_hashes, token_ids = np.unique(self.hashes, return_inverse=True)
        example_idx = np.empty(len(unique_hashes), dtype=np.int64)
        example_idx[token_ids] = np.arange(len(self))
        return self.quote(example_idx, example_idx), token_ids

    def count_by_text(self, selected: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.rows[selected], minlength=len(self.counts))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.rows, values, len(self.counts))


def whitespace_words(texts: Sequence[bytes]) -> Words:
    """Tokenise texts on whitespace."""
    return Words(texts, _is_not_space)


def alphanumeric_words(texts: Sequence[bytes]) -> Words:
    """Tokenise texts into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    return Words([text.lower() for text in texts], _is_alphanumeric)


def letter_words(texts: Sequence[bytes]) -> Words:
    """Tokenise texts into lowercased runs of Unicode letters."""
    # Only the dotted capital I gains a character when lowercased, which would shift later offsets.
    lowered = [
        text.decode(errors="replace").replace("İ", "i").lower().encode()
        for text in texts
    ]
    return Words(lowered, _letter_byte_mask)


def _letter_byte_mask(data: bytes) -> np.ndarray:
    mask = _is_ascii_letter(data).copy()
    non_ascii = _is_non_ascii(data)
    characters = np.frombuffer(data, np.uint8)[non_ascii].tobytes().decode()
    codes = np.frombuffer(characters.encode("utf-32-le"), np.uint32)
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    is_letter = np.array(
        [unicodedata.category(chr(code))[0] in "LM" for code in unique_codes], bool
    )
    mask[non_ascii] = np.repeat(
        is_letter[inverse], 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    return mask
