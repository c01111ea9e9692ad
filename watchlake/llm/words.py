"""Tokenise batches of texts into flat word arrays and hash their n-grams."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` spans words ``bounds[i]:bounds[i + 1]``. For each word, ``codes`` holds its index in
    ``vocabulary`` and ``starts`` holds its byte offset within its text.
    """

    bounds: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase A-Z and split on the ASCII ``separators``, which must include the space."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    joined = b" ".join([b"", *encoded, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    buffers = [
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, b" ")),
    ]
    dict_array = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    bounds = np.searchsorted(starts, text_starts)
    starts = starts - np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(bounds, dict_array.indices.to_numpy(), starts, dict_array.dictionary)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def hash_ngrams(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, ignoring text boundaries."""
    hashes = tokens.astype(np.uint64)
    for offset in range(1, ngram_size):
        hashes *= _GOLDEN_GAMMA
        hashes[:-offset] += tokens[offset:]
    return mix(hashes)


def winnow(hashes: np.ndarray, window_size: int, start_mask: np.ndarray) -> np.ndarray:
    """Return the positions of the minimum hashes of windows starting where ``start_mask`` is true.

    Selection depends only on a window's content, so texts sharing a window share its fingerprint.
    """
    padded = np.append(hashes, np.zeros(window_size, np.uint64))
    min_offsets = np.lib.stride_tricks.sliding_window_view(padded, window_size)[
        :-1
    ].argmin(axis=1)
    selected = np.zeros(len(hashes), bool)
    selected[np.flatnonzero(start_mask) + min_offsets[start_mask]] = True
    return np.flatnonzero(selected)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
