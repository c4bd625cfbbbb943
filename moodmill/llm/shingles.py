"""Compute the set of word shingles (n-grams) of each text as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.llm.arrays import (
    to_byte_buffer,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    salt,
    mix64,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a ragged array of values and offsets.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `width` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    word_hashes, word_offsets = _word_hashes(texts)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    window_sums = sum(padded[i : i + starts[-1]] * salt(i) for i in range(width))
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return _distinct_in_rows(
        mix64(window_sums[concat_ranges(starts[:-1], shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # Join first to force a copy: Arrow's `ascii_lower` misreads a slice that was cast from large strings.
    content, offsets = to_byte_buffer(
        pc.ascii_lower(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))
    )
    in_word = (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    stops = boundaries[1::2]
    return hash_spans(content, starts, stops - starts), np.searchsorted(starts, offsets)


def _distinct_in_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[offsets] = False
    return values[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )
