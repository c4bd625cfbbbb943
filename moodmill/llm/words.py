"""Vectorised word tokenization and character n-gram features for the trained models."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    hash_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    salt,
    mix64,
)

# Inclusive Unicode code point ranges per script. All other letters share one fallback script.
SCRIPT_RANGES = {
    "latin": [
        (0x41, 0x2FF),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "oriya": [(0xB00, 0xB7F)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "sinhala": [(0xD80, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "lao": [(0xE80, 0xEFF)],
    "tibetan": [(0xF00, 0xFFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids start at 1; 0 is reserved for non-letters.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

_MARK = 255
_LETTERS_END = 0x33480
_WORD_BOUNDARY = 1


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. A word is a lowercased run of letters in one script, including combining marks.

    For each occurrence, `ids` holds the index of the distinct word and `starts` its code point position in the text.
    Both are grouped by text via `offsets`. `letters` holds each distinct word's code points, via `letter_offsets`.
    """

    ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        script_table, lowercase_table = _build_lookup_tables()
        padded = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        text_starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        code_points = np.frombuffer(
            (str(to_byte_buffer(padded)[0], "utf-8") + " ").encode("utf-32-le"),
            np.uint32,
        )
        scripts = script_table[code_points]
        if len(marks := np.flatnonzero(scripts == _MARK)):
            scripts[marks] = scripts[
                np.maximum.accumulate(
                    np.where(scripts[marks - 1] == _MARK, 0, marks - 1)
                )
            ]
        run_starts = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        word_runs = np.flatnonzero(scripts[run_starts])
        starts = run_starts[word_runs]
        encoded = to_binary_array(
            lengths_to_offsets(run_starts[word_runs + 1] - starts),
            lowercase_table[code_points[scripts > 0]],
        ).dictionary_encode()
        letters, letter_offsets = to_byte_buffer(encoded.dictionary)
        offsets = np.searchsorted(starts, text_starts)
        starts = (starts - np.repeat(text_starts[:-1] + 1, np.diff(offsets))).astype(
            np.int32
        )
        return cls(
            encoded.indices.to_numpy(),
            starts,
            offsets,
            letters.view(np.uint32),
            letter_offsets // 4,
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each distinct word in code points."""
        return np.diff(self.letter_offsets)

    def scripts(self) -> np.ndarray:
        """Return the script id of each distinct word."""
        return _build_lookup_tables()[0][self.letters[self.letter_offsets[:-1]]]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return hash_spans(
            self.letters.view(np.uint8), 4 * self.letter_offsets[:-1], 4 * self.lengths
        )

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return character n-gram hashes and offsets per distinct word, padded with a boundary marker at each end."""
        lengths = self.lengths
        starts = lengths_to_offsets(lengths + 1)
        padded = np.full(starts[-1] + size, _WORD_BOUNDARY, np.uint64)
        padded[concat_ranges(starts[:-1] + 1, lengths)] = self.letters
        sums = sum(
            padded[position : position + starts[-1] + 1] * salt(position)
            for position in range(size)
        )
        counts = np.maximum(lengths + 3 - size, 0)
        return mix64(sums[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(
            counts
        )

    def stems(self, min_length: int, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return proper-prefix hashes and offsets per distinct word. Hashes are inverted to differ from word hashes."""
        counts = np.maximum(
            np.minimum(self.lengths - 1, max_length) - min_length + 1, 0
        )
        starts = self.letter_offsets[:-1].repeat(counts)
        return ~hash_spans(
            self.letters.view(np.uint8),
            4 * starts,
            4 * concat_ranges(min_length, counts),
        ), lengths_to_offsets(counts)

    def presence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word id) pairs as two parallel arrays."""
        vocab_size = max(1, len(self.lengths))
        pairs = np.sort(
            parent_indices(np.diff(self.offsets)) * np.int64(vocab_size) + self.ids
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], vocab_size)


def features(
    words: Words, ngram_sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature hashes and offsets per distinct word, first for whole words and then for each n-gram size."""
    yield words.hashes(), np.arange(len(words.letter_offsets))
    for size in ngram_sizes:
        yield words.ngrams(size)


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the script id and lowercase lookup tables, indexed by code point."""
    characters = list(map(chr, range(_LETTERS_END)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    blocks = np.full(_LETTERS_END, SCRIPT_COUNT - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            blocks[first : last + 1] = script_id
    scripts = np.zeros(0x110000, np.uint8)
    scripts[:_LETTERS_END] = np.select(
        [categories == "L", categories == "M"], [blocks, np.uint8(_MARK)]
    )
    return scripts, np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
