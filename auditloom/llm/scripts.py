"""Unicode script ranges and tokenization of text into single-script words."""

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditloom.llm import arrays

# Unicode blocks of the major scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ("None", "Other", *SCRIPT_RANGES)

# Lookup table flag that distinguishes letters from vowel signs and other marks of the same script.
LETTER = 0x80


def script_table() -> np.ndarray:
    """Map each code point to its index in :data:`SCRIPTS`, with :data:`LETTER` set for letters."""
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    table = is_letter * np.uint8(SCRIPTS.index("Other"))
    for script, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            code_points = range(first, last + 1)
            letters_and_marks = [
                cp for cp in code_points if unicodedata.category(chr(cp))[0] in "LM"
            ]
            table[letters_and_marks] = SCRIPTS.index(script)
    return table | is_letter * np.uint8(LETTER)


class ScriptWords:
    """Texts tokenized into lowercase words, with the script and length of each distinct word."""

    def __init__(self, texts: pa.Array, table: np.ndarray):
        # Arrow lowercases code points one-to-one, so the original text offsets remain valid.
        lowered = arrays.flatten(pc.utf8_lower(texts))[0].tobytes().decode()
        code_points = np.frombuffer(lowered.encode("utf-32-le"), np.uint32)
        self.text_starts = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self.words = arrays.split_by_class(
            code_points, table.take(code_points) & (LETTER - 1), self.text_starts
        )

        data, offsets = arrays.flatten(self.words.spellings)
        self._points = data.view(np.uint32)
        self._offsets = offsets // 4
        entries = table.take(self._points)
        self.scripts = entries[self._offsets[:-1]] & (LETTER - 1)
        self.lengths = np.diff(self._offsets)
        self.letters = np.diff(
            arrays.lengths_to_offsets(entries >= LETTER)[self._offsets]
        )

    def ngrams(
        self, max_order: int, bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and hash buckets of space-padded character n-grams for each order."""
        word_boundaries = np.concatenate([self._offsets[:-1], self._offsets[1:]])
        padded = (
            np.insert(self._points, word_boundaries, ord(" ")) * arrays.HASH_MULTIPLIER
        )
        word_indices = arrays.parent_indices(
            arrays.lengths_to_offsets(self.lengths + 2)
        )
        for order in range(1, max_order + 1):
            positions, hashes = arrays.hash_ngrams(padded, word_indices, order)
            yield word_indices[positions], (hashes >> (64 - bits)).view(np.int64)
