"""Vectorised word tokenization for any writing system. A word is a run of letters from one script."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from loanloom.llm.words import lengths_to_offsets

# Inclusive code point ranges of each script's Unicode blocks. All remaining letters are grouped under "Other".
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1D00, 0x1DBF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x870, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Thaana": [(0x780, 0x7BF)],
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
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
SCRIPTS = ("Other", *SCRIPT_RANGES)

_NO_LETTER = -1
_MARK = -2
# Exclusive upper bounds: the first for letters, the second for cased characters and combining marks used in words.
_LETTER_CODE_POINT_LIMIT = 0x40000
_ALPHABET_CODE_POINT_LIMIT = 0x20000


@dataclass(frozen=True)
class ScriptWords:
    """The words of a batch of texts, in order. ``starts`` and ``lengths`` are in code points within each text.

    ``kinds`` holds each word's id in a vocabulary of distinct lowercased words. For that vocabulary, ``spellings``
    holds the concatenated code points, ``spelling_lengths`` the lengths and ``scripts`` the indices into ``SCRIPTS``.
    """

    per_text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    kinds: np.ndarray
    spellings: np.ndarray
    spelling_lengths: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "ScriptWords":
        """Split ``texts`` into words.

        Combining marks attach to the preceding letter. Nulls produce no words, and invalid UTF-8 acts as a separator.
        """
        decoded = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), dtype=np.uint32
        )
        script_table, lower_table = _build_lookup_tables()
        script_ids = _forward_fill_mark_scripts(
            script_table.take(code_points, mode="clip")
        )
        boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
        is_word = script_ids[boundaries[:-1]] != _NO_LETTER
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]

        word_ids, spellings, spelling_lengths = _deduplicate_runs(
            lower_table[code_points[script_ids != _NO_LETTER]], lengths
        )
        scripts = np.zeros(len(spelling_lengths), dtype=np.int64)
        scripts[word_ids] = script_ids[starts]
        text_starts = (
            lengths_to_offsets(
                np.array([len(text) + 1 for text in decoded], dtype=np.int64)
            )
            + 1
        )
        word_counts = np.diff(np.searchsorted(starts, text_starts))
        relative_starts = starts - np.repeat(text_starts[:-1], word_counts)
        return cls(
            word_counts,
            relative_starts,
            lengths,
            word_ids,
            spellings,
            spelling_lengths,
            scripts,
        )


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the tables that map each code point to its script id and its lowercase form."""
    lower_table = np.arange(_LETTER_CODE_POINT_LIMIT + 1, dtype=np.uint32)
    script_table = np.zeros(len(lower_table), dtype=np.int8)
    for name, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            script_table[first : last + 1] = SCRIPTS.index(name)
    script_table[~np.char.isalpha(lower_table.view("U1"))] = _NO_LETTER
    characters = list(map(chr, range(_ALPHABET_CODE_POINT_LIMIT)))
    script_table[
        [
            ord(character)
            for character in characters
            if unicodedata.category(character)[0] == "M"
        ]
    ] = _MARK
    lower_table[:_ALPHABET_CODE_POINT_LIMIT] = [
        ord(character.lower()[0]) for character in characters
    ]
    return script_table, lower_table


def _forward_fill_mark_scripts(script_ids: np.ndarray) -> np.ndarray:
    """Assign each run of combining marks the script of the preceding character, in place."""
    marks = np.flatnonzero(script_ids == _MARK)
    script_ids[marks] = script_ids[
        np.maximum.accumulate(np.where(script_ids[marks - 1] == _MARK, 0, marks - 1))
    ]
    return script_ids


def _deduplicate_runs(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the runs, returning each run's index and the distinct runs' code points and lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), buffers
    ).dictionary_encode()
    _, byte_offsets, data = encoded.dictionary.buffers()
    offsets = (
        np.frombuffer(byte_offsets, np.int64, len(encoded.dictionary) + 1)
        // code_points.itemsize
    )
    return (
        encoded.indices.to_numpy(),
        np.frombuffer(data, code_points.dtype, offsets[-1]),
        np.diff(offsets),
    )
