r"""Vectorised pre-tokenization: split batches of texts into words for byte-level BPE.

Words are the matches of the byte-level vocabularies' pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

further split at any character boundary whose adjacent byte pair appears in no token. No merge can
cross such a boundary, so token ids are unchanged, while rare and long words break down into common
short ones.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


class PreTokenizer:
    """Splits texts into words for the vocabulary given by `tokens`."""

    def __init__(self, tokens: Iterable[bytes]):
        self._classes = _build_character_classes()
        byte_pairs = set(chain.from_iterable(map(pairwise, tokens)))
        self._is_seam = np.ones(1 << 16, bool)
        self._is_seam[[left << 8 | right for left, right in byte_pairs]] = False

    @property
    def spaces(self) -> str:
        """All characters classified as whitespace."""
        return "".join(map(chr, np.flatnonzero(self._classes == _SPACE)))

    def split(self, texts: Sequence[str]) -> pa.ListArray:
        """Split each text into words, sharing one buffer to avoid a Python object per word."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        # Append a sentinel so the end of the last word needs no special case.
        data = np.frombuffer(joined.encode() + b"\0", np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        can_split = self._is_seam.take(np.roll(data, 1).astype(np.uint16) << 8 | data)
        starts = np.flatnonzero(
            self._match_starts(joined, text_offsets) | can_split.take(char_offsets)
        )

        offsets = char_offsets.take(starts).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), words)

    def _match_starts(self, joined: str, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pattern match starts: one entry per character, plus one for the end."""
        code_points = _to_code_points(joined)
        classes = self._classes.take(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[text_offsets] = True
        starts = is_text_start.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. If it is a plain space, it becomes
        # the word's prefix.
        is_space = classes == _SPACE
        precedes_word = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        starts[:-2] |= precedes_word
        starts[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

        for start, end in map(re.Match.span, _CONTRACTION.finditer(joined)):
            if starts[start] and not (
                is_text_start[start + 1] or is_text_start[end - 1]
            ):
                starts[start + 1], starts[end] = False, True
        return starts


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Python and the tokenizer libraries use different Unicode versions, so letters, digits and
    whitespace are classified with the library's regex engine.
    """
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CLASSES.items():
        members = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars)
        classes[_to_code_points(members)] = char_class
    return classes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
