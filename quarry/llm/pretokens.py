"""Splitting text into the pieces that byte-level BPE encodes one by one.

The split is the one of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

worked out for a whole text at once from the classes of its characters: runs
of letters, of digits, of white space and of other characters.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE = "\t\n\x0b\x0c\r \x85\xa0                　"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8
    )
    table[[ord(c) for c in WHITE]] = SPACE
    return table


def piece_starts(text: str) -> np.ndarray:
    """Offsets, in characters, at which the pieces of ``text`` begin."""
    if not text:
        return np.zeros(0, np.int64)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = character_classes()[points]
    starts = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1))
    begins = np.zeros(len(points), bool)
    begins[starts] = True
    # The last white character before a word starts a piece; a plain space takes the word with it.
    words = starts[kind[starts] != SPACE]
    after_white = words[(words > 0) & (kind[words - 1] == SPACE)]
    begins[after_white - 1] = True
    begins[after_white[points[after_white - 1] == ord(" ")]] = False
    if "'" in text:
        for i in np.flatnonzero(points == ord("'")).tolist():
            if begins[i] and i + 1 < len(points) and kind[i + 1] == LETTER:
                ending = next((c for c in CONTRACTIONS if text.startswith(c, i + 1)), None)
                if ending:
                    begins[i + 1] = False
                    end = i + 1 + len(ending)
                    if end < len(points) and kind[end] == LETTER:
                        begins[end] = True
    return np.flatnonzero(begins)


def byte_starts(text: str) -> np.ndarray:
    """Like :func:`piece_starts`, in bytes of the UTF-8 text."""
    starts = piece_starts(text)
    if text.isascii():
        return starts
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    return (np.cumsum(width) - width)[starts]


def pieces(text: str) -> list[str]:
    """The pieces of ``text``, in order; joined they give the text again."""
    starts = piece_starts(text).tolist()
    return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
