"""Normalise text to arrays of lowercase code points, replacing non-word characters with spaces."""

import unicodedata
from functools import cache

import numpy as np

SPACE = ord(" ")

# Long texts are processed in blocks of this many characters.
BLOCK_CHARACTERS = 1 << 18

# Unicode has no letters or digits beyond its first four planes.
_CODE_POINTS = 0x40000


def normalise_characters(text: str, categories: str) -> np.ndarray:
    """Return one lowercase code point per character.

    Characters whose major Unicode category is not in ``categories`` map to ``SPACE``.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return _normalisation_table(categories).take(code_points, mode="clip")


def mix32(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 32-bit hash mixer that diffuses input bits across the output."""
    values = values * np.uint32(0x9E3779B1)
    values ^= values >> 15
    values *= np.uint32(0x85EBCA6B)
    return values


@cache
def _normalisation_table(categories: str) -> np.ndarray:
    normalised = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in map(chr, range(_CODE_POINTS))
    )
    return np.fromiter(normalised, np.uint32)
