"""Hash words and word shingles, ignoring case and punctuation."""

from functools import cache

import numpy as np

from keyrelay.llm.characters import BLOCK_CHARACTERS, SPACE, normalise_characters, mix32

_WORD_CATEGORIES = "LMN"
_HASH_BASE = 0x01000193


class Words:
    """The alphanumeric words of a text, with their 32-bit ``hashes``, ``starts`` and ``ends``."""

    def __init__(self, text: str):
        self._text = text
        blocks, offset = [], 0
        while offset < len(text) or not blocks:
            codes = normalise_characters(
                text[offset : offset + BLOCK_CHARACTERS], _WORD_CATEGORIES
            )
            if offset + len(codes) < len(text):
                # End the block at its last space to avoid splitting a word.
                codes = codes[: len(codes) - (codes[::-1] == SPACE).argmax()]
            hashes, starts, ends = _hash_words(codes)
            blocks.append((hashes, starts + offset, ends + offset))
            offset += len(codes)
        self.hashes, self.starts, self.ends = map(np.concatenate, zip(*blocks))

    def spell(self, start: int, count: int) -> bytes:
        """Return a key for a word span. Keys are equal if and only if the normalised words are."""
        codes = normalise_characters(
            self._text[self.starts[start] : self.ends[start + count - 1]],
            _WORD_CATEGORIES,
        )
        in_word = codes != SPACE
        return codes[in_word | np.append(False, in_word[:-1])].tobytes()


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash every window of ``shingle_size`` consecutive word hashes."""
    num_shingles = max(0, len(word_hashes) - shingle_size + 1)
    hashes = word_hashes[:num_shingles]
    for shift in range(1, shingle_size):
        hashes = (
            hashes * np.uint32(_HASH_BASE) + word_hashes[shift : shift + num_shingles]
        )
    return mix32(hashes)


def _hash_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's polynomial hash, start offset and end offset.

    The hash sums ``code * base ** position``, rescaled as if the word started at position 0.
    """
    in_word = np.zeros(len(codes) + 2, bool)
    in_word[1:-1] = codes != SPACE
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    terms = (codes - np.uint32(SPACE)) * _powers(_HASH_BASE)[: len(codes)]
    sums = np.add.reduceat(terms, starts, dtype=np.uint32)
    return mix32(sums * _powers(pow(_HASH_BASE, -1, 1 << 32))[starts]), starts, ends


@cache
def _powers(base: int) -> np.ndarray:
    return np.full(BLOCK_CHARACTERS, base, np.uint32).cumprod(dtype=np.uint32)
