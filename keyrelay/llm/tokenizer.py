"""Encode text with a ``tokenizers`` file, caching the token ids of each distinct word.

Byte-level BPE tokenizers split text into pre-tokens that never cross the start of a word, and
encode each one independently. A text's token ids are therefore the concatenation of its words' ids,
and most words are cache hits. Other tokenizers fall back to encoding whole texts.
"""

import os
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keyrelay.llm.tasks import binary_array, bytes_and_offsets

# The dtype of token ids in arrays and binary columns.
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 12 << 20
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
# Edge cases used to detect tokenizers that are incompatible with word-by-word encoding.
_PROBE_TEXT = "It's  a Test,\n\n isn't\tit?\nYes: 12 naïve ΟΔΟΣ e\u0301.\r\n'll end.\nNow \u00a0 日本!! "

_SPACE = 1
_STOP = 2
_LETTER = 4
_LATIN_TAIL = 8
_WIDE_SPACE_LEAD = 16
_BYTES_BY_CLASS = {
    _SPACE: string.whitespace.encode(),
    # Punctuation, excluding characters used in special tokens.
    _STOP: string.punctuation.encode().translate(None, b"<>|[]_/"),
    _LETTER: string.ascii_letters.encode(),
    # In UTF-8, an accented Latin letter is 0xC3 followed by one of these continuation bytes.
    _LATIN_TAIL: bytes(
        letter.encode()[1] for letter in _LATIN_LETTERS if letter >= "À"
    ),
    # The second-to-last byte of every non-ASCII whitespace character.
    _WIDE_SPACE_LEAD: b"\x80\x81\x9a\xc2",
}
_BYTE_CLASSES = bytes(
    sum(flag for flag, members in _BYTES_BY_CLASS.items() if byte in members)
    for byte in range(256)
)


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer definition so that it can be serialised with the tasks that use it.

    ``directory`` defaults to the environment variable TOKENIZER_DIR.
    """
    return (Path(directory or os.environ["TOKENIZER_DIR"]) / filename).read_text(
        "utf-8"
    )


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> "Encoder":
    """Return this worker's encoder, reusing its word cache across tasks."""
    return Encoder(definition)


class Encoder:
    """Produces the ids of ``Tokenizer.encode`` with no added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._model = self.tokenizer.model
        self._known = _WordCache(self._encode_word)
        self._spelling = [self._pre_token(chr(code)) for code in range(0x100)]

        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [
                _PROBE_TEXT,
                _LATIN_LETTERS,
                *(f"a {token.content} b" for token in added_tokens),
            ]
        )
        probe_ids, _ = self._encode_by_word(pa.array([probe]))
        pre_tokenizer = self.tokenizer.pre_tokenizer
        splits_on_space = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("a b")) == 2
        )
        self.splits_at_words = (
            splits_on_space and probe_ids.tobytes() == self.encode_one(probe)
        )

    def encode_one(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``eos_id`` to each text if set."""
        if self.splits_at_words:
            ids, offsets = self._encode_by_word(texts)
        else:
            encoded_texts = [
                self.encode_one(text) for text in texts.cast(pa.string()).to_pylist()
            ]
            ids, offsets = ids_and_offsets(pa.array(encoded_texts, pa.large_binary()))
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = bytes_and_offsets(texts)
        is_boundary = np.append(word_starts(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        encoded = self._known.ids_of(words.dictionary).cast(pa.large_binary())
        ids, word_offsets = ids_and_offsets(encoded.take(words.indices))
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_word(self, word: str) -> bytes:
        if not _PLAIN_WORD.fullmatch(word):
            return self.encode_one(word)
        # A run of Latin letters is one pre-token, so it can go straight to the BPE model.
        tokens = self._model.tokenize(word.translate(self._spelling))
        return array("I", [token.id for token in tokens]).tobytes()

    def _pre_token(self, text: str) -> str:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer is None:
            return text
        return "".join(
            piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a pre-token regardless of the wider context.

    These are whitespace after non-whitespace, punctuation after a letter, and a letter after a
    single newline.
    """
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_space, is_punct, is_letter, is_latin_tail, is_space_lead = (
        classes & flag != 0 for flag in _BYTES_BY_CLASS
    )
    ends_space = is_space.copy()
    ends_letter = is_letter.copy()
    ends_space[1:] |= is_space_lead[:-1] & (data[1:] >= 0x80)
    ends_letter[1:] |= (data[:-1] == 0xC3) & is_latin_tail[1:]
    starts = np.zeros(len(data), bool)
    starts[1:] = (is_space[1:] & ~ends_space[:-1]) | (is_punct[1:] & ends_letter[:-1])
    starts[1:] |= (
        starts[:-1] & (data[:-1] == ord("\n")) & (is_letter[1:] | (data[1:] == 0xC3))
    )
    return starts


class _WordCache:
    """LRU cache of token ids by word, most recent first, using a quarter of a dict's memory."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode
        self._words = self._ids = pa.array([], pa.binary())

    def ids_of(self, unique_words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._words, unique_words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_words)), hit_indices)
        new_ids = map(
            self._encode,
            unique_words.take(miss_indices).cast(pa.string()).to_numpy(False),
        )
        id_chunks = self._ids.filter(indices.is_valid()), pa.array(new_ids, pa.binary())
        ids = pa.concat_arrays(id_chunks).take(
            np.concatenate([hit_indices, miss_indices]).argsort()
        )

        self._words = pa.concat_arrays(
            [unique_words, self._words.filter(indices.is_null())]
        )
        self._ids = pa.concat_arrays([ids, self._ids.filter(indices.is_null())])
        capacity = (
            len(self._words)
            * _CACHE_BYTES
            // (1 + self._words.nbytes + self._ids.nbytes)
        )
        self._words, self._ids = self._words[:capacity], self._ids[:capacity]
        return ids


def ids_and_offsets(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat token ids and per-element offsets."""
    data, offsets = bytes_and_offsets(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize
