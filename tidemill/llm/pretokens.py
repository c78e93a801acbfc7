"""Split text into pre-tokens, which a tokenizer encodes independently, and build hash tables keyed by them."""

import re
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemill.functions.matrices import ArrowColumn, to_numpy
from tidemill.llm.arrays import byte_view, sliding_uint64, from_bytes, mix64

KEY_WORDS = 3
MAX_KEY_BYTES = 8 * KEY_WORDS - 1

_SPACE, _PUNCTUATION = 1, 2
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class PreTokens(NamedTuple):
    """Dictionary-encoded texts: ``distinct`` pre-tokens, a ``sequence`` of their indices, and per-text ``offsets`` into it."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


def _split_at(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> PreTokens:
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = from_bytes(data, boundaries).dictionary_encode()
    return PreTokens(
        encoded.dictionary,
        to_numpy(encoded.indices),
        np.searchsorted(boundaries, offsets),
    )


def whole_texts(texts: ArrowColumn) -> PreTokens:
    """Treat each non-empty text as a single pre-token, which is safe for any tokenizer."""
    data, offsets = byte_view(texts)
    return _split_at(data, offsets, np.zeros(len(data) + 1, bool))


class ByteLevelSplitter:
    """Split text where the byte-level BPE regex is guaranteed to split, based on the two preceding bytes.

    Splits occur before ASCII whitespace that follows a visible character, and before ASCII punctuation
    that follows a letter or digit, but never inside or adjacent to an added token. The tokenizer
    applies any remaining splits when it encodes each pre-token.
    """

    def __init__(self, added_tokens: Sequence[str]):
        self._added = [re.compile(re.escape(token.encode())) for token in added_tokens]
        self._kind = np.zeros(256, np.uint8)
        self._kind[list(b" \t\n\v\f\r")] = _SPACE
        self._kind[[code for code in range(0x21, 0x7F) if not chr(code).isalnum()]] = (
            _PUNCTUATION
        )
        self._cuts_before = np.full((256, 256), _SPACE, np.uint8)
        for character in map(chr, [*range(0x3001), 0xFEFF]):
            *leading_bytes, last_byte = character.encode()
            byte_pair = (leading_bytes[-1] if leading_bytes else slice(None), last_byte)
            # Use Unicode 3.2 because every regex engine recognizes its letters as letters.
            category = unicodedata.ucd_3_2_0.category(character)
            if character.isspace() or category in ("Cf", "Zs"):
                self._cuts_before[byte_pair] = 0
            elif len(leading_bytes) < 2 and category in ("Lu", "Ll", "Nd"):
                self._cuts_before[byte_pair] = _SPACE | _PUNCTUATION

    def __call__(self, texts: ArrowColumn) -> PreTokens:
        data, offsets = byte_view(texts)
        return _split_at(data, offsets, self.sure_cuts(data))

    def sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries over all byte offsets, including the end offset."""
        candidates = np.flatnonzero(self._kind[data] > 0)
        padded = np.concatenate([np.zeros(2, np.uint8), data])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            self._cuts_before[padded[candidates], padded[1:][candidates]]
            & self._kind[data[candidates]]
        )
        for pattern in self._added:
            match = pattern.search(data)
            while match:
                is_boundary[match.start() : match.end() + 1] = False
                match = pattern.search(data, match.start() + 1)
        return is_boundary


def encode_keys(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pre-tokens up to ``MAX_KEY_BYTES`` long, and uint64 keys packing their bytes and length."""
    data, offsets = byte_view(pretokens)
    lengths = np.diff(offsets)
    short_idx = np.flatnonzero(lengths <= MAX_KEY_BYTES)
    starts = offsets[short_idx]
    lengths = lengths[short_idx]
    chunks = sliding_uint64(data, 8 * KEY_WORDS)
    keys = np.empty((len(short_idx), KEY_WORDS), np.uint64)
    for word in range(KEY_WORDS):
        keys[:, word] = (
            chunks[starts + 8 * word] & _BYTE_MASKS[np.clip(lengths - 8 * word, 0, 8)]
        )
    keys[:, -1] |= lengths.astype(np.uint64) << 56
    return short_idx, keys


def decode_keys(keys: np.ndarray) -> pa.Array:
    """Decode packed keys back into pre-tokens."""
    return pa.array(
        [key[: key[-1]] for key in map(np.ndarray.tobytes, keys.astype("<u8"))],
        pa.large_binary(),
    )


class SlotTable(NamedTuple):
    """A fixed-size, direct-mapped hash table backed by two arrays. Inserting a key evicts the entry in its slot.

    Slots store the full key, so a collision causes a miss and never returns a wrong value.
    """

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, shape: int | tuple[int, int], dtype: np.dtype | type) -> "SlotTable":
        values = np.zeros(shape, dtype)
        return cls(np.zeros((len(values), KEY_WORDS), np.uint64), values)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot index and whether the lookup is a hit."""
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = mix64(hashes ^ word)
        slots = ((hashes >> 32) * np.uint64(len(self.keys)) >> 32).astype(np.int64)
        return (
            slots,
            np.bitwise_or.reduce(list((self.keys.take(slots, axis=0) ^ keys).T)) == 0,
        )

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. If several map to the same slot, only the first is stored."""
        slots, first_idx = np.unique(self.find(keys)[0], return_index=True)
        self.keys[slots], self.values[slots] = keys[first_idx], values[first_idx]
