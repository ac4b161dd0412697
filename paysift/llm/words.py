"""Splits and hashes the words of many texts at once, with NumPy inside a task."""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or bytes([b]).isalnum() else ord(" ") for b in range(256)
)
# Punctuation outside ASCII, and the scripts that are written without spaces (kana and Han).
_MULTIBYTE_PUNCTUATION_OR_CJK = re.compile(
    "[\u00a0-\u00bf\u2000-\u206f\u3000-\u9fff\uff01-\uff0f]"
)


def plain(text: str | None) -> bytes:
    """The text in lower case with spaces for punctuation. Each kana or Han sign is a word."""
    text = (text or "").lower()
    if not text.isascii():
        text = _MULTIBYTE_PUNCTUATION_OR_CJK.sub(
            lambda m: f" {m[0]} " if m[0].isalnum() else " ", text
        )
    return text.encode().translate(_PUNCTUATION_TO_SPACE)


def normalize_texts(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """``plain`` for many texts that lie end to end as UTF-8, but for the number of spaces.

    Each distinct character is converted once. Only a text in which one cannot be replaced where it
    stands is decoded.
    """
    raw = data.tobytes()
    starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    codes = sliding_uint64(raw)[starts] & _LOW_BYTE_MASKS[sizes]
    kinds = distinct(codes)
    forms = np.array([*map(_normalize_char_code, kinds.tolist())], np.uint64)[
        np.searchsorted(kinds, codes)
    ]
    irregular = distinct(np.searchsorted(offsets, starts[forms == 0], side="right") - 1)

    folded = np.frombuffer(
        bytearray(raw.translate(_PUNCTUATION_TO_SPACE.lower())), np.uint8
    )
    changed = np.flatnonzero(forms != codes)
    for place in range(4):
        changed = changed[sizes[changed] > place]
        folded[starts[changed] + place] = (forms[changed] >> 8 * place).astype(np.uint8)
    texts = [folded[start:end].tobytes() for start, end in pairwise(offsets.tolist())]
    for number in irregular.tolist():
        texts[number] = plain(raw[offsets[number] : offsets[number + 1]].decode())
    return texts


def _normalize_char_code(code: int) -> int:
    """The plain form of a character's bytes, or 0 if its size differs or depends on neighbours."""
    encoded = code.to_bytes(4, "little").rstrip(b"\0")
    form = plain(character := encoded.decode())
    form = form * len(encoded) if form == b" " else form
    fits = len(form) == len(encoded) and character != "\N{GREEK CAPITAL LETTER SIGMA}"
    return int.from_bytes(form, "little") if fits else 0


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """For every position, the eight bytes from there as one number; zeros follow the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size in turn."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a value differs from the one before."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


class Words:
    """The words of some texts: the runs of bytes between ASCII white space.

    Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b""])
        in_word = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, over all of its bytes."""
        data = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix(mix(data[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]))
        hashes += lengths.view(np.uint64)

        long = np.flatnonzero(lengths > 8)
        n_parts = (lengths[long] - 1) // 8
        word = np.repeat(long, n_parts)
        skipped = 8 * (ragged_arange(n_parts) + 1)
        parts = data[self.starts[word] + skipped]
        parts &= _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        parts = mix(mix(mix(parts) + skipped.view(np.uint64)))
        hashes[long] += np.add.reduceat(parts, sizes_to_offsets(n_parts)[:-1])
        return mix(hashes)
