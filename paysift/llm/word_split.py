"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes independently.

The words are the matches of ``SPLIT_PATTERN``. Word boundaries depend only on the surrounding
characters, so a whole batch is split with vectorized operations, without copying individual words.
"""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysift.llm.words import sizes_to_offsets

# The pre-tokenization regex of public byte-level tokenizers, and the contractions it splits off.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _WHITE, _OTHER = range(4)
_BLOCK_BYTES = 1 << 21


def iter_text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of whole rows, each with roughly ``_BLOCK_BYTES`` of ``text``."""
    starts = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
    block_starts = np.flatnonzero(np.diff(starts // _BLOCK_BYTES, prepend=-1)).tolist()
    for start, end in pairwise([*block_starts, len(batch)]):
        yield batch[start:end]
    # Workers are reused across tasks and would otherwise retain the memory used for these blocks.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat, ordered array of the words in the UTF-8 ``texts``, and each text's offsets."""
    content = b"".join(texts.to_pylist()) + bytes(3)
    data = np.frombuffer(content, np.uint8)
    char_classes = _classify_bytes(content)
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[text_offsets] = True
    is_word_start = is_text_boundary | np.append(
        False, char_classes[1:] != char_classes[:-1]
    )

    # Split off the last whitespace character before a word; if it is a space, attach it to the word.
    is_last_whitespace = (
        (char_classes[:-1] == _WHITE) & is_word_start[1:] & ~is_text_boundary[1:]
    )
    is_word_start[1:] &= ~(is_last_whitespace & (data[:-1] == ord(" ")))
    last_whitespace = np.flatnonzero(is_last_whitespace)
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_word_start & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for lookahead, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + lookahead] == byte)
                & ~is_text_boundary[matches + lookahead]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    offsets = np.flatnonzero(is_word_start).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(offsets, text_offsets)


def _classify_bytes(content: bytes) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character that it belongs to."""
    byte_lookup = bytes(_classify_character(chr(byte)) for byte in range(256))
    char_classes = np.frombuffer(bytearray(content).translate(byte_lookup), np.uint8)
    data = np.frombuffer(content, np.uint8)
    is_multibyte = data >= 0x80
    codes = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    code_lookup = np.bincount(codes)
    unique_codes = np.flatnonzero(code_lookup)
    code_lookup[unique_codes] = [
        _classify_character(chr(code)) for code in unique_codes.tolist()
    ]
    char_classes[is_multibyte] = np.repeat(
        code_lookup.astype(np.uint8)[codes], 2 + (codes > 0x7FF) + (codes > 0xFFFF)
    )
    return char_classes


def _classify_character(character: str) -> int:
    category = (
        "Z" if character in "\t\n\v\f\r\x85" else unicodedata.category(character)[0]
    )
    return {"L": _LETTER, "N": _NUMBER, "Z": _WHITE}.get(category, _OTHER)
