"""Words, lines and n-grams of a chunk of texts, as NumPy arrays of offsets and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from buslane.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


def _build_byte_mask_excluding(separators: bytes) -> bytes:
    return bytes(value not in separators for value in range(256))


# Byte masks: lookup tables that map each byte value to 1 if it is part of a word.
NOT_SPACE = _build_byte_mask_excluding(b" \t\n\v\f\r")
NOT_NEWLINE = _build_byte_mask_excluding(b"\n")
LETTERS_AND_DIGITS = bytes(value > 127 or chr(value).isalnum() for value in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 at every byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans of ``data``, which must extend at least eight bytes past the last span."""
    uint64_view = sliding_uint64_view(data)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        block_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        blocks = (
            uint64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks ^ mix64(offsets)), lengths_to_offsets(block_counts)[:-1]
        )
    return hashes


def extend_rolling_hashes(
    hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Extend rolling hashes of n-grams by one word each."""
    return hashes * GOLDEN_GAMMA + next_word_hashes


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the rolling hash of every complete n-gram of ``size`` words."""
    hashes = word_hashes
    for offset in range(1, size):
        hashes = extend_rolling_hashes(hashes[:-1], word_hashes[offset:])
    return hashes


def casefold_texts(texts: Sequence[bytes]) -> list[str]:
    """Decode texts and apply Unicode case folding. Invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace").casefold() for text in texts]


class WordSpans:
    """Word spans (maximal runs of bytes in ``byte_mask``), indexed consecutively across texts.

    ``starts`` and ``ends`` are byte offsets into ``data``, which holds the texts joined and padded
    with newlines. Text ``t`` has ``counts[t]`` words, starting at word index ``first[t]``.
    ``owner`` maps each word to the index of its text.
    """

    def __init__(self, texts: Sequence[bytes], byte_mask: bytes = NOT_SPACE) -> None:
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        in_word = np.frombuffer(self.data.translate(byte_mask), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        text_lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.first = np.searchsorted(self.starts, lengths_to_offsets(text_lengths + 1))
        self.counts = np.diff(self.first)
        self.owner = lengths_to_segment_ids(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def characters(self) -> np.ndarray:
        """Count the code points in each word: its byte length minus UTF-8 continuation bytes."""
        continuation_offsets = np.flatnonzero(np.frombuffer(self.data, np.int8) < -64)
        word_indices = np.searchsorted(self.ends, continuation_offsets, "right")
        return self.ends - self.starts - np.bincount(word_indices, minlength=len(self))

    def remaining(self) -> np.ndarray:
        """For each word, count the words remaining in its text, including itself."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.first])
