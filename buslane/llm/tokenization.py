"""Turning documents into pieces of token ids that are short enough to pack."""

from __future__ import annotations

import os
import struct
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buslane.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, concat_ranges
from buslane.llm.corpus import doc_id, deduplicate_by_doc_id
from buslane.llm.tasks import Columns, to_binary_array, map_chunks, to_utf8_bytes

# Token ids are stored as bytes: little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_CHUNK_BYTES = 1 << 20
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 2_000

# A tokenizer that gives this text the ids of its words, one after the other, ignores white space.
_WHITESPACE_PROBE = " One  two's\n3, 45\t(six) \r\nsëven \v8\f. "

# One that spells these words as their lower-case letters and then their marks also ignores form.
_TRAILING_PUNCTUATION = ".,;:!?*#$%&"
_NORMALIZATION_PROBE = [
    "THE",
    "Être",
    "Straße",
    *(f"Ends{mark}{mark}." for mark in _TRAILING_PUNCTUATION),
]


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """The path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame, tokenizer: str | Path, end_id: int, limit: int
) -> DataFrame:
    """Tokenize each document, end it with ``end_id``, and cut it after every ``limit`` tokens.

    Each piece has its ``doc_id``, its number ``piece`` from 0, the ``start`` and ``length`` of its
    stretch of the document's tokens, and their ``ids`` as ``ID_TYPE`` bytes. ``tokenizer`` is a
    JSON file of the ``tokenizers`` library. It is read once and sent to the tasks.

    A null or empty text is one piece, the end id alone. Bytes that are not UTF-8 become U+FFFD.
    Null and repeated ids are treated as ``corpus.identified`` says. Other columns are ignored.
    """
    texts = deduplicate_by_doc_id(
        docs.select(doc_id(), F.make_valid_utf8("text").alias("text"))
    )
    encoder = CachingEncoder(Path(tokenizer).read_text(encoding="utf-8"))

    def cut(doc_ids: list[int], chunk: list[bytes]) -> Columns:
        ids, offsets = encoder.encode(chunk)
        ids = np.insert(ids, offsets[1:], end_id)
        totals = np.diff(offsets) + 1
        counts = -(-totals // limit)
        owners = lengths_to_segment_ids(counts)
        pieces = concat_ranges(0, counts)
        lengths = np.minimum(totals[owners] - pieces * limit, limit)
        return {
            "doc_id": np.array(doc_ids, np.int64)[owners],
            "piece": pieces.astype(np.int32),
            "start": pieces * limit,
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }

    return map_chunks(
        texts.select("doc_id", to_utf8_bytes()), cut, _PIECES_SCHEMA, _CHUNK_BYTES
    )


class CachingEncoder:
    """A tokenizer that, if it ignores white space, works out each distinct word only once."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._remembered: dict[str, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and the library would start a thread for each of the host's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        return self._ids(_WHITESPACE_PROBE) == list(
            chain(*map(self._ids, _WHITESPACE_PROBE.split()))
        )

    @cached_property
    def _ignores_form(self) -> bool:
        agrees = all(
            self._spell_plain(word) == _pack_token_ids(self._ids(word))
            for word in _NORMALIZATION_PROBE
        )
        self._remembered.clear()
        return agrees

    @cached_property
    def _model_letters(self) -> dict[int, str]:
        """How the pre-tokenizer writes each accented letter of Latin-1 for the model."""
        splitter = self._tokenizer.pre_tokenizer
        letters = filter(str.isalpha, map(chr, range(128, 256))) if splitter else ()
        return {
            ord(letter): splitter.pre_tokenize_str(letter)[0][0] for letter in letters
        }

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of the texts among them."""
        if not self._ignores_spacing:
            each = [
                np.array(self._ids(text.decode()), TOKEN_ID_DTYPE) for text in texts
            ]
            return np.concatenate(each), lengths_to_offsets([len(ids) for ids in each])

        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        coded = pc.dictionary_encode(words.flatten())
        spelled = self._spell(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = (
            np.fromiter(map(len, spelled), np.int64, len(spelled))
            // TOKEN_ID_DTYPE.itemsize
        )
        codes = coded.indices.to_numpy()
        places = concat_ranges(lengths_to_offsets(sizes)[codes], sizes[codes])
        ids = np.frombuffer(b"".join(spelled), TOKEN_ID_DTYPE)[places]
        return ids, lengths_to_offsets(sizes[codes])[words.offsets.to_numpy()]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _spell(self, words: list[str]) -> list[bytes]:
        """The ids of each of some distinct words."""
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        spelled = list(map(self._remembered.get, words))
        if self._ignores_form:
            spelled = [
                ids or self._spell_plain(word) for word, ids in zip(words, spelled)
            ]
        unusual = [place for place, ids in enumerate(spelled) if ids is None]
        self._learn([words[place] for place in unusual])
        for place in unusual:
            spelled[place] = self._remembered[words[place]]
        return spelled

    def _spell_plain(self, word: str) -> bytes | None:
        """Latin-1 letters and closing marks need no normalizing, and go straight to the model."""
        letters = word.rstrip(_TRAILING_PUNCTUATION)
        known = self._remembered
        if not letters.isalpha() or not (letters.isascii() or max(letters) <= "ÿ"):
            return None
        letters, marks = letters.lower(), word[len(letters) :]
        if (ids := known.get(letters)) is None:
            written = (
                letters if letters.isascii() else letters.translate(self._model_letters)
            )
            tokens = self._tokenizer.model.tokenize(written)
            ids = known[letters] = _pack_token_ids([token.id for token in tokens])
        if marks not in known:
            known[marks] = _pack_token_ids(self._ids(marks))
        ids = known[word] = ids + known[marks]
        return ids

    def _learn(self, new: list[str]) -> None:
        for start in range(0, len(new), _WORDS_PER_CALL):
            batch = new[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()
            sizes = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            bounds = (lengths_to_offsets(sizes) * TOKEN_ID_DTYPE.itemsize).tolist()
            stretches = map(slice, bounds, bounds[1:])
            self._remembered.update(zip(batch, map(ids.__getitem__, stretches)))


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
