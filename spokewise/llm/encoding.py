"""Encode texts with a ``tokenizers`` tokenizer inside Spark tasks.

Byte-level BPE never merges a word with the whitespace after it, so a text's token ids are the
concatenation of its words' ids. Each worker therefore caches encoded words and tokenizes only cache
misses, which gives the same ids several times faster. Other tokenizers encode whole texts.
"""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spokewise.llm.arrays import counts_to_offsets, concat_ranges, row_sums, to_binary
from spokewise.llm.fingerprints import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# A worker clears its word cache once it exceeds this many token ids (about 80 MB).
MAX_REMEMBERED_IDS = 1 << 23

_WORDS_PER_CALL = 128
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with per-text offsets."""

    ids: np.ndarray
    offsets: np.ndarray


class TokenSpans(NamedTuple):
    """Start (inclusive) and end (exclusive) character positions of each token within its text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextEncoder:
    """Encodes text columns without adding special tokens. Null texts are treated as empty."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def tokens(self, texts: pa.Array) -> Tokens:
        """Encode the texts as token ids."""
        encode = self.tokenizer.encode_batch_fast
        id_lists = [
            encode([t or ""], add_special_tokens=False)[0].ids
            for t in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return Tokens(ids, counts_to_offsets([len(text_ids) for text_ids in id_lists]))

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Return each token's character span. A character split across tokens is in all their spans."""
        encode = self.tokenizer.encode
        span_lists = [
            encode(t or "", add_special_tokens=False).offsets for t in texts.to_pylist()
        ]
        bounds = np.fromiter(
            chain.from_iterable(chain.from_iterable(span_lists)), np.int64
        )
        return TokenSpans(
            bounds[::2],
            bounds[1::2],
            counts_to_offsets([len(spans) for spans in span_lists]),
        )


class CachedWordEncoder(TextEncoder):
    """A byte-level BPE encoder that caches encoded words. Results match :class:`TextEncoder`."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def tokens(self, texts: pa.Array) -> Tokens:
        return self._tokens(Texts(texts))

    def spans(self, texts: pa.Array) -> TokenSpans:
        data = Texts(texts)
        ids, offsets = self._tokens(data)
        bounds = counts_to_offsets(self._token_bytes[ids])
        char_offsets = counts_to_offsets(data.bytes >> 6 != 0b10)
        text_starts = np.repeat(char_offsets[data.offsets[:-1]], np.diff(offsets))
        starts = char_offsets[bounds[:-1] + 1] - 1
        ends = char_offsets[bounds[1:]]
        return TokenSpans(starts - text_starts, ends - text_starts, offsets)

    def _forget(self) -> None:
        self._words = np.empty(0, np.uint64)
        self._firsts, self._counts = np.empty(0, np.int32), np.empty(0, np.int32)
        self._ids = np.empty(0, np.min_scalar_type(len(self._token_bytes)))

    def _tokens(self, texts: Texts) -> Tokens:
        is_boundary = (texts.bytes[1:] == ord(" ")) | (texts.bytes[1:] == ord("\n"))
        candidates = np.flatnonzero(is_boundary)
        is_boundary[candidates] = _is_word_end(texts.bytes, candidates + 1)
        bounds = texts.cut(is_boundary)
        words, inverse = np.unique(
            texts.fingerprints(bounds[:-1], bounds[1:]), return_inverse=True
        )

        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        positions = np.searchsorted(self._words, words)
        is_miss = positions == len(self._words)
        is_miss[~is_miss] = self._words[positions[~is_miss]] != words[~is_miss]
        if is_miss.any():
            occurrence = np.empty(len(words), np.int64)
            occurrence[inverse] = np.arange(len(inverse))
            starts = bounds[occurrence[is_miss]]
            ends = bounds[occurrence[is_miss] + 1]
            self._remember(
                words[is_miss],
                positions[is_miss],
                self._encode_words(texts, starts, ends),
            )
        cache_indices = positions + np.cumsum(is_miss) - is_miss
        id_starts = self._firsts[cache_indices][inverse]
        counts = self._counts[cache_indices][inverse]
        ids_per_text = row_sums(counts, np.searchsorted(bounds, texts.offsets))
        return Tokens(
            self._ids[concat_ranges(id_starts, counts)].astype(np.uint32),
            counts_to_offsets(ids_per_text),
        )

    def _encode_words(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> Tokens:
        """Concatenate words where safe, encode them, then split the ids per word by byte length."""
        data = texts.bytes[concat_ranges(starts, ends - starts)]
        bounds = counts_to_offsets(ends - starts)
        is_batch_start = np.ones(len(bounds), bool)
        is_batch_start[1:-1] = ~_is_word_end(data, bounds[1:-1])
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = super().tokens(
            to_binary(data, bounds[is_batch_start]).cast(pa.string())
        )
        token_bounds = counts_to_offsets(self._token_bytes[ids])
        if token_bounds[-1] != len(data):
            raise ValueError("the tokenizer's vocabulary does not cover every byte")
        return Tokens(ids, np.searchsorted(token_bounds, bounds))

    def _remember(self, words: np.ndarray, places: np.ndarray, tokens: Tokens) -> None:
        self._words = np.insert(self._words, places, words)
        self._firsts = np.insert(
            self._firsts, places, len(self._ids) + tokens.offsets[:-1]
        )
        self._counts = np.insert(self._counts, places, np.diff(tokens.offsets))
        self._ids = np.append(self._ids, tokens.ids.astype(self._ids.dtype))


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get the encoder.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the directory given by TOKENIZER_DIR.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text("utf-8")}
    )

    def get_encoder() -> TextEncoder:
        # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = build_encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def build_encoder(definition: str) -> TextEncoder:
    """Build the fastest exact encoder for a tokenizer's JSON, with truncation and padding disabled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        CachedWordEncoder
        if _supports_word_encoding(json.loads(definition))
        else TextEncoder
    )(tokenizer)


def _supports_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = [definition["normalizer"], definition["post_processor"]]
    unsupported_options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in definition["added_tokens"]:
        is_one_word = all(" " < char <= "~" for char in token["content"])
        unsupported_options += [token["lstrip"], token["rstrip"], not is_one_word]
    is_byte_bpe = (
        model.get("type") == "BPE"
        and required_settings.items() <= pre_tokenizer.items()
    )
    return is_byte_bpe and not any(unsupported_options)


def _is_word_end(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Check whether each position is a space or newline preceded by known non-whitespace."""
    current, previous = data[places], data[places - 1]
    may_be_unicode_space = (previous > 127) & np.isin(
        data[places - 2], _WIDE_SPACE_BYTES
    )
    return (
        ((current == ord(" ")) | (current == ord("\n")))
        & (previous > ord(" "))
        & ~may_be_unicode_space
    )
