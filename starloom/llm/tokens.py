"""Batch text encoding with a byte-level BPE tokenizer file.

Token IDs match the output of ``tokenizers`` with no special tokens added. Two optimizations make
encoding several times faster: each distinct word in a batch is encoded only once, and ``tiktoken``
does the encoding with the same vocabulary.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.errors import SettingsError
from starloom.llm.batches import (
    split_bytes,
    flatten_to_bytes,
    sizes_to_offsets,
    iter_text_slices,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Longer words fall back to ``tokenizers``: a huge whitespace run overflows tiktoken's stack.
_MAX_FAST_PATH_WORD_LENGTH = 10_000
_SPACE_BYTE = ord(" ")


@dataclass(frozen=True)
class BatchEncoder:
    """A tokenizer for use in Spark tasks. Executors do not need a copy of the tokenizer file.

    ``engines`` is a vocabulary-sized broadcast that each Python worker deserializes once.
    ``opens_word`` is a mask of the byte values for which a preceding space always starts a token.
    """

    engines: Broadcast
    opens_word: np.ndarray

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token IDs as a uint32 array. Null texts produce an empty array."""
        encoded = []
        for text_slice in iter_text_slices(texts):
            words, text_offsets = self._words(text_slice)
            token_ids, starts, lengths = self._encode_distinct(words.dictionary)
            word_indices = words.indices.to_numpy()
            offsets = sizes_to_offsets(lengths[word_indices])
            gather_indices = np.repeat(
                starts[word_indices] - offsets[:-1], lengths[word_indices]
            ) + np.arange(offsets[-1])
            encoded += np.split(token_ids[gather_indices], offsets[text_offsets[1:-1]])
        return encoded

    def token_count(self, text: Column | str) -> Column:
        """Return the number of tokens in each text."""

        @F.arrow_udf("bigint")
        def count_tokens(texts: pa.Array) -> pa.Array:
            counts = []
            for text_slice in iter_text_slices(texts):
                words, text_offsets = self._words(text_slice)
                _, _, lengths = self._encode_distinct(words.dictionary)
                counts.append(
                    np.diff(
                        sizes_to_offsets(lengths[words.indices.to_numpy()])[
                            text_offsets
                        ]
                    )
                )
            return pa.array(np.concatenate(counts))

        return count_tokens(text)

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split at guaranteed token boundaries; return the words and each text's word offset."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == _SPACE_BYTE)
        is_boundary[space_indices] = self.opens_word[data[space_indices + 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return split_bytes(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, text_offsets
        )

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token IDs, plus each word's start offset and token count.

        Words that start with a space can be concatenated in any order and encoded in one call.
        """
        tokenizer, fast_encoder, token_sizes = self.engines.value
        data, offsets = flatten_to_bytes(words)
        word_sizes = np.diff(offsets)
        fast_mask = (word_sizes > 1) & (word_sizes <= _MAX_FAST_PATH_WORD_LENGTH)
        word_starts = offsets[:-1][fast_mask]
        fast_mask[fast_mask] = (data[word_starts] == _SPACE_BYTE) & self.opens_word[
            data[word_starts + 1]
        ]

        fast_bytes, word_offsets = flatten_to_bytes(words.filter(fast_mask))
        fast_ids = fast_encoder.encode_to_numpy(
            fast_bytes.tobytes().decode(), allowed_special="all"
        )
        fallback_words = [
            word.decode() for word in words.filter(~fast_mask).to_pylist()
        ]
        fallback_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                fallback_words, add_special_tokens=False
            )
        ]

        lengths, starts = np.zeros((2, len(words)), np.int64)
        lengths[fast_mask] = np.diff(
            np.searchsorted(sizes_to_offsets(token_sizes[fast_ids]), word_offsets)
        )
        lengths[~fast_mask] = [len(ids) for ids in fallback_ids]
        starts[fast_mask] = sizes_to_offsets(lengths[fast_mask])[:-1]
        starts[~fast_mask] = sizes_to_offsets(lengths[~fast_mask])[:-1] + len(fast_ids)
        return (
            np.concatenate(
                [fast_ids, *(np.array(ids, np.uint32) for ids in fallback_ids)]
            ),
            starts,
            lengths,
        )


def load_encoder(spark: SparkSession, path: str | None = None) -> BatchEncoder:
    """Load a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Special token strings in a text are encoded as those tokens, matching ``tokenizers``.
    """
    tokenizer = Tokenizer.from_file(path or _default_tokenizer_path())
    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_bpe(config):
        raise SettingsError(
            f"{path} is not a plain byte-level BPE with ids in merge order"
        )
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    byte_decoder = _byte_alphabet()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    fast_encoder = tiktoken.Encoding(
        "byte_bpe",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    vocabulary = ranks | {name.encode(): rank for name, rank in special_tokens.items()}
    token_sizes = np.zeros(fast_encoder.n_vocab, np.int32)
    token_sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    is_word_start = np.arange(256) > _SPACE_BYTE
    is_word_start[
        _UNICODE_SPACE_LEAD_BYTES + [name.encode()[0] for name in special_tokens]
    ] = False
    engines = spark.sparkContext.broadcast((tokenizer, fast_encoder, token_sizes))
    return BatchEncoder(engines, is_word_start)


def _default_tokenizer_path() -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise SettingsError(
            f"pass a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether merging each word by lowest token ID reproduces this tokenizer's output."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if model["type"] != "BPE" or not required_settings.items() <= pre_tokenizer.items():
        return False
    merge_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    matches_whitespace = (
        " " in t["content"] or t["lstrip"] or t["rstrip"]
        for t in config["added_tokens"]
    )
    extra_steps = (config[step] for step in ("normalizer", "truncation", "padding"))
    return (
        merge_ids == sorted(merge_ids)
        and not any(matches_whitespace)
        and not any(extra_steps)
    )


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from 256 upward to the unprintable bytes they encode, in order."""
    unprintable = [
        byte
        for byte in range(256)
        if byte == _SPACE_BYTE or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))
