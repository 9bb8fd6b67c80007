"""Term features for text classification: lowercased words and their prefixes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import (
    split_bytes,
    flatten_to_bytes,
    sizes_to_offsets,
    iter_text_slices,
)

# Prefixes of these lengths serve as stems, grouping inflected and compound forms, e.g. "idio*".
STEM_LENGTHS = (4, 5, 6, 7)

# Smoothing added to each text's word count so that one word cannot dominate a very short text.
_LENGTH_OFFSET = 100


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])


def term_frequencies(texts: pa.Array, flags: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per ``term``, for all ``texts`` and ``flagged`` ones."""
    for row_offset, row_indices, words in _words(texts):
        for terms in _iter_words_and_stems(words.dictionary):
            encoded_terms = terms.dictionary_encode()
            num_terms = len(encoded_terms.dictionary)
            rows, columns, _ = _count_occurrences(
                row_indices, words, encoded_terms.indices, num_terms
            )
            doc_counts = np.bincount(columns, minlength=num_terms)
            flagged_counts = np.bincount(
                columns[flags[rows + row_offset]], minlength=num_terms
            )
            vocabulary = encoded_terms.dictionary.cast(pa.string())
            yield pa.record_batch(
                [vocabulary, doc_counts, flagged_counts], ["term", "texts", "flagged"]
            )


def term_matrix(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Build a document-term matrix of sqrt(occurrences per 100 words), using each full text."""
    entries = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for row_offset, row_indices, words in _words(texts):
        lengths = np.bincount(row_indices) + _LENGTH_OFFSET
        for terms in _iter_words_and_stems(words.dictionary):
            term_indices = pc.index_in(terms, vocabulary.cast(terms.type))
            rows, columns, counts = _count_occurrences(
                row_indices, words, term_indices, len(vocabulary)
            )
            entries.append(
                (rows + row_offset, columns, np.sqrt(100 * counts / lengths[rows]))
            )
    return SparseRows(
        *map(np.concatenate, zip(*entries)), (len(texts), len(vocabulary))
    )


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.DictionaryArray]]:
    """Yield each slice's row offset, each word's row index within the slice, and the words."""
    is_word_byte = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
    row_offset = 0
    for text_slice in iter_text_slices(texts):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(text_slice), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        padded = pc.binary_join_element_wise(normalized.cast(pa.string()), "", " ")
        data, text_offsets = flatten_to_bytes(padded)
        word_mask = is_word_byte[data]
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )
        words = split_bytes(data[word_mask], sizes_to_offsets(ends - starts)).cast(
            pa.large_string()
        )
        row_indices = np.repeat(
            np.arange(len(text_slice)), np.diff(np.searchsorted(starts, text_offsets))
        )
        yield row_offset, row_indices, words.dictionary_encode()
        row_offset += len(text_slice)


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with null where a word is too short."""
    yield words
    word_lengths = pc.utf8_length(words)
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(words, 0, stem_length), stem_length + 1, "*"
        )
        yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)


def _count_occurrences(
    row_indices: np.ndarray,
    words: pa.DictionaryArray,
    term_indices: pa.Array,
    num_terms: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and count of each distinct (text, term) pair."""
    columns = term_indices.fill_null(-1).to_numpy()[words.indices.to_numpy()]
    in_vocab = columns >= 0
    flat_indices, counts = np.unique(
        row_indices[in_vocab] * num_terms + columns[in_vocab], return_counts=True
    )
    return *np.divmod(flat_indices, max(num_terms, 1)), counts
