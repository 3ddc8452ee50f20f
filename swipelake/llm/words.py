"""Tokenize Arrow batches of texts into words without creating a Python object per word."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipelake.llm.arrays import (
    expand_ranges,
    hash_spans,
    concat_text_bytes,
    chunk_by_size,
)

# Bytes of text that a task processes per chunk. Intermediate arrays use about 20x as much memory.
PIECE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, in order: ``distinct[ids[i]]`` belongs to text ``owners[i]``."""

    distinct: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    texts: int

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.owners, minlength=self.texts)

    def starts(self) -> np.ndarray:
        """Return the index of each text's first word."""
        return np.searchsorted(self.owners, np.arange(self.texts))

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.ids)) - self.starts()[self.owners]

    def tally(self, groups: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the group, word id and count of each (group, word) pair, given each text's group."""
        encoded = groups.dictionary_encode()
        num_groups = len(encoded.dictionary)
        group_ids = encoded.indices.to_numpy()
        pair_ids, counts = np.unique(
            self.ids * num_groups + group_ids[self.owners], return_counts=True
        )
        return (
            encoded.dictionary.take(pair_ids % num_groups),
            pair_ids // num_groups,
            counts,
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, self.texts)


def _from_lists(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
    ids = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.dictionary, ids, text_indices, len(token_lists))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalization."""
    return _from_lists(pc.ascii_split_whitespace(texts))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 of each whitespace-delimited word, and the word offsets of text boundaries."""
    data, byte_offsets = concat_text_bytes(texts)
    data = np.insert(data, byte_offsets, ord(" "))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2]
    word_offsets = np.searchsorted(starts, byte_offsets + np.arange(len(byte_offsets)))
    return hash_spans(data[1:], starts, ends), word_offsets


def split_letter_runs(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased runs of letters. The regex is applied once per distinct word."""
    words = split_words(texts)
    runs = _from_lists(
        pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM]+")
    )
    word_indices, run_indices = expand_ranges(
        runs.starts()[words.ids], runs.counts()[words.ids]
    )
    return TokenizedTexts(
        runs.distinct, runs.ids[run_indices], words.owners[word_indices], words.texts
    )


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about :data:`PIECE_BYTES` of the non-null ``text`` column."""
    for batch in batches:
        for row_slice in chunk_by_size(
            PIECE_BYTES, pc.binary_length(batch["text"]).to_numpy()
        ):
            yield batch[row_slice]


def map_text_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    output_ddl: str,
    *passthrough_cols: str
) -> DataFrame:
    """Apply ``func`` to chunks of about :data:`PIECE_BYTES` of the non-null ``text`` column.

    ``func`` returns an array for each column in ``output_ddl``. If ``passthrough_cols`` are copied
    from the input to the result, these arrays must have one value per input row.
    """
    computed_schema = StructType.fromDDL(output_ddl)
    output_schema = StructType(
        [*(rows.schema[name] for name in passthrough_cols), *computed_schema]
    )
    arrow_types = {field.name: field.type for field in to_arrow_schema(computed_schema)}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            computed = func(chunk)
            arrays = {
                name: pa.array(computed[name]).cast(dtype)
                for name, dtype in arrow_types.items()
            }
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_cols} | arrays
            )

    return rows.mapInArrow(process_batches, output_schema)
