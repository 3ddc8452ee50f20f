"""Shared helpers for corpus operators: document keys and size-checked broadcasts and collects.

These conventions apply to every operator. Individual docstrings may add to them.

- Rows with the same ``doc_id`` and ``text`` are the same document. Each duplicate row is counted
  and gets a result. Rows that share only the id are different documents.
- A null ``doc_id`` is a valid id and sorts last.
- A null or empty text has no words. Long texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. When an operator returns the input columns, an output column
  overwrites an input column of the same name.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
    zeroifnull,
)

from swipelake.workspace import Workspace

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Estimated size of a row with a few numeric columns in a broadcast hash table.
_ROW_BYTES = 128


def document_key() -> Column:
    """Build the non-null ``key`` column, which identifies a document and sorts by id."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("digest"),
    ).alias("key")


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def packed(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct that nests the input columns to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def unpack_row_struct(
    rows: DataFrame, /, *passthrough: str, **computed: Column
) -> DataFrame:
    """Flatten the ``row`` struct, appending or overwriting the given columns."""
    row = col("row")
    for name, column in ({name: col(name) for name in passthrough} | computed).items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def materialize_lookup(
    rows: DataFrame, workspace: Workspace, text_bytes: Column | None = None
) -> DataFrame:
    """Materialize one side of a join, adding a broadcast hint if it is small enough.

    ``text_bytes`` is the size of each row's variable-length data, on top of the fixed row estimate.
    """
    row_bytes = lit(_ROW_BYTES) + (0 if text_bytes is None else zeroifnull(text_bytes))
    stored, metrics = workspace.store_and_measure(
        rows, size=zeroifnull(F.sum(row_bytes))
    )
    return broadcast(stored) if metrics["size"] <= MAX_BROADCAST_BYTES else stored


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``exclusions``."""
    keys = materialize_lookup(exclusions.select("key"), workspace)
    return unpack_row_struct(packed(docs).join(keys, "key", "left_anti"))


def collect_at_most(
    rows: DataFrame, limit: int, label: str, workspace: Workspace
) -> pa.Table:
    """Collect rows as an Arrow table. Raise before collecting if there are more than ``limit``."""
    stored, count = workspace.store_and_count(rows)
    if count > limit:
        raise ValueError(
            f"There are {count} {label}; at most {limit} can be sent to every task."
        )
    return stored.toArrow()
