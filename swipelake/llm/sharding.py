"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count

from swipelake.llm.arrays import hash_pairs, mix
from swipelake.llm.documents import document_key, packed, unpack_row_struct
from swipelake.llm.repeats import join_with_repeat_index
from swipelake.operators.ranking import with_prefix_sums
from swipelake.workspace import Workspace

_ROUNDS = 8


@dataclass(frozen=True)
class ShardPermutation:
    """A seeded bijection between row numbers in ``[0, rows)`` and (shard, slot) positions.

    It needs no lookup table, so a data loader can compute the row at any position and resume there.
    """

    rows: int
    shards: int
    seed: int = 0

    def place_of(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row."""
        slots, shards = np.divmod(self._walk(row_numbers, self._encrypt), self.shards)
        return shards, slots

    def row_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots * self.shards + shards, self._decrypt)

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk until all values are in range, as the cipher's domain size is a power of four."""
        if ((values < 0) | (values >= self.rows)).any():
            raise ValueError(f"The shuffle only has {self.rows} rows.")
        values, pending = values.astype(np.int64), np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.rows]
        return values

    def _half(self) -> int:
        """Return the number of possible values in each half of the cipher block."""
        return 1 << ((self.rows - 1).bit_length() + 1) // 2

    def _round_keys(self) -> np.ndarray:
        return hash_pairs(np.full(_ROUNDS, self.seed), np.arange(1, _ROUNDS + 1))

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        radix = self._half()
        left, right = np.divmod(values, radix)
        for key in self._round_keys():
            left, right = right, left ^ (mix(right ^ key) & (radix - 1))
        return left * radix + right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        radix = self._half()
        left, right = np.divmod(values, radix)
        for key in self._round_keys()[::-1]:
            left, right = right ^ (mix(left ^ key) & (radix - 1)), left
        return left * radix + right


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based ``row_number`` (in id order), ``shard`` and ``slot`` columns to every row.

    Shard sizes differ by at most one row and slots are contiguous. The result depends on the rows
    and the seed, not on input partitioning. Row numbers are computed from the keys alone, so the
    texts are shuffled only once.

    Every row gets a unique position, including duplicates and rows with null or empty text or a
    null id (numbered last). Rows with the same id are ordered by a hash of their text, then of
    their other columns. Empty input gives empty output, and existing columns with the output names
    are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    workspace = Workspace(docs.sparkSession, "shards")
    key_counts_df = docs.groupBy(document_key()).agg(count("*").alias("repeats"))
    offsets_df, totals = with_prefix_sums(
        key_counts_df, ["key"], workspace, first="repeats"
    )
    permutation = ShardPermutation(totals["first"], num_shards, seed)

    @arrow_udf("shard int, slot long")
    def assign_position(row_numbers: pa.Array) -> pa.Array:
        shard, slot = permutation.place_of(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    sharded_df = (
        join_with_repeat_index(packed(docs), offsets_df, ["key"])
        .withColumn("row_number", col("first") + col("repeat"))
        .withColumn("place", assign_position("row_number"))
    )
    return unpack_row_struct(
        sharded_df, "row_number", shard=col("place.shard"), slot=col("place.slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, whose file names sort in slot order.

    Large shards are range-partitioned by slot, so they are not written by a single task.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
