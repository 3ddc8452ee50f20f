"""DataFrame helpers shared across operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_xor, explode, lit, xxhash64


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, such as a parser, evaluating it once per row.

    The optimizer inlines a plain projection into every filter that references it. Generator
    output is not inlined, and filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def set_fingerprint_aggs(*columns: str) -> list[Column]:
    """Return aggregates ``print_0`` and ``print_1``, which fingerprint a group of distinct rows."""
    return [
        bit_xor(xxhash64(lit(seed), *columns)).alias(f"print_{seed}") for seed in (0, 1)
    ]
