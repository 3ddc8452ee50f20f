"""Skew-safe numbering of duplicate documents.

The functions take rows whose columns are packed into a ``row`` struct, and a lookup table with one
row per key, where ``repeats`` is the key's row count. Duplicates that differ in another column are
ordered by a digest of their columns, so numbering is deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
)

from swipelake.llm.documents import materialize_lookup
from swipelake.operators.ranking import with_prefix_sums
from swipelake.workspace import Workspace

# A key with more rows than this is considered skewed and is never shuffled into a single task.
MAX_REPEATS = 1000

_MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_EXACT = {
    "timestampFormat": _MICROSECONDS,
    "timestampNTZFormat": _MICROSECONDS,
    "timeZone": "UTC",
}


def join_with_repeat_index(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> DataFrame:
    """Join the lookup table and add ``repeat``, a zero-based row index within each key.

    The join keys are cast to the table's exact types first. Otherwise the join would cast them
    implicitly, and numbering the rows would require a second shuffle.
    """
    cast_df = rows.withColumns(
        {key: col(key).cast(table.schema[key].dataType) for key in keys}
    )
    non_skewed_df, skewed_df = split_skewed_keys(cast_df, table, keys)
    tiebreaker = when(col("repeats") > 1, row_digest())
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*keys, tiebreaker)
    )
    numbered_df = non_skewed_df.join(table, keys).withColumn(
        "repeat", row_number.cast("long") - 1
    )
    return numbered_df if skewed_df is None else numbered_df.unionByName(skewed_df)


def split_skewed_keys(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows unchanged, and the skewed rows joined and numbered (or None)."""
    skewed_keys_df = table.filter(col("repeats") > MAX_REPEATS)
    if skewed_keys_df.isEmpty():
        return rows, None
    workspace = Workspace(rows.sparkSession, "repeats")
    offsets_df, _ = with_prefix_sums(skewed_keys_df, keys, workspace, start="repeats")
    offsets_df = materialize_lookup(
        offsets_df, workspace, octet_length(to_json(struct(*keys)))
    )
    numbered_df = _number_skewed_rows(rows.join(offsets_df, keys), keys, workspace)
    return rows.join(offsets_df, keys, "left_anti"), numbered_df.select(
        *table.columns, "row", "repeat"
    )


def _number_skewed_rows(
    rows: DataFrame, keys: list[str], workspace: Workspace
) -> DataFrame:
    """Aggregate identical rows into counts map-side, then expand and number them across tasks."""
    variant_keys = [*keys, "variant"]
    variants_df = rows.groupBy(
        *rows.drop("row").columns, row_digest().alias("variant")
    ).agg(first("row").alias("row"), count("*").alias("copies"))
    counts_df = workspace.store(variants_df.select(*variant_keys, "copies"))
    offsets_df, _ = with_prefix_sums(
        counts_df, variant_keys, workspace, before="copies"
    )

    first_index = col("before") - col("start")
    last_index = first_index + col("copies") - 1
    run_length = greatest(lit(MAX_REPEATS), ceil(sqrt("copies")))
    run_end = least(last_index, col("run") + run_length - 1)
    # Runs are tiny until they are exploded, so their partitions must not be coalesced.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        variants_df.join(offsets_df.drop("copies"), variant_keys)
        .withColumn("run", explode(sequence(first_index, last_index, run_length)))
        .repartition(num_partitions, *keys, "run")
        .withColumn("repeat", explode(sequence("run", run_end)))
    )


def row_digest() -> Column:
    """Hash rows to break ties within a key. Unlike a plain hash, JSON handles maps and nulls."""
    return md5(to_json(col("row").withField("text", lit("")), _EXACT))
