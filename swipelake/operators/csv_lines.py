"""Operators on raw CSV lines: header validation, header-based parsing and diagnostics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from swipelake.functions.cleaning import has_amount, has_event_time
from swipelake.functions.csv_cells import (
    infer_cell_type,
    is_standard_header,
    split_cells,
    cast_cell,
    split_raw_cells,
)
from swipelake.operators.common import set_fingerprint_aggs, with_column_once
from swipelake.operators.layers import with_event_time
from swipelake.operators.skew import skew_safe_join
from swipelake.schemas import TRANSACTION_SCHEMA

REQUIRED_COLUMNS = ["transaction_id", "card_id", "amount", "event_time_utc"]


def has_required_columns(header: Column) -> Column:
    """Check that the header has all columns required for bronze, in any order; false for null."""
    missing = array_except(lit(REQUIRED_COLUMNS), split_cells(header))
    return array_size(missing).eqNullSafe(0)


def parse_csv_lines(
    lines: DataFrame, column_indices: Column | None = None
) -> DataFrame:
    """Parse ``line_text`` into typed transaction columns. All CSV loaders cast their cells here.

    ``column_indices`` optionally gives the zero-based cell index of each column, in schema order.
    """
    split_lines = with_column_once(lines, "cells", split_raw_cells(col("line_text")))
    typed_columns = [
        cast_cell(
            get("cells", index if column_indices is None else column_indices[index]),
            field.dataType,
        )
        for index, field in enumerate(TRANSACTION_SCHEMA)
    ]
    return split_lines.withColumns(
        dict(zip(TRANSACTION_SCHEMA.names, typed_columns))
    ).drop("cells")


def parse_lines_by_header(
    lines: DataFrame, nonstandard_headers: DataFrame
) -> DataFrame:
    """Parse each line using its file's header; columns missing from the file are null.

    Files not in ``nonstandard_headers`` use the standard header. A header line also yields a
    record, but its amount is not numeric, so it never reaches bronze.
    """
    column_indices = array(
        *(array_position("names", name) - 1 for name in TRANSACTION_SCHEMA.names)
    )
    layouts = nonstandard_headers.withColumn(
        "names", split_cells(coalesce("header", lit("")))
    ).select("file_path", column_indices.cast("array<int>").alias("places"))
    default_indices = lit(list(range(len(TRANSACTION_SCHEMA))))
    records = parse_csv_lines(
        lines.join(layouts, "file_path", "left"), coalesce("places", default_indices)
    )
    return records.drop("places")


def validate_lines(numbered_lines: DataFrame) -> DataFrame:
    """Parse each record line into a bronze row with a rejection ``reason``, null if it is valid.

    Empty lines and standard headers are skipped. If a file does not start with the standard
    header, all its lines are rejected, since their cells cannot be reliably mapped to columns.
    """
    line = col("line_text")
    is_first_line = col("line_no") == 1
    accepted_files = numbered_lines.filter(
        is_first_line & is_standard_header(line)
    ).select("file_name", lit(True).alias("has_header"))
    has_bad_header = col("has_header").isNull()
    records = (
        numbered_lines.filter(line != "")
        .join(accepted_files, "file_name", "left")
        .filter(has_bad_header | ~is_first_line)
    )
    reason = (
        when(has_bad_header, "BAD_HEADER")
        .when(col("transaction_id").isNull(), "NO_TRANSACTION_ID")
        .when(col("card_id").isNull(), "NO_CARD_ID")
        .when(~has_amount(), "BAD_AMOUNT")
        .when(~has_event_time(), "BAD_TIME")
    )
    return (
        with_event_time(parse_csv_lines(records))
        .withColumn("reason", reason)
        .drop("has_header")
    )


def infer_column_types(numbered_lines: DataFrame) -> DataFrame:
    """Infer the type and count the non-empty cells of each header column in each file.

    Headers and records share a single count aggregation, so a file of any size is reduced to a
    few rows before the shuffle.
    """
    cell = col("cell")
    is_header = col("line_no") == 1
    cells = split_cells(col("line_text"))
    type_counts = (
        numbered_lines.filter((col("line_text") != "") & (col("line_no") >= 1))
        .select("file_name", "line_no", posexplode(cells).alias("at", "cell"))
        .filter(is_header | (cell != ""))
        .groupBy(
            "file_name",
            (col("at") + 1).alias("column_position"),
            when(is_header, cell).alias("heading"),
            when(~is_header, infer_cell_type(cell)).alias("kind"),
        )
        .count()
    )

    def all_types_in(*type_names: str) -> Column:
        return bool_and(col("kind").isin(*type_names))

    common_type = (
        when(all_types_in("int"), "int")
        .when(all_types_in("int", "bigint"), "bigint")
        .when(all_types_in("int", "bigint", "double"), "double")
        .when(all_types_in("timestamp"), "timestamp")
        .otherwise("string")
    )
    non_empty_count = when(col("kind").isNull(), 0).otherwise(col("count"))
    return (
        type_counts.groupBy("file_name", "column_position")
        .agg(
            F.max("heading").alias("column_name"),
            F.sum(non_empty_count).alias("filled_cells"),
            common_type.alias("inferred_type"),
        )
        .filter(col("column_name").isNotNull())
        .withColumn("column_name", nullif("column_name", lit("")))
    )


def find_duplicate_files(numbered_lines: DataFrame) -> DataFrame:
    """Return files that have records and exactly duplicate an earlier file, with their originals.

    Files are compared by a 128-bit fingerprint of their numbered lines. The aggregation is
    order-independent, so only one row per file is shuffled.
    """
    fingerprint_columns = ["line_count", "print_0", "print_1"]
    files = (
        numbered_lines.groupBy("file_name")
        .agg(
            F.max("landed_at").alias("landed_at"),
            count("*").alias("line_count"),
            *set_fingerprint_aggs("line_no", "line_text"),
        )
        .filter(col("line_count") > 1)
    )
    earliest_file = F.min(struct("landed_at", "file_name"))["file_name"]
    originals = files.groupBy(*fingerprint_columns).agg(
        earliest_file.alias("original_file")
    )
    return (
        skew_safe_join(files, originals, fingerprint_columns)
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "landed_at", "line_count", "original_file")
    )
