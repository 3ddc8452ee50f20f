"""CSV readers and writers for the bronze landing folder and for exports.

A delivery in the landing folder is normally a single file. A large one may be split into chunks,
each of which repeats the header and is stored in a ``piece=<number>-<name>`` folder.
"""

import logging
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from swipelake.functions.cleaning import nan_to_null
from swipelake.functions.csv_cells import CSV_DIALECT, is_standard_header
from swipelake.schemas import TRANSACTION_SCHEMA
from swipelake.sources.filesystem import UNLIMITED_FILE_AGE_OPTIONS
from swipelake.workspace import Workspace, observe

log = logging.getLogger(__name__)

MIN_PIECE_LINES = 20_000
MAX_PIECE_LINES = 1_000_000

_LISTING = "path string, modificationTime timestamp, length long, content binary"
_ONE_TASK_FOR_EACH_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    # Adaptive execution would drop the observation from the plan if the input is empty.
    "spark.sql.adaptive.enabled": "false",
}


class ExportResult(NamedTuple):
    """Counts of all exported rows and of multiline rows, which bronze cannot ingest intact."""

    rows: int
    rows_with_line_breaks: int


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each line as ``line_text``, with its ``file_path`` and the byte offset of its split."""
    return spark.read.text(paths, recursiveFileLookup=True).select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each file that arrives in a folder, without opening the files."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
    )
    return reader.load(folder, recursiveFileLookup=True).select("path")


def collect_escaped_paths(files: DataFrame) -> list[str]:
    """Collect a micro-batch's file paths, escaped so that readers do not treat them as globs."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in files.collect()]


def source_file_name(file_path: Column) -> Column:
    """Extract the original file name from the URI of a file or one of its chunks."""
    path = _percent_decode(file_path)
    chunk_source_name = regexp_extract(path, r"/piece=\d+-([^/]+)/", 1)
    basename = substring_index(path, "/", -1)
    return when(chunk_source_name != "", _percent_decode(chunk_source_name)).otherwise(
        basename
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def odd_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return ``file_path``, ``file_name`` and ``header`` for files with a nonstandard header.

    The header is null if the first line does not contain ``transaction_id``. Executors read only
    that line: a cloned session assigns one task per file, a limit stops each task after one row,
    and the rows are observed before they reach the limit. Like the file listing, the result has
    at most one entry per file.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in _ONE_TASK_FOR_EACH_FILE.items():
        session.conf.set(key, value)
    line = col("line_text")
    entry = struct("file_path", when(line.contains("transaction_id"), line))
    lines, observation = observe(
        read_lines(session, paths),
        odd=collect_set(when(~is_standard_header(line), entry)),
    )
    lines.limit(1).write.format("noop").mode("overwrite").save()
    records = [
        {"file_path": path, "header": header} for path, header in observation.get["odd"]
    ]
    arrow_schema = pa.schema({"file_path": pa.string(), "header": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).select(
        "file_path", source_file_name(col("file_path")).alias("file_name"), "header"
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as ``file_name`` (the file's URI), ``line_no`` and ``line_text``.

    A line's number is its position in its split plus the line count of the file's earlier splits,
    so even a large file is numbered in parallel. The scan is materialized to keep splits stable.
    """
    scan = read_lines(spark, folder).withColumn(
        "read_order", monotonically_increasing_id()
    )
    lines = Workspace(spark, "lines").store(scan)
    split_keys = ["file_path", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    line_offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .select(*split_keys, (cumulative_lines - col("last_read")).alias("shift"))
    )
    return lines.join(line_offsets, split_keys).select(
        col("file_path").alias("file_name"),
        (col("read_order") + col("shift")).alias("line_no"),
        "line_text",
    )


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int | None = None
) -> None:
    """Rebuild files from archived, numbered lines and append them to a landing folder.

    A file can only be written by one task, so large files are split into chunks. By default the
    chunks are small enough to spread the work across all cores.
    """
    if lines_per_piece is None:
        lines_per_task = lines.count() // (
            2 * lines.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_piece = min(max(lines_per_task, MIN_PIECE_LINES), MAX_PIECE_LINES)
    chunk_index = floor(col("line_no") / lines_per_piece)
    chunked_lines = lines.select(
        "file_name", "line_no", "line_text", chunk_index.alias("piece")
    )
    first_lines = lines.filter(col("line_no") == 1).select("file_name", "line_text")
    headers = (
        chunked_lines.select("file_name", "piece", lit(1).alias("line_no"))
        .distinct()
        .join(first_lines, "file_name", "left")
        .fillna({"line_text": ""})
    )
    (
        chunked_lines.filter(col("line_no") > 1)
        .unionByName(headers)
        .select(
            concat_ws("-", "piece", "file_name").alias("piece"), "line_no", "line_text"
        )
        .repartition("piece")
        .sortWithinPartitions("piece", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("piece")
        .text(folder)
    )


def export_transactions(transactions: DataFrame, folder: str) -> ExportResult:
    """Append the transaction columns to a folder as CSV files with headers.

    Each export is a new delivery, so existing files are preserved. Nulls, NaNs and empty strings
    become empty fields; all other values are written unchanged.
    """
    columns = [
        (
            nan_to_null(field.name).alias(field.name)
            if isinstance(field.dataType, DoubleType)
            else field.name
        )
        for field in TRANSACTION_SCHEMA
    ]
    text = concat_ws(
        "", *(f.name for f in TRANSACTION_SCHEMA if isinstance(f.dataType, StringType))
    )
    export_df, observation = observe(
        transactions.select(*columns),
        rows=count("*"),
        rows_with_line_breaks=count_if(text.contains("\n") | text.contains("\r")),
    )
    export_df.write.options(**CSV_DIALECT).csv(
        folder,
        mode="append",
        header=True,
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    result = ExportResult(**observation.get)
    log.info("Exported %d row(s), %d with line breaks, to %s.", *result, folder)
    return result


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export, including multiline fields. A header mismatch raises an error."""
    reader = spark.read.schema(TRANSACTION_SCHEMA).options(**CSV_DIALECT)
    return reader.csv(
        folder, header=True, multiLine=True, enforceSchema=False, lineSep="\n"
    )
