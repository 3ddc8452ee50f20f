"""Corpus-wide line deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from swipelake.llm.documents import (
    WHITESPACE,
    materialize_lookup,
    document_key,
    packed,
    unpack_row_struct,
)
from swipelake.operators.skew import skew_safe_join
from swipelake.workspace import Workspace

_SPAN_BYTES = 32


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate lines in ``text`` and add ``n_lines``, ``removed_lines`` and ``removed_spans``.

    A window is ``window`` consecutive lines, compared after trimming whitespace. Blank lines are
    skipped. A window's first occurrence, by id and then position, is the original. The lines of all
    later occurrences are removed, even within the same document or where they overlap the original.
    ``removed_spans`` holds the zero-based ``first`` and ``last`` line of each removed span.

    Every row is returned. A null text stays null and has no lines, a text with too few lines is
    unchanged, and a text with all its lines removed becomes empty. Null ids sort last, and texts
    with the same id are ordered by hash. Duplicate rows count as one document and get the same
    result. Empty input produces an empty result, and output columns overwrite input columns of the
    same name.
    """
    if window < 1:
        raise ValueError("A window needs at least one line.")
    with Workspace(docs.sparkSession, "windows") as scratch:
        duplicates = _find_duplicate_windows(
            scratch.store(_build_line_windows(docs, window))
        )
        spans = materialize_lookup(
            _merge_spans(duplicates),
            Workspace(docs.sparkSession, "lines"),
            size("spans").cast("long") * _SPAN_BYTES,
        )
    rows = (
        packed(docs)
        .join(spans, "key", "left")
        .select(
            "row",
            split("row.text", "\n").alias("lines"),
            coalesce("spans", array()).alias("removed_spans"),
        )
    )
    num_removed = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span.last - span.first + 1
    )
    return unpack_row_struct(
        rows,
        text=_remove_spans(col("removed_spans"), col("lines")),
        n_lines=zeroifnull(array_size("lines")).cast("long"),
        removed_lines=num_removed.cast("long"),
        removed_spans=col("removed_spans"),
    )


def _build_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each window's hash and its first and last line numbers.

    The hash is 128 bits because 64-bit hashes collide in a large corpus.
    """
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, n: struct(
            n.alias("n"), btrim(line, lit(WHITESPACE)).alias("line")
        ),
    )
    non_blank_lines = F.filter(numbered_lines, lambda entry: entry.line != "").alias(
        "filled"
    )
    entries = [get("filled", col("start") + offset) for offset in range(window)]
    lines = [entry.line for entry in entries]
    first = entries[0].n.alias("first")
    last = entries[-1].n.alias("last")
    return (
        docs.select(document_key(), non_blank_lines)
        .select("*", posexplode_outer("filled").alias("start", "entry"))
        .filter(col("start") + window <= size("filled"))
        .select(
            xxhash64(lit(0), *lines).alias("high"),
            xxhash64(lit(1), *lines).alias("low"),
            struct("key", first, last).alias("place"),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of each window except the first.

    The first is found by aggregation, so boilerplate is combined map-side before the shuffle.
    """
    originals = (
        windows.groupBy("high", "low")
        .agg(F.min("place").alias("original"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    repeated = skew_safe_join(windows, originals, ["high", "low"])
    return repeated.filter(col("place") != col("original")).select("place.*")


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans.

    Assumes that sorting the windows by first line also sorts them by last line.
    """
    sorted_windows = sort_array(collect_set(struct("first", "last"))).alias("covered")

    def has_gap_after(index: Column) -> Column:
        has_gap = get("covered", index + 1).first > get("covered", index).last + 1
        return coalesce(has_gap, lit(True))

    spans = zip_with(
        F.filter("covered", lambda _, index: has_gap_after(index - 1)),
        F.filter("covered", lambda _, index: has_gap_after(index)),
        lambda start, end: struct(start.first.alias("first"), end.last.alias("last")),
    )
    return (
        windows.groupBy("key").agg(sorted_windows).select("key", spans.alias("spans"))
    )


def _remove_spans(spans: Column, lines: Column) -> Column:
    starts = array_prepend(transform(spans, lambda span: span.last + 1), 0)
    ends = array_append(spans["first"], array_size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")
