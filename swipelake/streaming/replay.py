"""Helpers to split an archived feed into consecutive batches for replay through a stream."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from swipelake.functions.times import from_unix_micros


def compute_time_boundaries(df: DataFrame, time_col: str, parts: int) -> list[datetime]:
    """Return the timestamps that split the range of ``time_col`` into ``parts`` equal intervals."""
    start, end = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    if start is None:
        return []
    return [
        from_unix_micros(start + (end - start) * n // parts) for n in range(1, parts)
    ]


def split_by_time(
    df: DataFrame, time_col: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into ``len(boundaries) + 1`` chronological batches with inclusive lower bounds."""
    batches = []
    for start, end in pairwise([None, *boundaries, None]):
        batch = df.filter(col(time_col) >= start) if start else df
        batches.append(batch.filter(col(time_col) < end) if end else batch)
    return batches
