"""Print results in full. ``DataFrame.show`` truncates without reporting how many rows it omits."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

PAGE_ROWS = 1000


def print_rows(df: DataFrame) -> None:
    """Print all rows, untruncated and paginated, fetching one partition at a time to the driver."""
    string_cols = [
        coalesce(df[name].cast("string"), lit("NULL")) for name in df.columns
    ]
    row_iterator = df.select(*string_cols).toLocalIterator()
    while page := list(islice(row_iterator, PAGE_ROWS)):
        lines = [df.columns, *page]
        widths = [max(map(len, column)) for column in zip(*lines)]
        for line in lines:
            print("", *map(str.ljust, line, widths), "", sep="|")
        print(flush=True)
