"""Jobs that export silver with amounts converted to USD or with tokenised IDs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from swipelake.operators.currencies import with_usd_amounts
from swipelake.operators.tokens import tokenise_ids
from swipelake.schemas import SILVER_SCHEMA
from swipelake.sources.tables import Table, silver_table
from swipelake.workspace import Workspace

log = logging.getLogger(__name__)


class ConversionResult(NamedTuple):
    """The converted table, its row count, and the number of rows with no exchange rate."""

    table: Table
    rows: int
    unconverted: int


def convert_to_usd(
    silver_df: DataFrame, rates_df: DataFrame, output_path: str
) -> ConversionResult:
    """Overwrite ``output_path`` with the silver rows and their USD amounts, partitioned by date."""
    with Workspace(silver_df.sparkSession, "rates") as workspace:
        converted_df = with_usd_amounts(
            silver_df.select(*SILVER_SCHEMA.names), rates_df, workspace
        )
        table = silver_table(silver_df.sparkSession, output_path, converted_df.schema)
        row_count = table.overwrite(converted_df)
    result = ConversionResult(
        table, row_count, table.read().filter(isnull("amount_usd")).count()
    )
    log.info(
        "Wrote %d row(s) to %s, %d without a rate.",
        row_count,
        output_path,
        result.unconverted,
    )
    return result


def export_tokenised(
    spark: SparkSession, silver_path: str, output_path: str, secret: str
) -> Table:
    """Overwrite ``output_path`` with silver's standard columns, tokenising the three ID columns."""
    tokenised_df = tokenise_ids(silver_table(spark, silver_path).read(), secret)
    export_table = silver_table(spark, output_path, tokenised_df.schema)
    log.info(
        "Exported %d row(s) to %s.", export_table.overwrite(tokenised_df), output_path
    )
    return export_table
