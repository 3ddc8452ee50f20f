"""Exact, distributed isotonic regression of rates, without collecting points on a single node.

The optimal non-decreasing rates are the slopes of the lower convex hull of cumulative successes
against cumulative trials. Starting from one chord, each iteration splits every chord at the point
farthest below it, as in Quickhull. Each split shrinks the area that can still contain a vertex to a
quarter or less, and all coordinates are integers, so the number of iterations is logarithmic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from swipelake.operators.ranking import with_prefix_sums
from swipelake.operators.skew import skew_safe_join
from swipelake.workspace import Workspace, step_workspaces


def with_isotonic_rate(
    points: DataFrame,
    output_col: str,
    order_col: str,
    trials_col: str,
    successes_col: str,
) -> DataFrame:
    """Add the least-squares rate, constrained to be non-decreasing in ``order_col``.

    Each row must have a unique ``order_col`` value, a positive trial count and a success count.
    """
    spark = points.sparkSession
    point = col("at")
    vertex = col("corner")
    with Workspace(spark, "points") as workspace, step_workspaces(
        spark, "hull"
    ) as iteration_workspaces:
        rows = workspace.store(points).select(struct("*").alias("row"))
        cumulative_df, totals = with_prefix_sums(
            rows,
            [f"row.{order_col}"],
            workspace,
            x=f"row.{trials_col}",
            y=f"row.{successes_col}",
        )
        initial_chord = {
            "at": struct("x", "y"),
            "start": _point(0, 0),
            "end": _point(**totals),
        }
        chords = workspace.store(
            cumulative_df.withColumns(initial_chord).drop("x", "y")
        )
        new_endpoints = {
            "start": when(point >= vertex, vertex).otherwise(col("start")),
            "end": when(point < vertex, vertex).otherwise(col("end")),
        }
        while True:
            joined_df = skew_safe_join(
                chords.drop("corner"), _find_hull_vertices(chords), "start", "left"
            )
            chords, stats = next(iteration_workspaces).store_and_measure(
                joined_df.withColumns(new_endpoints), n=count(vertex)
            )
            if not stats["n"]:
                break
        slope = _offset_from_start("end", "y") / _offset_from_start("end", "x")
        return Workspace(spark, "isotonic").store(
            chords.select("row.*", slope.alias(output_col))
        )


def _find_hull_vertices(chords: DataFrame) -> DataFrame:
    """Return the point farthest below each chord, if any. Decimals keep the products exact."""

    def cross_term(y_point_col: str, x_point_col: str) -> Column:
        return _offset_from_start(y_point_col, "y").cast(
            "decimal(18,0)"
        ) * _offset_from_start(x_point_col, "x")

    cross_product = cross_term("at", "end") - cross_term("end", "at")
    farthest_point = min_by("at", struct(cross_product, "at")).alias("corner")
    return chords.filter(cross_product < 0).groupBy("start").agg(farthest_point)


def _offset_from_start(point_col: str, axis: str) -> Column:
    return col(point_col)[axis] - col("start")[axis]


def _point(x: int, y: int) -> Column:
    return struct(lit(x).cast("long").alias("x"), lit(y).cast("long").alias("y"))
