"""Window operations that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Keep each group's first `limit` rows by the SQL `order_by`, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `limit` rows
    for a hot key.
    """
    rank_sql = f"row_number() OVER ({_partition_by_sql(keys)} ORDER BY {order_by}) AS {rank_column}"
    return df.selectExpr("*", rank_sql).filter(f"{rank_column} <= {limit}")


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep each group's first row by the SQL `order_by`."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


@dataclass(frozen=True)
class SlicedWindow:
    """A window over all preceding rows of a group, computed slice by slice.

    Each slice is aggregated to one row. A small window over those rows computes each slice's
    carry-over from the preceding slices, which is then prepended to the slice's own rows.
    The largest sort is thus one slice, regardless of group size.

    Attributes:
        keys: The partition columns. If empty, the whole table is one group.
        order: Columns that order a group's rows without ties.
        slice_by: A SQL expression that is non-decreasing in `order`, such as the date.
        descending: Whether to process each group in descending order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: str
    descending: bool = False

    def sum_before(
        self, df: DataFrame, value_sql: str, output_column: str
    ) -> DataFrame:
        """Add `output_column`: the sum of `value_sql` over preceding rows, 0 for the first row."""
        return self._scan(
            df,
            value_sql,
            output_column,
            "sum(_value)",
            "coalesce(sum(_value) {over}, 0)",
        )

    def last_before(
        self, df: DataFrame, value_sql: str, output_column: str
    ) -> DataFrame:
        """Add `output_column`: the last non-null value of `value_sql` in the preceding rows."""
        agg_function = "min_by" if self.descending else "max_by"
        order_by = ", ".join(self.order)
        slice_agg = f"{agg_function}(_value, struct({order_by})) FILTER (WHERE _value IS NOT NULL)"
        return self._scan(
            df, value_sql, output_column, slice_agg, "last(_value, true) {over}"
        )

    def _scan(
        self,
        df: DataFrame,
        value_sql: str,
        output_column: str,
        slice_agg: str,
        running_agg: str,
    ) -> DataFrame:
        direction = "DESC" if self.descending else "ASC"
        slice_keys = [*self.keys, "_slice"]
        row_order = ", ".join(f"{column} {direction}" for column in self.order)
        across_slices = running_agg.format(
            over=_preceding_rows_window_sql(self.keys, f"_slice {direction}")
        )
        within_slice = running_agg.format(
            over=_preceding_rows_window_sql(slice_keys, f"_own, {row_order}")
        )

        sliced = df.selectExpr(
            "*", f"{self.slice_by} AS _slice", f"{value_sql} AS _value", "true AS _own"
        )
        carry_over = (
            sliced.groupBy(*slice_keys)
            .agg(F.expr(f"{slice_agg} AS _value"))
            .selectExpr(*slice_keys, f"{across_slices} AS _value", "false AS _own")
        )
        return (
            sliced.unionByName(carry_over, allowMissingColumns=True)
            .selectExpr("*", f"{within_slice} AS {output_column}")
            .filter("_own")
            .drop("_slice", "_value", "_own")
        )


def with_histogram_ranks(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative weights to each group's histogram bins, for computing exact quantiles.

    `histogram` has one row per group and numeric `value`, which occurs `weight` times. Adds `below`
    (the weight of all smaller values) and `total` (the weight of the group).
    """
    log_bucket_sql = "signum(value) * rint(log1p(abs(value)) * 64)"
    window = SlicedWindow(keys, ["value"], log_bucket_sql)
    totals = histogram.groupBy(*keys).agg(F.expr("sum(weight) AS total"))
    return window.sum_before(histogram, "weight", "below").join(totals, list(keys))


def with_run_start(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: str
) -> DataFrame:
    """Assign each group's intervals to runs (gaps and islands) and add each run's `run_start`.

    Intervals belong to the same run if they are at most the SQL expression `max_gap` apart.
    A group's intervals are sorted in one task. Callers pre-aggregate to one interval per bucket of
    width `max_gap`, so the number of intervals depends on the range and not on the data volume.
    """
    order_by = f"{start}, {end}"
    continues_run = f"{start} - max({end}) {_preceding_rows_window_sql(keys, order_by)} <= {max_gap}"
    running_window = f"OVER ({_partition_by_sql(keys)} ORDER BY {order_by})"
    return intervals.selectExpr(
        "*", f"IF({continues_run}, NULL, {start}) AS _opens"
    ).selectExpr("* EXCEPT (_opens)", f"max(_opens) {running_window} AS run_start")


def _partition_by_sql(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def _preceding_rows_window_sql(keys: Sequence[str], order_by: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER ({_partition_by_sql(keys)} ORDER BY {order_by} {frame})"
