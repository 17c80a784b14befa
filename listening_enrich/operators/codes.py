"""Compact integer surrogate keys for long ids that are shuffled many times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.storage.scratch import materialize


def with_ordinal_codes(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` and add a zero-based sequential `code`, ordered by its unique `key`."""
    sorted_df = materialize(
        df.orderBy(key).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, total_rows = [], 0
    for partition_id, first_row_id, num_rows in sorted(partition_stats):
        offsets.append(f"{partition_id}, {total_rows - first_row_id}L")
        total_rows += num_rows
    offset_sql = f"map({', '.join(offsets)})[_part]" if offsets else "0"
    code_type = "int" if total_rows < 2**31 else "bigint"
    return sorted_df.selectExpr(
        "* EXCEPT (_part, _place)", f"{code_type}(_place + {offset_sql}) AS code"
    )
