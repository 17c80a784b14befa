"""Play-level filters and transformations shared by most analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.times import parse_end_time
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import with_track_columns
from listening_enrich.session import compute_task_count

# Number of plays that one task can group and sort in memory.
PLAYS_PER_TASK = 500_000


def filter_valid_plays(history: DataFrame) -> DataFrame:
    """Keep plays with a non-null personID and a positive duration."""
    return history.filter("personID IS NOT NULL AND msPlayed > 0")


def with_end_timestamp(history: DataFrame) -> DataFrame:
    """Add the `ended_at` timestamp and drop plays without a valid end time."""
    # Use a generator so the timestamp is parsed once, not again in every filter that uses it.
    ended_at = F.explode(F.array(parse_end_time())).alias("ended_at")
    return history.select("*", ended_at).filter("ended_at IS NOT NULL")


def with_artist(history: DataFrame, catalog: Catalog, *columns: str) -> DataFrame:
    """Add artistID and `columns` from the catalog, dropping plays with no personID or artistID."""
    plays = history.filter("personID IS NOT NULL")
    return with_track_columns(plays, catalog, "artistID", *columns).filter(
        "artistID IS NOT NULL"
    )


def repartition_by_person_and_month(history: DataFrame, num_plays: int) -> DataFrame:
    """Add `month` and repartition by personID and month, sized for about `num_plays` rows.

    Aggregations whose keys include both columns then need no further shuffle. A person's plays
    repeat the same names, so colocating them also greatly improves compression.
    """
    num_partitions = compute_task_count(history.sparkSession, num_plays, PLAYS_PER_TASK)
    plays_with_month = history.withColumn("month", F.expr("left(endTime, 7)"))
    return plays_with_month.repartition(num_partitions, "personID", "month")
