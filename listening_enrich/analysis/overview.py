"""Aggregate statistics across all listeners in a study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.analysis.plays import with_end_timestamp, with_artist
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import enrich_pairs, with_track_columns
from listening_enrich.matching.resolve import count_pairs
from listening_enrich.operators.windows import with_histogram_ranks
from listening_enrich.storage.scratch import materialize

# 2^13 registers give a standard error of 1.2%. Low-cardinality sketches use far less than the
# full 8 kB.
SKETCH_BITS = 13

QUANTILE_FEATURES = ["valence", "energy", "tempo"]
PERCENTILES = (10, 50, 90)


def aggregate_by_weekday_and_hour(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Aggregate plays, listeners, valence and energy by weekday and hour, with all subtotals.

    Weekday 1 is Monday.
    """
    sum_exprs, mean_exprs = ["count(*) AS n"], []
    for name in ("valence", "energy"):
        sum_exprs += [f"sum({name}) AS {name}_sum", f"count({name}) AS {name}_plays"]
        mean_exprs.append(f"try_divide(sum({name}_sum), sum({name}_plays)) AS {name}")
    person_totals = (
        with_end_timestamp(with_track_columns(history, catalog, "valence", "energy"))
        .selectExpr("*", "weekday(ended_at) + 1 AS weekday", "hour(ended_at) AS hour")
        .groupBy("weekday", "hour", "personID")
        .agg(*map(F.expr, sum_exprs))
    )
    # A zero-count placeholder row ensures the cube emits a grand total even with no plays.
    placeholder = history.sparkSession.sql("SELECT 1 AS weekday, 0 AS hour, 0L AS n")
    return (
        person_totals.unionByName(placeholder, allowMissingColumns=True)
        .cube("weekday", "hour")
        .agg(
            *map(
                F.expr,
                ["sum(n) AS plays", "count(DISTINCT personID) AS persons", *mean_exprs],
            )
        )
        .filter("plays > 0 OR (weekday IS NULL AND hour IS NULL)")
    )


def estimate_artist_reach(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Count plays and estimate distinct listeners per artist, by quarter and for ``all`` time.

    Builds one HyperLogLog sketch per quarter and merges them for the all-time estimate.
    """
    quarter_label = "format_string('%04d-Q%d', year(quarter), quarter(quarter))"
    # Prefix the id because sketches ignore the empty string, which is a valid personID.
    sketch_expr = f"hll_sketch_agg(concat('#', personID), {SKETCH_BITS}) AS sketch"
    total_plays = F.expr("sum(plays) AS plays")
    return (
        with_end_timestamp(with_artist(history, catalog))
        .groupBy("artistID", F.expr("trunc(date(ended_at), 'quarter') AS quarter"))
        .agg(F.expr("count(*) AS plays"), F.expr(sketch_expr))
        .selectExpr("*", f"explode(array({quarter_label}, 'all')) AS period")
        .groupBy("artistID", "period")
        .agg(
            total_plays,
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS listeners"),
        )
    )


def compute_genre_quantiles(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute play-weighted percentiles of valence, energy and tempo for each genre.

    All plays of a track share its feature values, so plays are first counted per artist-track
    pair. This yields a catalog-sized weighted histogram whose percentiles are exact.
    """
    histogram = materialize(
        enrich_pairs(count_pairs(history), catalog, return_all=True)
        .selectExpr(
            "explode(array_distinct(genres)) AS genre", "plays", *QUANTILE_FEATURES
        )
        .unpivot(["genre", "plays"], QUANTILE_FEATURES, "feature", "value")
        .filter("genre IS NOT NULL AND value IS NOT NULL")
        .groupBy("genre", "feature", "value")
        .agg(F.expr("sum(plays) AS weight"))
    )
    percentiles = [
        f"max(IF(below * 100 < total * {p}, value, NULL)) AS p{p}" for p in PERCENTILES
    ]
    return (
        with_histogram_ranks(histogram, ["genre", "feature"])
        .groupBy("genre", "feature", F.expr("total AS plays"))
        .agg(*map(F.expr, percentiles))
    )
