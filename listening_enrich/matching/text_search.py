"""Full-text catalog search that tolerates differences in word order, extra words and accents.

Each name is tokenized into a set of words weighted by inverse document frequency (IDF) over the
catalog's names. Names are compared by cosine similarity, and a track's relevance score is the
product of its artist similarity and title similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.names import is_matched, words
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.resolve import (
    HIT_ORDER,
    NAME_KEYS,
    build_track_index,
    get_distinct_pairs,
    build_name_keys,
)
from listening_enrich.operators.joins import bucket_join, join_on
from listening_enrich.operators.windows import first_per_group
from listening_enrich.schemas import MATCH_COLUMNS, MISSING, PAIR_COLUMNS
from listening_enrich.storage.scratch import materialize, materialize_with_metrics

# A word absent from the catalog is most likely a typo or an annotation, so it gets a low weight.
UNKNOWN_WORD_WEIGHT = 1.0

_FIELDS = ("artist", "title")


def search_full_text(
    history: DataFrame, catalog: Catalog, min_similarity: float = 0.55
) -> DataFrame:
    """Return each pair's best track and `score`, requiring `min_similarity` on artist and title.

    The exact match found by `resolve` ranks first, with the maximum score of 1. Other hits are
    ordered by score descending, then search_rank ascending (nulls last), then id. Pairs with an
    exact match can therefore skip the inverted index. A pair with no hit keeps its sentinel value
    and has a null score.
    """
    matches = materialize(catalog.match(get_distinct_pairs(history)))
    unmatched = matches.filter(f"trackID = '{MISSING}'").select(
        *PAIR_COLUMNS, *build_name_keys(*PAIR_COLUMNS)
    )
    hits = _find_best_hits(
        unmatched.select(*NAME_KEYS).distinct(), catalog, min_similarity
    )
    search_results = unmatched.join(hits, NAME_KEYS, "left").fillna(
        {"trackID": MISSING}
    )
    resolved = matches.filter(f"trackID != '{MISSING}'").select(
        "*", F.when(is_matched(), 1.0)
    )
    return search_results.select(*PAIR_COLUMNS, *MATCH_COLUMNS, "score").union(resolved)


def _find_best_hits(
    queries: DataFrame, catalog: Catalog, min_similarity: float
) -> DataFrame:
    entries, metrics = materialize_with_metrics(
        build_track_index(catalog.tracks).unionByName(
            queries, allowMissingColumns=True
        ),
        F.expr("count(trackID) AS tracks"),
    )
    weighted_names = materialize(
        _compute_term_weights(entries, metrics["tracks"], min_similarity)
    )
    for field in _FIELDS:
        bags = weighted_names.filter(f"field = '{field}'").select("name", "bag")
        entries = join_on(entries, bags.toDF(f"{field}_key", field), [f"{field}_key"])
    entries = materialize(entries.withColumn("id", F.xxhash64(*NAME_KEYS)))
    query_entries = entries.filter("trackID IS NULL").selectExpr(
        "id AS query_id", "struct(*) AS query"
    )
    tracks = entries.filter("trackID IS NOT NULL")

    postings = _build_inverted_index(entries.filter("trackID IS NULL")).toDF(
        "query_id", "bucket"
    )
    candidates = (
        bucket_join(postings, _build_inverted_index(tracks))
        .select("query_id", "id")
        .distinct()
    )
    scored = (
        join_on(
            join_on(candidates, query_entries, ["query_id"], "inner"),
            tracks,
            ["id"],
            "inner",
        )
        .selectExpr(
            *(f"query.{key}" for key in NAME_KEYS),
            *MATCH_COLUMNS,
            "search_rank",
            *(
                f"{_cosine_similarity_sql(f'query.{field}', field)} AS in_{field}"
                for field in _FIELDS
            ),
        )
        .filter(f"least(in_artist, in_title) >= {min_similarity}")
        .selectExpr("*", "round(in_artist * in_title, 9) AS score")
    )
    return first_per_group(scored, NAME_KEYS, f"score DESC, {HIT_ORDER}")


def _compute_term_weights(
    entries: DataFrame, num_tracks: int, min_similarity: float
) -> DataFrame:
    """Return each field's distinct names with a `bag` of word `weights`, their `total` and `leads`.

    `leads` is a prefix filter: it takes the rarest words until the remaining weight is too low to
    reach `min_similarity`. Similar names therefore share a prefix word, and common words like "the"
    are not indexed.
    """
    unpivot_sql = "stack(2, 'artist', artist_key, 'title', title_key) AS (field, name)"
    terms = (
        entries.selectExpr(unpivot_sql, "trackID")
        .groupBy("field", "name")
        .agg(F.expr("count(trackID) > 0 AS in_catalog"))
        .select("*", F.explode(words("name")).alias("word"))
    )
    idf_sql = f"ln(1 + try_divide({num_tracks}, count_if(in_catalog)))"
    weights = terms.groupBy("field", "word").agg(
        F.expr(f"coalesce({idf_sql}, {UNKNOWN_WORD_WEIGHT}) AS weight")
    )
    suffix_weight_sql = "aggregate(slice(terms.weight, i + 1, size(terms)), 0D, (sum, weight) -> sum + weight)"
    prefix_sql = f"filter(terms.word, (word, i) -> {suffix_weight_sql} >= {min_similarity**2} * total - 1e-9) AS leads"
    return (
        join_on(terms, weights, ["field", "word"])
        .groupBy("field", "name")
        .agg(
            F.expr("sort_array(collect_list(struct(weight, word)), false) AS terms"),
            F.expr("sum(weight) AS total"),
        )
        .selectExpr(
            "field",
            "name",
            f"struct(map_from_arrays(terms.word, terms.weight) AS weights, total, {prefix_sql}) AS bag",
        )
    )


def _build_inverted_index(entries: DataFrame) -> DataFrame:
    """Index entries by the hash of each (artist prefix word, title prefix word) pair."""
    return (
        entries.selectExpr("id", "title.leads", "explode(artist.leads) AS artist_word")
        .selectExpr("id", "artist_word", "explode(leads) AS title_word")
        .selectExpr("id", "xxhash64(artist_word, title_word) AS bucket")
    )


def _cosine_similarity_sql(bag: str, other_bag: str) -> str:
    merge_sql = f"(sum, word) -> sum + coalesce({other_bag}.weights[word], 0)"
    return f"aggregate(map_keys({bag}.weights), 0D, {merge_sql}) / sqrt({bag}.total * {other_bag}.total)"
