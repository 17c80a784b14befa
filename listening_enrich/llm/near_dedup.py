"""Near-duplicate detection using MinHash LSH, star-graph candidates and exact verification.

1. Documents with identical shingle sets are linked up front, and only one representative continues.
2. Each member of an LSH bucket is compared only with the hub, the member with the smallest id, so
   the number of comparisons is linear in the bucket size.
3. A star can miss an edge between two members if one is dissimilar to the hub. So if a bucket still
   spans several connected components, every member outside the largest also becomes a hub.

As a result, any two documents that share a bucket are either compared or already connected.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from listening_enrich.llm.frames import all_partition_ids, hash_partition_id
from listening_enrich.llm.minhash import bins_per_band, shingle_set, minhash_sketch
from listening_enrich.operators.graphs import with_connected_component
from listening_enrich.operators.joins import broadcast_if_small, join_on
from listening_enrich.storage.scratch import materialize, materialize_with_metrics

# Approximate number of shingles on each side (hubs and spokes) of one comparison task.
SHINGLES_PER_TILE = 500_000


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    bands: int = 32,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Args:
        docs: documents with doc_id and text. Text is ASCII-lowercased and split on ASCII whitespace.
        threshold: the minimum similarity for an edge. Every edge is verified on the full sets.
        shingle_words: the number of words per shingle. A shorter text becomes a single shingle.
        bands: the number of LSH bands. Each document is assigned one bucket per band.
        miss_rate: the probability that a pair exactly at the threshold shares no bucket. It sets
            the band width; the probability drops sharply for more similar pairs.

    Returns:
        One row per input row with doc_id, n_shingles, component_id (the smallest doc_id in its
        connected component) and kept (whether doc_id equals component_id).

    Texts that are null or have no words never match. Rows with a null doc_id never match either;
    they are kept with a null component_id. Rows that share a doc_id form one node with the edges of
    all their texts. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(str(threshold))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch_col = minhash_sketch(
        "text", shingle_words, bands, bins_per_band(threshold, bands, miss_rate)
    )
    sketches = materialize(docs.select("doc_id", F.inline(F.array(sketch_col))))

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = _build_stars(
        valid_sketches.select("fingerprint", "doc_id"), "fingerprint"
    )
    exact_duplicates = materialize(exact_duplicates.filter("doc_id != star"))
    doc_buckets = valid_sketches.join(
        exact_duplicates, ["doc_id", "fingerprint"], "anti"
    ).select(F.explode("buckets").alias("bucket"), "doc_id", "n_shingles")
    members = materialize(_build_stars(doc_buckets, "bucket"))
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct(), ["doc_id"])
    shingle_sets = materialize(
        docs.join(candidate_ids, "doc_id", "semi").select(
            "doc_id", shingle_set("text", shingle_words).alias("shingles")
        )
    )

    stars = members.selectExpr(
        "star", "doc_id", "n_shingles", "doc_id AS component", "doc_id = star AS is_hub"
    )
    edges = _verify_candidate_edges(stars.distinct(), shingle_sets, min_similarity)
    clustered_members = materialize(
        with_connected_component(members, "doc_id", edges, "component")
    )
    missed_edges = _verify_candidate_edges(
        _build_cross_component_stars(clustered_members), shingle_sets, min_similarity
    )

    all_edges = (
        clustered_members.select("doc_id", "component")
        .union(missed_edges)
        .union(exact_duplicates.drop("fingerprint"))
    )
    clustered_docs = with_connected_component(
        sketches.select("doc_id", "n_shingles"), "doc_id", all_edges, "component"
    )
    return clustered_docs.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` marks as kept, with all their columns.

    Rows that share a doc_id are deduplicated, keeping the one whose text sorts first.
    """
    duplicates, metrics = materialize_with_metrics(
        find_near_duplicates(docs, threshold, **options)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .filter("count > 1 OR NOT kept"),
        F.expr("count_if(kept) AS repeated"),
    )
    keyed_docs = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    duplicate_ids = broadcast_if_small(duplicates.select("doc_id"), ["doc_id"])
    deduplicated = keyed_docs.join(duplicate_ids, "doc_id", "anti").select("doc")
    if metrics["repeated"]:
        same_id_groups = keyed_docs.join(
            duplicates.filter("kept"), "doc_id", "semi"
        ).groupBy("doc_id")
        first_doc = F.expr("min_by(doc, struct(text, to_json(doc))) AS doc")
        deduplicated = deduplicated.union(same_id_groups.agg(first_doc).select("doc"))
    return deduplicated.select("doc.*")


def _build_stars(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is shared by several documents, adding their minimum doc_id as `star`."""
    id_ranges = df.groupBy(key).agg(
        F.expr("min(doc_id) AS star"), F.expr("max(doc_id) AS last")
    )
    return join_on(df, id_ranges.filter("star < last").drop("last"), [key], "inner")


def _build_cross_component_stars(clustered_members: DataFrame) -> DataFrame:
    """Build stars for buckets whose spokes span several components, keyed by the largest component.

    Buckets with the same largest component are merged into one star, so a document appears in it
    once rather than once per band.
    """
    spokes = clustered_members.filter("doc_id != star").drop("star")
    multi_component_buckets = (
        spokes.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("min(struct(-count, component)).component AS star"),
            F.expr("count(*) parts"),
        )
        .filter("parts > 1")
    )
    members = join_on(spokes, multi_component_buckets, ["bucket"], "inner")
    return members.selectExpr(
        "star", "doc_id", "n_shingles", "component", "component != star AS is_hub"
    ).distinct()


def _verify_candidate_edges(
    stars: DataFrame, shingle_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Compare each star's hubs with all its members and return the edges between components.

    Hubs are hash-partitioned into `blocks` partitions and members into `shares` partitions, and
    each pair of a hub partition and a member partition forms a tile. A shingle set is shuffled to a
    tile only once, regardless of how many comparisons use it.
    """
    stars = materialize(stars)
    tile_plan, metrics = materialize_with_metrics(
        _plan_tiles(stars), F.max("blocks").alias("blocks")
    )
    if metrics["blocks"] is None:
        return stars.select("doc_id", "component").limit(0)
    if metrics["blocks"] > 1:
        stars = materialize(
            _prune_dissimilar_members(
                stars, tile_plan.filter("blocks > 1"), shingle_sets, min_similarity
            )
        )
        tile_plan = _plan_tiles(stars)

    num_hub_partitions = F.col("blocks")
    num_spoke_partitions = F.col("shares")
    hub_partition = F.when(
        F.col("is_hub"), hash_partition_id(num_hub_partitions, "doc_id")
    )
    spoke_partition = hash_partition_id(num_spoke_partitions, "doc_id", "star")
    spoke_tiles = F.transform(
        all_partition_ids(num_hub_partitions),
        lambda i: i * num_spoke_partitions + spoke_partition,
    )
    hub_tiles = F.transform(
        all_partition_ids(num_spoke_partitions),
        lambda i: hub_partition * num_spoke_partitions + i,
    )
    tiles = F.when(F.col("is_hub"), F.array_union(spoke_tiles, hub_tiles)).otherwise(
        spoke_tiles
    )
    tile_assignments = (
        join_on(stars, tile_plan, ["star"], "inner")
        .join(shingle_sets, "doc_id")
        .withColumn("tile", F.explode(tiles))
        .select(
            "star",
            "tile",
            "component",
            "shingles",
            F.expr("tile div shares").eqNullSafe(hub_partition).alias("is_hub"),
            (F.col("tile") % num_spoke_partitions == spoke_partition).alias("is_spoke"),
        )
    )
    edges = tile_assignments.groupBy("star", "tile").applyInArrow(
        lambda tile: _find_edges_in_tile(tile, min_similarity), "hub long, spoke long"
    )
    return materialize(edges)


def _plan_tiles(stars: DataFrame) -> DataFrame:
    return (
        stars.groupBy("star")
        .agg(
            F.expr(
                f"ceil(sum(IF(is_hub, n_shingles, 0)) / {SHINGLES_PER_TILE}) AS blocks"
            ),
            F.expr(f"ceil(sum(n_shingles) / {SHINGLES_PER_TILE}) AS shares"),
        )
        .filter("blocks > 0")
    )


def _prune_dissimilar_members(
    stars: DataFrame,
    large_stars: DataFrame,
    shingle_sets: DataFrame,
    min_similarity: Fraction,
) -> DataFrame:
    """Drop members of `large_stars` that have too many shingles found in no other member.

    They cannot meet the threshold with any other member. Without pruning, the many documents that
    land in one bucket because of a shared passage or template would all be compared pairwise.
    """
    members = join_on(stars, large_stars.select("star"), ["star"], "semi").drop(
        "n_shingles"
    )
    with_shingles = members.join(shingle_sets, "doc_id").selectExpr(
        "star",
        "struct(doc_id, bigint(size(shingles)) AS n_shingles, component, is_hub) AS member",
        "xxhash64(doc_id, shingles) AS holder",
        "shingles",
    )
    unshared_counts = (
        with_shingles.selectExpr("star", "holder", "explode(shingles) AS shingle")
        .groupBy("star", "shingle")
        .agg(F.expr("min(holder) AS holder"), F.expr("max(holder) AS last"))
        .filter("holder = last")
        .groupBy("star", "holder")
        .agg(F.count("*").alias("unshared"))
    )
    num_shingles = F.col("member.n_shingles")
    num_shared = num_shingles - F.coalesce("unshared", F.lit(0))
    candidates = (
        with_shingles.join(unshared_counts, ["star", "holder"], "left")
        .filter(
            num_shared * min_similarity.denominator
            >= num_shingles * min_similarity.numerator
        )
        .select("star", "member.*")
    )
    return join_on(stars, large_stars.select("star"), ["star"], "anti").unionByName(
        candidates.distinct()
    )


def _find_edges_in_tile(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Return one edge for each merge of two components by a matching hub and spoke in the tile."""
    hashes, offsets = from_list_array(tile["shingles"])
    sizes = np.diff(offsets)
    encoded = hashes.dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    shared_counts = np.add.reduceat(
        np.bincount(shingle_ids)[shingle_ids] > 1, offsets[:-1]
    )
    is_candidate = (
        shared_counts * min_similarity.denominator >= sizes * min_similarity.numerator
    )
    spokes = np.flatnonzero(is_candidate & tile["is_spoke"].to_numpy())
    spoke_shingle_ids = shingle_ids[
        concat_ranges(offsets[spokes], sizes[spokes])
    ].astype(np.intp)
    spoke_starts = lengths_to_offsets(sizes[spokes])[:-1]

    components = tile["component"].to_numpy().copy()
    edges = []
    for hub in np.flatnonzero(is_candidate & tile["is_hub"].to_numpy()):
        if (components[spokes] == components[hub]).all():
            continue
        in_hub = np.zeros(len(encoded.dictionary), bool)
        in_hub[shingle_ids[offsets[hub] : offsets[hub + 1]]] = True
        intersection_sizes = np.add.reduceat(in_hub[spoke_shingle_ids], spoke_starts)
        union_sizes = sizes[hub] + sizes[spokes] - intersection_sizes
        matches = spokes[
            intersection_sizes * min_similarity.denominator
            >= union_sizes * min_similarity.numerator
        ]
        components_to_merge = np.setdiff1d(components[matches], components[hub])
        edges += [(components[hub], component) for component in components_to_merge]
        components[np.isin(components, components_to_merge)] = components[hub]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["hub", "spoke"])
