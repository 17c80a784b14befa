"""Top-k set similarity search, computed as a tiled sparse matrix product.

Sets are hash-partitioned into blocks of bounded size, and a task counts the overlaps between two
blocks. Tasks emit only each set's top candidates, so the full list of overlapping pairs is never
materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.operators.joins import join_on
from listening_enrich.operators.windows import top_per_group
from listening_enrich.session import register_pickle_by_value
from listening_enrich.storage.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

ROWS_PER_BLOCK = 1_000_000

# A member of at least this many sets is a hub, and is counted with bitmasks when that is cheaper.
HUB_SETS = 2_000

_MASK_BITS = 62
_PAIRS_AT_ONCE = 2_000_000
_TASKS_PER_BLOCK = 16


def find_top_k_similar_sets(
    members: DataFrame, count: int, min_overlap: int
) -> DataFrame:
    """Return each set's `count` most similar sets that share at least `min_overlap` members.

    `members` has distinct (set id, member) rows. The result is exact, and has `id`, `place`,
    `other_id`, `shared` and `jaccard`. Ties are broken by the smaller id.
    """
    members, metrics = materialize_with_metrics(
        members.toDF("id", "member"), F.expr("count(*) AS rows")
    )
    num_cores = members.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(metrics["rows"] / ROWS_PER_BLOCK), math.ceil(math.sqrt(num_cores))
    )

    entry_sql = "struct(id, size, hubs)"
    postings = materialize(
        _with_hub_masks(members, count, min_overlap)
        .groupBy(
            "member", "is_hub", F.expr(f"pmod(xxhash64(id), {num_blocks}) AS block")
        )
        .agg(
            F.expr(f"collect_list({entry_sql}) AS sets"),
            F.expr(f"collect_list({entry_sql}) FILTER (WHERE offered) AS partners"),
        )
    )
    candidates = postings.filter("size(partners) > 0").selectExpr(
        "member", "block AS other", "partners"
    )
    num_partitions = num_blocks * min(num_blocks, _TASKS_PER_BLOCK)
    tiles = (
        postings.drop("partners")
        .join(candidates.hint("merge"), "member")
        .filter("block != other OR size(sets) > 1")
        .selectExpr(
            "* EXCEPT (member)",
            f"int(pmod(block * {num_blocks} + other, {num_partitions})) AS task",
        )
        .repartitionById(num_partitions, "task")
    )
    tile_top_k = tiles.groupBy("task", "block", "other").applyInArrow(
        lambda tile: _find_top_k_in_tile(tile, count, min_overlap),
        "id string, other_id string, shared bigint, jaccard double",
    )
    top_k = top_per_group(tile_top_k, ["id"], "jaccard DESC, other_id", count)
    return top_k.select("id", "place", "other_id", "shared", "jaccard")


def _with_hub_masks(members: DataFrame, count: int, min_overlap: int) -> DataFrame:
    """Add each set's `size` and `hubs` bitmask, and flag candidate rows as `offered`.

    Joining on a hub would generate all pairs of its sets. This is avoidable: shared hubs can be
    counted from the bitmasks, and among candidates that share only hubs with a set, only the
    smallest few per mask can reach its top k. A hub therefore emits only those as candidates. Each
    extra hub doubles the number of masks, so it is included only while the masks yield no more
    candidates than it has sets.
    """
    degrees = members.groupBy("member").count().filter(f"count >= {HUB_SETS}")
    ranked_members = enumerate(
        degrees.orderBy(F.desc("count"), "member").take(_MASK_BITS), start=1
    )
    hubs = [
        member
        for rank, (member, degree) in ranked_members
        if (count + 1) * 2**rank <= degree
    ]
    hub_position = F.array_position(F.lit(hubs).cast("array<string>"), F.col("member"))
    tagged_members = members.withColumn("hub_no", hub_position.cast("int"))
    sets = tagged_members.groupBy("id").agg(
        F.expr("count(*) AS size"),
        F.expr("bit_or(IF(hub_no > 0, 1L << hub_no, 0)) AS hubs"),
    )
    sets = sets.filter(f"size >= {min_overlap}")
    is_candidate_sql = "hub_no = 0"
    if hubs:
        smallest_sets = top_per_group(sets, ["hubs"], "size, id", count + 1).select(
            "id", "place"
        )
        sets = sets.join(smallest_sets, "id", "left")
        is_candidate_sql += " OR place IS NOT NULL"
    return join_on(tagged_members, sets, ["id"], "inner").selectExpr(
        "member",
        "id",
        "size",
        "hubs",
        "hub_no > 0 AS is_hub",
        f"{is_candidate_sql} AS offered",
    )


class _FlattenedSetLists:
    """A column of lists of sets stored as flat arrays, with the sets indexed in id order."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        entries = pc.list_flatten(column).combine_chunks()
        self.lengths = pc.list_value_length(column).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        ranks = pc.rank(entries.field("id"), tiebreaker="dense")
        self.numbers = ranks.to_numpy().astype(np.int64) - 1
        sets = entries.take(np.unique(self.numbers, return_index=True)[1])
        self.ids = sets.field("id")
        self.sizes = sets.field("size").to_numpy()
        self.hubs = sets.field("hubs").to_numpy()


def _find_top_k_in_tile(tile: pa.Table, count: int, min_overlap: int) -> pa.Table:
    """Return the top `partners` for each of a tile's `sets`. A tile has one row per member."""
    left = _FlattenedSetLists(tile["sets"])
    right = _FlattenedSetLists(tile["partners"])
    results = []
    for left_idx, right_idx, overlap in _count_cooccurrences(
        left, right, ~tile["is_hub"].to_numpy()
    ):
        overlap = overlap + np.bitwise_count(
            left.hubs[left_idx] & right.hubs[right_idx]
        )
        left_idx, right_idx, overlap = (
            values[overlap >= min_overlap] for values in (left_idx, right_idx, overlap)
        )
        jaccard = overlap / (left.sizes[left_idx] + right.sizes[right_idx] - overlap)
        # The sort is stable, so tied candidates stay in id order.
        order = np.lexsort((-jaccard, left_idx))
        # Keep one extra candidate, since a set may match itself.
        top_k = order[
            np.arange(len(left_idx)) - np.searchsorted(left_idx, left_idx) <= count
        ]
        ids = {
            "id": left.ids.take(left_idx[top_k]),
            "other_id": right.ids.take(right_idx[top_k]),
        }
        results.append(
            pa.table({**ids, "shared": overlap[top_k], "jaccard": jaccard[top_k]})
        )
    table = pa.concat_tables(results)
    return table.filter(pc.not_equal(table["id"], table["other_id"]))


def _count_cooccurrences(
    left: _FlattenedSetLists, right: _FlattenedSetLists, row_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sorted batches of (left index, right index, count) for sets that co-occur in a row.

    Only rows selected by `row_mask` contribute to a pair's count.
    """
    order = np.argsort(left.numbers)
    set_idx = left.numbers[order]
    row_idx = np.repeat(np.arange(len(left.lengths)), left.lengths)[order]
    batch_ids = (
        np.cumsum(np.bincount(set_idx, right.lengths[row_idx])) // _PAIRS_AT_ONCE
    )
    boundaries = np.flatnonzero(np.diff(batch_ids[set_idx])) + 1
    for batch_sets, batch_rows in zip(
        np.split(set_idx, boundaries), np.split(row_idx, boundaries)
    ):
        fan_out = right.lengths[batch_rows]
        expand = partial(np.repeat, repeats=fan_out)
        offsets = right.starts[batch_rows] - (np.cumsum(fan_out) - fan_out)
        matched_sets = right.numbers[expand(offsets) + np.arange(fan_out.sum())]
        # Pack `row_mask` into the lowest bit to carry it through the sort.
        packed_pairs = np.sort(
            expand(batch_sets * len(right.ids) * 2 + row_mask[batch_rows])
            + matched_sets * 2
        )
        group_starts = np.flatnonzero(np.diff(packed_pairs >> 1, prepend=-1))
        left_idx, right_idx = np.divmod(packed_pairs[group_starts] >> 1, len(right.ids))
        yield left_idx, right_idx, np.add.reduceat(packed_pairs & 1, group_starts)
