"""Removing passages that an earlier document already holds, found by suffix automata.

The segments that later documents repeat are the reference. It is cut into shards of bounded size,
each shard is compiled into a suffix automaton, and the automata are broadcast. The segments of the
later documents are streamed through them for their matching statistics, and every maximal match of
the threshold length or more is removed. `segment_routes` spares a segment the shards in which it
can find nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.llm.arrays import from_list_array, offsets_to_parent_indices
from listening_enrich.llm.frames import all_partition_ids, hash_partition_id
from listening_enrich.llm.segment_routes import SEGMENT_WINDOWS, build_segment_routes
from listening_enrich.llm.suffix_automaton import SuffixAutomaton
from listening_enrich.llm.words import TokenizedTexts, text_slices
from listening_enrich.operators.joins import broadcast_if_small, join_on
from listening_enrich.storage.scratch import materialize, materialize_with_metrics

# The reference segments in a shard, and the segments that one task streams through it at a time.
SEGMENTS_PER_SHARD = 512
SEGMENTS_PER_STREAM = 8192

# The automata of the most visited shards go to every executor, as many as fit these bytes, so the
# visitors of a passage that is everywhere are never shuffled. Each other automaton goes only to the
# tasks that stream its visitors.
BROADCAST_AUTOMATA_BYTES = 128 * 1024 * 1024
_MAX_BROADCAST_SHARDS = 1024

# This many neighbouring segments share a shard, so a match across them costs one visit.
_NEIGHBOURS = 16

# A word adds at most two states of 24 bytes, three transitions of 16, and an offset to its text.
_AUTOMATON_BYTES_PER_WORD = 100

_MATCH_SCHEMA = "doc_id long, version long, start long, end long"
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CLEANED_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start: long, end: long>>"

Batches = Iterator[pa.RecordBatch]


def remove_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every run of `min_words` or more words that a document with a smaller doc_id holds.

    Words are split at ASCII white space and compared exactly. Matches are judged on the input, so
    a passage that was removed from one document still counts for later ones, and a passage that
    repeats only within one document stays.

    Returns:
        Every row of `docs`, its `text` without those runs but otherwise unchanged, with `n_words`
        before the removal, `n_removed`, and `removed_spans` (start and exclusive end, in words).
        These replace columns of the same names; all other columns pass through.

    A null text stays null and has no words. A row without doc_id is left alone and is no reference.
    Rows that share a doc_id don't count against each other, and each is judged by its own text. No
    rows give no rows.
    """
    if min_words < 1:
        raise ValueError(f"A span needs at least one word, not {min_words}")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("doc"),
    )
    texts = rows.filter("doc_id IS NOT NULL").select("doc_id", "version", "doc.text")
    keys = ["doc_id", "version"]
    matches = (
        _find_matches(texts.toDF(*keys, "text"), min_words)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_set(struct(start, end))) AS matches"))
    )
    # So marked, the function is not run a second time for a filter on its results.
    cleaned = F.arrow_udf(_remove_matches, _CLEANED_SCHEMA).asNondeterministic()(
        "doc.text", "matches"
    )
    doc = (
        F.col("doc")
        .withField("text", F.coalesce(F.col("cleaned.text").cast("string"), "doc.text"))
        .withField("n_words", F.col("cleaned.n_words"))
        .withField("n_removed", F.col("cleaned.n_removed"))
        .withField("removed_spans", F.col("cleaned.spans"))
    )
    matched = rows.join(broadcast_if_small(matches, keys), keys, "left")
    return (
        matched.withColumn("cleaned", cleaned).select(doc.alias("doc")).select("doc.*")
    )


def _find_matches(texts: DataFrame, min_words: int) -> DataFrame:
    """Maximal matches within segments, as word positions in their documents."""
    routes, counted = materialize_with_metrics(
        build_segment_routes(texts, min_words),
        F.expr(
            "approx_count_distinct(xxhash64(reference_id, reference_segment)) AS references"
        ),
    )
    shards = math.ceil(max(counted["references"], 1) / SEGMENTS_PER_SHARD)
    neighbourhood = F.expr(f"reference_segment div {_NEIGHBOURS}")
    routes = routes.withColumn(
        "shard", hash_partition_id(F.lit(shards), "reference_id", neighbourhood)
    )
    uses = routes.selectExpr(
        "stack(2, doc_id, segment, false, reference_id, reference_segment, true)"
        " AS (doc_id, segment, is_reference)",
        "shard",
    )
    wanted = uses.groupBy("doc_id").agg(
        F.expr("collect_set(struct(segment, shard, is_reference)) AS uses")
    )
    segments = materialize(
        texts.join(broadcast_if_small(wanted, ["doc_id"]), "doc_id").mapInArrow(
            partial(_split_into_segments, min_words),
            "shard long, is_reference boolean, doc_id long, version long,"
            " first_word long, n_words long, passage binary",
        )
    )
    most_bytes = f"(n_words + 1) * {_AUTOMATON_BYTES_PER_WORD} + length(passage)"
    loads = materialize(
        segments.groupBy("shard").agg(
            F.expr("count_if(NOT is_reference) AS visitors"),
            F.expr(f"sum(IF(is_reference, {most_bytes}, 0)) AS bytes"),
        )
    )
    busiest = loads.orderBy(F.desc("visitors"), "shard").take(_MAX_BROADCAST_SHARDS)
    totals = accumulate(load.bytes for load in busiest)
    chosen = [
        load.shard for load, n in zip(busiest, totals) if n <= BROADCAST_AUTOMATA_BYTES
    ]
    is_chosen = F.col("shard").isin(chosen)
    return _match_by_broadcast(segments.filter(is_chosen), min_words).union(
        _match_by_shard(segments.filter(~is_chosen), loads, min_words)
    )


def _build_automata(segments: DataFrame) -> DataFrame:
    references = segments.filter("is_reference").select("shard", "doc_id", "passage")
    return references.groupBy("shard").applyInArrow(
        _compile_shard, "shard long, automaton binary"
    )


def _match_by_broadcast(segments: DataFrame, min_words: int) -> DataFrame:
    automata = segments.sparkSession.sparkContext.broadcast(
        dict(_build_automata(segments).collect())
    )
    visitors = segments.filter("NOT is_reference")
    return visitors.mapInArrow(
        partial(_scan_all_shards, min_words, automata), _MATCH_SCHEMA
    )


def _match_by_shard(segments: DataFrame, loads: DataFrame, min_words: int) -> DataFrame:
    streams = loads.selectExpr(
        "shard", f"ceil(visitors / {SEGMENTS_PER_STREAM}) AS streams"
    )
    streams = broadcast_if_small(streams, ["shard"])
    dealt = join_on(
        segments.filter("NOT is_reference"), streams, ["shard"], "inner"
    ).select(
        *segments.columns,
        hash_partition_id("streams", "doc_id", "first_word").alias("stream"),
    )
    copied = join_on(_build_automata(segments), streams, ["shard"], "inner").select(
        "shard",
        "automaton",
        F.explode(all_partition_ids(F.col("streams"))).alias("stream"),
    )
    meetings = dealt.groupBy("shard", "stream").cogroup(
        copied.groupBy("shard", "stream")
    )
    return meetings.applyInArrow(partial(_scan_shard, min_words), _MATCH_SCHEMA)


def _split_into_segments(min_words: int, batches: Batches) -> Batches:
    """One row for each use of a segment, with the words of all windows that start in it."""
    for docs in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        words = TokenizedTexts.of(docs["text"])
        uses, offsets = from_list_array(docs["uses"])
        doc = offsets_to_parent_indices(offsets)
        first_word = uses.field("segment").to_numpy() * SEGMENT_WINDOWS
        first = words.offsets[doc] + first_word
        end = np.minimum(
            first + SEGMENT_WINDOWS + min_words - 1, words.offsets[doc + 1]
        )
        exists = np.flatnonzero(end - first >= min_words)
        cuts = zip(
            words.starts[first[exists]].tolist(), words.ends[end[exists] - 1].tolist()
        )
        yield pa.record_batch(
            {
                "shard": uses.field("shard").take(exists),
                "is_reference": uses.field("is_reference").take(exists),
                "doc_id": docs["doc_id"].take(doc[exists]),
                "version": docs["version"].take(doc[exists]),
                "first_word": first_word[exists],
                "n_words": (end - first)[exists],
                "passage": pa.array(
                    [words.raw[start:stop] for start, stop in cuts], pa.binary()
                ),
            }
        )


def _tokenize_segments(segments: pa.Table) -> pa.Array:
    passages = segments["passage"].combine_chunks().cast(pa.binary())
    return pc.ascii_split_whitespace(passages.view(pa.string()))


def _compile_shard(segments: pa.Table) -> pa.Table:
    automaton = SuffixAutomaton.build(
        _tokenize_segments(segments), segments["doc_id"].to_numpy()
    )
    return pa.table(
        {"shard": segments["shard"][:1], "automaton": [automaton.to_bytes()]}
    )


def _scan_all_shards(min_words: int, automata: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        for shard in batch["shard"].unique():
            visitors = pa.table(batch.filter(pc.equal(batch["shard"], shard)))
            yield from _scan_with_automaton(
                min_words, visitors, automata.value[shard.as_py()]
            ).to_batches()


def _scan_shard(min_words: int, visitors: pa.Table, shard: pa.Table) -> pa.Table:
    return _scan_with_automaton(min_words, visitors, shard["automaton"][0].as_py())


def _scan_with_automaton(
    min_words: int, visitors: pa.Table, automaton: bytes
) -> pa.Table:
    """The matches of at least `min_words` words that the next word does not extend."""
    passages = _tokenize_segments(visitors)
    doc_ids = visitors["doc_id"].to_numpy()
    lengths = SuffixAutomaton.from_bytes(automaton).matching_statistics(
        passages, doc_ids
    )
    last = np.flatnonzero((lengths >= min_words) & (np.diff(lengths, append=0) <= 0))
    _, offsets = from_list_array(passages)
    visitor = offsets.searchsorted(last, side="right") - 1
    end = visitors["first_word"].to_numpy()[visitor] + last - offsets[visitor] + 1
    return pa.table(
        {
            "doc_id": doc_ids[visitor],
            "version": visitors["version"].take(visitor),
            "start": end - lengths[last],
            "end": end,
        }
    )


def _remove_matches(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Each text's remainder (null if nothing is removed), counts of words, and removed spans."""
    remainders, counts, spans = [], [], []
    for part in text_slices(texts):
        words = TokenizedTexts.of(texts[part])
        counts += np.diff(words.offsets).tolist()
        for doc, found in enumerate(matches[part].to_pylist()):
            spans.append(_merge_spans(found or []))
            remainders.append(_remove_spans(words, doc, spans[-1]) if found else None)
    removed = [sum(end - start for start, end in of_text) for of_text in spans]
    return pa.StructArray.from_arrays(
        [
            pa.array(remainders, pa.binary()),
            pa.array(counts, pa.int64()),
            pa.array(removed, pa.int64()),
            pa.array(spans, _SPAN_LIST_TYPE),
        ],
        ["text", "n_words", "n_removed", "spans"],
    )


def _merge_spans(matches: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Join sorted matches that overlap or touch."""
    spans: list[tuple[int, int]] = []
    for match in matches:
        if spans and match["start"] <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], match["end"])
        else:
            spans.append((match["start"], match["end"]))
    return spans


def _remove_spans(
    words: TokenizedTexts, doc: int, spans: list[tuple[int, int]]
) -> bytes:
    """Cut each span out together with the space after it, or before it at the end of the text."""
    first = words.offsets[doc]
    last = words.offsets[doc + 1]
    starts = np.append(words.starts[first:last], words.bounds[doc + 1])
    cuts = [words.bounds[doc], *starts[np.ravel(spans)], words.bounds[doc + 1]]
    text = b"".join(words.raw[start:end] for start, end in list(pairwise(cuts))[::2])
    return text.rstrip() if spans[-1][1] == last - first else text
