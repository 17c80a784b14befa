"""Filter URLs with allow/block rules, falling back to trust propagated over the host graph.

Trust propagates from trusted seeds along links (TrustRank, Gyöngyi et al., 2004). Distrust propagates
backwards from blocked seeds to the hosts that link to them (Krishnan and Raj, 2006). This module
uses only built-in DataFrame functions.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listening_enrich.llm.frames import all_partition_ids, hash_partition_id
from listening_enrich.operators.joins import join_on, lookup_join
from listening_enrich.storage.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# A host becomes a blocked seed if its name contains one of these terms as a whole word.
SPAM_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# To limit skew, hosts with more links than this are salted into partitions of about this size.
LINKS_PER_PART = 100_000

# Group 1 captures the host of an outbound link. Comments and scripts match with an empty group, and
# links marked nofollow, sponsored or ugc are skipped.
_LINK_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
    r"""|<a(?![^<>]*\srel\s*=\s*["']?[\w\s]*\b(?:nofollow|sponsored|ugc)\b)"""
    r"""(?:\s[^<>]*?)?\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``), or ``""``."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or ``""``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    *,
    seeds: DataFrame | None = None,
    spam_terms: Sequence[str] = SPAM_TERMS,
    max_distrust: float = 0.1,
    damping: float = 0.85,
    hops: int = 20,
) -> DataFrame:
    """Assign an allow or block verdict to every page.

    Args:
        pages: page_id, url and html. The links in the html are the edges of the host graph.
        rules: maps keys such as ``example.org/shop/`` to `ALLOW` or `BLOCK`. A rule matches its host
            and all subdomains by path prefix. The longest matching rule takes precedence.
        seeds: initial `trust` and `distrust` per `host`. By default a host is a blocked seed if its
            name contains one of `spam_terms` or the rules block most of its pages. Otherwise it is
            a trusted seed if the rules allow most of its pages.
        spam_terms: see `seeds`.
        max_distrust: a page with no matching rule is blocked if its host's distrust exceeds this
            threshold and is at least as high as its trust. Default seeds start with a score of 1.
        damping: see `propagate_trust`.
        hops: see `propagate_trust`.

    Returns:
        For every row: page_id, host, path, rule (null if none matches), verdict, trust and distrust.

    A url that is null or lacks ``://`` has an empty host and path, is excluded from the graph and
    is allowed. Null html has no links, and html is never truncated. Ties between equally long rules
    go to the longer host. Duplicate rows and null ids get no special handling, and links between
    two hosts are deduplicated. Other columns are ignored. Empty input produces empty output.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    linked_hosts = F.array_remove(
        F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1), ""
    )
    parsed_pages = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.array_distinct(F.transform(linked_hosts, _ascii_lower)).alias("linked"),
    )
    pages_with_rules = materialize(
        parsed_pages.select("*", F.inline(F.array(_longest_matching_rule(rules))))
    )

    host_stats = pages_with_rules.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("verdict") == ALLOW).alias("allowed"),
        F.count_if(F.col("verdict") == BLOCK).alias("blocked"),
    )
    links = pages_with_rules.filter("host != ''").select("host", F.explode("linked"))
    seeds = _default_seeds(host_stats, spam_terms) if seeds is None else seeds
    propagated_scores = propagate_trust(links, seeds, damping, hops)
    host_scores = join_on(
        host_stats.select("host", "pages"), propagated_scores, ["host"]
    ).fillna(0.0)
    scored_pages = lookup_join(pages_with_rules, host_scores, ["host"], "pages")

    is_distrusted = (F.col("distrust") > max_distrust) & (
        F.col("distrust") >= F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, hops: int = 20
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` via `links` (from, to).

    Each score is a personalised PageRank, summed over walks of up to `hops` links and scaled so that
    a seed keeps its initial score. A host propagates `damping` times its incoming mass, split evenly
    among the hosts it links to (trust) or that link to it (distrust).
    """
    # Partition and sort the edges once, so that each hop only shuffles the frontier.
    join_keys = ["flow", "host", "part"]
    edges = (
        _build_propagation_edges(links)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    frontier = seeds.selectExpr(
        "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (flow, mass)",
        "host",
    )
    salt_counts = edges.groupBy("flow", "host").agg((F.max("part") + 1).alias("parts"))
    frontier = join_on(frontier.filter("mass > 0"), salt_counts, ["flow", "host"])
    contributions = []
    for _ in range(hops + 1):
        frontier, metrics = materialize_with_metrics(
            frontier, F.count("parts").alias("senders")
        )
        contributions.append(frontier.select("flow", "host", "mass"))
        if not metrics["senders"]:
            break
        frontier = (
            frontier.withColumn("part", F.explode(all_partition_ids(F.col("parts"))))
            .join(edges.hint("merge"), join_keys)
            .groupBy(
                "flow", F.col("to").alias("host"), F.col("parts_of_to").alias("parts")
            )
            .agg(F.sum(damping * F.col("mass") / F.col("degree")).alias("mass"))
        )
    edges.unpersist()
    return (
        reduce(DataFrame.union, contributions)
        .groupBy("host")
        .agg(
            *(
                F.expr(f"sum(IF(flow = '{flow}', mass, 0)) AS {flow}")
                for flow in ("trust", "distrust")
            )
        )
    )


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build forward (trust) and reverse (distrust) edges with source out-degree and salt (`part`).

    Each edge also stores its destination's salt count, so the frontier can be replicated without a join.
    """
    edges = materialize(
        links.toDF("a", "b")
        .filter("a != b")
        .distinct()
        .selectExpr("stack(2, 'trust', a, b, 'distrust', b, a) AS (flow, host, to)")
    )
    degrees = edges.groupBy("flow", "host").agg(
        F.count("*").alias("degree"),
        F.ceil(F.count("*") / LINKS_PER_PART).alias("parts"),
    )
    dst_salt_counts = degrees.selectExpr("flow", "host AS to", "parts AS parts_of_to")
    enriched_edges = join_on(
        join_on(edges, degrees, ["flow", "host"]), dst_salt_counts, ["flow", "to"]
    )
    return materialize(
        enriched_edges.withColumn("part", hash_partition_id("parts", "to")).drop(
            "parts"
        )
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule matching `host` and `path`, and its verdict. Ties go to the longer host."""

    def make_result(rule: str | None, verdict: str | None) -> Column:
        struct_args = (
            F.lit(text).cast("string") for text in ("rule", rule, "verdict", verdict)
        )
        return F.named_struct(*struct_args)

    case_expr = F.when(F.lit(False), make_result(None, None))
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.find("/")), reverse=True
    ):
        host, slash, path = rule.partition("/")
        in_domain = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        is_match = in_domain & F.col("path").startswith(slash + path)
        case_expr = case_expr.when(is_match, make_result(rule, rules[rule]))
    return case_expr.otherwise(make_result(None, None))


def _default_seeds(host_stats: DataFrame, spam_terms: Sequence[str]) -> DataFrame:
    spam_pattern = "|".join(map(re.escape, spam_terms)) or "(?!)"
    is_blocked = F.col("host").rlike(f"(?<![a-z])(?:{spam_pattern})(?![a-z])") | F.expr(
        "2 * blocked > pages"
    )
    is_trusted = ~is_blocked & F.expr("2 * allowed > pages")
    return host_stats.select(
        "host", is_trusted.alias("trust"), is_blocked.alias("distrust")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
