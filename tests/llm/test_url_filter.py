"""Tests for URL rules and trust propagation. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest

from listening_enrich.llm import url_filter
from listening_enrich.llm.corpus import URL_RULES
from listening_enrich.llm.url_filter import filter_urls, propagate_trust
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string, host string, verdict string"
SEED_SCHEMA = "host string, trust double, distrust double"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://É.com/de/x://y.org/": ("É.com", "/de/x://y.org/", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://b.org?next=/es/": ("b.org", "", None, "allow"),
        "http://c.org:80/": ("c.org:80", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    verdicts_df = filter_urls(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)), URL_RULES
    )
    actual = collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert sorted(actual, key=repr) == sorted(
        ((page_id, *cases[url]) for page_id, url in rows), key=repr
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_blocks_hosts_linking_to_spam_unless_trusted(spark):
    spam_link = '<A class="x" HREF=//Casino-Royal.test/win>'
    ignored_links = (
        f"<!-- {spam_link} --><script>'{spam_link}'</script><abbr href=//casino-royal.test>"
        "<a href='http://casino-royal.test' rel='noopener nofollow'>"
    )
    sites = {
        "casino-royal.test": (None, "block"),
        "farm.test": (spam_link, "block"),
        "feeder.test": ("<a href='https://farm.test'>", "block"),
        "library.org": ("<a href='https://news.test/'>", "allow"),
        "news.test": (spam_link, "allow"),
        "careful.test": (ignored_links + "<a " * 100_000, "allow"),
        "roads.test": ("", "allow"),
    }
    pages = [
        (page_id, f"http://{host}/", html)
        for page_id, (host, (html, _)) in enumerate(sites.items())
    ]
    verdicts = collect_sorted_rows(
        filter_urls(make_df(spark, PAGE_SCHEMA, pages), URL_RULES), "host", "verdict"
    )
    assert dict(verdicts) == {host: verdict for host, (_, verdict) in sites.items()}


def test_trust_scores_match_random_walk_sum_when_hub_is_split(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LINKS_PER_PART", 4)
    rng = random.Random(2)
    links = [
        (rng.randrange(30), rng.choice([0, rng.randrange(30)])) for _ in range(120)
    ]
    adjacency = np.zeros((30, 30))
    one_hot = np.eye(30)
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)

    def compute_reference_scores(seed_scores, edges):
        damped_transition = (
            0.5 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        )
        return sum(
            seed_scores @ np.linalg.matrix_power(damped_transition, hops)
            for hops in range(4)
        )

    scores_df = propagate_trust(
        make_df(
            spark, "a string, b string", [(str(src), str(dst)) for src, dst in links]
        ),
        make_df(
            spark, SEED_SCHEMA, [("3", 1.0, 0.0), ("4", 2.0, None), ("0", 0.0, 1.0)]
        ),
        damping=0.5,
        hops=3,
    )
    actual = np.zeros((30, 2))
    for host, *host_scores in collect_sorted_rows(scores_df):
        actual[int(host)] = host_scores
    assert actual[:, 0] == pytest.approx(
        compute_reference_scores(one_hot[3] + 2 * one_hot[4], adjacency)
    )
    assert actual[:, 1] == pytest.approx(
        compute_reference_scores(one_hot[0], adjacency.T)
    )


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    assert collect_sorted_rows(filter_urls(make_df(spark, PAGE_SCHEMA), {})) == []
    with pytest.raises(ValueError, match="maybe"):
        filter_urls(make_df(spark, PAGE_SCHEMA), {"org/": "maybe"})
