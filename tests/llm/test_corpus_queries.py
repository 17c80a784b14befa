"""Compare the corpus queries with their reference SQL definitions."""

import duckdb
import pytest

from listening_enrich.definitions import load_sql_definition
from listening_enrich.llm import queries
from tests.helpers import assert_same_rows, get_study_dir


def run_reference_sql(name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        conn.sql(
            f"CREATE VIEW {table} AS FROM '{get_study_dir('sf0.01')}/{table}.parquet'"
        )
    return conn.sql(load_sql_definition(name)).to_arrow_table()


@pytest.mark.parametrize(
    "name", ["duplicate_groups", "exact_neighbours", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, name):
    assert_same_rows(
        getattr(queries, name)(spark, get_study_dir("sf0.01")).toArrow(),
        run_reference_sql(name),
    )


def test_url_rule_verdicts_match_reference_sql(spark):
    verdicts_df = queries.url_verdicts(spark, get_study_dir("sf0.01")).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "IF(rule IS NULL, NULL, verdict) AS rule_verdict",
    )
    assert_same_rows(verdicts_df.toArrow(), run_reference_sql("url_rules"))


def test_source_mixture_is_150_percent_of_corpus_size(spark):
    mixture_pdf = queries.source_mixture(spark, get_study_dir("sf0.01")).toPandas()
    source_totals = mixture_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first"}
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * mixture_pdf["size"].sum())
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=1e-3
    )
    assert (mixture_pdf.taken <= 2 * mixture_pdf["size"]).all()
