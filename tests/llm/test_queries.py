"""Tests for the corpus queries on the shared test tables."""

import pytest

from barcast.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query, sql, table",
    [
        (queries.top_inner_products, queries_sql.TOP_INNER_PRODUCTS, "embeddings"),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS, "documents"),
    ],
    ids=["top_inner_products", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql, table):
    sf_dir = str(data_root / "sf0.01")
    assert_same_rows(
        query(spark, sf_dir),
        run_sql(sql, **{table: queries.read_corpus_table(spark, sf_dir, table)}),
    )


def test_language_id_is_accurate_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    labels = queries.read_corpus_table(spark, sf_dir, "documents")
    predictions = queries.document_languages(spark, sf_dir).join(labels, "doc_id")
    accuracy, rejection_rate = (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(rejected))")
        .first()
    )
    assert accuracy > 0.98 and rejection_rate < 0.02
