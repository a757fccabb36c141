import pandas as pd
import pytest

from tallyworks.llm import queries, queries_sql
from tallyworks.llm.__main__ import main
from tallyworks.sources.stored import read_published
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def repetitive_dir(small_dir, tmp_path_factory):
    """Copy the corpus, setting some texts to null and duplicating some rows under new ids."""
    data_dir = tmp_path_factory.mktemp("repetitive")
    for name, id_col, text_col in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ):
        pdf = pd.read_parquet(f"{small_dir}/{name}.parquet")
        pdf.loc[pdf.index[::40], text_col] = None
        duplicates = pdf.iloc[::7].assign(
            **{id_col: lambda sample, id_col=id_col: -1 - sample[id_col]}
        )
        pd.concat([pdf, duplicates]).to_parquet(
            data_dir / f"{name}.parquet", index=False
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.near_copies, queries_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["archived_pages", "exact_copies", "near_copies"],
)
def test_query_matches_reference_sql(spark, repetitive_dir, saved_plans, query, sql):
    assert_matches_sql(query(spark, repetitive_dir), sql, repetitive_dir)
    assert not [
        plan for plan in saved_plans if "Cartesian" in plan or "NestedLoop" in plan
    ]


def test_cli_runs_query_and_publishes_result(spark, tiny_dir, tmp_path):
    main(["exact_copies", "--data-dir", tiny_dir, "--output-dir", str(tmp_path)])
    published_df = read_published(spark, str(tmp_path), "exact_copies")
    assert_matches_sql(published_df, queries_sql.EXACT_DUPLICATES_SQL, tiny_dir)
