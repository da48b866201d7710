"""Test that every deterministic query matches its DuckDB reference SQL on sample and edge-case data."""

import pytest

from paytally.plans.catalog import all_queries
from paytally.plans.expected import expected_sql, list_queries_with_sql
from tests.helpers import assert_same_rows, prefetch_results, run_sql
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="module")
def data_dirs(sample_dir, odd_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(empty_dir, rows=0)
    return {"sample": sample_dir, "odd": odd_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def query_result(request, spark, data_dirs):
    ansi_session = spark.newSession()
    ansi_session.conf.set("spark.sql.ansi.enabled", "true")
    yield from prefetch_results(
        request,
        lambda name, data: all_queries()[name](ansi_session, data_dirs[data]).toArrow(),
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql(query_result, data_dirs, name, data):
    expected = run_sql(data_dirs[data], expected_sql(name))

    assert expected.num_rows > 0
    assert_same_rows(query_result(name=name, data=data), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "name",
    [
        "accepted_ledger",
        "incremental_summary",
        "payment_summary_job",
        "retry_gap_histogram",
        "stream_early_panes",
        "stream_jsonl_ingest",
        "stream_totals_job",
        "window_size_sweep",
    ],
)
def test_query_handles_empty_tables(query_result, data_dirs, name, data):
    assert_same_rows(
        query_result(name=name, data=data), run_sql(data_dirs[data], expected_sql(name))
    )
