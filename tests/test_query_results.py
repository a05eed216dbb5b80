"""Test every query that has an exact result against its reference SQL or brute-force implementation."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files as package_files

import pytest

from tallyhouse.operators.windows import HOT_GROUP_SETTING
from tallyhouse.queries import all_queries, expected_sql
from tests.brute_force import catalog, files, people, polls
from tests.helpers import assert_same_rows, collect_rows, query_duckdb, write_tables

QUERIES = all_queries()
SQL_QUERY_NAMES = [
    name
    for name in QUERIES
    if (package_files("tallyhouse.queries") / "sql" / f"{name}.sql").is_file()
]
BRUTE_FORCE_QUERIES = {
    name: getattr(module, name)
    for module in (catalog, files, people, polls)
    for name in QUERIES
    if hasattr(module, name)
}


def compute_expected_rows(name: str, data_dir: str) -> list[dict]:
    return (
        query_duckdb(expected_sql(name), data_dir)
        if name in SQL_QUERY_NAMES
        else BRUTE_FORCE_QUERIES[name](data_dir)
    )


@pytest.fixture(scope="module")
def answers(request, spark, data_dir) -> dict[str, Future]:
    """Collect the selected queries' rows concurrently, since one query on tables this small leaves most cores idle."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    }

    def run_query(name: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.mark.parametrize("name", [*SQL_QUERY_NAMES, *BRUTE_FORCE_QUERIES])
def test_query_returns_expected_rows(answers, data_dir, name):
    assert_same_rows(answers[name].result(), compute_expected_rows(name, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "flatten_catalog_pages",
        "search_catalog_datasets",
        "catalog_resource_history",
        "outlier_zone_results",
    ],
)
def test_splitting_hot_groups_preserves_results(spark, settings, awkward_dir, name):
    settings({HOT_GROUP_SETTING: 1})
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), compute_expected_rows(name, awkward_dir)
    )


def test_quarantines_records_with_wrong_field_count(spark, data_dir):
    # One archive is named like a CSV file. Exclude it, as two CSV parsers may split compressed bytes differently.
    def exclude_archive_rows(rows: list[dict]) -> list[dict]:
        return [row for row in rows if row["file_path"] != "consulta_cand_2018_all.zip"]

    quarantined = collect_rows(QUERIES["quarantine_malformed_records"](spark, data_dir))
    assert_same_rows(
        exclude_archive_rows(quarantined),
        exclude_archive_rows(files.malformed_records(data_dir)),
    )


def test_failure_log_lists_every_failure_with_message(spark, data_dir):
    failures = collect_rows(QUERIES["catalog_failure_log"](spark, data_dir))
    assert all(failure.pop("message") for failure in failures)
    assert_same_rows(failures, catalog.failures_without_messages(data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "import_and_summarize",
        "merge_year_into_summary",
        "export_summary_csv",
        "search_catalog_resources",
        "discover_poll_links",
        "cluster_municipalities",
        "predict_win_probability",
        "forecast_municipal_vote_share",
        "match_returning_candidates",
        "merge_candidate_labels",
    ],
)
def test_jobs_and_models_accept_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
