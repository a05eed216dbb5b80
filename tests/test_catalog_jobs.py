"""Test catalog job options, exports and failure logs."""

import json
from datetime import datetime

import pytest

from tallyhouse.catalog.search import CatalogSearch, SearchOptions
from tallyhouse.plans.catalog_jobs import (
    plan_downloads,
    search_datasets,
    search_resources,
)
from tests.helpers import read_json_lines

NOON = datetime(2026, 10, 1, 12)
VOTE_RESOURCE = {
    "name": "Votação nominal por município e zona",
    "url": "https://f.example/votes.zip",
    "size": None,
}
PROFILE_RESOURCE = {"name": "Perfil do eleitorado", "size": 3}


def page(
    search_id: int, page_no: int, *packages: dict, query: str = "Resultados"
) -> dict:
    body = (
        json.dumps({"success": True, "result": {"count": 99, "results": packages}})
        if packages
        else "<html>"
    )
    return {
        "search_id": search_id,
        "page_no": page_no,
        "query_text": query,
        "search_year": 2018,
        "fetched_at": NOON,
        "body": body,
    }


def make_dataset(year: int, *resources: dict) -> dict:
    return {
        "name": f"resultados-{year}",
        "title": f"Eleição {year}",
        "resources": resources,
    }


@pytest.fixture
def searches(table):
    """Return responses for one complete search and one whose second page failed."""
    pages = [
        page(
            1,
            1,
            make_dataset(2014, PROFILE_RESOURCE, VOTE_RESOURCE),
            {"name": "candidatos"},
        ),
        page(
            1,
            2,
            make_dataset(2022),
            make_dataset(2018, {"name": "votacao_candidato_munzona"}),
        ),
        page(2, 1, make_dataset(2010, VOTE_RESOURCE), query="other"),
        page(2, 2, query="other"),
    ]
    return table("search_responses", pages)


def test_successful_search_exports_sorted_datasets_without_failure_log(
    searches, tmp_path
):
    report = search_datasets(searches, str(tmp_path), SearchOptions(query="Resultados"))
    exported = read_json_lines(tmp_path / "datasets")
    assert [(row["year"], row["metadata_modified"]) for row in exported] == [
        (2022, None),
        (2018, None),
        (2014, None),
    ]
    assert "Eleição" in next((tmp_path / "datasets").glob("*.json")).read_text("utf-8")
    assert (
        report.counters["packages_seen"],
        report.counters["resultados_datasets"],
    ) == (4, 3)
    assert report.failures == {}
    assert not (tmp_path / "failures").exists()


def test_exports_enriched_resources_and_reports_counters_and_failures(
    searches, table, tmp_path
):
    body = json.dumps(
        {"success": True, "result": make_dataset(2022, PROFILE_RESOURCE, VOTE_RESOURCE)}
    )
    details_df = table(
        "detail_responses",
        [
            {
                "response_id": 1,
                "package_name": "resultados-2022",
                "fetched_at": NOON,
                "body": body,
            }
        ],
    )
    report = search_resources(searches, details_df, str(tmp_path))
    exported = read_json_lines(tmp_path / "resources")
    assert [(row["year"], row["resource_position"]) for row in exported] == [
        (2022, 2),
        (2018, 1),
        (2014, 2),
    ]
    assert list(report.counters.values()) == [5, 4, 6, 4, 1, 1]
    assert report.failures == {"package_search": 1, "package_show": 1}
    logged_failures = read_json_lines(tmp_path / "failures")
    assert {row["dataset_name"] for row in logged_failures} == {None, "resultados-2018"}
    assert all(datetime.fromisoformat(row["generated_at"]) for row in logged_failures)


@pytest.mark.parametrize(
    ("options", "years"),
    [
        (SearchOptions(years=[2018, 2010]), [2018]),
        (SearchOptions(keep_partial=True), [2010, 2014, 2018]),
        (SearchOptions(max_pages=1), [2010, 2014]),
        (SearchOptions(keywords=["PERFÍL, do", "!!!"]), [2014]),
        (SearchOptions(keywords=["!!!"]), []),
    ],
)
def test_search_options(searches, options, years):
    assert (
        sorted(
            row.year
            for row in CatalogSearch(searches, options=options).resources().collect()
        )
        == years
    )


def test_download_planning_skips_and_logs_malformed_responses(
    spark, searches, table, tmp_path
):
    plan_downloads(
        searches, table("data_files", [{"file_path": "old/votes.zip"}]), str(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path / "manifest")).collect() == [
        ("votes.zip", VOTE_RESOURCE["url"], 2018)
    ]
    assert [
        (row["search_id"], row["page_no"])
        for row in read_json_lines(tmp_path / "failures")
    ] == [(2, 2)]
