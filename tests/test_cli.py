"""Test the CLI end to end, from arguments to persisted output."""

import pytest

from tallyhouse.cli import main
from tallyhouse.session import RECOMMENDED_SETTINGS
from tallyhouse.sinks.link_queue import LinkQueue
from tallyhouse.sinks.warehouse import Warehouse
from tests.helpers import read_json_lines, write_files, build_zip


@pytest.fixture
def run(spark, settings):
    settings({key: spark.conf.get(key) for key in RECOMMENDED_SETTINGS})
    return lambda *args: main([str(arg) for arg in args])


def test_import_with_export(spark, run, awkward_dir, tmp_path):
    path_args = [
        "--folder",
        f"{awkward_dir}/data_files.parquet",
        "--warehouse",
        tmp_path,
        "--export",
        tmp_path / "csv",
    ]
    assert run("import", *path_args, "--years", 2014, 2018) == 0
    assert Warehouse(spark, str(tmp_path)).staged_years() == [2014, 2018]
    assert (
        next((tmp_path / "csv").glob("*.csv"))
        .read_text("utf-8")
        .startswith("candidate_label,total_votes,")
    )


def test_unpack_prevents_path_traversal(run, tmp_path):
    data_dir = write_files(
        tmp_path / "data",
        {"a.zip": build_zip({"sub/a.csv.gz": b"1", "../b.csv": b"2"})},
    )
    assert (
        run(
            "unpack",
            "--folder",
            data_dir,
            "--warehouse",
            tmp_path / "warehouse",
            "--into",
            data_dir,
        )
        == 0
    )
    assert [
        (tmp_path / "data" / path).read_bytes() for path in ("sub/a.csv.gz", "b.csv")
    ] == [b"1", b"2"]


def test_adopt_then_summarize_creates_summary_view(spark, run, tmp_path):
    spark.sql("CREATE DATABASE adopted")
    spark.sql(
        "CREATE TABLE adopted.staging_raw_2010 USING parquet AS SELECT 'ANA' AS nome, 5 AS votos"
    )
    common_args = ["--database", "adopted", "--warehouse", tmp_path]
    assert run("adopt", *common_args) == 0
    assert run("summarize", *common_args, "--export", tmp_path / "csv") == 0
    assert spark.table("adopted.v_reelection_summary").collect() == [
        ("ANA", 5, 1, "2010", False)
    ]


def test_search_with_failed_pages_exports_partial_results_and_exits_with_1(
    run, awkward_dir, tmp_path
):
    assert (
        run("search", "--data", awkward_dir, "--output", tmp_path, "--years", 2018) == 1
    )
    assert {row["year"] for row in read_json_lines(tmp_path / "datasets")} == {2018}


def test_follow_links_once_populates_queue(spark, run, awkward_dir, tmp_path):
    assert (
        run("follow-links", "--data", awkward_dir, "--queue", tmp_path, "--once") == 0
    )
    assert not LinkQueue(spark, str(tmp_path)).read().isEmpty()


def test_follow_once_prints_report(run, awkward_dir, tmp_path, capsys):
    assert (
        run("follow", "outages", "--data", awkward_dir, "--output", tmp_path, "--once")
        == 0
    )
    assert "failed_fetches" in capsys.readouterr().out


def test_runs_query_by_name(spark, run, awkward_dir, tmp_path):
    assert (
        run(
            "query",
            "top_candidates",
            "--data",
            awkward_dir,
            "--output",
            tmp_path / "top",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_superseded_lists_partitions_replaced_by_second_sync(run, tmp_path, capsys):
    for name in (b"ANA", b"MARIA"):
        data_dir = write_files(
            tmp_path / "data",
            {"candidatos-2018.csv": b"DS_CARGO;NM_CANDIDATO\nSENADOR;" + name},
        )
        assert (
            run("sync", "--folder", data_dir, "--warehouse", tmp_path / "warehouse")
            == 0
        )
    assert run("superseded", "--warehouse", tmp_path / "warehouse") == 0
    assert capsys.readouterr().out.endswith("batch_id=0/table_name=staging_raw_2018\n")


def test_report_and_repair_labels_on_existing_database(spark, run, tmp_path):
    spark.sql("CREATE DATABASE in_place")
    spark.sql(
        "CREATE TABLE in_place.staging_raw_2010 USING parquet AS SELECT 'ANA' AS nome, 5 AS votos"
    )
    assert run("report", "summary", "--database", "in_place", "--export", tmp_path) == 0
    assert spark.table("in_place.v_reelection_summary").collect() == [
        ("ANA", 5, 1, "2010", False)
    ]
    assert run("repair-labels", "--database", "in_place") == 0
    assert spark.table("in_place.candidate_labels").collect() == [("ANA",)]
