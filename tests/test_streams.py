"""Test that each stream matches its batch result after out-of-order input, restarts and a replayed micro-batch."""

import json
import os
import time
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.elections.results import RESULT_KEY
from tallyhouse.elections.summary import reelection_summary
from tallyhouse.plans.discovery import discover_links
from tallyhouse.polls.links import feed_fetches, preaggregate_occurrences
from tallyhouse.queries import expected_sql
from tallyhouse.sinks.link_queue import LinkQueue
from tallyhouse.sources.files import list_tree, select_packed_files
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming.catalog import CatalogMonitor
from tallyhouse.streaming.files import FileImport
from tallyhouse.streaming.polls import ConfirmedLinks, FeedOutages, stream_link_queue
from tallyhouse.streaming.votes import CountProgress, LiveSummary, VoteTally
from tests.brute_force import files, polls
from tests.helpers import (
    build_arrow_table,
    assert_same_rows,
    query_duckdb,
    read_table_rows,
    write_files,
    write_tables,
    build_zip,
)


@pytest.fixture
def job_path(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def run_with_restarts(spark, awkward_dir, tmp_path, job_path) -> Callable:
    """Return a runner that streams tables in three interleaved parts, deleting the second commit to force a replay.

    The last part's modification time is backdated by a month to simulate a file moved in from an archive.
    """

    def run(start_query: Callable, *table_names: str) -> None:
        def ingest_parts(*parts: int) -> None:
            for name in table_names:
                arrow_table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                landing_dir = tmp_path / f"{name}.parquet"
                landing_dir.mkdir(exist_ok=True)
                for part in parts:
                    pq.write_table(
                        arrow_table[part::3], landing_dir / f"{part}.parquet"
                    )
                    os.utime(
                        landing_dir / f"{part}.parquet",
                        (0, time.time() - (part == 2) * 30 * 86_400),
                    )
            start_query(
                *(
                    stream_table(spark, str(tmp_path), name, files_per_batch=1)
                    for name in table_names
                )
            ).awaitTermination()

        ingest_parts(0, 1)
        for commit_file in ("1", ".1.crc"):
            Path(job_path, "checkpoint", "commits", commit_file).unlink()
        ingest_parts(2)

    return run


@pytest.mark.parametrize(
    ("job_type", "tables", "statement"),
    [
        (VoteTally, ["vote_records"], "stream_vote_tally"),
        (CountProgress, ["vote_records"], "stream_count_progress"),
        (
            LiveSummary,
            ["vote_records", "candidate_records"],
            "stream_reelection_summary",
        ),
        (FeedOutages, ["poll_feeds"], "stream_feed_outages"),
    ],
)
def test_reports_match_batch_results(
    spark, awkward_dir, job_path, run_with_restarts, job_type, tables, statement
):
    run_with_restarts(job_type(spark, job_path).start, *tables)
    assert_same_rows(
        job_type(spark, job_path).read(),
        query_duckdb(expected_sql(statement), awkward_dir),
    )


@pytest.mark.parametrize(
    ("job_type", "untouched"),
    [(VoteTally, "ano_eleicao=2018"), (CountProgress, "day=2018-*")],
)
def test_micro_batch_does_not_read_unaffected_partitions(
    spark, tmp_path, job_path, job_type, untouched
):
    job = job_type(spark, job_path)
    landing_dir = tmp_path / "vote_records.parquet"
    landing_dir.mkdir()
    for year in (2018, 2022):
        record = {
            "ano_eleicao": year,
            "qt_votos": "5",
            "published_at": datetime(year, 10, 7),
        }
        pq.write_table(
            build_arrow_table("vote_records", [dict.fromkeys(RESULT_KEY, 1) | record]),
            landing_dir / f"{year}.parquet",
        )
        job.start(stream_table(spark, str(tmp_path), "vote_records")).awaitTermination()
        next(Path(job_path).glob(f"*/*/{untouched}/**/*.parquet")).write_bytes(
            b"would fail if it were read"
        )
    assert [row.votes for row in job.read().collect()] == [5, 5]


@pytest.fixture
def count_progress(spark, tmp_path, job_path) -> Callable[[list[dict]], list]:
    """Return a runner that streams vote records in one micro-batch and collects the hourly progress rows."""

    def run(records: list[dict]) -> list:
        job = CountProgress(spark, job_path)
        input_dir = write_tables(tmp_path, vote_records=records)
        job.start(stream_table(spark, input_dir, "vote_records")).awaitTermination()
        return sorted(job.read().collect())

    return run


def test_zones_are_written_to_one_file_per_day(job_path, count_progress):
    days = [datetime(2022, 10, day) for day in (2, 3, 4)]
    records = [
        {"cd_municipio": 1, "nr_zona": zone, "qt_votos": "2"}
        for zone in [*range(40), 7, None]
    ] + [{}]
    hourly_rows = count_progress(
        [record | {"published_at": day} for record in records for day in days]
    )
    assert hourly_rows == [("", day, 43, 40, 84) for day in days]
    assert len(list(Path(job_path).glob("zones/*/day=*/*.parquet"))) == len(days)


def test_large_day_partition_is_written_by_multiple_tasks(
    job_path, settings, count_progress
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"})
    day = datetime(2022, 10, 2)
    hourly_rows = count_progress(
        [
            {"cd_municipio": 1, "nr_zona": zone, "published_at": day}
            for zone in range(5_000)
        ]
    )
    assert hourly_rows == [("", day, 5_000, 5_000, 0)]
    assert len(list(Path(job_path).glob("zones/*/day=*/*.parquet"))) > 1


@pytest.mark.parametrize(
    ("job_type", "tables"),
    [
        (FeedOutages, ["poll_feeds"]),
        (VoteTally, ["vote_records"]),
        (CountProgress, ["vote_records"]),
        (CatalogMonitor, ["search_responses"]),
        (ConfirmedLinks, ["poll_feeds", "poll_pages"]),
    ],
)
def test_stream_started_from_library_uses_rocksdb_state_store(
    spark, awkward_dir, job_path, job_type, tables
):
    query = job_type(spark, job_path).start(
        *(stream_table(spark, awkward_dir, name) for name in tables)
    )
    query.awaitTermination()
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"]["rocksdbPutCount"] > 0
    )


def test_catalog_monitor_matches_batch_result(
    spark, awkward_dir, job_path, run_with_restarts
):
    monitor = CatalogMonitor(spark, job_path)
    run_with_restarts(monitor.start, "search_responses")
    assert_same_rows(
        monitor.read(), query_duckdb(expected_sql("stream_catalog_watch"), awkward_dir)
    )
    failed_pages_sql = (
        f"SELECT search_id, page_no FROM ({expected_sql('search_pages')}) WHERE NOT ok"
    )
    assert_same_rows(
        monitor.failures().select("search_id", "page_no"),
        query_duckdb(failed_pages_sql, awkward_dir),
    )


def test_confirmed_links_match_batch_result(
    spark, awkward_dir, job_path, run_with_restarts
):
    job = ConfirmedLinks(spark, job_path)
    run_with_restarts(job.start, "poll_feeds", "poll_pages")
    assert_same_rows(job.read(), polls.stream_links_in_both_sources(awkward_dir))


def test_link_queue_is_idempotent_across_stream_and_batch_runs(
    spark, awkward_dir, job_path, run_with_restarts
):
    queue = LinkQueue(spark, job_path)
    queue.create_from(read_table(spark, awkward_dir, "poll_queue"))
    run_with_restarts(
        lambda feeds, pages: stream_link_queue(feeds, pages, queue, None),
        "poll_feeds",
        "poll_pages",
    )
    discover_links(
        read_table(spark, awkward_dir, "poll_feeds"),
        read_table(spark, awkward_dir, "poll_pages"),
        queue,
    )
    assert_same_rows(queue.read(), polls.stream_poll_link_queue(awkward_dir))


def test_existing_links_are_excluded_from_state_and_shuffle(
    spark, settings, awkward_dir, job_path, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    queue = LinkQueue(spark, job_path)
    queue.create_from(read_table(spark, awkward_dir, "poll_queue"))
    input_streams = (
        stream_table(spark, awkward_dir, name) for name in ("poll_feeds", "poll_pages")
    )
    query = stream_link_queue(*input_streams, queue, every=None)
    query.awaitTermination()
    (state_metrics,) = query.lastProgress["stateOperators"]
    num_new_links = len(polls.stream_poll_link_queue(awkward_dir)) - len(
        read_table_rows(awkward_dir, "poll_queue")
    )
    assert (
        state_metrics["numRowsTotal"] == num_new_links > 0
        and state_metrics["customMetrics"]["rocksdbPutCount"] > 0
    )
    query.explain()
    join_subplan = capsys.readouterr().out.partition("LeftAnti")[2]
    assert "Bucketed: true" in join_subplan and join_subplan.count("Exchange") == 1


def test_hot_link_occurrences_are_preaggregated_before_shuffle(table):
    body = json.dumps([{"url": "https://a.example/hot.pdf"}])
    feeds_df = table(
        "poll_feeds",
        [
            {"fetched_at": datetime(2026, 10, 1 + n % 30), "body": body}
            for n in range(3_000)
        ],
    )
    aggregated_rows = preaggregate_occurrences(
        feed_fetches(feeds_df.coalesce(1))
    ).collect()
    assert aggregated_rows == [
        ("https://a.example/hot.pdf", "538", datetime(2026, 10, 1))
    ]


def test_file_import_matches_batch_result(
    spark, awkward_dir, job_path, run_with_restarts
):
    job = FileImport(spark, job_path)
    run_with_restarts(lambda df: job.start(select_packed_files(df)), "data_files")
    expected = files.stream_import_files(awkward_dir)
    assert_same_rows(job.read(), expected)
    staged_rows = job.staged_rows().collect()
    assert len(staged_rows) == sum(row["staged_rows"] for row in expected)
    labels = [label for (label,) in job.warehouse.candidate_labels.read().collect()]
    assert len(labels) == len(set(labels)) and set(labels) >= {
        row.nome for row in staged_rows
    }
    corrupt_paths = sorted(row.archive_path for row in job.corrupt_archives().collect())
    assert corrupt_paths == [
        "bad checksum.zip",
        "consulta_cand_2014_is_csv.zip",
        "cut off.zip",
        "empty.zip",
    ]


def test_new_archive_replaces_rows_of_superseded_file(spark, tmp_path, job_path):
    file_name = "votacao_candidato_munzona_2018_SP.csv"
    header = b"DS_CARGO;NM_CANDIDATO;QT_VOTOS\n"
    job = FileImport(spark, job_path)
    for new_files in (
        {file_name: header + b"SENADOR;OLD;1"},
        {"fix.zip": build_zip({file_name: header + b"SENADOR;NEW;2"})},
    ):
        job.follow(write_files(tmp_path / "landing", new_files)).awaitTermination()
    assert job.publish() == [2018]
    assert reelection_summary(job.warehouse.tables()).collect() == [
        ("NEW", 2, 1, "2018", False)
    ]


def test_summary_includes_hidden_backdated_and_overwritten_files_after_replay(
    spark, tmp_path, job_path
):
    def write_landing_files(votes: bytes) -> str:
        content = b"DS_CARGO;NM_CANDIDATO;QT_VOTOS\nSENADOR;ANA;" + votes
        archive = build_zip({"votacao_candidato_munzona_2022_SP.csv": content})
        return write_files(
            tmp_path / "landing",
            {"_x/.votacao_candidato_munzona_2018_": content, "a.zip": archive},
        )

    job = FileImport(spark, job_path, publishing=True)
    job.follow(write_landing_files(b"1")).awaitTermination()
    assert reelection_summary(job.warehouse.tables()).first().total_votes == 2
    for commit_file in ("0", ".0.crc"):
        Path(job_path, "checkpoint", "commits", commit_file).unlink()
    landing_dir = write_landing_files(b"200")
    os.utime(f"{landing_dir}/a.zip", (0, time.time() - 30 * 86_400))
    job.follow(landing_dir).awaitTermination()
    assert reelection_summary(job.warehouse.tables()).first().total_votes == 201
    job.follow(write_landing_files(b"300")).awaitTermination()
    assert reelection_summary(job.warehouse.tables()).first().total_votes == 600


def test_files_renamed_after_listing_are_reported_and_imported_once(
    spark, tmp_path, job_path, monkeypatch, caplog
):
    def list_then_rename_files(*args):
        listing = list_tree(*args)
        for partial_file in list(landing_dir.glob("*.part*")):
            partial_file.rename(landing_dir / partial_file.name.replace(".part", ""))
        return listing

    name_template = "votacao_candidato_munzona_{}_SP.csv"
    content = b"DS_CARGO;NM_CANDIDATO;QT_VOTOS\nSENADOR;ANA;"
    archive = build_zip({name_template.format(2022): content + b"100"})
    landing_dir = tmp_path / "landing"
    partial_downloads = {
        f"{name_template.format(2018)}.part": content + b"10",
        "a.part.zip": archive,
    }
    write_files(
        landing_dir, {name_template.format(2014): content + b"1", **partial_downloads}
    )
    monkeypatch.setattr("tallyhouse.streaming.files.list_tree", list_then_rename_files)
    job = FileImport(spark, job_path, publishing=True)
    for expected_total in (1, 111):
        job.follow(str(landing_dir)).awaitTermination()
        assert (
            reelection_summary(job.warehouse.tables()).first().total_votes
            == expected_total
        )
    assert sorted(path for (path,) in job.vanished_files().collect()) == sorted(
        partial_downloads
    )
    assert "2 corrupt or vanished" in caplog.text and job.corrupt_archives().isEmpty()
