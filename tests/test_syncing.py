"""Test incremental sync from a folder to staging as files are added, modified and deleted. All names are fictional."""

import tracemalloc
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest

from tallyhouse.elections.normalize import STAGING_COLUMNS
from tallyhouse.plans.syncing import FolderSync
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.files import _list_directory, read_files
from tests.brute_force import files as brute_force
from tests.helpers import assert_same_rows, read_table_rows, write_files


def vote_file_path(year: int, name: str) -> str:
    return f"votacao_candidato_munzona_{year}_{name}.csv"


def write_vote_files(folder: Path, year: int, **votes: int) -> None:
    csv_prefix = "DS_CARGO;NM_CANDIDATO;QT_VOTOS\nDEPUTADO FEDERAL;RUI;9\nSENADOR"
    write_files(
        folder,
        {
            vote_file_path(year, name): f"{csv_prefix};{name};{count}".encode()
            for name, count in votes.items()
        },
    )


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "data"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def collect_staged_rows(warehouse: Warehouse) -> list[tuple]:
    return sorted(warehouse.tables().select("ano", "nome", "votos").collect())


def test_sync_reads_only_changed_files_and_stages_rows_by_year(
    spark, folder, warehouse, caplog
):
    write_vote_files(folder, 2010, IVO=7)
    write_vote_files(folder, 2014, EVA=5)
    write_vote_files(folder, 2018, ANA=1, BIA=2, LIA=3)
    assert FolderSync(warehouse).run(read_files(spark, str(folder))).counts == {
        "added": 5
    }

    write_vote_files(folder, 2018, BIA=20, ZOE=4, MIA=6)
    for removed_path in (vote_file_path(2014, "EVA"), vote_file_path(2018, "LIA")):
        (folder / removed_path).unlink()
    listing_df = read_files(spark, str(folder))
    (folder / vote_file_path(2018, "MIA")).unlink()
    write_vote_files(folder, 2018, ANA=999)
    report = FolderSync(Warehouse(spark, warehouse.root)).run(listing_df)

    outcomes = {
        row.file_path[-7:-4]: (row.status, row.staged_rows, row.votes)
        for row in report.files.collect()
    }
    assert outcomes == {
        "IVO": ("unchanged", 1, 7),
        "EVA": ("removed", 0, 0),
        "ANA": ("unchanged", 1, 1),
        "BIA": ("changed", 1, 20),
        "LIA": ("removed", 0, 0),
        "ZOE": ("added", 1, 4),
        "MIA": ("vanished", 0, 0),
    }
    assert report.replaced_years == [2018] and "'vanished': 1" in caplog.text
    expected_2018_rows = [(2018, "ANA", 1), (2018, "BIA", 20), (2018, "ZOE", 4)]
    assert collect_staged_rows(warehouse) == [
        (2010, "IVO", 7),
        (2014, "EVA", 5),
        *expected_2018_rows,
    ]
    assert sorted(
        label for (label,) in warehouse.candidate_labels.read().collect()
    ) == sorted({*outcomes} - {"MIA"})


def test_interrupted_sync_is_retried_even_if_its_files_were_deleted(
    spark, folder, warehouse
):
    sync = FolderSync(warehouse)
    write_vote_files(folder, 2018, ANA=1)
    sync.run(read_files(spark, str(folder)))
    write_vote_files(folder, 2018, BIA=2)
    with patch.object(
        warehouse, "upsert_labels", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        sync.run(read_files(spark, str(folder)))
    assert collect_staged_rows(warehouse) == [(2018, "ANA", 1), (2018, "BIA", 2)]
    (folder / vote_file_path(2018, "BIA")).unlink()
    sync.run(read_files(spark, str(folder)))
    assert collect_staged_rows(warehouse) == [(2018, "ANA", 1)]
    assert sorted(sync.history().select("run_no", "status").collect()) == [
        (1, "added"),
        (2, "unchanged"),
    ]


def test_sync_of_packed_edge_case_files_matches_brute_force(
    spark, awkward_dir, warehouse
):
    FolderSync(warehouse).run(read_files(spark, f"{awkward_dir}/data_files.parquet"))
    files = read_table_rows(awkward_dir, "data_files")
    expected = [
        row
        for file in files
        for row in brute_force.staged_rows(file["file_path"], file["content"])
    ]
    assert_same_rows(warehouse.tables().select(STAGING_COLUMNS), expected)


def test_packed_files_are_read_in_small_arrow_batches(spark, tmp_path):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"files": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    packed_path = str(tmp_path / "files.parquet")
    content_expr = "cast(repeat(md5(string(id)), 320) AS binary) AS content"
    spark.range(4_000, numPartitions=1).selectExpr(
        "string(id) AS file_path", content_expr
    ).write.parquet(packed_path)
    batch_sizes = (
        read_files(spark, packed_path)
        .mapInArrow(get_batch_sizes, "files long, bytes long")
        .collect()
    )
    assert sum(batch.files for batch in batch_sizes) == 4_000
    assert max(batch.bytes for batch in batch_sizes) < 10 << 20


def test_large_directory_is_listed_with_bounded_memory(tmp_path):
    write_files(tmp_path, {f"{number}.csv": b"ab" for number in range(10_000)})
    root = f"file://{tmp_path}/"
    assert list(_list_directory(root, "gone/")) == []
    tracemalloc.start()
    try:
        total_size = sum(size for _, _, size in _list_directory(root, ""))
        peak_memory = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total_size == 20_000
    assert peak_memory < 200_000
