"""Test importing a directory of election files and summarizing the warehouse. All names are fictional."""

import csv
import os
import shutil
import zipfile
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, when

from tallyhouse.elections.normalize import OFFICES, STAGING_COLUMNS
from tallyhouse.elections.parsed_files import is_staged_row, parse_and_store
from tallyhouse.elections.raw_files import find_malformed_records, stage_files
from tallyhouse.elections.summary import SUMMARY_SCHEMA, reelection_summary
from tallyhouse.operators import key_sets
from tallyhouse.plans.importing import YearReport, import_files, import_folder
from tallyhouse.plans.summarizing import (
    VIEW_NAME,
    StoredSummary,
    import_and_summarize,
    publish_view,
    summarize_warehouse,
)
from tallyhouse.plans.unpack import DataFolder
from tallyhouse.scratch import materialize
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.archives import get_archive_status
from tallyhouse.sources.files import (
    open_file,
    select_packed_files,
    read_files,
    with_digests,
)
from tallyhouse.sources.tables import create_empty_df, read_table
from tallyhouse.sources.year_tables import read_year_tables
from tests.brute_force import files as brute_force
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    write_files,
    build_zip,
)

VOTES_2018 = """\
SG_UF;DS_CARGO;NR_TURNO;NM_CANDIDATO;SG_PARTIDO;QT_VOTOS_NOMINAIS;DS_SIT_TOT_TURNO
SP;Governador;1;JOÃO LIMA;PA;1.200;2º TURNO
SP; governador ;2; JOÃO LIMA ;PA;800;ELEITO
SP;Senador;1;ANA REIS;PB;#NULO#;NÃO ELEITO
SP;Deputado Federal;1;RUI MELO;PC;999;ELEITO
SP;Senador;1;;PB;7;NÃO ELEITO
SP;Senador;1;BAD ROW;PB;5;ELEITO;surplus
""".encode("latin-1")
CANDIDATES_2018 = b"SG_UF;DS_CARGO;NR_TURNO;NM_CANDIDATO;SG_PARTIDO\nSP;SENADOR;1;EVA LUZ;PD\nSP;Senador;1;IVO PAZ;PE\n"
VOTES_2022 = """\
qt_votos;NM_URNA_CANDIDATO;DS_CARGO;SG_UF;NR_TURNO;SG_PARTIDO
500;JOÃO LIMA;PRESIDENTE;SP;1;PA
40;JOAO LIMA;SENADOR;SP;1;PF
30;EVA LUZ;SENADOR;SP;1;PD
""".encode("latin-1")
EXPECTED_SUMMARY = [
    ("JOÃO LIMA", 2500, 2, "2018,2022", True),
    ("EVA LUZ", 30, 2, "2018,2022", True),
    ("JOAO LIMA", 40, 1, "2022", False),
    ("ANA REIS", 0, 1, "2018", False),
]


@pytest.fixture
def folder(tmp_path) -> str:
    contents = {
        "votacao_candidato_munzona_2018_SP.csv": VOTES_2018,
        "consulta_cand_2018/consulta_cand_2018_SP.csv": CANDIDATES_2018,
        "2022.zip": build_zip({"votacao_candidato_munzona_2022_SP.csv": VOTES_2022}),
        "corrupt.zip": b"not an archive",
    }
    return write_files(tmp_path / "data 100% a+b", contents)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def read_file_contents(data_folder: DataFolder) -> dict[str, bytes]:
    return {
        row["file_path"]: open_file(row["content"], row["location"]).read()
        for row in collect_rows(data_folder.files())
    }


def test_import_and_summarize_is_idempotent(spark, folder, warehouse, tmp_path):
    for archive_counts, is_first_run in (
        ({"unpacked": 1, "corrupt": 1}, True),
        ({"skipped": 1, "corrupt": 1}, False),
    ):
        import_report, summary_report = import_and_summarize(
            spark, folder, warehouse.root, str(tmp_path / "csv"), [2014, 2018, 2022]
        )
        assert import_report.unpacked.counts == archive_counts
        assert import_report.years == [
            YearReport(2014, "kept"),
            YearReport(
                2018,
                "imported",
                4,
                1,
                5,
                4,
                3,
                5,
                new_parties=3 * is_first_run,
                new_names=5 * is_first_run,
            ),
            YearReport(
                2022,
                "imported",
                3,
                0,
                3,
                3,
                3,
                3,
                new_parties=1 * is_first_run,
                new_names=1 * is_first_run,
            ),
        ]
        assert sorted(warehouse.party_labels.read().collect()) == [
            ("PA",),
            ("PB",),
            ("PD",),
            ("PF",),
        ]
        names = [name for (name,) in warehouse.candidate_labels.read().collect()]
        assert sorted(names) == [
            "",
            " JOÃO LIMA ",
            "ANA REIS",
            "EVA LUZ",
            "JOAO LIMA",
            "JOÃO LIMA",
        ]
        assert sorted(spark.table(VIEW_NAME).collect()) == sorted(EXPECTED_SUMMARY)
        assert [row.candidate_label for row in summary_report.top_ten] == [
            row[0] for row in EXPECTED_SUMMARY
        ]
        part_files = sorted((tmp_path / "csv").glob("*.csv"))
        exported_rows = [
            row
            for path in part_files
            for row in csv.DictReader(path.read_text("utf-8").splitlines())
        ]
        assert [
            (row["candidate_label"], row["years_list"]) for row in exported_rows
        ] == [(row[0], row[3]) for row in EXPECTED_SUMMARY]


def test_mirror_missing_doubles_single_file_type_year_and_keeps_excluded_years(
    spark, folder, warehouse
):
    import_folder(spark, folder, warehouse.root, [2018])
    report = import_folder(
        spark,
        folder,
        warehouse.root,
        [2018, 2022],
        exclude="_2018_",
        mirror_missing=True,
    )
    assert report.years == [
        YearReport(2018, "kept"),
        YearReport(2022, "imported", 3, 0, 6, 3, 3, 3, 1, 1),
    ]
    totals = dict(
        reelection_summary(warehouse.tables())
        .select("candidate_label", "total_votes")
        .collect()
    )
    assert totals == {"JOÃO LIMA": 3000, "EVA LUZ": 60, "JOAO LIMA": 80, "ANA REIS": 0}


def test_failed_year_keeps_existing_table_and_does_not_block_other_years(
    spark, folder, warehouse, table
):
    warehouse.replace_tables(
        table("staging_rows", [{"table_name": "staging_raw_2014", "nome": "OLD"}])
    )
    files_df = read_files(spark, folder)
    # Simulate a storage error by pointing the file location at a directory.
    unreadable_df = files_df.limit(1).withColumns(
        {
            "file_path": lit("consulta_cand_2014_SP.csv"),
            "content": lit(None).cast("binary"),
            "location": lit(f"file:{folder}/consulta_cand_2018"),
        }
    )
    data_folder = DataFolder(files_df.union(unreadable_df), warehouse.unpacked_path)
    failed, imported = import_files(data_folder, warehouse, [2014, 2018]).years
    assert failed.outcome == "failed" and "StorageError" in failed.error
    assert imported == YearReport(2018, "imported", 4, 1, 5, 4, 3, 5, 3, 5)
    assert (
        warehouse.tables().filter("table_name = 'staging_raw_2014'").first().nome
        == "OLD"
    )


def test_files_removed_after_listing_are_skipped_with_warning(spark, folder, warehouse):
    data_folder = DataFolder(read_files(spark, folder), warehouse.unpacked_path)
    shutil.rmtree(f"{folder}/consulta_cand_2018")
    os.rename(f"{folder}/2022.zip", f"{folder}/away")
    report = import_files(data_folder, warehouse, [2018])
    assert report.years == [YearReport(2018, "imported", 4, 0, 4, 4, 2, 4, 2, 4)]
    assert report.warnings.select("kind", "warning", "records").collect() == [
        ("candidatos", "vanished", 0)
    ]
    assert report.unpacked.counts == {"corrupt": 1, "vanished": 1}
    os.rename(f"{folder}/away", f"{folder}/2022.zip")
    assert data_folder.unpack().counts == {"corrupt": 1, "unpacked": 1}


def test_parse_and_store_filters_offices_and_does_not_stage_partially_read_files(
    spark, folder
):
    files_df = read_files(spark, folder)
    missing_splits_df = files_df.filter("file_path LIKE 'votacao%'").withColumn(
        "location", lit(f"file:{folder}/gone")
    )
    parsed = parse_and_store(
        partial(materialize, purpose="test"),
        files_df.union(missing_splits_df),
        [2018],
        ["file_path"],
    )
    stored_offices = [
        office
        for (office,) in parsed.table.filter(is_staged_row()).select("cargo").collect()
    ]
    assert len(stored_offices) == 5 and set(stored_offices) <= set(OFFICES)
    assert parsed.staged_rows().select("nome").collect() == [("EVA LUZ",)]
    file_stats = sorted(
        parsed.per_file()
        .select("kind", "warning", "records", "staged_rows", "votes")
        .collect()
    )
    assert file_stats == [
        ("candidatos", None, 2, 1, 0),
        ("votacao", "vanished", 0, 0, 0),
    ]


def test_import_spark_job_count_is_bounded(spark, sample_dir, warehouse):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "import")
    try:
        import_folder(
            spark, f"{sample_dir('sf0.001')}/data_files.parquet", warehouse.root
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        10 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("import")) <= 25
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 100], ids=["joined", "broadcast"])
def test_rerun_opens_only_changed_or_newly_pending_archives(
    spark, tmp_path, monkeypatch, max_broadcast_keys
):
    def unpack(*unreadable_paths: str) -> tuple[dict[str, str], DataFolder]:
        # Point these archives at a directory so that any attempt to open them fails the job.
        location = when(
            col("file_path").isin(*unreadable_paths), f"file:{root}"
        ).otherwise(col("location"))
        data_folder = DataFolder(
            read_files(spark, root).withColumn("location", location),
            str(tmp_path / "store"),
        )
        return (
            dict(
                data_folder.unpack()
                .archives.select("archive_path", "outcome")
                .collect()
            ),
            data_folder,
        )

    monkeypatch.setattr(key_sets, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    corrupt_archive = build_zip({"d.csv": b"intact"}, zipfile.ZIP_STORED).replace(
        b"intact", b"broken"
    )
    archives = {f"{name}.zip": build_zip({f"{name}.csv": b"1"}) for name in "abc"} | {
        "d.zip": corrupt_archive
    }
    root = write_files(tmp_path / "data", archives | {"c.csv": b"loose"})
    assert unpack()[0] == {
        "a.zip": "unpacked",
        "b.zip": "unpacked",
        "c.zip": "skipped",
        "d.zip": "corrupt",
    }
    write_files(Path(root), {"b.zip": build_zip({"b.csv": b"2", "e.csv": b"2"})})
    os.unlink(f"{root}/c.csv")
    outcomes, _ = unpack("a.zip", "d.zip")
    assert outcomes == {
        "a.zip": "skipped",
        "b.zip": "unpacked",
        "c.zip": "unpacked",
        "d.zip": "corrupt",
    }
    members_df = (
        unpack(*archives)[1]
        .files()
        .dropna(subset="from_archive")
        .select("file_path", "content")
    )
    assert sorted(members_df.collect()) == [
        ("a.csv", b"1"),
        ("b.csv", b"2"),
        ("c.csv", b"1"),
        ("e.csv", b"2"),
    ]
    assert len(os.listdir(tmp_path / "store" / "members")) == 2


def test_failed_label_update_does_not_block_other_labels_or_report(
    spark, folder, warehouse
):
    write_files(
        Path(warehouse.root, "party_labels"), {"part-0.parquet": b"made-up damage"}
    )
    report = import_folder(spark, folder, warehouse.root, [2018])
    assert list(report.label_errors) == ["party_label"]
    assert report.years == [YearReport(2018, "imported", 4, 1, 5, 4, 3, 5, 0, 5)]
    assert warehouse.candidate_labels.read().count() == 5


def test_empty_import_reports_no_label_errors(spark, folder, warehouse):
    report = import_folder(spark, folder, warehouse.root, [2002])
    assert (report.years, report.label_errors) == ([YearReport(2002, "kept")], {})


def test_new_session_sees_reimported_years_immediately_and_new_years_after_publish(
    spark, folder, warehouse, table
):
    def read_view_in_new_session() -> list[tuple]:
        return sorted(spark.newSession().table(f"lasting.{VIEW_NAME}").collect())

    spark.sql("CREATE DATABASE lasting")
    warehouse.replace_tables(
        table("staging_rows", [{"table_name": "staging_raw_2018", "nome": "OLD"}])
    )
    publish_view(warehouse, "lasting")
    assert read_view_in_new_session() == [("OLD", 0, 1, "2018", False)]
    import_folder(spark, folder, warehouse.root, [2018, 2022])
    assert [row[:2] for row in read_view_in_new_session()] == [
        ("ANA REIS", 0),
        ("EVA LUZ", 0),
        ("JOÃO LIMA", 2000),
    ]
    publish_view(warehouse, "lasting")
    assert read_view_in_new_session() == sorted(EXPECTED_SUMMARY)


@pytest.mark.parametrize("inline_bytes", [50, 1 << 20])
def test_corrupt_bzip2_member_is_detected_regardless_of_inline_threshold(
    spark, tmp_path, inline_bytes
):
    archive = build_zip({"a.csv": VOTES_2018}, zipfile.ZIP_BZIP2).replace(
        b"1AY&SY", b"damage"
    )
    source_df = read_files(spark, write_files(tmp_path / "data", {"a.zip": archive}))
    assert DataFolder(
        source_df, str(tmp_path / "store"), inline_bytes
    ).unpack().counts == {"corrupt": 1}


def test_missing_or_unreadable_archive_is_not_reported_as_corrupt(spark, tmp_path):
    source_df = read_files(spark, write_files(tmp_path, {"a.zip": build_zip({})}))
    (tmp_path / "a.zip").unlink()
    assert get_archive_status(source_df).first().status == "vanished"
    (tmp_path / "a.zip").mkdir()
    with pytest.raises(PythonException, match="StorageError"):
        get_archive_status(source_df).collect()


def test_unpack_prevents_path_traversal(spark, tmp_path):
    root = write_files(
        tmp_path / "data",
        {"a.zip": build_zip({"../../up.csv": b"1", "/etc/root.csv": b"2"})},
    )
    data_folder = DataFolder(read_files(spark, root), str(tmp_path / "store"))
    data_folder.unpack()
    assert read_file_contents(data_folder).keys() == {"a.zip", "up.csv", "etc/root.csv"}
    assert os.listdir(root) == ["a.zip"]


def test_new_or_updated_source_file_overrides_extracted_member(spark, tmp_path):
    archive = build_zip({"a.csv": b"member", "b.csv": b"member", "c.csv": b"member"})
    root = write_files(
        tmp_path / "data", {"a.csv": b"loose", "c.csv": b"loose", "x.zip": archive}
    )
    store_path = str(tmp_path / "store")
    DataFolder(read_files(spark, root), store_path).unpack()
    write_files(Path(root), {"a.csv": b"corrected", "b.csv": b"added"})
    expected = {
        "a.csv": b"corrected",
        "b.csv": b"added",
        "c.csv": b"member",
        "x.zip": archive,
    }
    assert (
        read_file_contents(DataFolder(read_files(spark, root), store_path)) == expected
    )


def test_directory_of_streamed_and_split_files_matches_packed_table(
    spark, awkward_dir, tmp_path
):
    contents = {
        row["file_path"]: row["content"]
        for row in read_table_rows(awkward_dir, "data_files")
    }
    source_df = read_files(spark, write_files(tmp_path / "data", contents))
    assert_same_rows(
        get_archive_status(source_df).drop("error"),
        brute_force.archive_status(awkward_dir),
    )
    data_folder = DataFolder(source_df, str(tmp_path / "store"), inline_bytes=300)
    data_folder.unpack()
    files_df = data_folder.files()
    assert (
        files_df.filter("location IS NOT NULL AND from_archive IS NOT NULL").count() > 0
    )
    listing_df = with_digests(files_df, "file_path", "from_archive", "size_bytes")
    assert_same_rows(listing_df, brute_force.unpack_archives(awkward_dir))
    expected_malformed = [
        row
        for row in brute_force.malformed_records(awkward_dir)
        if not row["file_path"].endswith("all.zip")
    ]
    assert_same_rows(
        find_malformed_records(
            source_df.filter("file_path NOT LIKE '%all.zip'"), piece_bytes=17
        ),
        expected_malformed,
    )
    staged_df = stage_files(files_df, piece_bytes=17).select(STAGING_COLUMNS)
    assert_same_rows(staged_df, brute_force.import_election_years(awkward_dir))


def test_stage_files_handles_large_small_and_malformed_files_in_one_partition(table):
    contents = {
        "votacao_candidato_munzona_2022_regular.csv": VOTES_2022 * 1000,
        "votacao_candidato_munzona_2018_irregular.csv": VOTES_2018 * 1000,
        "consulta_cand_2018_short.csv": CANDIDATES_2018,
    }
    files_df = table(
        "data_files",
        [{"file_path": path, "content": content} for path, content in contents.items()],
    )
    expected = [
        row
        for path, content in contents.items()
        for row in brute_force.staged_rows(path, content)
    ]
    assert_same_rows(
        stage_files(select_packed_files(files_df).coalesce(1)).select(STAGING_COLUMNS),
        expected,
    )


def test_empty_warehouse_produces_empty_view(spark, warehouse, tmp_path, caplog):
    summarize_warehouse(
        spark, warehouse.root, str(tmp_path / "csv"), database="default"
    )
    assert "no staging tables" in caplog.text
    for view_df in (spark.table(VIEW_NAME), spark.table(f"default.{VIEW_NAME}")):
        assert view_df.dtypes == create_empty_df(spark, SUMMARY_SCHEMA).dtypes
        assert view_df.isEmpty()


def test_read_year_tables_discovers_tables_by_name(spark):
    spark.sql("CREATE DATABASE earlier")
    tables = {
        "staging_raw_2014": "'ANA' AS nome, 5 AS votos",
        "staging_raw_2018": "' ANA ' AS nome, '7' AS votos, '' AS ano",
        "staging_raw_2018_bak": "'ANA' AS nome, 100 AS votos",
    }
    for name, columns in tables.items():
        spark.sql(f"CREATE TABLE earlier.{name} USING parquet AS SELECT {columns}")
    assert reelection_summary(read_year_tables(spark, "earlier")).collect() == [
        ("ANA", 12, 2, "2014,2018", True)
    ]


def test_stored_summary_merge_is_idempotent(spark, awkward_dir, tmp_path):
    staging_df = read_table(spark, awkward_dir, "staging_rows")
    stored_summary = StoredSummary(spark, str(tmp_path))
    for year_pattern in ("2018", "2006|2018", "2014|2022", "2022"):
        stored_summary.merge(staging_df.filter(col("table_name").rlike(year_pattern)))
    assert_same_rows(
        stored_summary.read(), collect_rows(reelection_summary(staging_df))
    )
