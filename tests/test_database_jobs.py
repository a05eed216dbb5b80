"""Test report and repair jobs on a database with one staging table per year. All names are fictional."""

from collections.abc import Iterator

import pytest

from tallyhouse.plans.database_jobs import (
    PROFILES_VIEW,
    publish_career_profiles,
    repair_label_tables,
    summarize_database,
)
from tallyhouse.queries import expected_sql
from tallyhouse.scratch import scratch_database
from tallyhouse.sinks.exports import read_csv_export
from tallyhouse.sinks.warehouse import save_year_tables
from tallyhouse.sources.tables import read_table
from tests.helpers import assert_same_rows, query_duckdb


@pytest.fixture
def database(spark) -> Iterator[str]:
    with scratch_database(spark) as name:
        yield name


@pytest.fixture
def staged_database(spark, database) -> str:
    """Stage one year with numbers as integers and one with numbers as strings, plus a backup table to be ignored."""
    tables = {
        "staging_raw_2014": "(2014, 'ANA', 'PA', 30L, 'ELEITO'), (NULL, 'RUI', NULL, 10L, '')",
        "staging_raw_2018": "('', ' ANA ', 'PA', ' 3 ', 'ELEITO'), ('2018.0', 'EVA', '', '1', ''),"
        "('2018', 'EVA', 'pa', '1.0', '')",
        "staging_raw_2018_bak": "(2018, 'OLD', 'PX', 1, '')",
    }
    for name, rows in tables.items():
        values = f"VALUES {rows} AS given(ano, nome, partido, votos, tipo_resultado)"
        spark.sql(
            f"CREATE TABLE {database}.{name} AS SELECT *, 'SP' uf, 'SENADOR' cargo, 1 turno FROM {values}"
        )
    return database


def test_profiles_are_exported_in_order_and_view_reflects_inserts(
    spark, staged_database, tmp_path
):
    profiles_df = publish_career_profiles(spark, staged_database, str(tmp_path))
    expected = [
        (
            "ANA",
            33,
            2,
            "2014,2018",
            True,
            "SENADOR",
            2,
            2,
            1,
            1,
            1.0,
            0.75,
            2018,
            "SENADOR",
            "SP",
        ),
        (
            "RUI",
            10,
            1,
            "2014",
            False,
            "SENADOR",
            1,
            0,
            0,
            0,
            None,
            0.25,
            2014,
            "SENADOR",
            "SP",
        ),
        (
            "EVA",
            1,
            1,
            "2018",
            False,
            "SENADOR",
            1,
            0,
            0,
            0,
            None,
            0.25,
            2018,
            "SENADOR",
            "SP",
        ),
    ]
    assert sorted(profiles_df.collect()) == sorted(expected)
    exported_df = read_csv_export(spark, str(tmp_path), profiles_df.schema.toDDL())
    assert exported_df.orderBy("line_no").drop("line_no").collect() == expected
    spark.sql(
        f"INSERT INTO {staged_database}.staging_raw_2014 VALUES (2014, 'RUI', '', 80, '', 'SP', 'SENADOR', 1)"
    )
    updated_df = (
        spark.newSession()
        .table(f"{staged_database}.{PROFILES_VIEW}")
        .filter("candidate_label = 'RUI'")
    )
    assert updated_df.select("total_votes", "best_share").collect() == [(90, 0.75)]


def test_creates_empty_view_without_staging_tables(
    spark, staged_database, tmp_path, caplog
):
    with scratch_database(spark) as empty_database:
        profiles_df = publish_career_profiles(spark, empty_database, str(tmp_path))
        assert (
            profiles_df.isEmpty()
            and spark.table(f"{empty_database}.{PROFILES_VIEW}").isEmpty()
        )
    assert "no staging tables" in caplog.text
    assert (
        profiles_df.dtypes
        == publish_career_profiles(spark, staged_database, str(tmp_path)).dtypes
    )


def test_summary_matches_reference_sql_on_edge_case_tables(
    spark, awkward_dir, database, tmp_path
):
    save_year_tables(read_table(spark, awkward_dir, "staging_rows"), database)
    expected = query_duckdb(expected_sql("reelection_summary"), awkward_dir)
    assert_same_rows(summarize_database(spark, database, str(tmp_path)), expected)


def test_repair_adds_missing_table_column_and_labels_idempotently(
    spark, staged_database
):
    party_table = f"{staged_database}.party_labels"
    candidate_table = f"{staged_database}.candidate_labels"
    spark.sql(
        f"CREATE TABLE {party_table} AS SELECT * FROM VALUES ('PA'), ('PA'), (NULL) AS given(legacy_label)"
    )
    for expected_added in (
        {party_table: 3, candidate_table: 4},
        {party_table: 0, candidate_table: 0},
    ):
        report = repair_label_tables(spark, staged_database)
        assert (report.added, report.errors) == (expected_added, {})
        existing_rows = [("PA", None), ("PA", None), (None, None)]
        new_rows = [(None, ""), (None, "PA"), (None, "pa")]
        assert sorted(
            map(tuple, spark.table(party_table).collect()), key=repr
        ) == sorted(existing_rows + new_rows, key=repr)
        assert sorted(spark.table(candidate_table).collect()) == [
            (" ANA ",),
            ("ANA",),
            ("EVA",),
            ("RUI",),
        ]


def test_repair_continues_when_one_label_table_fails(spark, staged_database):
    spark.sql(f"CREATE VIEW {staged_database}.party_labels AS SELECT 1 AS legacy_id")
    report = repair_label_tables(spark, staged_database)
    assert report.added == {f"{staged_database}.candidate_labels": 4}
    assert list(report.errors) == [f"{staged_database}.party_labels"]
