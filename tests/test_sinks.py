"""Test table sinks and exports with repeated writes, interrupted writes and invalid destinations."""

import time
from itertools import count
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, raise_error

from tallyhouse.plans.corrections import CurrentResults
from tallyhouse.plans.summarizing import VIEW_NAME, publish_view
from tallyhouse.queries import expected_sql
from tallyhouse.scratch import create_scratch_dir
from tallyhouse.sinks.batch_table import BatchTable, UpsertTable
from tallyhouse.sinks.exports import export_csv, read_csv_export
from tallyhouse.sinks.insert_only import NUM_BUCKETS_CONF
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import read_table
from tests.helpers import assert_same_rows, query_duckdb


def test_replayed_batch_overwrites_only_its_own_partition(spark, settings, tmp_path):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    batch_table = BatchTable(spark, str(tmp_path), "id bigint, part bigint", ["part"])
    assert batch_table.read().collect() == []
    for batch_id, row_id in ((0, 1), (1, 99), (1, 10), (2, 100)):
        batch_table.write(
            spark.range(row_id, row_id + 1).withColumn("part", col("id")), batch_id
        )
    assert sorted(batch_table.read().collect()) == [(1, 1), (10, 10), (100, 100)]
    assert sorted(
        spark.read.parquet(str(tmp_path)).select("batch_id", "id").collect()
    ) == [(0, 1), (1, 10), (2, 100)]


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    schema = "key string, value int"
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    upsert_table.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    upsert_table.write(spark.createDataFrame([("a", 9), ("z", 9)], schema), 1)
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert dict(upsert_table.read().collect()) == {"a": 1, "b": 1}
    upsert_table.write(spark.createDataFrame([("a", None), ("c", 2)], schema), 1)
    assert dict(upsert_table.read().collect()) == {"a": None, "b": 1, "c": 2}


def test_upsert_adds_missing_label_column(spark, tmp_path):
    labels = Warehouse(spark, str(tmp_path)).party_labels
    spark.createDataFrame([(7,)], "legacy_id int").write.parquet(labels.path)
    for _ in range(2):
        labels.upsert(
            spark.createDataFrame([("PA",), ("PA",), ("",), (None,)], "partido string")
        )
    assert sorted(labels.read().collect(), key=repr) == [
        ("", None),
        ("PA", None),
        (None, 7),
    ]
    assert spark.table(labels.name).columns == ["legacy_id", "party_label"]


@pytest.mark.parametrize("is_older", [False, True])
def test_upsert_without_new_labels_writes_no_files(spark, tmp_path, is_older):
    labels = Warehouse(spark, str(tmp_path)).party_labels
    parties_df = spark.sql("VALUES ('PA'), ('PB')").toDF("partido")
    if is_older:
        spark.sql("SELECT 'PA' AS party_label").write.parquet(labels.path)
    assert labels.upsert(parties_df) == 2 - is_older
    files_before = set(tmp_path.rglob("*.parquet"))
    assert [labels.upsert(parties_df), labels.upsert(parties_df.limit(0))] == [0, 0]
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_label_table_supports_sql_insert_and_alter_between_upserts(spark, tmp_path):
    labels = Warehouse(spark, str(tmp_path)).party_labels
    other_session = spark.newSession()
    labels.upsert(spark.sql("SELECT 'PA' AS partido"))
    other_session.sql(f"ALTER TABLE {labels.name} ADD COLUMNS (founded int)")
    other_session.sql(f"INSERT INTO {labels.name} VALUES ('PB', 1980)")
    assert labels.upsert(spark.sql("VALUES ('PB'), ('PC')").toDF("partido")) == 1
    assert sorted(labels.read().collect()) == [("PA", None), ("PB", 1980), ("PC", None)]


def test_warehouse_recovers_tables_and_bucketing_in_fresh_catalog(
    spark, settings, table, tmp_path
):
    original = Warehouse(spark, str(tmp_path / "it's 100% mine"))
    settings({NUM_BUCKETS_CONF: 3})
    for names in (
        ["staging_raw_2014", "staging_raw_2018", "odd/name='%\n"],
        ["staging_raw_2018"],
    ):
        original.replace_tables(
            table(
                "staging_rows",
                [{"table_name": name, "nome": str(len(names))} for name in names],
            )
        )
        original.upsert_labels(original.tables())
    spark.sql(f"DROP DATABASE {original.database.name} CASCADE")
    settings({NUM_BUCKETS_CONF: 5})
    reopened = Warehouse(spark, original.root)
    actual = dict(reopened.tables().select("table_name", "nome").collect())
    assert actual == {
        "staging_raw_2014": "3",
        "staging_raw_2018": "1",
        "odd/name='%\n": "3",
    }
    assert reopened.candidate_labels.upsert(reopened.tables()) == 0
    assert (
        reopened.candidate_labels.read().filter("candidate_label IN ('1', '3')").count()
        == 2
    )
    assert [
        folder.split("/")[-2:] for folder in reopened.staging.superseded_folders()
    ] == [["batch_id=0", "table_name=staging_raw_2018"]]


def test_interrupted_load_is_atomic_per_year(spark, tmp_path):
    def build_staging_df(votes: int):
        blank_columns = (
            f"'' AS {name}" for name in ("uf", "cargo", "partido", "tipo_resultado")
        )
        years_df = spark.range(4, numPartitions=2).selectExpr(
            "int(2014 + id % 2 * 4) AS ano"
        )
        return years_df.selectExpr(
            "ano",
            "1 AS turno",
            "string(ano) AS nome",
            f"{votes}L AS votos",
            *blank_columns,
        )

    def read_vote_totals() -> list[int]:
        return [
            row.total_votes
            for row in sorted(
                reader_session.table(f"{warehouse.database.name}.{VIEW_NAME}").collect()
            )
        ]

    def run_sql_or_interrupt(statement: str):
        if statement.startswith("ALTER") and next(alter_counter) == interrupt_at:
            raise KeyboardInterrupt
        return original_sql(statement)

    warehouse = Warehouse(spark, str(tmp_path))
    reader_session = spark.newSession()
    original_sql = spark.sql
    warehouse.replace_years(build_staging_df(0))
    publish_view(warehouse, warehouse.database.name)
    for interrupt_at in range(3):
        alter_counter, old_total, new_total = (
            count(),
            2 * interrupt_at,
            2 * interrupt_at + 2,
        )
        with patch.object(spark, "sql", run_sql_or_interrupt), pytest.raises(
            KeyboardInterrupt
        ):
            warehouse.replace_years(build_staging_df(interrupt_at + 1))
        assert (
            sorted(read_vote_totals())
            == [old_total] * (2 - interrupt_at) + [new_total] * interrupt_at
        )
        assert Warehouse(spark, str(tmp_path)).staged_years() == [2014, 2018]
        assert read_vote_totals() == [new_total, new_total]


def test_failed_load_preserves_existing_year(spark, table, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    staging_df = table(
        "staging_rows", [{"table_name": "staging_raw_2018", "nome": "OLD"}]
    )
    warehouse.replace_tables(staging_df)
    with pytest.raises(PySparkException, match="unreadable"):
        warehouse.replace_tables(
            staging_df.repartition(2).withColumn(
                "nome", raise_error("unreadable").cast("string")
            )
        )
    assert warehouse.tables().select("nome").collect() == [("OLD",)]


def test_merged_corrections_are_unaffected_by_batching_and_replay(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "vote_records")
    results = CurrentResults(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        results.merge(
            records_df.filter(pmod(F.hash("published_at", "qt_votos"), 3) == batch_id),
            batch_id,
        )
    assert_same_rows(
        results.read(),
        query_duckdb(expected_sql("merge_vote_corrections"), awkward_dir),
    )
    null_key_sql = "FROM vote_records WHERE sq_candidato + nr_turno + cd_municipio + nr_zona IS NULL"
    assert_same_rows(results.quarantined(), query_duckdb(null_key_sql, awkward_dir))


def test_csv_exports_round_trip_in_order_across_files(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    edge_cases = [
        "a,b",
        'say "x"',
        "\ttab\t",
        " pad ",
        "line\nfeed",
        "cr\r\nlf",
        "\r",
        "back\\",
        '\\"',
        "#",
        "text",
        "é",
        "\0",
    ]
    texts = sorted([*edge_cases, *(f"name {number}" for number in range(200))])
    export_csv(
        spark.createDataFrame([(text, 1) for text in texts], "text string, one int"),
        str(tmp_path),
        ["text"],
    )
    assert len(list(tmp_path.glob("*.csv"))) > 1
    actual_df = read_csv_export(spark, str(tmp_path), "text string, one int").select(
        "line_no", "text"
    )
    assert sorted(actual_df.collect()) == list(enumerate(texts, 1))


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_csv(spark.range(1), str(tmp_path), ["id"])
    assert (tmp_path / "notes.txt").exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_task_writes_partitions_without_buffering_all_rows(spark, tmp_path):
    def yield_rows_then_open_file_count(_):
        for _ in range(20):
            yield pa.record_batch({"open_files": [0] * 10_000, "part": [0, 1] * 5_000})
        deadline = time.monotonic() + 20
        while (
            num_files := len(list(tmp_path.rglob("part-*.parquet")))
        ) < 2 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({"open_files": [num_files], "part": [0]})

    schema = "open_files bigint, part bigint"
    input_df = spark.range(1, numPartitions=1).mapInArrow(
        yield_rows_then_open_file_count, schema
    )
    stored_df = BatchTable(spark, str(tmp_path), schema, ["part"]).store(input_df)
    assert stored_df.agg(F.count("*"), F.max("open_files")).first() == (200_001, 2)
