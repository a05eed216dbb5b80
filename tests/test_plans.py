"""Test the physical plan properties that determine whether the jobs scale."""

import hashlib
import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.elections.raw_files import parse_files
from tallyhouse.elections.results import get_current_results
from tallyhouse.elections.staging import filter_year_tables
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.plans.unpack import DataFolder
from tallyhouse.queries import all_queries
from tallyhouse.sinks.insert_only import NUM_BUCKETS_CONF
from tallyhouse.sinks.link_queue import LinkQueue
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.archives import is_archive
from tallyhouse.sources.files import read_files, with_digests
from tallyhouse.sources.tables import read_table
from tests.helpers import write_files

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_summary_scans_four_columns_once_without_python_udfs(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["reelection_summary"](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert (
        "ReadSchema: struct<table_name:string,ano:string,nome:string,votos:string>"
        in plan
    )
    assert "StringStartsWith(table_name,staging_raw_)" in plan
    assert "partial_sum" in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("top_candidates", "TakeOrderedAndProject"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of, name, step):
    assert step in plan_of(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("fold_resource_text", "from_json(StructField(parsed"),
        ("links_from_pages", "ArrowEvalPython"),
    ],
)
def test_documents_are_parsed_once_without_shuffle(
    spark, awkward_dir, plan_of, name, parser
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert plan.count(parser) == 1
    assert "Exchange" not in plan


def test_file_content_is_scanned_once_per_source_and_never_shuffled(
    spark, settings, awkward_dir, tmp_path, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    folder = DataFolder(
        read_files(spark, f"{awkward_dir}/data_files.parquet"), str(tmp_path)
    )
    with patch.object(
        folder._members, "write", wraps=folder._members.write
    ) as write_spy:
        folder.unpack()
    staging_df = parse_files(folder.files())
    for df, num_sources in ((write_spy.call_args.args[0], 1), (staging_df, 2)):
        plan = plan_of(df, "formatted")
        assert len(re.findall(r"ReadSchema: .*content:binary", plan)) == num_sources
        assert not re.search(r"\) Exchange\nInput .*content#", plan)


@pytest.mark.parametrize(
    ("name", "buckets"),
    [("poll_queue", 3), ("party_labels", 8), ("candidate_labels", 20)],
)
def test_insert_does_not_shuffle_target_table(
    spark, settings, awkward_dir, tmp_path, plan_of, name, buckets
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1, NUM_BUCKETS_CONF: buckets})
    target = (
        getattr(Warehouse(spark, str(tmp_path)), name, None)
        or LinkQueue(spark, str(tmp_path)).settled
    )
    source_df = read_table(spark, awkward_dir, name)
    target.create_from(source_df)
    with patch.object(target, "_append", wraps=target._append) as append_spy:
        assert target.insert_unseen(source_df.dropDuplicates([target.key])).added == {
            "rows": 0
        }
    join_subplan_lines = (
        plan_of(append_spy.call_args.args[0]).partition("LeftAnti")[2].splitlines()
    )
    target_subplan = "".join(
        line for line in join_subplan_lines if not line.lstrip().startswith(":")
    )
    assert "Bucketed: true" in target_subplan and "Exchange" not in target_subplan


def test_current_results_plan_has_no_sort(spark, awkward_dir, plan_of):
    assert "Sort" not in plan_of(
        get_current_results(read_table(spark, awkward_dir, "vote_records"))
    )


def test_group_aggregates_allow_aqe_skew_join(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )
    result_df = with_group_aggregates(skewed_df, ["key"], size=count("*")).agg(
        F.max(col("size") + col("id"))
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_year_filter_prunes_other_partitions(spark, table, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_tables(
        table(
            "staging_rows",
            [{"table_name": f"staging_raw_{year}"} for year in (2014, 2018)],
        )
    )
    next(tmp_path.glob("staging/*/table_name=staging_raw_2014/*.parquet")).write_bytes(
        b"would fail if it were read"
    )
    assert (
        filter_year_tables(warehouse.tables()).filter("table_year = 2018").count() == 1
    )


def test_path_filter_avoids_opening_excluded_files(spark, tmp_path):
    files_df = read_files(spark, write_files(tmp_path, {"a.zip": b"1", "b.csv": b"2"}))
    (tmp_path / "b.csv").unlink()
    assert with_digests(files_df.filter(is_archive())).collect() == [
        (hashlib.sha256(b"1").hexdigest(),)
    ]
