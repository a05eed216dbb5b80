"""Tests that AQE splits skewed partitions in host, suffix and section joins when broadcasting is disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, format_string, lit, when, xxhash64

from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.url_filter import classify_urls, train_url_model

N_ROWS = 6_000


@pytest.fixture
def split_joins(settings, capsys):
    """Lower the AQE thresholds for small inputs and provide a function that runs a query and returns its skew joins."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )

    def get_skew_joins(df: DataFrame) -> str:
        assert len(df.collect()) == N_ROWS
        capsys.readouterr()
        df.explain()
        return "\n".join(
            line for line in capsys.readouterr().out.splitlines() if "skew=true" in line
        )

    return get_skew_joins


@pytest.fixture
def keyed(spark) -> DataFrame:
    """Return a skewed ``(doc_id, key)`` DataFrame in which half of the rows share one key."""
    key = when(col("id") % 2 == 0, "hot").otherwise(concat(lit("k"), col("id") % 200))
    return spark.range(N_ROWS, numPartitions=4).select(
        col("id").alias("doc_id"), key.alias("key")
    )


def test_host_join_splits_skewed_partitions(keyed, split_joins):
    docs_df = keyed.select(
        "doc_id", lit("a few words").alias("text"), col("key").alias("source")
    )
    assert "[host#" in split_joins(evaluate_quality(docs_df))


def test_suffix_and_section_joins_split_skewed_partitions(keyed, split_joins):
    # These URLs are synthetic.
    urls_df = keyed.select(
        format_string("https://site.%s/%s/%d", "key", "key", xxhash64("doc_id")).alias(
            "url"
        )
    )
    verdict = when(col("url").contains(".hot/"), "block").otherwise("allow")
    skew_joins = split_joins(
        classify_urls(
            urls_df,
            [],
            train_url_model(urls_df.withColumn("verdict", verdict), n_trees=1, depth=1),
        )
    )
    assert "[suffix#" in skew_joins and "[section#" in skew_joins
