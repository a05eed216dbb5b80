"""Cluster municipalities by their presidential vote shares across all elections."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tallyhouse.elections.results import (
    CANDIDACY_KEY,
    get_current_results,
    filter_votes_by_office,
)
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.scratch import materialize
from tallyhouse.sinks.exports import overwrite_table


@dataclass(frozen=True)
class Clustering:
    """Each municipality's ``cluster`` and ``distance`` to its centroid, and each cluster's mean vote shares."""

    municipalities: DataFrame
    mean_profiles: DataFrame


def _vote_shares(vote_records: DataFrame) -> DataFrame:
    """Return each presidential candidacy's share of the first-round votes per municipality and year."""
    votes = (
        get_current_results(
            filter_votes_by_office(vote_records, "PRESIDENTE").filter(
                col("nr_turno") == 1
            )
        )
        .groupBy("cd_municipio", *CANDIDACY_KEY)
        .agg(F.sum("votes").alias("votes"))
    )
    return with_group_aggregates(
        votes, ["cd_municipio", "ano_eleicao"], total=F.sum("votes")
    ).select(
        "cd_municipio",
        *CANDIDACY_KEY,
        coalesce(safe_ratio("votes", "total"), lit(0.0)).alias("share")
    )


def _sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector inside the JVM via its JSON representation."""
    fields = struct(
        lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    ).vector


def _assign_clusters(shares: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means with one feature per presidential candidacy and return ``(cd_municipio, cluster)``."""
    candidacy_window = Window.orderBy(*CANDIDACY_KEY)
    feature_indices = (
        shares.select(CANDIDACY_KEY)
        .distinct()
        .withColumns(
            {
                "axis": row_number().over(candidacy_window) - 1,
                "axes": count("*").over(Window.partitionBy()),
            }
        )
    )
    entries = sort_array(collect_list(struct("axis", "share")))
    vector = _sparse_vector(F.max("axes"), entries.axis, entries.share).alias(
        "features"
    )
    profiles = materialize(
        shares.join(feature_indices, CANDIDACY_KEY).groupBy("cd_municipio").agg(vector),
        "profiles",
    )
    if profiles.isEmpty():
        return profiles.select("cd_municipio", lit(0).alias("cluster"))
    model = KMeans(predictionCol="cluster", k=num_clusters, seed=seed, tol=1e-3).fit(
        profiles
    )
    return model.transform(profiles).drop("features")


def cluster_municipalities(
    vote_records: DataFrame, profiles_path: str, num_clusters: int = 5, seed: int = 0
) -> Clustering:
    """Cluster municipalities with k-means on their first-round shares, and save the mean profiles."""
    shares = materialize(_vote_shares(vote_records), "shares")
    assignments = _assign_clusters(shares, num_clusters, seed)
    members = shares.join(assignments, "cd_municipio")

    # k-means may stop before its centroids equal the cluster means, so recompute the means from the members.
    share_sums = members.groupBy("cluster", *CANDIDACY_KEY).agg(
        F.sum("share").alias("sum")
    )
    mean_share = (col("sum") / col("count")).alias("mean_share")
    cluster_totals = share_sums.join(assignments.groupBy("cluster").count(), "cluster")
    means = overwrite_table(
        cluster_totals.select("cluster", *CANDIDACY_KEY, mean_share), profiles_path
    )

    # |profile - mean|^2 = |mean|^2 + the sum of share * (share - 2 * mean share) over the profile's sparse entries.
    squared_norms = means.groupBy("cluster").agg(
        F.sum(col("mean_share") ** 2).alias("norm")
    )
    municipalities = (
        members.join(means, ["cluster", *CANDIDACY_KEY])
        .groupBy("cd_municipio", "cluster")
        .agg(F.sum(col("share") * (col("share") - 2 * col("mean_share"))).alias("own"))
        .join(broadcast(squared_norms), "cluster")
    )
    distance = sqrt(greatest(col("norm") + col("own"), lit(0.0))).alias("distance")
    return Clustering(municipalities.select("cd_municipio", "cluster", distance), means)
