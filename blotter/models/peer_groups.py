"""Cluster stations into comparable peer groups using k-means on their crime type distributions.

MLlib computes an initial clustering on profiles hashed into a fixed number of dimensions, which bounds row and
centroid size. Refinement passes over the exact profiles then reassign stations until none has a nearer centroid.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.cases import filter_valid_cases
from blotter.operators.aggregates import count_by, distinct_values
from blotter.operators.joins import lookup
from blotter.operators.ordering import add_row_numbers
from blotter.runtime import checkpoint_dataframe

FOLDED_DIMENSIONS = 4096
INITIAL_ITERATIONS = 1000
# Squared distances, or improvements in them, below this tolerance are treated as floating-point error.
EPSILON = 1e-14


def cluster_stations(
    crimes: DataFrame, num_clusters: int = 4, first_iterations: int = INITIAL_ITERATIONS
) -> DataFrame:
    """Return each station's ``cases``, 1-based ``peer_group`` and ``distance`` from its cluster centroid.

    A profile is the share of each crime type in the station's cases. Stations are weighted equally, and the number
    of clusters is capped by the number of distinct profiles. ``first_iterations`` only controls when exact
    refinement takes over; each refinement pass lowers the sum of squared distances, so the loop terminates.
    """
    counts = count_by(
        filter_valid_cases(crimes, "station_id", "crime_type_id"),
        ["station_id", "crime_type_id"],
        "n",
    )
    counts = checkpoint_dataframe(counts)
    station_totals = counts.groupBy("station_id").agg(F.sum("n").alias("cases"))
    shares = checkpoint_dataframe(
        lookup(counts, station_totals, "station_id").withColumn(
            "share", F.col("n") / F.col("cases")
        )
    )

    assignments = _initialize_clusters(
        _build_sparse_profiles(shares), num_clusters, first_iterations
    )
    while True:
        stations = checkpoint_dataframe(
            _compute_squared_distances(shares, assignments, num_clusters)
        )
        if (assignments := _refine_clusters(stations, num_clusters)) is None:
            distance = F.sqrt(F.greatest("own", F.lit(0.0))).alias("distance")
            return stations.select("station_id", "cases", "peer_group", distance)


def _build_sparse_profiles(shares: DataFrame) -> DataFrame:
    """Build one sparse vector per station, since the merged master has many crime types and a station has few."""
    positions = add_row_numbers(
        distinct_values(shares, "crime_type_id"), "position", ["crime_type_id"], base=-1
    )
    entries = F.array_sort(F.collect_list(F.struct("position", "share")))
    sparse_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(min(positions.count(), FOLDED_DIMENSIONS)).alias("size"),
        entries["position"].alias("indices"),
        entries["share"].alias("values"),
    )
    # A JSON round trip of the VectorUDT storage format is the only way to build a vector without leaving the JVM.
    vector = F.from_json(
        F.to_json(F.struct(sparse_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    indexed_shares = lookup(shares, positions, "crime_type_id").withColumn(
        "position", F.col("position") % FOLDED_DIMENSIONS
    )
    hashed_shares = indexed_shares.groupBy("station_id", "position").agg(
        F.sum("share").alias("share")
    )
    return checkpoint_dataframe(
        hashed_shares.groupBy("station_id").agg(vector["vector"].alias("features"))
    )


def _initialize_clusters(
    profiles: DataFrame, num_clusters: int, max_iterations: int
) -> DataFrame:
    """Assign each ``station_id`` an initial ``peer_group`` using MLlib k-means."""
    num_clusters = profiles.select("features").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.select("station_id", F.lit(1).cast("long").alias("peer_group"))
    model = KMeans(
        k=num_clusters,
        seed=1,
        initSteps=num_clusters,
        maxIter=max_iterations,
        tol=EPSILON**0.5,
    ).fit(profiles)
    return model.transform(profiles).select(
        "station_id", (F.col("prediction") + 1).cast("long").alias("peer_group")
    )


def _compute_squared_distances(
    shares: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute each station's squared distance to every centroid (``squares``) and to its assigned one (``own``).

    The distance to an empty cluster is null.
    Uses |p - c|^2 = |c|^2 + sum(p * (p - 2c)), so the sum only runs over the crime types that a station has.
    """
    cluster_sizes = dict(count_by(assignments, ["peer_group"], "members").collect())
    shares = lookup(shares, assignments, "station_id")
    share = F.col("share")
    means = (
        F.sum(F.when(F.col("peer_group") == cluster_id, share).otherwise(0.0))
        / F.lit(cluster_sizes.get(cluster_id))
        for cluster_id in range(1, num_clusters + 1)
    )
    centroids = checkpoint_dataframe(
        shares.groupBy("crime_type_id").agg(F.array(*means).alias("centre"))
    )
    coordinates = [F.col("centre")[index] for index in range(num_clusters)]
    squared_norms = centroids.agg(
        *(F.sum(centroid**2) for centroid in coordinates)
    ).first()
    squared_distances = (
        F.sum(share * (share - 2 * centroid)) + squared_norm
        for centroid, squared_norm in zip(coordinates, squared_norms, strict=True)
    )
    stations = lookup(shares, centroids, "crime_type_id").groupBy(
        "station_id", "cases", "peer_group"
    )
    stations = stations.agg(F.array(*squared_distances).alias("squares"))
    return stations.withColumn(
        "own", F.element_at("squares", F.col("peer_group").cast("int"))
    )


def _refine_clusters(stations: DataFrame, num_clusters: int) -> DataFrame | None:
    """Reassign stations to their nearest centroid, or return None once converged.

    If no station has a nearer centroid, the one farthest from its centroid seeds an empty cluster, if any.
    """
    has_nearer_centroid = F.col("own") - F.array_min("squares") > EPSILON
    farthest_station = F.max(
        F.when(F.col("own") > EPSILON, F.struct("own", "station_id"))
    )["station_id"]
    num_to_reassign, used_clusters, outlier_id = stations.agg(
        F.count_if(has_nearer_centroid), F.collect_set("peer_group"), farthest_station
    ).first()
    empty_clusters = set(range(1, num_clusters + 1)) - set(used_clusters)
    if num_to_reassign:
        new_cluster = F.when(
            has_nearer_centroid, F.array_position("squares", F.array_min("squares"))
        )
    elif empty_clusters and outlier_id is not None:
        new_cluster = F.when(F.col("station_id") == outlier_id, min(empty_clusters))
    else:
        return None
    return stations.select(
        "station_id", new_cluster.otherwise(F.col("peer_group")).alias("peer_group")
    )
