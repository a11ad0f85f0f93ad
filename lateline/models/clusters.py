"""Cluster stations by their delay distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, lit

from lateline.functions.delays import LATE_THRESHOLD_S
from lateline.storage.scratch import materialize

VERY_LATE_S = 300
SHARE_COLUMNS = ["share_early", "share_on_time", "share_late", "share_very_late"]


def build_delay_profiles(observed: DataFrame, min_obs: int) -> DataFrame:
    """Compute the delay bucket shares (`SHARE_COLUMNS`) of each station with enough observations."""
    bucket = sum(
        (col("delay_s") >= bound).cast("int")
        for bound in (0, LATE_THRESHOLD_S, VERY_LATE_S)
    )
    shares = (
        avg((bucket == i).cast("int")).alias(name)
        for i, name in enumerate(SHARE_COLUMNS)
    )
    stations = observed.groupBy("station_id")
    return stations.agg(count("*").alias("n_obs"), *shares).filter(
        col("n_obs") >= min_obs
    )


def cluster_stations_by_delay(
    observed: DataFrame, k: int = 4, min_obs: int = 10
) -> DataFrame:
    """Return each station's profile and k-means `cluster`, numbered by increasing lateness."""
    profiles = materialize(build_delay_profiles(observed, min_obs))
    features = array_to_vector(array(*SHARE_COLUMNS))
    distinct_profiles = (
        profiles.groupBy(*SHARE_COLUMNS).count().withColumn("features", features)
    )
    k = distinct_profiles.limit(k).count()
    if k < 2:
        return profiles.withColumn("cluster", lit(0))
    model = KMeans(k=k, initSteps=k, weightCol="count", seed=0, tol=1e-3).fit(
        distinct_profiles
    )
    mean_buckets = [
        centroid @ range(len(SHARE_COLUMNS)) for centroid in model.clusterCenters()
    ]
    cluster_order = sorted(range(k), key=mean_buckets.__getitem__)
    cluster = array_position(lit(cluster_order), col("prediction")) - 1
    predictions = model.transform(profiles.withColumn("features", features))
    return predictions.select(*profiles.columns, cluster.cast("int").alias("cluster"))
