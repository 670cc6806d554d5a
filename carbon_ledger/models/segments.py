"""Cluster projects by emissions mix so that recommendations can target each segment."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, from_json, struct, to_json
from pyspark.sql.types import StructType

from carbon_ledger.operators.allocation import Allocation
from carbon_ledger.plans.joins import balanced_join
from carbon_ledger.plans.ranking import rank_rows
from carbon_ledger.plans.scratch import materialize
from carbon_ledger.schema import MICRO_KG_THRESHOLD

# k-means can converge to a poor local optimum, so restart it a limited number of times while the fraction of
# unexplained variance exceeds this threshold.
_ACCEPTABLE_RESIDUAL = 0.2
_MAX_INITIALIZATIONS = 5


def project_segments(allocation: Allocation, num_segments: int = 8) -> DataFrame:
    """Cluster projects with k-means on each usage category's fraction of their kg.

    Categories that net to a credit count as 0, and projects with negligible `positive_kg` are excluded.

    Returns:
        Each project's `positive_kg`, `segment` and Euclidean `distance` from the segment centroid.
    """
    mixes = _build_category_mix_features(allocation)
    if mixes.isEmpty():
        return mixes.selectExpr(
            "project_id", "positive_kg", "0 AS segment", "0D AS distance"
        )
    clustered = _fit_best_kmeans(mixes, num_segments).transform(mixes)
    centroids = clustered.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    centroids = centroids.selectExpr(
        "*", "aggregate(centre, 0D, (sum, x) -> sum + x * x) AS from_origin"
    )
    # The mix is sparse, so start from the centroid's squared norm and adjust only for the non-zero categories.
    squared_distance = "aggregate(mix, from_origin, (sum, own) -> sum + own.part * (own.part - 2 * centre[own.place]))"
    return clustered.join(broadcast(centroids), "segment").selectExpr(
        "project_id",
        "positive_kg",
        "segment",
        f"sqrt(greatest({squared_distance}, 0)) AS distance",
    )


def _build_category_mix_features(allocation: Allocation) -> DataFrame:
    """Build `positive_kg`, `mix` and `features` for each project to cluster.

    `mix` lists the index (`place`) and fraction (`part`) of each of the project's categories. `features` holds the
    same data as a sparse vector.
    """
    category_totals = allocation.allocated_by("project_id", "usage_category").filter(
        "allocated_kg > 0"
    )
    category_totals = materialize(
        category_totals.select("project_id", "usage_category", "allocated_kg")
    )
    indices = rank_rows(
        category_totals.select("usage_category").distinct(), ["usage_category"]
    )
    indices = materialize(
        indices.selectExpr("usage_category", "int(rank - 1) AS place")
    )
    projects = balanced_join(
        category_totals, indices, ["usage_category"], left_id=["project_id"]
    ).groupBy("project_id")
    projects = projects.agg(
        expr("sort_array(collect_list(struct(place, allocated_kg AS kg))) AS cells")
    )
    project_totals = projects.selectExpr(
        "*", "aggregate(cells.kg, 0D, (sum, kg) -> sum + kg) AS positive_kg"
    )
    mix = "transform(cells, cell -> struct(cell.place AS place, cell.kg / positive_kg AS part)) AS mix"
    mixes = project_totals.filter(col("positive_kg") > MICRO_KG_THRESHOLD).selectExpr(
        "project_id", "positive_kg", mix
    )

    # Spark has no built-in function to construct a sparse vector, so parse one from its VectorUDT fields via JSON.
    fields = f"struct(0 AS type, {indices.count()} AS size, mix.place AS indices, mix.part AS values) AS vector"
    features = from_json(
        to_json(struct(expr(fields))), StructType().add("vector", VectorUDT())
    )["vector"]
    return materialize(mixes.withColumn("features", features))


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    count, variances = points.agg(
        F.count("*"), Summarizer.variance(col("features"))
    ).first()
    acceptable_cost = _ACCEPTABLE_RESIDUAL * (count - 1) * sum(variances)
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        models.append(
            KMeans(
                k=num_segments, seed=seed, maxIter=50, tol=2e-3, predictionCol="segment"
            ).fit(points)
        )
        if models[-1].summary.trainingCost <= acceptable_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
