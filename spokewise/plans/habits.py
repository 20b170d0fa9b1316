"""Customer segmentation and similarity by purchase mix (share of units per category pair)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from spokewise.functions.names import col
from spokewise.models.clustering import k_means
from spokewise.models.neighbours import nearest_neighbours
from spokewise.models.vectors import build_share_vectors
from spokewise.operators.columns import separate_column
from spokewise.plans.lines import (
    CATEGORY_PAIR,
    DESCRIPTION_SEPARATOR,
    drop_nulls,
    priced_lines,
)
from spokewise.sources.tables import InputTables
from spokewise.storage.store import TableStore


def build_customer_vectors(orderlines: DataFrame, bikes: DataFrame) -> DataFrame:
    """Build a vector of purchase shares for each customer id, excluding returns."""
    purchases = drop_nulls(orderlines, "customer_id").filter("quantity > 0")
    lines = drop_nulls(priced_lines(purchases, bikes), *CATEGORY_PAIR)
    lines_with_pair = lines.withColumn(
        "pair", concat_ws(DESCRIPTION_SEPARATOR, *CATEGORY_PAIR)
    )
    return build_share_vectors(lines_with_pair, "customer_id", "pair", "quantity")


def shop_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster customers by purchase mix with k-means and save the centroids as a table."""
    tables = InputTables(spark, data_dir)
    assignments, centroids = k_means(
        build_customer_vectors(tables.orderlines, tables.bikes), segments
    )
    centroids = centroids.toDF("segment", "pair", "mean_share")
    centroids = separate_column(centroids, "pair", CATEGORY_PAIR, DESCRIPTION_SEPARATOR)
    TableStore(spark, output_dir).save("segment_mixes", centroids)
    return assignments.toDF("customer_id", "total_qty", "segment", "distance")


def similar_shops(spark: SparkSession, data_dir: str, neighbours: int = 5) -> DataFrame:
    """Find each customer's nearest neighbours by cosine similarity of purchase mix."""
    tables = InputTables(spark, data_dir)
    nearest = nearest_neighbours(
        build_customer_vectors(tables.orderlines, tables.bikes), neighbours
    )
    return nearest.select(
        col("id").alias("customer_id"), "rank", "neighbour_id", "similarity"
    )
