"""Market basket analysis: products bought in the same order or by the same customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    when,
)

from tillhouse.operators.graph import connected_components, pagerank
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.overlap import find_overlapping_sets
from tillhouse.plans.sales import sales_lines
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize

MIN_PAIR_BASKETS = 3
MIN_EDGE_BASKETS = 2

# An edge in a product family requires the shared baskets to be at least 1/N of each product's baskets.
FAMILY_ONE_IN = 20

PAGERANK_ITERATIONS, PAGERANK_DAMPING = 20, 0.85

# Similar products need at least LEAST_BUYERS buyers each and a Jaccard similarity of at least 1 / SIMILAR_ONE_IN.
LEAST_BUYERS, SIMILAR_ONE_IN = 5, 4


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence in both directions and lift.

    Used for cross-selling. confidence_a is the fraction of product_a's orders that also contain product_b, and lift
    is the ratio of observed co-occurrence to that expected if the products were independent.
    """
    baskets = _baskets(spark, data_dir)
    basket_count = baskets.agg(count_distinct("element")).scalar()
    return find_overlapping_sets(baskets, lambda _: lit(MIN_PAIR_BASKETS)).select(
        col("set_a").alias("product_a"),
        col("set_b").alias("product_b"),
        col("shared").alias("together"),
        expr("shared / size_a AS confidence_a"),
        expr("shared / size_b AS confidence_b"),
        (expr("shared / size_a / size_b") * basket_count).alias("lift"),
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ordered product to a family: its connected component in the graph of frequent co-purchases.

    The family ID is the smallest product ID in the component. A product with no edges forms its own family.
    """
    baskets = _baskets(spark, data_dir)
    pairs = find_overlapping_sets(
        baskets,
        lambda size: greatest(ceil(size / FAMILY_ONE_IN), lit(MIN_EDGE_BASKETS)),
    )
    components = connected_components(
        pairs.selectExpr("set_a AS a", "set_b AS b")
    ).toDF("product_id", "component")
    families = components.groupBy("component").agg(
        F.min("product_id").alias("family_id"), count("*").alias("family_size")
    )
    products = baskets.select(col("set").alias("product_id")).distinct()
    return products.join(
        skew_aware_join(components, families, "component", "inner"),
        "product_id",
        "left",
    ).selectExpr(
        "product_id",
        "coalesce(family_id, product_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared order count.

    Products with high centrality are good candidates for promotions. An edge requires at least two shared orders,
    and products with no edges are excluded.
    """
    pairs = find_overlapping_sets(
        _baskets(spark, data_dir), lambda _: lit(MIN_EDGE_BASKETS)
    )
    edges = pairs.selectExpr("set_a AS a", "set_b AS b", "shared AS weight")
    return pagerank(edges, PAGERANK_ITERATIONS, PAGERANK_DAMPING).withColumnRenamed(
        "node", "product_id"
    )


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs whose buyer sets have a Jaccard similarity of at least 0.25, with no false negatives.

    Used for related-product listings. Only products with five or more buyers are compared.
    """

    def get_min_overlap(buyer_count: Column) -> Column:
        # The other product's buyer count is at least the intersection size and at least LEAST_BUYERS.
        lower_bound = ceil(
            greatest(
                buyer_count / SIMILAR_ONE_IN,
                (buyer_count + LEAST_BUYERS) / (SIMILAR_ONE_IN + 1),
            )
        )
        return when(buyer_count >= LEAST_BUYERS, lower_bound)

    pairs = find_overlapping_sets(
        _product_set_members(sales_lines(open_silver(spark, data_dir)), "customer_id"),
        get_min_overlap,
    )
    intersection_size = col("shared")
    union_size = expr("size_a + size_b - shared")
    return pairs.filter(intersection_size * SIMILAR_ONE_IN >= union_size).select(
        col("set_a").alias("product_a"),
        col("set_b").alias("product_b"),
        intersection_size.alias("shared_buyers"),
        (intersection_size / union_size).alias("similarity"),
    )


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (product, order) pairs as (set, element), including orders not yet in the orders table."""
    return _product_set_members(
        open_silver(spark, data_dir).read("order_items"), "order_id"
    )


def _product_set_members(line_items: DataFrame, element_column: str) -> DataFrame:
    return materialize(
        line_items.select("product_id", element_column)
        .toDF("set", "element")
        .dropna()
        .distinct()
    )
