"""Group jobs whose crawled products overlap, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reviewmill.operators.skew import ROWS_PER_SALT_BUCKET, salted_join
from reviewmill.operators.statistics import filter_reviews_with_job
from reviewmill.session import Scratch, checkpoint_to_table


def overlapping_job_groups(
    reviews: DataFrame, rows_per_bucket: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return each job's group, identified by its minimum job id, and the group's size.

    Each job is linked only to the *owner* (minimum job id) of each of its products. This yields
    the same components as linking all pairs, with at most one edge per row.
    """
    with Scratch(reviews.sparkSession) as scratch:
        job_products = scratch.table(
            filter_reviews_with_job(reviews).select("job_id", "product_id").distinct()
        )
        owners = job_products.groupBy("product_id").agg(F.min("job_id").alias("owner"))
        edges = scratch.table(
            salted_join(
                job_products, owners, "product_id", ["job_id"], rows_per_bucket, "left"
            )
            .groupBy("job_id", "owner")
            .agg(count_if(col("job_id") == col("owner")).alias("products"))
        )
        roots = connected_components(
            edges.select("job_id", "owner").dropna(), rows_per_bucket
        )
        # Each product is counted only for its owner, so summing over a group never double-counts.
        members = checkpoint_to_table(
            edges.groupBy("job_id")
            .agg(F.sum("products").alias("products"))
            .join(roots.toDF("job_id", "root"), "job_id", "left")
            .withColumn("root", coalesce("root", "job_id"))
        )
    groups = members.groupBy("root").agg(
        F.min("job_id").alias("group_id"),
        count("*").alias("group_jobs"),
        F.sum("products").alias("group_products"),
    )
    return salted_join(members, groups, "root", ["job_id"], rows_per_bucket).drop(
        "root", "products"
    )


def connected_components(
    edge_list: DataFrame, rows_per_bucket: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Map each connected ``node`` in a two-column edge list to the ``root`` of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration merges every
    node into the member of its neighbourhood with the smallest hash. This removes a constant
    fraction of the nodes for any graph shape, so even a long chain converges in few iterations.
    """

    def relabel(
        df: DataFrame, column: str, labels: DataFrame, edge_count: int
    ) -> DataFrame:
        """Map one of two columns through ``labels``, salting the join if hot keys are possible."""
        lookup = labels.toDF(column, "label")
        other_cols = df.drop(column).columns
        if edge_count > rows_per_bucket:
            joined = salted_join(
                df, lookup, column, other_cols, rows_per_bucket, "left"
            )
        else:
            joined = df.join(lookup, column, "left")
        return joined.withColumn(column, coalesce("label", column)).select(df.columns)

    with Scratch(edge_list.sparkSession) as scratch:
        edges, iterations = scratch.table(_canonical_edges(edge_list)), []
        while edge_count := edges.count():
            parents = scratch.table(_assign_roots(edges, seed=len(iterations)))
            # One step of pointer jumping roughly halves the number of iterations.
            merges = relabel(parents, "root", parents, edge_count)
            iterations.append((merges, edge_count))
            contracted = relabel(
                relabel(edges, "low", merges, edge_count), "high", merges, edge_count
            )
            edges = scratch.table(_canonical_edges(contracted))
        # Resolving roots backwards from the last (smallest) iteration keeps the total work linear.
        roots = edges.toDF("node", "root")
        for merges, edge_count in reversed(iterations):
            roots = relabel(merges, "root", roots, edge_count)
        return checkpoint_to_table(roots)


def _canonical_edges(edges: DataFrame) -> DataFrame:
    low = least(*edges.columns)
    high = greatest(*edges.columns)
    return (
        edges.filter(low != high)
        .select(low.alias("low"), high.alias("high"))
        .distinct()
    )


def _assign_roots(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("root"))
        for endpoint in edges.columns
    ]
    node = explode(array(*edges.columns)).alias("node")
    return (
        edges.select(node, least(*candidates).alias("best"))
        .groupBy("node")
        .agg(F.min("best")["root"].alias("root"))
    )
