"""Approximate dashboard metrics computed from sketches in a single scan. Only the sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
)

from tallyhouse.dashboards.sales import filter_confirmed_lines
from tallyhouse.functions.cells import is_non_empty, equals_ignore_case, padded_integer
from tallyhouse.functions.measures import total
from tallyhouse.functions.periods import truncate_to_month

DISTINCT_COUNT_COLUMNS = {
    "orders": "doc_name",
    "customers": "partner_id",
    "products": "product_id",
}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# At this sketch size, the count error is below 0.05% of the rows. A 0.15% threshold therefore reports
# every product with a share of at least 0.2% and none below 0.1%, which limits the result to 1000 products.
MAX_TRACKED_PRODUCTS = 6_000
MIN_REPORTED_SHARE = 0.0015
MAX_REPORTED = 1_000

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def estimate_monthly_distinct_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per month, plus an ``all`` row from the merged sketches."""
    # Hash first so that the sketch counts empty strings, which it would otherwise skip.
    sketches = (
        expr(
            f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {HLL_PRECISION}) AS {name}"
        )
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    )
    monthly = (
        filter_confirmed_lines(lines)
        .filter(col("doc_date").isNotNull())
        .groupBy(truncate_to_month("doc_date").alias("month"))
        .agg(count("*").alias("line_count"), *sketches)
        .selectExpr(
            "substring_index(string(month), '-', 2) AS period",
            "line_count",
            *DISTINCT_COUNT_COLUMNS,
        )
    )
    overall = monthly.agg(
        lit("all").alias("period"),
        total("line_count").alias("line_count"),
        *(hll_union_agg(name).alias(name) for name in DISTINCT_COUNT_COLUMNS),
    )
    estimates = (
        coalesce(hll_sketch_estimate(name), lit(0)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    )
    return monthly.unionByName(overall).select("period", "line_count", *estimates)


def estimate_frequent_products(move_lines: DataFrame) -> DataFrame:
    """Estimate line counts for products with at least ``MIN_REPORTED_SHARE`` of the completed move lines."""
    partial_sketches = (
        move_lines.filter(is_non_empty("id") & equals_ignore_case("state", "done"))
        .select(
            padded_integer("product_id").alias("product"),
            (spark_partition_id() % MERGE_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(product, {MAX_TRACKED_PRODUCTS}) AS sketch"),
            count("product").alias("n"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global combine would fail on it.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PRODUCTS}) AS sketch"),
        F.sum("n").alias("total_lines"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {MAX_REPORTED + 1}))", "total_lines"
        )
        .toDF("id_produk", "estimated_lines", "total_lines")
        .filter(
            col("id_produk").isNotNull()
            & (col("estimated_lines") >= col("total_lines") * MIN_REPORTED_SHARE)
        )
    )
