"""Top-k tables: lowest stock, top risks, critical coverage, best sellers.

Every limit has a total order ending in a key, so results do not depend on
partitioning.  `orderBy(...).limit(n)` runs as a distributed take-ordered;
the rank is numbered afterwards over at most `n` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.labels import RISK_ORDER, rank_of, sku_order, stock_status


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first `n` rows in `order`, with `rank` 1..n in that order."""
    if n < 0:
        raise ValueError("n must not be negative")
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy(rank_col)


def with_stock_status(inventory: DataFrame) -> DataFrame:
    """Inventory with its stock status against the minimum."""
    return inventory.withColumn("stock_status", stock_status())


def lowest_stock(inventory: DataFrame, n: int = 10) -> DataFrame:
    """The `n` products with the least stock (then row order), with status."""
    ranked = top_n(with_stock_status(inventory), [F.col("current_stock").asc_nulls_last(), F.col("row_id")], n)
    return ranked.select("rank", "sku", "product", "current_stock", "minimum_stock", "stock_status")


def top_risks(risk: DataFrame, level: str | None = None, n: int = 10) -> DataFrame:
    """The first `n` rows by risk rank then SKU, optionally of one class."""
    rows = risk if level is None else risk.where(F.col("risk") == level)
    ranked = top_n(rows, [rank_of("risk", RISK_ORDER), sku_order()], n)
    return ranked.select("rank", "sku", "product", "risk", "current_stock", "projected_stock", "days_until_stockout")


def critical_coverage(coverage: DataFrame, n: int = 10) -> DataFrame:
    """Insufficient rows with the lowest coverage ratio (NULLs last), then SKU."""
    rows = coverage.where(F.col("status") == "Insufficient")
    ranked = top_n(rows, [F.col("coverage_ratio").asc_nulls_last(), sku_order()], n)
    return ranked.select("rank", "sku", "product", "current_stock", "total_forecast", "coverage_ratio")


def top_product_share(product_sales: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` product rows by revenue, each with its share of those `n`."""
    ranked = top_n(product_sales, [F.col("revenue").desc_nulls_last(), sku_order(),
                                   F.col("product_name").asc_nulls_last()], n)
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    share = F.when(total != 0, F.lit(100.0) * F.col("revenue").cast("double") / total.cast("double"))
    return ranked.select("rank", "sku", "product_name", "revenue", share.alias("share_pct")).orderBy("rank")


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """The `n` SKUs with the highest revenue; the name is that of the SKU's
    first line that has one."""
    per_sku = (sales.where(F.col("sku").isNotNull()).groupBy("sku")
               .agg(F.min_by("product_name", F.when(F.col("product_name").isNotNull(), F.col("row_id")))
                    .alias("product_name"),
                    F.sum("units_sold").cast("bigint").alias("units"),
                    F.sum("total").alias("revenue")))
    ranked = top_n(per_sku, [F.col("revenue").desc_nulls_last(), sku_order()], n)
    return ranked.select("rank", "sku", "product_name", "units", "revenue")


def forecast_preview(matrix: DataFrame, n: int = 5) -> DataFrame:
    """All periods of the first `n` SKUs of a forecast matrix in code order."""
    first = matrix.select("sku").distinct().orderBy(sku_order()).limit(n)
    return (matrix.join(F.broadcast(first), "sku", "left_semi")
            .orderBy(sku_order(), "period_end"))
