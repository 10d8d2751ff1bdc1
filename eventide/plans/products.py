"""Product report jobs: top-N per category, as a final result and as a changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n, top_n_changelog
from eventide.sources.tables import read_table

REPORT_COLUMNS = ["category", "product_id", "product_name", "sales", "reported_at"]


def report_order():
    """Best first: higher sales, then earlier report, then product id and name."""
    return [F.col("sales").desc(), F.col("reported_at").asc(), F.col("product_id").asc(),
            F.col("product_name").asc_nulls_first()]


def top3_products_per_category(spark: SparkSession, source: str) -> DataFrame:
    """The three best-selling reports of every category (each report competes on its own)."""
    reports = read_table(spark, source, "product_reports").where(F.col("sales").isNotNull())
    return top_n(reports, ["category"], report_order(), 3).select(*REPORT_COLUMNS)


TOP3_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, product_id, product_name, sales, make_timestamp(epoch_us(reported_at)) AS reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY sales DESC, reported_at, product_id, product_name NULLS FIRST) AS rn
  FROM product_reports WHERE sales IS NOT NULL) WHERE rn <= 3"""


def streaming_top3_changelog(spark: SparkSession, source: str) -> DataFrame:
    """The +I / -D rows by which the three best-selling reports per category change.

    Reports arrive in report-time order (ties by product id, name with nulls
    first, then sales);
    each competes on its own.  ``position`` counts the reports of the category
    and ``step`` the changes of one report.  Replaying the changelog leaves
    exactly :func:`top3_products_per_category`.
    """
    reports = read_table(spark, source, "product_reports").where(F.col("sales").isNotNull())
    rank_key = [(-F.col("sales")).alias("neg_sales"), F.col("reported_at"), F.col("product_id"),
                F.col("product_name")]
    changes = top_n_changelog(reports, "category", rank_key,
                              ["reported_at", "product_id", "product_name", "sales"], 3,
                              ["product_id", "product_name", "sales", "reported_at"])
    return changes.select("category", "position", "step", "op", "product_id", "product_name", "sales", "reported_at")
