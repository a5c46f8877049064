"""Articles that are sold under several product codes, ranked as one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.pareto import REVENUE, ranked_products
from ledgerlens.operators.ranking import rank_by_measure


def plain_text(text: Column) -> Column:
    """Text in upper case, trimmed, with one space for each run of white space; null when nothing is left."""
    spaced = F.trim(F.regexp_replace(F.upper(text), r"(?U)\s+", " "))
    return F.when(spaced != "", spaced)


def split_products(lines: DataFrame) -> DataFrame:
    """Articles of two or more product codes, with the rank of the best code and of all together.

    Codes belong together when their most frequent descriptions are equal but for
    case and spacing; the greatest of equally frequent ones counts.  A split
    hides how much revenue an article really brings.
    """
    # Lines fold to one row per code and text before any text is changed.
    texts = lines.where("Description is not null").groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("uses"))
    texts = texts.groupBy("StockCode", plain_text(F.col("Description")).alias("Name")).agg(F.sum("uses").alias("uses"))
    names = texts.where("Name is not null").groupBy("StockCode").agg(F.max(F.struct("uses", "Name"))["Name"].alias("Name"))
    products = ranked_products(lines, figures=REVENUE).join(names, "StockCode", "left")
    # A code without a name is an article of its own; names and codes start differently, so they never meet.
    article = F.coalesce(F.concat(F.lit("n"), "Name"), F.concat(F.lit("c"), "StockCode"))
    articles = products.groupBy(article.alias("Article")).agg(
        F.first("Name").alias("Name"),
        F.sort_array(F.collect_list("StockCode")).alias("StockCodes"),
        F.sum("TotalRevenue").cast("decimal(38,4)").alias("Revenue"),
        F.min("RevenueRank").alias("best_rank"),
    )
    ranked = rank_by_measure(articles, "Revenue", "Article").where(F.size("StockCodes") > 1)
    return ranked.select("Name", "StockCodes", "Revenue", "best_rank", F.col("RevenueRank").alias("merged_rank"))
