"""The click-to-view ratio, as a Column and as a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SQL_FUNCTION_NAME = "click_view_ratio"


def click_view_ratio(clicks: Column | str, views: Column | str, zero_views: str = "one") -> Column:
    """clicks / views as a double.

    ``zero_views="one"`` reads a zero denominator as one (the ratio is then the
    click count); ``"null"`` makes it NULL, so no rule on it can fire.  Either
    input NULL gives NULL.  Never raises under ANSI mode.
    """
    n = (F.col(clicks) if isinstance(clicks, str) else clicks).cast("double")
    d = (F.col(views) if isinstance(views, str) else views).cast("double")
    if zero_views == "one":
        return F.when(d == 0, n).otherwise(n / d)
    if zero_views == "null":
        return F.try_divide(n, F.when(d != 0, d))
    raise ValueError(f"zero_views must be 'one' or 'null', got {zero_views!r}")


def register_click_view_ratio(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Register ``name(n, d)`` for SQL callers: n / d, n when d = 0, NULL if either is NULL.

    It is a SQL function, so the optimizer inlines it and it stays in generated code.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(n DOUBLE, d DOUBLE) RETURNS DOUBLE "
        "RETURN CASE WHEN d = 0 THEN n ELSE n / d END"
    )
    return name
