"""Year-by-month pivots with row and column totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import round2
from ledgerlens.schema import MONTHS

TOTAL = "Total"


def pivot_year_month(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Per account, one row per calendar year plus a ``Total`` row; one column per month.

    All twelve months are always present (0 when empty), so the schema does
    not depend on the data and no pass is needed to find the months.  A
    single ``rollup`` gives year rows and the account total together; sums
    are taken unrounded, then every value is rounded to cents.
    """
    month = F.month(date_col)
    value = F.col(value_col)
    staged = df.select("account_id", F.date_format(date_col, "yyyy").alias("year"), month.alias("m"), value_col)
    sums = [
        F.sum(F.when(F.col("m") == i + 1, value).otherwise(F.lit(0.0))).alias(name)
        for i, name in enumerate(MONTHS)
    ]
    rolled = staged.rollup("account_id", "year").agg(*sums, F.grouping("account_id").alias("_ga"), F.grouping("year").alias("_gy"))
    rolled = rolled.where(F.col("_ga") == 0)
    total = F.col(MONTHS[0])
    for name in MONTHS[1:]:
        total = total + F.col(name)
    return rolled.select(
        "account_id",
        F.when(F.col("_gy") == 1, F.lit(TOTAL)).otherwise(F.col("year")).alias("year"),
        *[round2(F.col(name)).alias(name) for name in MONTHS],
        round2(total).alias("total"),
    )


def year_month_pivot_sql(source: str, value: str) -> str:
    """Reference SQL (DuckDB) of ``pivot_year_month`` over a CTE named ``source``."""
    month_sums = ",\n           ".join(
        f"sum(CASE WHEN month(date) = {i + 1} THEN {value} ELSE 0 END) AS {name}"
        for i, name in enumerate(MONTHS)
    )
    totals = ", ".join(f"sum({name})" for name in MONTHS)
    rounded = ", ".join(f"CAST(round(CAST(CAST({name} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS {name}" for name in MONTHS)
    row_total = " + ".join(MONTHS)
    return f"""by_year AS (
    SELECT account_id, strftime(date, '%Y') AS year,
           {month_sums}
    FROM {source} GROUP BY account_id, year
),
pivoted AS (
    SELECT * FROM by_year
    UNION ALL
    SELECT account_id, 'Total', {totals} FROM by_year GROUP BY account_id
)
SELECT account_id, year, {rounded}, CAST(round(CAST(CAST({row_total} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total FROM pivoted"""
