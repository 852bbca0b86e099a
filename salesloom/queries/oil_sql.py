"""DuckDB reference SQL for the oil price queries."""

from salesloom.queries.inputs_sql import INPUT_CTES, pearson, decimal_sum

_MONTH = f"""year(date) AS year, month(date) AS month, {decimal_sum()} AS total_sales,
    avg(dcoilwtico) AS avg_oil_price"""
_CHANGES = """avg_oil_price / nullif(lag(avg_oil_price) OVER series, 0) - 1 AS oil_change,
    total_sales / nullif(lag(total_sales) OVER series, 0) - 1 AS sales_change"""
_MONTHS = f"""{INPUT_CTES},
    months AS (SELECT {_MONTH} FROM sales_clean GROUP BY ALL),
    changes AS (
        SELECT *, {_CHANGES} FROM months WHERE year IN (2015, 2016)
        WINDOW series AS (ORDER BY year, month)),
    city_months AS (
        SELECT city, {_MONTH} FROM sales_clean WHERE year(date) IN (2015, 2016) GROUP BY ALL),
    store_changes AS (
        SELECT *, {_CHANGES}
        FROM (SELECT store_nbr, {_MONTH} FROM sales_known JOIN prices USING (date)
              WHERE year(date) IN (2015, 2016) GROUP BY ALL)
        WINDOW series AS (PARTITION BY store_nbr ORDER BY year, month))"""

MONTHLY_SALES_AND_OIL = f"{_MONTHS} SELECT * FROM months ORDER BY year, month"

OIL_SALES_CORRELATION = f"""{_MONTHS}
    SELECT {pearson("total_sales", "avg_oil_price")} AS correlation FROM months"""

MONTHLY_CHANGES = f"{_MONTHS} SELECT * FROM changes ORDER BY year, month"

OIL_LAG_CORRELATION = _MONTHS + " UNION ALL".join(
    f"""
    SELECT CAST({lag} AS BIGINT) AS lag, {pearson("earlier", "sales_change")} AS correlation
    FROM (SELECT *, lag(oil_change, {lag}) OVER (ORDER BY year, month) AS earlier FROM changes)"""
    for lag in (1, 2, 3)
)

CITY_MONTHLY_SALES_AND_OIL = (
    f"{_MONTHS} SELECT * FROM city_months ORDER BY city, year, month"
)

CITY_OIL_SENSITIVITY = f"""{_MONTHS}
    SELECT city, {pearson("total_sales", "avg_oil_price")} AS correlation
    FROM city_months GROUP BY city ORDER BY round(correlation, 12), city"""

STORE_OIL_LAG_CORRELATION = _MONTHS + " UNION ALL".join(f"""
    SELECT store_nbr, CAST({lag} AS BIGINT) AS lag, count(earlier + sales_change) AS n_pairs,
           {pearson("earlier", "sales_change")} AS correlation
    FROM (SELECT *, lag(oil_change, {lag}) OVER (PARTITION BY store_nbr ORDER BY year, month)
                    AS earlier
          FROM store_changes)
    GROUP BY store_nbr""" for lag in (1, 2, 3))
