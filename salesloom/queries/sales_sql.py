"""DuckDB SQL equivalents of the sales queries."""

from salesloom.queries.inputs_sql import (
    INPUT_CTES,
    round_to_cents,
    top_and_bottom_sql,
    mean,
    pct,
    decimal_sum,
)

_STORE_TOTALS = (
    f"(SELECT store_nbr, {decimal_sum()} AS total_sales FROM sales_filled GROUP BY ALL)"
)

FAMILY_SALES_SHARE = f"""{INPUT_CTES}
    SELECT family, total_sales, {pct("total_sales", f"(SELECT {decimal_sum()} FROM sales_filled)")} AS pct
    FROM (SELECT family, {decimal_sum()} AS total_sales FROM sales_filled GROUP BY ALL)
    ORDER BY total_sales DESC, family"""

STORE_SALES_RANKING = f"""{INPUT_CTES}
    SELECT * FROM {_STORE_TOTALS} ORDER BY total_sales DESC, store_nbr"""

STORE_SALES_EXTREMES = (
    f"{INPUT_CTES} {top_and_bottom_sql(_STORE_TOTALS, 'total_sales')}"
)

CITY_AVERAGE_SALES = f"""{INPUT_CTES}
    SELECT state, city, {round_to_cents(mean())} AS avg_sales
    FROM sales_clean GROUP BY ALL ORDER BY avg_sales DESC, state, city"""

MONTHLY_SALES = f"""{INPUT_CTES}
    SELECT year(date) AS year, month(date) AS month, {decimal_sum()} AS total_sales
    FROM sales_filled GROUP BY ALL ORDER BY 1, 2"""

YEARLY_SALES = f"""{INPUT_CTES}
    SELECT year(date) AS year, {decimal_sum()} AS total_sales FROM sales_filled GROUP BY ALL ORDER BY 1"""

STORE_TOP_FAMILIES = f"""{INPUT_CTES}
    SELECT store_nbr,
           row_number() OVER (PARTITION BY store_nbr ORDER BY amount DESC, family) AS position,
           family, amount AS total_sales, {pct("amount", "s.total_sales")} AS pct
    FROM (SELECT store_nbr, family, {decimal_sum()} AS amount FROM sales_filled GROUP BY ALL)
    JOIN {_STORE_TOTALS} s USING (store_nbr)
    QUALIFY position <= 3"""

FAMILY_SEASONALITY = f"""{INPUT_CTES},
    periods AS (
        SELECT family, 'month' AS period_type, month(date) AS period, sales FROM sales_known
        UNION ALL SELECT family, 'weekday', isodow(date), sales FROM sales_known)
    SELECT family, period_type, period, count(*) AS n_rows, {mean()} AS avg_sales,
           {mean()} / nullif(overall, 0) AS seasonal_index
    FROM periods
    JOIN (SELECT family, {mean()} AS overall FROM sales_known GROUP BY ALL) USING (family)
    GROUP BY family, period_type, period, overall"""

DASHBOARD_ROLLUP = f"""{INPUT_CTES}
    SELECT ['store_nbr,family,month_start', 'store_nbr,family', 'store_nbr,month_start',
            'store_nbr', 'family,month_start', 'family', 'month_start', 'all'
           ][grouping(store_nbr, family, month_start) + 1] AS grouped_by,
           store_nbr, family, month_start,
           count(*) AS n_rows, {decimal_sum()} AS total_sales, {mean()} AS avg_sales
    FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start FROM sales_filled)
    GROUP BY CUBE (store_nbr, family, month_start) HAVING count(*) > 0"""
