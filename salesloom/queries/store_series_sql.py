"""DuckDB SQL equivalents of the per-store time series queries."""

from salesloom.queries.inputs_sql import INPUT_CTES, decimal_sum

_EVERY_DAY = "CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date"

SALES_DAILY_PANEL = f"""{INPUT_CTES}
    SELECT store_nbr, family, date, count(id) AS n_rows, {decimal_sum()} AS total_sales
    FROM (SELECT store_nbr, family, {_EVERY_DAY} FROM sales_known WHERE family IS NOT NULL
          GROUP BY store_nbr, family)
    LEFT JOIN sales_known USING (store_nbr, family, date)
    GROUP BY ALL"""

STORE_TRAFFIC_GAP_FILL = f"""{INPUT_CTES},
    known AS (
        SELECT store_nbr, date, CAST(max(transactions) AS DOUBLE) AS n FROM counts_parsed
        WHERE date IS NOT NULL AND transactions IS NOT NULL GROUP BY ALL)
    SELECT d.store_nbr, d.date,
           coalesce(a.n + (b.n - a.n) * (d.date - a.date) / nullif(b.date - a.date, 0), a.n, b.n)
               AS transactions,
           a.date IS DISTINCT FROM d.date AS was_filled
    FROM (SELECT store_nbr, {_EVERY_DAY} FROM counts_parsed GROUP BY store_nbr) d
    ASOF LEFT JOIN known a ON d.store_nbr = a.store_nbr AND d.date >= a.date
    ASOF LEFT JOIN known b ON d.store_nbr = b.store_nbr AND d.date <= b.date"""

STORE_REPORTING_GAPS = f"""{INPUT_CTES},
    missing AS (
        SELECT store_nbr, {_EVERY_DAY} FROM sales_parsed GROUP BY store_nbr
        EXCEPT SELECT store_nbr, date FROM sales_parsed)
    SELECT store_nbr, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days
    FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY store_nbr ORDER BY date) AS INT)
                    AS run
          FROM missing)
    GROUP BY store_nbr, run"""

STORE_MONTHLY_CHANGES = f"""{INPUT_CTES},
    months AS (
        SELECT store_nbr, date_trunc('month', date) AS start, {decimal_sum()} AS amount
        FROM sales_known GROUP BY ALL)
    SELECT m.store_nbr, year(m.start) AS year, month(m.start) AS month, m.amount AS total_sales,
           m.amount / nullif(a.amount, 0) - 1 AS month_change,
           m.amount / nullif(b.amount, 0) - 1 AS year_change
    FROM months m
    LEFT JOIN months a ON a.store_nbr = m.store_nbr AND a.start = m.start - INTERVAL 1 MONTH
    LEFT JOIN months b ON b.store_nbr = m.store_nbr AND b.start = m.start - INTERVAL 12 MONTH"""
