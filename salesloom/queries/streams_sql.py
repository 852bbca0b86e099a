"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from salesloom.queries.inputs_sql import (
    LATEST_VERSIONS,
    INPUT_CTES,
    day,
    is_national_holiday,
    decimal_sum,
)

STREAM_SALES_ENRICH = f"""{INPUT_CTES}
    SELECT id, date, store_nbr, family, sales, coalesce(onpromotion, 0) AS onpromotion,
           city, state, type AS store_type, cluster, dcoilwtico,
           {is_national_holiday("events_parsed")} AS is_holiday
    FROM sales_distinct JOIN prices USING (date) LEFT JOIN stores_distinct USING (store_nbr)"""

STREAM_MONTHLY_SALES = f"""{INPUT_CTES}
    SELECT year(date) AS year, month(date) AS month, family, count(*) AS n_rows,
           {decimal_sum()} AS total_sales, {decimal_sum("if(onpromotion > 0, sales, 0)")} AS promo_sales
    FROM sales_distinct WHERE date IS NOT NULL GROUP BY ALL"""

STREAM_DAILY_TICKET = f"""{INPUT_CTES}
    SELECT store_nbr, date, n_rows, total_sales, coalesce(n, 0) AS transactions,
           total_sales / nullif(n, 0) AS avg_ticket
    FROM (SELECT store_nbr, date, count(*) AS n_rows, {decimal_sum()} AS total_sales
          FROM sales_distinct WHERE date IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT store_nbr, date, max(transactions) AS n FROM counts_parsed GROUP BY ALL)
        USING (store_nbr, date)"""

STREAM_LATEST_SALES = f"""
    SELECT id, {day("date")} AS date, store_nbr, family, sales, onpromotion,
           update_id, received_at, n_versions
    FROM {LATEST_VERSIONS}
    JOIN (SELECT id, count(DISTINCT update_id) AS n_versions FROM sales_updates GROUP BY id)
        USING (id)"""

STREAM_QUALITY_MONITOR = f"""
    SELECT received_date, count(*) AS n_rows, count(*) - count(DISTINCT update_id) AS n_duplicates,
           count(DISTINCT update_id) FILTER (WHERE sold IS NULL) AS n_bad_dates,
           count(DISTINCT update_id)
               FILTER (WHERE family IS NULL OR sales IS NULL OR onpromotion IS NULL)
               AS n_incomplete,
           count(DISTINCT update_id) FILTER (WHERE received_date - sold > 7) AS n_late
    FROM (SELECT *, CAST(received_at AS DATE) AS received_date, {day("date")} AS sold
          FROM sales_updates)
    GROUP BY received_date"""
