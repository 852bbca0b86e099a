"""DuckDB reference SQL for the baseline forecast, the only model query expressible in SQL."""

from salesloom.queries.inputs_sql import INPUT_CTES, day

BASELINE_FORECAST = f"""{INPUT_CTES},
    history AS (SELECT * FROM sales_known WHERE family IS NOT NULL),
    recent AS (
        SELECT store_nbr, family, isodow(date) AS weekday, greatest(sales, 0) AS demand
        FROM history WHERE date > (SELECT max(date) FROM history) - 28),
    candidates AS (
        SELECT id,
               (SELECT avg(demand) FROM recent h WHERE h.family = r.family
                AND h.store_nbr = r.store_nbr AND h.weekday = r.weekday) AS by_weekday,
               (SELECT avg(demand) FROM recent h WHERE h.family = r.family
                AND h.store_nbr = r.store_nbr) AS by_series,
               (SELECT avg(demand) FROM recent h WHERE h.family = r.family) AS by_family
        FROM (SELECT DISTINCT id, store_nbr, family, isodow({day("date")}) AS weekday
              FROM forecast_requests) r)
    SELECT id, coalesce(by_weekday, by_series, by_family, 0) AS predicted_sales,
           CASE WHEN by_weekday IS NOT NULL THEN 'weekday' WHEN by_series IS NOT NULL THEN 'series'
                WHEN by_family IS NOT NULL THEN 'family' ELSE 'none' END AS basis
    FROM candidates"""
