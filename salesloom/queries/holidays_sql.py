"""DuckDB reference SQL for the holiday queries."""

from salesloom.queries.inputs_sql import (
    INPUT_CTES,
    round_to_cents,
    is_national_holiday,
    mean,
    pct,
    decimal_sum,
)

_FLAGGED = f"""{INPUT_CTES},
    flagged AS (
        SELECT *, {is_national_holiday("events_filled")} AS is_holiday,
               coalesce(onpromotion > 0, false) AS promoted
        FROM sales_filled)"""
_CHANGE = pct("holiday_avg - normal_avg", "normal_avg")

HOLIDAY_VS_NORMAL = f"""{_FLAGGED}
    SELECT is_holiday, {round_to_cents(decimal_sum())} AS total_sales, {round_to_cents(mean())} AS avg_sales,
           count(*) AS n_rows
    FROM flagged GROUP BY ALL"""

HOLIDAY_WINDOW_SALES = f"""{INPUT_CTES}
    SELECT family, s.date - h.date AS day_offset, {round_to_cents(mean())} AS avg_sales
    FROM sales_filled s
    JOIN (SELECT DISTINCT date FROM events_filled WHERE type = 'Holiday' AND locale = 'National') h
        ON s.date BETWEEN h.date - 3 AND h.date + 3
    GROUP BY ALL ORDER BY 1, 2"""

HOLIDAY_SENSITIVITY = f"""{_FLAGGED}
    SELECT *, {_CHANGE} AS change_pct
    FROM (SELECT family, {round_to_cents(mean("is_holiday"))} AS holiday_avg,
                 {round_to_cents(mean("NOT is_holiday"))} AS normal_avg
          FROM flagged GROUP BY family)
    ORDER BY change_pct DESC, family"""

HOLIDAY_SENSITIVITY_UNROUNDED = f"""{_FLAGGED}
    SELECT *, {_CHANGE} AS change_pct
    FROM (SELECT family, {mean("is_holiday")} AS holiday_avg,
                 {mean("NOT is_holiday")} AS normal_avg
          FROM flagged GROUP BY family HAVING count(DISTINCT is_holiday) = 2)
    ORDER BY change_pct DESC, family"""

FAMILY_HOLIDAY_AVERAGE = f"""{_FLAGGED}
    SELECT family, {mean()} AS avg_sales FROM flagged WHERE is_holiday GROUP BY family"""

FAMILY_NORMAL_AVERAGE = f"""{_FLAGGED}
    SELECT family, {mean()} AS avg_sales FROM flagged WHERE NOT is_holiday GROUP BY family"""

HOLIDAY_PROMOTION_MATRIX = f"""{_FLAGGED}
    SELECT family,
           {mean("NOT is_holiday AND NOT promoted")} AS normal_base_avg,
           {mean("NOT is_holiday AND promoted")} AS normal_promo_avg,
           {mean("is_holiday AND NOT promoted")} AS holiday_base_avg,
           {mean("is_holiday AND promoted")} AS holiday_promo_avg
    FROM flagged GROUP BY family"""

LOCAL_HOLIDAY_SENSITIVITY = f"""{INPUT_CTES},
    flagged AS (
        SELECT s.store_nbr, sales, EXISTS (
            SELECT 1 FROM events_parsed e
            WHERE e.date = s.date
              AND (e.type = 'Transfer' OR e.type = 'Holiday' AND transferred IS NOT TRUE)
              AND (locale = 'National' OR locale = 'Regional' AND locale_name = state
                   OR locale = 'Local' AND locale_name = city)) AS day_off
        FROM sales_known s LEFT JOIN stores_distinct USING (store_nbr))
    SELECT *, 100 * (holiday_avg - normal_avg) / nullif(normal_avg, 0) AS change_pct
    FROM (SELECT store_nbr, count(*) FILTER (WHERE day_off) AS n_holiday_rows,
                 {mean("day_off")} AS holiday_avg, {mean("NOT day_off")} AS normal_avg
          FROM flagged GROUP BY store_nbr)"""

HOLIDAY_DATE_UPLIFT = f"""{INPUT_CTES},
    flagged AS (SELECT *, {is_national_holiday("events_parsed")} AS is_holiday FROM sales_known)
    SELECT *, 100 * (holiday_avg - normal_avg) / nullif(normal_avg, 0) AS change_pct
    FROM (SELECT h.date, count(*) FILTER (WHERE s.date = h.date) AS n_holiday,
                 count(*) FILTER (WHERE NOT is_holiday) AS n_normal,
                 {mean("s.date = h.date")} AS holiday_avg, {mean("NOT is_holiday")} AS normal_avg
          FROM (SELECT DISTINCT date FROM flagged WHERE is_holiday) h
          JOIN flagged s ON isodow(s.date) = isodow(h.date) AND abs(s.date - h.date) <= 28
          GROUP BY h.date)
    ORDER BY date"""
