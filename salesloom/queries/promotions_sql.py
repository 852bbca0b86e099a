"""DuckDB SQL equivalents of the promotion queries."""

from salesloom.queries.inputs_sql import INPUT_CTES, round_to_cents, mean, pct

_UPLIFT = f"""{INPUT_CTES},
    flagged AS (SELECT *, coalesce(onpromotion > 0, false) AS promoted FROM sales_filled),
    uplift AS (
        SELECT *, {pct("promo_avg - base_avg", "base_avg")} AS change_pct
        FROM (SELECT family, {round_to_cents(mean("NOT promoted"))} AS base_avg,
                     {round_to_cents(mean("promoted"))} AS promo_avg
              FROM flagged GROUP BY family HAVING count(DISTINCT promoted) = 2))"""

PROMOTION_COMPARISON = f"""{_UPLIFT}
    SELECT family, if(promoted, 'Con promoción', 'Sin promoción') AS promo_status,
           {round_to_cents(mean())} AS avg_sales
    FROM flagged GROUP BY ALL ORDER BY 1, 2"""

PROMOTION_UPLIFT = f"{_UPLIFT} SELECT * FROM uplift ORDER BY change_pct DESC, family"

PROMOTION_MEAN_UPLIFT = (
    f"{_UPLIFT} SELECT avg(change_pct) AS mean_change_pct FROM uplift"
)

PROMOTION_TOP_FAMILIES = f"{PROMOTION_UPLIFT} LIMIT 5"

STORE_PROMOTION_UPLIFT = f"""{_UPLIFT}
    SELECT *, 100 * (promo_avg - base_avg) / nullif(base_avg, 0) AS change_pct
    FROM (SELECT store_nbr, family,
                 count(*) FILTER (WHERE NOT promoted) AS n_base,
                 count(*) FILTER (WHERE promoted) AS n_promo,
                 {mean("NOT promoted")} AS base_avg, {mean("promoted")} AS promo_avg
          FROM flagged GROUP BY store_nbr, family)
    WHERE n_base > 0 AND n_promo > 0"""

PROMOTION_MATCHED_UPLIFT = f"""{INPUT_CTES},
    flagged AS (
        SELECT *, date_trunc('month', date) AS month, coalesce(onpromotion > 0, false) AS promoted
        FROM sales_known WHERE family IS NOT NULL),
    usual AS (
        SELECT store_nbr, family, month, {mean()} AS base
        FROM flagged WHERE NOT promoted GROUP BY store_nbr, family, month)
    SELECT *, 100 * (promo_avg - base_avg) / nullif(base_avg, 0) AS change_pct
    FROM (SELECT family, count(*) AS n_promo, avg(base) AS base_avg, avg(sales) AS promo_avg
          FROM flagged JOIN usual USING (store_nbr, family, month)
          WHERE promoted GROUP BY family)"""
