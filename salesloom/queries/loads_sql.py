"""DuckDB reference SQL for the results of the end-to-end jobs."""

from __future__ import annotations

from collections.abc import Iterable

from salesloom.jobs.analyses import (
    EXPLORATORY_ANALYSES,
    PUBLISHED_ANALYSES,
    RESULT_KEYS,
)
from salesloom.queries import (
    holidays_sql,
    oil_sql,
    promotions_sql,
    sales_sql,
    traffic_sql,
)
from salesloom.queries.inputs_sql import LATEST_VERSIONS, INPUT_CTES, day, decimal_sum

_ANALYSES = {
    name.lower(): statement
    for module in (sales_sql, holidays_sql, promotions_sql, oil_sql, traffic_sql)
    for name, statement in vars(module).items()
}


def _row_counts_sql(names: Iterable[str], label_col: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label_col}, count(*) AS n_rows FROM ({_ANALYSES[name]})"
        for name in names
    )


def _result_metrics_sql(name: str) -> str:
    key_1, key_2, *_ = *RESULT_KEYS[name], "NULL", "NULL"
    return f"""
    SELECT '{name}' AS result_name, *
    FROM (SELECT CAST({key_1} AS VARCHAR) AS key_1, CAST({key_2} AS VARCHAR) AS key_2,
                 CAST(COLUMNS(lambda c: c NOT IN ('{key_1}', '{key_2}')) AS DOUBLE)
          FROM ({_ANALYSES[name]}))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (key_1, key_2))))"""


SALES_ETL = f"{INPUT_CTES} SELECT * FROM sales_clean"

SCHEDULED_DATABASE_LOAD = f"""{INPUT_CTES}
    SELECT year(date) AS year, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
           count(DISTINCT store_nbr) AS n_stores, min(date) AS first_date, max(date) AS last_date,
           {decimal_sum()} AS total_sales
    FROM sales_filled GROUP BY ALL ORDER BY 1"""

RUN_ANALYSES = _row_counts_sql(EXPLORATORY_ANALYSES, "result_name")

PUBLISH_ANALYSES = " UNION ALL ".join(map(_result_metrics_sql, EXPLORATORY_ANALYSES))

EXPORT_RESULTS = _row_counts_sql(PUBLISHED_ANALYSES, "table_name")

SALES_UPSERT = f"""{INPUT_CTES}
    SELECT *, CAST(NULL AS BIGINT) AS update_id FROM sales_distinct
    WHERE id NOT IN (SELECT id FROM sales_updates)
    UNION ALL
    SELECT id, {day("date")}, store_nbr, family, sales, onpromotion, update_id
    FROM {LATEST_VERSIONS}"""

MONTHLY_SUMMARY_REFRESH = f"""
    SELECT year(date) AS year, month(date) AS month, store_nbr,
           count(*) AS n_rows, {decimal_sum()} AS total_sales
    FROM ({SALES_UPSERT}) WHERE date IS NOT NULL GROUP BY ALL"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_CSV_FIELD_CTES = f"""WITH
    split AS (
        SELECT line_id, file_name, line_no, line,
               line_no > 1 AND regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{5}}') AS well_formed,
               unnest(['id', 'date', 'store_nbr', 'family', 'sales', 'onpromotion']) AS name,
               unnest([1, 2, 3, 4, 5, 6]) AS place
        FROM sales_file_lines),
    texts AS (
        SELECT *, if(well_formed, regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)[place], NULL)
                      AS field,
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS text
        FROM split),
    cells AS (
        SELECT *,
               if(regexp_full_match(text, '[+-]?[0-9]+'), TRY_CAST(text AS BIGINT), NULL) AS whole,
               if(regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) AS number
        FROM texts)"""

CSV_SCAN = f"""{_CSV_FIELD_CTES},
    checked AS (
        SELECT *, bool_and(well_formed AND CASE
                      WHEN name IN ('id', 'store_nbr') THEN whole IS NOT NULL
                      WHEN name = 'onpromotion' THEN text IS NULL OR whole IS NOT NULL
                      WHEN name = 'sales' THEN text IS NULL OR number IS NOT NULL
                      ELSE true END) OVER (PARTITION BY line_id) AS accepted
        FROM cells WHERE line_no <> 1 AND line <> '')
    SELECT line_id, file_name, accepted,
           max(whole) FILTER (WHERE accepted AND name = 'id') AS id,
           max({day("text")}) FILTER (WHERE accepted AND name = 'date') AS date,
           max(whole) FILTER (WHERE accepted AND name = 'store_nbr') AS store_nbr,
           max(text) FILTER (WHERE accepted AND name = 'family') AS family,
           max(number) FILTER (WHERE accepted AND name = 'sales') AS sales,
           max(whole) FILTER (WHERE accepted AND name = 'onpromotion') AS onpromotion
    FROM checked GROUP BY line_id, file_name, accepted"""

CSV_INFER_SCHEMA = f"""{_CSV_FIELD_CTES}
    SELECT file_name, name AS column_name,
           CASE WHEN count(text) = 0 THEN 'string'
                WHEN count(whole) = count(text) THEN 'bigint'
                WHEN count(number) = count(text) THEN 'double'
                WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS inferred_type,
           count(text) AS n_values
    FROM cells GROUP BY file_name, name"""
