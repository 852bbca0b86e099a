"""DuckDB reference SQL for the cleaning queries."""

from salesloom.queries.inputs_sql import DEFAULT_FILLS, INPUT_CTES, day, median, mode
from salesloom.queries.quality_sql import EXTRACT_COLUMNS

PARSE_DATE_INFERRED = f"""
    SELECT id, date_text, coalesce({day("as_written")}, {day("reversed")}) AS date
    FROM (SELECT id, date AS date_text,
                 string_split(date, CASE WHEN date LIKE '%-%' THEN '-'
                                         WHEN date LIKE '%/%' THEN '/' ELSE '.' END) AS parts,
                 array_to_string(parts, '-') AS as_written,
                 array_to_string(list_reverse(parts), '-') AS reversed
          FROM (SELECT DISTINCT id, date FROM daily_sales))"""

REMOVE_DUPLICATES = f"{INPUT_CTES} SELECT * FROM sales_distinct"

FILL_SERIES_GAPS = f"{INPUT_CTES} SELECT * FROM oil_filled"

IMPUTE_MEDIAN_MODE = f"""{INPUT_CTES}
    SELECT f.* EXCLUDE (onpromotion),
           coalesce(d.onpromotion, {median("sales_distinct", "onpromotion")}) AS onpromotion
    FROM sales_filled f JOIN sales_distinct d USING (id)"""


def _imputation_value_sql(table: str, source: str, column: str) -> str:
    is_numeric = EXTRACT_COLUMNS[table][column] in ("bigint", "double")
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS n_nulls,
           CAST({median(source, column) if is_numeric else "NULL"} AS DOUBLE) AS median_value,
           CAST({"NULL" if is_numeric else mode(source, column)} AS VARCHAR) AS mode_value
    FROM {source}"""


IMPUTATION_VALUES = INPUT_CTES + " UNION ALL".join(
    _imputation_value_sql(table, source, column)
    for table, source in [
        ("daily_sales", "sales_distinct"),
        ("stores", "stores_distinct"),
        ("store_transactions", "counts_distinct"),
        ("holiday_events", "events_distinct"),
    ]
    for column in EXTRACT_COLUMNS[table]
    if column not in ("id", "store_nbr")
)

IMPUTE_BY_SERIES = f"""{INPUT_CTES}
    SELECT id, store_nbr, family, coalesce(sales, of_series, of_family, of_all) AS sales,
           CASE WHEN sales IS NOT NULL THEN 'none' WHEN of_series IS NOT NULL THEN 'series'
                WHEN of_family IS NOT NULL THEN 'family' ELSE 'all' END AS fill_source
    FROM (SELECT *, median(sales) OVER (PARTITION BY store_nbr, family) AS of_series,
                 median(sales) OVER (PARTITION BY family) AS of_family,
                 median(sales) OVER () AS of_all
          FROM sales_distinct)"""

SALES_SERIES_CARRY_FILL = f"""{INPUT_CTES}
    SELECT id, date, store_nbr, family,
           coalesce(sales, lag(sales IGNORE NULLS) OVER series,
                    lead(sales IGNORE NULLS) OVER series) AS sales,
           coalesce(onpromotion, lag(onpromotion IGNORE NULLS) OVER series,
                    lead(onpromotion IGNORE NULLS) OVER series) AS onpromotion
    FROM sales_distinct WHERE date IS NOT NULL AND family IS NOT NULL
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date, id)"""

NORMALIZE_TYPES = INPUT_CTES + " UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS label, count(*) AS n_rows
    FROM {source} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, source, columns in [
        ("daily_sales", "sales_filled", ["family"]),
        ("stores", "stores_filled", ["city", "state", "type"]),
        ("holiday_events", "events_filled", ["type", "locale", "locale_name"]),
    ]
    for column in columns
)

UNIFY_TABLES = f"{INPUT_CTES} SELECT * FROM unified"

FINAL_CLEAN = f"""{INPUT_CTES},
    numbered AS (
        SELECT date, price, row_number() OVER (ORDER BY date) AS place
        FROM (SELECT DISTINCT date FROM sales_distinct WHERE date IS NOT NULL)
        LEFT JOIN quotes USING (date)),
    priced AS (SELECT * FROM numbered WHERE price IS NOT NULL),
    by_position AS (
        SELECT d.date, coalesce(
            a.price + (b.price - a.price) * (d.place - a.place) / nullif(b.place - a.place, 0),
            a.price, b.price) AS dcoilwtico
        FROM numbered d
        ASOF LEFT JOIN priced a ON d.place >= a.place
        ASOF LEFT JOIN priced b ON d.place <= b.place),
    joined AS (
        SELECT s.*, city, state, st.type AS store_type, cluster,
               coalesce((SELECT max(transactions) FROM counts_parsed c
                         WHERE c.date = s.date AND c.store_nbr = s.store_nbr), 0) AS transactions,
               dcoilwtico, e.type AS holiday_type, locale, locale_name, description, transferred
        FROM sales_distinct s
        LEFT JOIN stores_distinct st ON st.store_nbr = s.store_nbr
        LEFT JOIN by_position p ON p.date = s.date
        LEFT JOIN (SELECT * FROM events_parsed
                   QUALIFY row_number() OVER (PARTITION BY date ORDER BY line_no) = 1) e
            ON e.date = s.date)
    SELECT * REPLACE (
        coalesce(sales, {median("sales_distinct", "sales")}) AS sales, {DEFAULT_FILLS})
    FROM joined"""

PREVIEW_SALES = f"""{INPUT_CTES}
    SELECT id, date, store_nbr, family, sales, onpromotion, city, state, store_type, cluster
    FROM unified ORDER BY id LIMIT 5"""

STANDARDIZE_LABELS = """WITH
    named AS (SELECT DISTINCT id, family AS family_text FROM daily_sales),
    usual AS (
        SELECT family_text, first_value(family_text) OVER (
            PARTITION BY nfc_normalize(lower(trim(family_text, ' ')))
            ORDER BY count(*) DESC, family_text) AS family
        FROM named GROUP BY family_text)
    SELECT id, family_text, family, family IS DISTINCT FROM family_text AS was_changed
    FROM named LEFT JOIN usual USING (family_text)"""
