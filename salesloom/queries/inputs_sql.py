"""DuckDB input CTEs and helpers shared by all reference queries.

The SQL favors simplicity over scalability. It expects each raw table to be registered as a view
with the same name.
"""

from __future__ import annotations


def day(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"AND {text} NOT LIKE '0000%' THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"
    )


def decimal_sum(amount: str = "sales") -> str:
    return f"CAST(coalesce(sum(CAST({amount} AS DECIMAL(38, 8))), 0) AS DOUBLE)"


def mean(condition: str = "true") -> str:
    amount = f"CASE WHEN {condition} THEN sales END"
    return f"({decimal_sum(amount)} / nullif(count({amount}), 0))"


def round_to_cents(value: str) -> str:
    return f"CAST(round(CAST({value} AS DECIMAL(38, 9)), 2) AS DOUBLE)"


def pct(numerator: str, denominator: str) -> str:
    return round_to_cents(f"100.0 * ({numerator}) / nullif({denominator}, 0)")


def pearson(x: str, y: str) -> str:
    pair_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    non_constant_checks = [
        f"max({column}) {pair_filter} - min({column}) {pair_filter} > 1e-11"
        for column in (x, y)
    ]
    return f"CASE WHEN {' AND '.join(non_constant_checks)} THEN corr({x}, {y}) END"


def mode(table: str, column: str) -> str:
    return (
        f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"
    )


def median(table: str, column: str) -> str:
    return f"(SELECT median(CAST({column} AS DOUBLE)) FROM {table})"


def _impute_sql(
    table: str, categoricals: str = "", amounts: str = "", integers: str = ""
) -> str:
    fill_values = {
        **{name: mode(table, name) for name in categoricals.split()},
        **{name: median(table, name) for name in amounts.split()},
        **{
            name: f"CAST(floor({median(table, name)} + 0.5) AS BIGINT)"
            for name in integers.split()
        },
    }
    replacements = ", ".join(
        f"coalesce({name}, {value}) AS {name}" for name, value in fill_values.items()
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def build_input_ctes(sales_source: str = "daily_sales") -> str:
    """Build a WITH clause defining the parsed, deduplicated and cleaned inputs and their join."""
    return f"""WITH
    sales_parsed AS (SELECT * REPLACE ({day("date")} AS date) FROM {sales_source}),
    counts_parsed AS (SELECT * REPLACE ({day("date")} AS date) FROM store_transactions),
    oil_parsed AS (SELECT * REPLACE ({day("date")} AS date) FROM oil_prices),
    events_parsed AS (SELECT * REPLACE ({day("date")} AS date) FROM holiday_events),

    sales_distinct AS (SELECT DISTINCT * FROM sales_parsed),
    stores_distinct AS (SELECT DISTINCT * FROM stores),
    counts_distinct AS (SELECT DISTINCT * FROM counts_parsed),
    oil_distinct AS (SELECT DISTINCT * FROM oil_parsed),
    events_distinct AS (
        SELECT min(line_no) AS line_no, date, type, locale, locale_name, description, transferred
        FROM events_parsed GROUP BY ALL),
    sales_known AS (SELECT * FROM sales_distinct WHERE date IS NOT NULL AND sales IS NOT NULL),

    sales_filled AS ({_impute_sql("sales_distinct", "date family", "sales", "onpromotion")}),
    stores_filled AS ({_impute_sql("stores_distinct", "city state type", integers="cluster")}),
    counts_filled AS ({_impute_sql("counts_distinct", "date", integers="transactions")}),
    events_filled AS (
        {_impute_sql("events_distinct", "date type locale locale_name description transferred")}),

    quotes AS (
        SELECT date, max(dcoilwtico) AS price FROM oil_parsed
        WHERE date IS NOT NULL AND dcoilwtico IS NOT NULL GROUP BY date),
    oil_days AS (
        SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
        FROM oil_parsed),
    prices AS (
        SELECT d.date, coalesce(
            a.price + (b.price - a.price) * (d.date - a.date) / nullif(b.date - a.date, 0),
            a.price, b.price) AS dcoilwtico
        FROM (SELECT date FROM oil_days
              UNION SELECT date FROM sales_parsed WHERE date IS NOT NULL) d
        ASOF LEFT JOIN quotes a ON d.date >= a.date
        ASOF LEFT JOIN quotes b ON d.date <= b.date),
    oil_filled AS (SELECT * FROM prices WHERE date IN (SELECT date FROM oil_days)),

    unified AS (
        SELECT s.*, city, state, st.type AS store_type, cluster,
               coalesce(transactions, 0) AS transactions, dcoilwtico,
               e.type AS holiday_type, locale, locale_name, description, transferred
        FROM sales_filled s
        LEFT JOIN stores_filled st ON st.store_nbr = s.store_nbr
        LEFT JOIN (SELECT date, store_nbr, max(transactions) AS transactions
                   FROM counts_filled GROUP BY ALL) c
            ON c.store_nbr = s.store_nbr AND c.date = s.date
        LEFT JOIN oil_filled o ON o.date = s.date
        LEFT JOIN (SELECT * FROM events_filled
                   QUALIFY row_number() OVER (PARTITION BY date ORDER BY line_no) = 1) e
            ON e.date = s.date),
    sales_clean AS (
        SELECT u.* REPLACE (p.dcoilwtico AS dcoilwtico, {DEFAULT_FILLS})
        FROM unified u LEFT JOIN prices p ON p.date = u.date)
    """


def is_national_holiday(events_table: str) -> str:
    return (
        f"coalesce(date IN (SELECT date FROM {events_table} "
        "WHERE type = 'Holiday' AND locale = 'National'), false)"
    )


def top_and_bottom_sql(table: str, metric: str) -> str:
    return f"""
    SELECT 'top' AS side, row_number() OVER (ORDER BY {metric} DESC, store_nbr) AS position, *
    FROM {table} QUALIFY position <= 10
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY {metric}, store_nbr DESC) AS position, *
    FROM {table} QUALIFY position <= 10"""


DEFAULT_FILLS = """coalesce(onpromotion, 0) AS onpromotion,
    coalesce(holiday_type, 'Normal') AS holiday_type,
    coalesce(locale, 'National') AS locale,
    coalesce(locale_name, 'Ecuador') AS locale_name,
    coalesce(description, 'Sin feriado') AS description,
    coalesce(transferred, false) AS transferred"""

LATEST_VERSIONS = """(SELECT * FROM sales_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, update_id DESC) = 1)"""

INPUT_CTES = build_input_ctes()
