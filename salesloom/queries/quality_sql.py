"""DuckDB SQL equivalents of the data quality queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from salesloom.queries.inputs_sql import INPUT_CTES, day, pct, decimal_sum
from salesloom.sources.schemas import EXTRACTS, FILE_ORDER, SCHEMAS

# Column names and raw data types for each extract.
EXTRACT_COLUMNS = {
    table: {
        field.name: field.dataType.simpleString()
        for field in SCHEMAS[table]
        if field.name != FILE_ORDER
    }
    for table in EXTRACTS
}
_PARSED_CTES = (
    "sales_parsed",
    "stores",
    "counts_parsed",
    "oil_parsed",
    "events_parsed",
)
_DISTINCT_CTES = tuple(
    f"{name}_distinct" for name in ("sales", "stores", "counts", "oil", "events")
)
_CLEANED_CTES = (
    "sales_filled",
    "stores_filled",
    "counts_filled",
    "oil_filled",
    "events_filled",
)
_CLEANED_TYPES = {
    "date": "date",
    **dict.fromkeys(
        ["family", "city", "state", "type", "locale", "locale_name"], "categorical"
    ),
}


def _union_all(selects: Iterable[str]) -> str:
    return INPUT_CTES + " UNION ALL ".join(selects)


def _distinct_count_sql(table: str, source: str) -> str:
    columns = ", ".join(EXTRACT_COLUMNS[table])
    return f"(SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {source}))"


def _quality_report_sql(
    sources: Iterable[str], type_overrides: Mapping[str, str]
) -> str:
    return _union_all(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               '{type_overrides.get(column, raw_type)}' AS data_type, n_rows,
               CAST({len(EXTRACT_COLUMNS[table])} AS BIGINT) AS n_columns,
               n_nulls, {pct("n_nulls", "n_rows")} AS null_pct,
               n_duplicates, {pct("n_duplicates", "n_rows")} AS duplicate_pct
        FROM (SELECT count(*) AS n_rows, count(*) - count({column}) AS n_nulls,
                     count(*) - {_distinct_count_sql(table, source)} AS n_duplicates FROM {source})"""
        for table, source in zip(EXTRACTS, sources)
        for column, raw_type in EXTRACT_COLUMNS[table].items()
    )


def _null_counts_sql(source: str) -> str:
    return (
        f"(UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {source}) ON COLUMNS(*))"
    )


def _validation_sql(source: str, column_types: str) -> str:
    return f"""{INPUT_CTES},
    gaps AS {_null_counts_sql(source)},
    repeats AS (FROM {source} EXCEPT ALL SELECT DISTINCT * FROM {source})
    SELECT count(*) AS n_rows, (SELECT count(*) FROM gaps) AS n_columns,
           '{column_types}' AS column_types,
           (SELECT CAST(sum(value) AS BIGINT) FROM gaps) AS n_null_cells,
           (SELECT count(*) FROM gaps WHERE value > 0) AS n_columns_with_nulls,
           (SELECT count(*) FROM repeats) AS n_duplicates,
           {pct("SELECT count(*) FROM repeats", "count(*)")} AS duplicate_pct,
           min(date) AS first_date, max(date) AS last_date
    FROM {source}"""


def _key_check_sql(check_name: str, join_keys: str, violation_condition: str) -> str:
    return f"""
        SELECT '{check_name}' AS check_name, count(*) AS n_keys,
               CAST(coalesce(sum(n), 0) AS BIGINT) AS n_sales_rows
        FROM (SELECT {join_keys}, count(*) AS n FROM sales_distinct
              WHERE date IS NOT NULL GROUP BY ALL) k
        WHERE {violation_condition}"""


RAW_QUALITY_REPORT = _quality_report_sql(EXTRACTS, {})

CLEAN_QUALITY_REPORT = _quality_report_sql(_CLEANED_CTES, _CLEANED_TYPES)

STANDARDIZE_DATES = _union_all(
    (
        f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(date) AS n_missing,
           count(date) - count(parsed) AS n_invalid,
           min(parsed) AS first_date, max(parsed) AS last_date
    FROM (SELECT date, {day("date")} AS parsed FROM {table})"""
        if "date" in columns
        else f"SELECT '{table}', count(*), 0, 0, NULL, NULL FROM {table}"
    )
    for table, columns in EXTRACT_COLUMNS.items()
)

DUPLICATE_PROFILE = _union_all(
    f"""
    SELECT '{table}' AS table_name, *, n_rows - n_distinct AS n_duplicates,
           {pct("n_rows - n_distinct", "n_rows")} AS duplicate_pct
    FROM (SELECT count(*) AS n_rows, {_distinct_count_sql(table, source)} AS n_distinct FROM {source})"""
    for table, source in zip(EXTRACTS, _PARSED_CTES)
)

_SALES_TYPES = (
    "id:bigint,date:date,store_nbr:bigint,family:{},sales:double,onpromotion:bigint"
)

VALIDATE_TABLE = _validation_sql("sales_parsed", _SALES_TYPES.format("string"))

VALIDATE_SALES_TABLE = _validation_sql(
    "sales_clean",
    f"{_SALES_TYPES.format('categorical')},city:categorical,state:categorical,"
    "store_type:categorical,cluster:bigint,transactions:bigint,dcoilwtico:double,"
    "holiday_type:categorical,locale:categorical,locale_name:categorical,description:string,"
    "transferred:boolean",
)

CLEANING_SUMMARY = _union_all(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows_before,
           count(*) - (SELECT count(*) FROM {distinct}) AS n_repeats,
           (SELECT CAST(sum(value) AS BIGINT) FROM {_null_counts_sql(distinct)}) AS n_nulls_before,
           (SELECT count(*) FROM {cleaned}) AS n_rows_after,
           (SELECT CAST(sum(value) AS BIGINT) FROM {_null_counts_sql(cleaned)}) AS n_nulls_after
    FROM {table}"""
    for table, distinct, cleaned in zip(EXTRACTS, _DISTINCT_CTES, _CLEANED_CTES)
)

NULL_PROFILE = f"""{INPUT_CTES}
    SELECT name AS column_name, value AS n_nulls,
           {pct("value", "(SELECT count(*) FROM unified)")} AS pct
    FROM {_null_counts_sql("unified")}
    WHERE value > 0 ORDER BY pct DESC, column_name"""

_N_TRANSACTION_MATCHES = """(SELECT count(*) FROM counts_distinct c
    WHERE c.date = k.date AND c.store_nbr = k.store_nbr)"""

JOIN_KEY_AUDIT = _union_all(
    [
        _key_check_sql(
            "unknown_store",
            "store_nbr",
            "store_nbr NOT IN (SELECT store_nbr FROM stores)",
        ),
        _key_check_sql(
            "missing_transactions", "date, store_nbr", f"{_N_TRANSACTION_MATCHES} = 0"
        ),
        _key_check_sql(
            "repeated_transactions", "date, store_nbr", f"{_N_TRANSACTION_MATCHES} > 1"
        ),
        _key_check_sql("missing_oil", "date", "date NOT IN (SELECT date FROM quotes)"),
        _key_check_sql(
            "repeated_oil",
            "date",
            "(SELECT count(*) FROM oil_distinct o WHERE o.date = k.date) > 1",
        ),
        _key_check_sql(
            "repeated_holidays",
            "date",
            "(SELECT count(*) FROM events_distinct e WHERE e.date = k.date) > 1",
        ),
        _key_check_sql("repeated_sales", "date, store_nbr, family", "n > 1"),
    ]
)

SALES_OUTLIERS = f"""{INPUT_CTES}
    SELECT id, date, store_nbr, family, sales, usual_sales, sales / usual_sales AS multiple
    FROM sales_distinct
    JOIN (SELECT store_nbr, family, median(sales) AS usual_sales
          FROM sales_distinct WHERE sales > 0 GROUP BY ALL) USING (store_nbr, family)
    WHERE abs(sales / usual_sales) > 10"""


def _step(name: str, source: str, baseline: str = "(FROM kept LIMIT 0)") -> str:
    """Build SQL for the monthly row count and sales total of `source` minus those of `baseline`."""

    def diff(aggregate: str) -> str:
        in_month = "date_trunc('month', date) IS NOT DISTINCT FROM m.start"
        return " - ".join(
            f"(SELECT {aggregate} FROM {t} WHERE {in_month})"
            for t in (source, baseline)
        )

    return f"{diff('count(*)')} AS n_{name}, round({diff(decimal_sum())}, 7) AS sales_{name}"


SALES_RECONCILIATION = f"""{INPUT_CTES},
    kept AS (FROM sales_distinct),
    dated AS (SELECT f.date, k.sales FROM kept k JOIN sales_filled f USING (id)),
    gaps AS (SELECT f.* FROM kept k JOIN sales_filled f USING (id) WHERE k.sales IS NULL)
    SELECT year(start) AS year, month(start) AS month,
           {_step("delivered", "sales_parsed")},
           {_step("repeats", "sales_parsed", "kept")},
           {_step("redated", "dated", "kept")},
           {_step("imputed", "gaps")},
           {_step("clean", "sales_filled")}
    FROM (SELECT DISTINCT date_trunc('month', date) AS start FROM sales_parsed) m
    ORDER BY start"""
