"""DuckDB SQL equivalents of the store traffic queries."""

from salesloom.queries.inputs_sql import (
    INPUT_CTES,
    round_to_cents,
    top_and_bottom_sql,
    pearson,
    decimal_sum,
)

_TOTALS = f"{decimal_sum()} AS total_sales, CAST(sum(transactions) AS BIGINT) AS total_transactions"
_TICKET = round_to_cents("total_sales / nullif(total_transactions, 0)")
_STORES = f"""{INPUT_CTES},
    store_totals AS (SELECT store_nbr, {_TOTALS} FROM sales_clean GROUP BY store_nbr),
    tickets AS (SELECT *, {_TICKET} AS avg_ticket FROM store_totals WHERE total_transactions > 0),
    store_days AS (
        SELECT * FROM (SELECT store_nbr, date, {decimal_sum()} AS sales FROM sales_known GROUP BY ALL)
        JOIN (SELECT store_nbr, date, max(transactions) AS transactions FROM counts_parsed
              WHERE transactions IS NOT NULL GROUP BY ALL) USING (store_nbr, date))"""

STORE_SALES_AND_TRANSACTIONS = f"{_STORES} SELECT * FROM store_totals"

TRANSACTIONS_SALES_CORRELATION = f"""{_STORES}
    SELECT {pearson("total_sales", "total_transactions")} AS correlation FROM store_totals"""

STORE_AVERAGE_TICKET = (
    f"{_STORES} SELECT * FROM tickets ORDER BY avg_ticket DESC, store_nbr"
)

STORE_TICKET_EXTREMES = f"{_STORES} {top_and_bottom_sql('tickets', 'avg_ticket')}"

STORE_TICKET_PER_STORE_DAY = f"""{_STORES}
    SELECT *, {_TICKET} AS avg_ticket
    FROM (SELECT store_nbr, count(*) AS n_days, {_TOTALS} FROM store_days GROUP BY store_nbr)"""

STORE_TRAFFIC_CORRELATION = f"""{_STORES}
    SELECT store_nbr, count(*) AS n_days, {pearson("sales", "transactions")} AS correlation
    FROM store_days GROUP BY store_nbr"""
