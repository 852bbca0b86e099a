"""Names and declared schemas of the input tables. Dates are read as strings and parsed later."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALES = "daily_sales"
STORES = "stores"
TRANSACTIONS = "store_transactions"
OIL = "oil_prices"
HOLIDAYS = "holiday_events"
UPDATES = "sales_updates"
UPLOADED_LINES = "sales_file_lines"
FORECAST_REQUESTS = "forecast_requests"

# The five inputs of the main job.
EXTRACTS = (SALES, STORES, TRANSACTIONS, OIL, HOLIDAYS)

# The extracts whose size scales with the number of both stores and days.
FACT_TABLES = (SALES, TRANSACTIONS)

# A row's position in its source file. Used only for ordering; it is not part of the row's data.
FILE_ORDER = "line_no"


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_SALES_FIELDS = {
    "id": _LONG,
    "date": _TEXT,
    "store_nbr": _LONG,
    "family": _TEXT,
    "sales": _DOUBLE,
    "onpromotion": _LONG,
}

SCHEMAS = {
    SALES: _schema(**_SALES_FIELDS),
    STORES: _schema(
        store_nbr=_LONG, city=_TEXT, state=_TEXT, type=_TEXT, cluster=_LONG
    ),
    TRANSACTIONS: _schema(date=_TEXT, store_nbr=_LONG, transactions=_LONG),
    OIL: _schema(date=_TEXT, dcoilwtico=_DOUBLE),
    HOLIDAYS: _schema(
        line_no=_LONG,
        date=_TEXT,
        type=_TEXT,
        locale=_TEXT,
        locale_name=_TEXT,
        description=_TEXT,
        transferred=BooleanType(),
    ),
    UPDATES: _schema(update_id=_LONG, received_at=TimestampNTZType(), **_SALES_FIELDS),
    UPLOADED_LINES: _schema(line_id=_LONG, file_name=_TEXT, line_no=_LONG, line=_TEXT),
    FORECAST_REQUESTS: _schema(
        id=_LONG, date=_TEXT, store_nbr=_LONG, family=_TEXT, onpromotion=_LONG
    ),
}

SALES_COLUMNS = tuple(_SALES_FIELDS)
