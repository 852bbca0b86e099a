"""Small synthetic input tables for tests, including deliberately malformed rows."""

from __future__ import annotations

import datetime
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesloom.sources import schemas

Rows = Iterable[Sequence]


def day(number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is 2015-01-01."""
    return datetime.date(2015, 1, 1) + datetime.timedelta(days=number - 1)


def _arrow(schema: StructType, rows: Rows) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str | StructType, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow(schema, rows), schema)


def write_file(path: Path, table_name: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow(schemas.SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name in schemas.SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


# Five extracts small enough to clean and join by hand, followed by the expected output.
TINY_TABLES = {
    schemas.SALES: [
        (1, "2015-01-01", 1, "TEA", 1.0, 0),
        (2, "2015-1-2", 1, None, None, 3),
        (2, "2015-1-2", 1, None, None, 3),
        (3, "2015-01-03", 9, "TEA", 4.0, None),
        (4, "2015-01-05", 1, "PIE", 9.0, None),
    ],
    schemas.STORES: [(1, "Alba", "North", "A", 7)],
    schemas.TRANSACTIONS: [
        ("2015-01-02", 1, 5),
        ("2015-1-2", 1, 5),
        ("2015-01-02", 1, 8),
    ],
    schemas.OIL: [("2015-01-02", 10.0), ("2015-01-04", 12.0)],
    schemas.HOLIDAYS: [
        (1, "2015-01-02", "Event", "Local", "Brio", "Fair", False),
        (2, "2015-01-02", "Holiday", "National", "Homeland", "Rest", True),
    ],
}
_ALBA = ("Alba", "North", "A", 7)
_UNLISTED = (None,) * 4
_NO_HOLIDAY = ("Normal", "National", "Ecuador", "Sin feriado", False)
TINY_SALES_CLEAN = [
    (1, day(1), 1, "TEA", 1.0, 0, *_ALBA, 0, 10.0, *_NO_HOLIDAY),
    (
        2,
        day(2),
        1,
        "TEA",
        4.0,
        3,
        *_ALBA,
        8,
        10.0,
        "Event",
        "Local",
        "Brio",
        "Fair",
        False,
    ),
    (3, day(3), 9, "TEA", 4.0, 2, *_UNLISTED, 0, 11.0, *_NO_HOLIDAY),
    (4, day(5), 1, "PIE", 9.0, 2, *_ALBA, 0, 12.0, *_NO_HOLIDAY),
]

_BAD_DATES = [
    None,
    "",
    "2015-02-30",
    "07/03/2015",
    "2015/3/7",
    "7.3.2015",
    "2015-03-07 00:00:00",
]
_FAMILIES = ["TEA", "tea", "TEA ", 'PIE 12"', "A,B", "CAFÉ", "CAFÉ", "", None]

EDGE_CASE_LINES = [
    "id,date,store_nbr,family,sales,onpromotion",
    "1,2015-1-2,3,TEA,1.5,0",
    '"2","2015-01-02","3","PIE 12"", large","-1e3",""',
    "+3,junk,-4, padded ,.5,",
    '9223372036854775807,,1,"",,7',
    "9223372036854775808,2015-01-02,1,TEA,1,0",
    "4,2015-01-02,1,TEA,1e999,0",
    "5,2015-01-02,1,TEA,NaN,0",
    "6,2015-01-02,1,TEA,$8.40,0",
    "7,2015-01-02,1,TEA,1d,0",
    "8,2015-01-02,1,TEA,1,2.5",
    " 9,2015-01-02,1,TEA,1,0",
    "10,2015-01-02,,TEA,1,0",
    '11,2015-01-02,1,"TEA,1,0',
    '12,2015-01-02,1,"TEA"x,1,0',
    "13,2015-01-02,1,TEA,1",
    "14,2015-01-02,1,TEA,1,0,",
    "id,date,store_nbr,family,sales,onpromotion",
    "",
    None,
    '"' + 'noise ""and"" ' * 5_000,
]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build all tables with far more nulls, duplicates, ties and unmatched keys than real data."""
    rng = random.Random(7)
    # Sales dates extend past both ends of the oil price range, and some months have no sales.
    days = [day(number) for number in range(-20, 760, 11) if not 200 < number < 270]

    def make_date_string() -> str | None:
        chosen, draw = rng.choice(days), rng.random()
        if draw < 0.08:
            return rng.choice(_BAD_DATES)
        return (
            f"{chosen.year}-{chosen.month}-{chosen.day}"
            if draw < 0.3
            else chosen.isoformat()
        )

    def make_sales_row(number: int) -> tuple:
        amount = rng.choice(
            [None, 0.0, -2.5, 0.1, 0.2, *[round(rng.uniform(0, 900), 5)] * 7]
        )
        store = rng.choice([1, 1, 1, 1, 1, 1, 1, *range(2, 15)])
        promotion = rng.choice([None, 0, 0, 1, 4])
        return (
            number,
            make_date_string(),
            store,
            rng.choice(_FAMILIES),
            amount,
            promotion,
        )

    ids = [*range(-5, 600), 2**40, 2**63 - 1, -(2**63)]
    sales = [make_sales_row(sale_id) for sale_id in ids]
    sales += [
        (700, "2015-01-02", 20, "NEVER KNOWN", None, None),
        (701, "2015-01-02", 21, "REFUNDED", 0.1, 0),
        (702, "2015-01-02", 21, "REFUNDED", 0.2, 0),
        (703, "2015-01-02", 21, "REFUNDED", -0.3, 0),
        (704, "2015-02-04", 21, "REFUNDED", 5.0, 2),
    ]
    sales += rng.choices(sales, k=80) + [sales[10]] * 300
    stores = [
        (
            store_nbr,
            rng.choice(["Alba", "Brio", "Cora", None]),
            rng.choice(["North", "South", None]),
            rng.choice(["A", "B", None]),
            rng.choice([1, 2, None]),
        )
        for store_nbr in [*range(1, 12), 99]
    ]
    transactions = [
        (make_date_string(), rng.randint(1, 12), rng.choice([None, 0, *range(1, 9)]))
        for _ in range(700)
    ]
    oil_prices = [
        (
            day(number).isoformat(),
            rng.choice([None, *[round(rng.uniform(30, 90), 2)] * 4]),
        )
        for number in rng.choices(range(10, 700), k=200)
    ]
    oil_prices += [
        (day(1).isoformat(), None),
        (day(720).isoformat(), None),
        (None, 500.0),
        ("?", 1.0),
    ]
    events = [
        (
            make_date_string(),
            rng.choice(["Holiday", "Holiday", "Transfer", "Event", None]),
            rng.choice(["National", "Regional", "Local", None]),
            rng.choice(["Alba", "North", "Homeland", None]),
            rng.choice(['Day of "Rest", observed', "Line\nbreak", "é" * 1_500, None]),
            rng.choice([True, False, None]),
        )
        for _ in range(70)
    ]
    events += [
        *events[:5],
        (day(3).isoformat(), "Holiday", "National", "Homeland", "Eve", False),
    ]
    base_timestamp = datetime.datetime(2016, 1, 30, 12)
    updates = [
        (
            update_id,
            base_timestamp + datetime.timedelta(hours=12 * rng.randint(0, 5)),
            *make_sales_row(rng.choice([*range(30), *range(900, 910)])),
        )
        for update_id in range(120)
    ]
    lines = [
        ("a.csv", line_no, line) for line_no, line in enumerate(EDGE_CASE_LINES, 1)
    ]
    lines += [
        ("header_only.csv", 1, EDGE_CASE_LINES[0]),
        ("typed.csv", 1, EDGE_CASE_LINES[0]),
        ("typed.csv", 2, "1,2015-01-01,2,TRUE,3,"),
        ("typed.csv", 3, '2,2015-01-02,2.5,"false",4e2,'),
    ]
    requests = [(*row[:4], row[5]) for row in map(make_sales_row, range(5_000, 5_200))]
    requests.append((6_000, "9999-12-31", 404, "UNHEARD OF", 2**62))
    return {
        schemas.SALES: sales,
        schemas.STORES: stores + stores[:3],
        schemas.TRANSACTIONS: transactions + transactions[:40],
        schemas.OIL: oil_prices + oil_prices[:10],
        schemas.HOLIDAYS: [
            (line_no, *event) for line_no, event in enumerate(events, 1)
        ][::-1],
        schemas.UPDATES: updates + rng.choices(updates, k=30),
        schemas.UPLOADED_LINES: [
            (line_id, *line) for line_id, line in enumerate(lines)
        ],
        schemas.FORECAST_REQUESTS: requests + requests[:5],
    }


def all_null_tables() -> dict[str, list[tuple]]:
    """Return the edge-case tables with every nullable column set to null."""
    required = {
        "id",
        "store_nbr",
        "line_no",
        "update_id",
        "received_at",
        "line_id",
        "file_name",
    }

    def nullify_row(table_name: str, row: tuple) -> tuple:
        columns = schemas.SCHEMAS[table_name].names
        return tuple(
            value if column in required else None for column, value in zip(columns, row)
        )

    return {
        name: [nullify_row(name, row) for row in rows]
        for name, rows in edge_case_tables().items()
    }
