"""Load query inputs from a folder, cleaned to the level each query needs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.column_types import filter_valid_dates, parse_dates
from salesloom.operators.duplicates import deduplicate_rows
from salesloom.plans.cleaning import clean_cells, clean_extract, daily_prices
from salesloom.plans.lookups import ReferenceData
from salesloom.runtime.concurrency import run_concurrently
from salesloom.sources.catalog import read_table
from salesloom.sources.schemas import HOLIDAYS, OIL, SALES, STORES


@dataclass(frozen=True)
class Inputs:
    """Loader for the raw and cleaned input tables.

    Sales rows with the same id are exact duplicates, and columns are imputed independently.
    Cleaning `id` and a few columns therefore gives the same values as cleaning whole rows.
    """

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def dated(self, name: str) -> DataFrame:
        """Return the rows with a valid date, including duplicates."""
        return filter_valid_dates(self.raw(name))

    def prices(self) -> DataFrame:
        return daily_prices(self.raw(OIL))

    def circumstances(self) -> ReferenceData:
        return ReferenceData(self.raw(STORES), self.prices(), self.dated(HOLIDAYS))

    def clean(self, name: str) -> DataFrame:
        return clean_extract(name, self.raw(name))

    def clean_cells(self, *keys: str) -> DataFrame:
        """Pre-aggregate the cleaned sales by `keys`, whose combined cardinality should be low."""
        return clean_cells(self.raw(SALES), keys)

    def clean_cells_and(self, name: str, *keys: str) -> list[DataFrame]:
        """Return `clean_cells(*keys)` and the cleaned extract `name`."""
        return run_concurrently(
            lambda: self.clean_cells(*keys), lambda: self.clean(name)
        )

    def clean_sales(self, *columns: str) -> DataFrame:
        """Return `id` and the given sales columns, deduplicated and with nulls imputed."""
        return clean_extract(SALES, self.raw(SALES).select("id", *columns))

    def clean_sales_and(self, name: str, *columns: str) -> list[DataFrame]:
        """Return `clean_sales(*columns)` and the cleaned extract `name`."""
        return run_concurrently(
            lambda: self.clean_sales(*columns), lambda: self.clean(name)
        )

    def known_sales(
        self, *required: str, optional: Sequence[str] = (), reused: bool = False
    ) -> DataFrame:
        """Return deduplicated sales with no nulls in the `required` columns, without imputing."""
        raw_sales = self.raw(SALES).select("id", *required, *optional)
        sales = deduplicate_rows(raw_sales, key="id", reused=reused)
        sales = filter_valid_dates(sales) if "date" in required else parse_dates(sales)
        return sales.dropna(subset=required) if required else sales
