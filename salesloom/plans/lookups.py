"""Lookup joins that enrich sales with store attributes, transaction counts, oil prices and holidays.

Every lookup is first deduplicated on its join key to prevent fan-out. Dates must be parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from salesloom.operators.duplicates import first_per_key
from salesloom.operators.joins import flag_event_dates, lookup, lookup_by_date
from salesloom.sources.schemas import FILE_ORDER, HOLIDAYS, OIL, STORES, TRANSACTIONS

STORE_DAY = ("store_nbr", "date")
STORE_DAY_NUMBER = "_store_day"
JOIN_KEYS = {
    STORES: ("store_nbr",),
    TRANSACTIONS: STORE_DAY,
    OIL: ("date",),
    HOLIDAYS: ("date",),
}


def listed_stores(stores: DataFrame) -> DataFrame:
    """Deduplicate stores on `store_nbr` and rename `type` to `store_type`."""
    deduplicated = first_per_key(stores, ["store_nbr"], order=stores.columns)
    return deduplicated.withColumnRenamed("type", "store_type")


def with_store(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `city, state, store_type, cluster`, which are null for an unmatched store."""
    return lookup(rows, listed_stores(stores), ["store_nbr"])


def with_store_day_number(rows: DataFrame) -> DataFrame:
    """Add an integer surrogate key for the store and date, used to find candidate duplicates."""
    epoch_day = "bigint(coalesce(unix_date(date), 0))"
    return rows.withColumn(
        STORE_DAY_NUMBER, expr(f"shiftleft({epoch_day}, 32) ^ store_nbr")
    )


def store_day_counts(transactions: DataFrame) -> DataFrame:
    """Return the maximum transaction count per store and day."""
    return transactions.groupBy(*STORE_DAY).agg(
        F.max("transactions").alias("transactions")
    )


def with_transactions(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `transactions` from the output of `store_day_counts`, defaulting to 0 when missing."""
    # A sort-merge join sorts by its keys. Putting date first helps run-length encode per-date columns.
    joined = lookup(rows, counts, ["date", "store_nbr"])
    return joined.withColumn("transactions", zeroifnull("transactions"))


def daily_quotes(oil: DataFrame) -> DataFrame:
    """Return the maximum oil price per quoted date."""
    return oil.groupBy("date").agg(F.max("dcoilwtico").alias("dcoilwtico"))


def price_with_edge_fill(prices: DataFrame) -> Column:
    """Return `dcoilwtico`, using the first or last price for dates before or after the daily series."""
    first_day, first_price, last_price = prices.selectExpr(
        "unix_date(min(date))", "min_by(dcoilwtico, date)", "max_by(dcoilwtico, date)"
    ).first()
    is_before_start = unix_date("date") < lit(first_day)
    return coalesce(
        "dcoilwtico",
        when(is_before_start, first_price).when(~is_before_start, last_price),
    )


def with_oil_price(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `dcoilwtico` from the daily price series, using the nearest price for out-of-range dates."""
    return lookup_by_date(rows, prices).withColumn(
        "dcoilwtico", price_with_edge_fill(prices)
    )


def first_holidays(holidays: DataFrame) -> DataFrame:
    """Return the first holiday row per date in file order, regardless of locale."""
    deduplicated = first_per_key(holidays, ["date"], order=[FILE_ORDER]).drop(
        FILE_ORDER
    )
    return deduplicated.withColumnRenamed("type", "holiday_type")


LOOKUP_DEDUPLICATORS = {
    STORES: listed_stores,
    TRANSACTIONS: store_day_counts,
    OIL: daily_quotes,
    HOLIDAYS: first_holidays,
}


def national_holidays(holidays: DataFrame) -> DataFrame:
    """Return national holidays on their official date, even if transferred to another day."""
    return holidays.filter((col("type") == "Holiday") & (col("locale") == "National"))


def with_holiday_flag(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `is_holiday`: whether the date is a national holiday.

    The flag comes from the holiday table and not from the holiday columns of the joined table,
    where a local event can mask a national holiday on the same date.
    """
    return flag_event_dates(rows, national_holidays(holidays), "is_holiday")


def with_day_off_flag(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `is_day_off`: whether a holiday was observed on that date in the row's `state` and `city`."""
    not_transferred = ~coalesce("transferred", lit(False))
    observed_holidays = holidays.filter(
        (col("type") == "Transfer") | ((col("type") == "Holiday") & not_transferred)
    )
    flagged = flag_event_dates(
        rows, observed_holidays.filter(col("locale") == "National"), "is_day_off"
    )
    for locale, location_column in (("Regional", "state"), ("Local", "city")):
        locale_holidays = (
            observed_holidays.filter(col("locale") == locale)
            .select(
                "date",
                col("locale_name").alias(location_column),
                lit(True).alias("_applies"),
            )
            .distinct()
        )
        flagged = (
            lookup(flagged, locale_holidays, ["date", location_column])
            .withColumn("is_day_off", col("is_day_off") | isnotnull("_applies"))
            .drop("_applies")
        )
    return flagged


@dataclass(frozen=True)
class ReferenceData:
    """Store, oil price and holiday lookup tables, independent of sales. Dates must be parsed."""

    stores: DataFrame
    prices: DataFrame
    holidays: DataFrame

    def of_days(self, rows: DataFrame) -> DataFrame:
        """Add `dcoilwtico` and `is_holiday`."""
        return with_holiday_flag(with_oil_price(rows, self.prices), self.holidays)
