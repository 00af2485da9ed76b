"""Shared loading for the named jobs: raw tables, typed layer."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.conform import conform_accounts, conform_customers, conform_transactions
from ledgerlens.sources.bronze import BronzeSource

# Run date for recency and age.  The delivered extracts end on 2023-12-31, so
# the first day after them is the default; pass today's date to measure
# against the clock.
DEFAULT_AS_OF = dt.date(2024, 1, 1)


@dataclass
class Layers:
    """Raw and typed views of one folder of extracts, built lazily."""

    spark: SparkSession
    bronze_dir: str
    as_of: dt.date | str = DEFAULT_AS_OF

    @property
    def source(self) -> BronzeSource:
        return BronzeSource(self.bronze_dir)

    def bronze(self, entity: str) -> DataFrame:
        return self.source.read(self.spark, entity)

    @property
    def bronze_accounts(self) -> DataFrame:
        return self.bronze("accounts")

    @property
    def bronze_customers(self) -> DataFrame:
        return self.bronze("customers")

    @property
    def bronze_transactions(self) -> DataFrame:
        return self.bronze("transactions")

    @property
    def accounts(self) -> DataFrame:
        return conform_accounts(self.bronze_accounts)

    @property
    def customers(self) -> DataFrame:
        return conform_customers(self.bronze_customers, self.as_of)

    @property
    def transactions(self) -> DataFrame:
        return conform_transactions(self.bronze_transactions)
