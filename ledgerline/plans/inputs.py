"""Loading the source tables once per job, raw or silver."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleaning, model
from ledgerline.sources.tables import SOURCE_SPECS, read_source


class Sources:
    """Lazy access to the source tables under ``source_dir``.

    ``raw`` keeps input order columns; ``silver`` is typed and deduplicated.
    Plans are lazy, so a table that a job never touches is never read.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._silver: dict[str, DataFrame] = {}

    def raw(self, name: str, ordered: bool = True) -> DataFrame:
        return read_source(self.spark, self.source_dir, name, ordered)

    def typed(self, name: str) -> DataFrame:
        """Every row as sent, in the declared types."""
        return cleaning.conform(self.raw(name, ordered=False), SOURCE_SPECS[name])

    def silver(self, name: str) -> DataFrame:
        if name not in self._silver:
            self._silver[name] = cleaning.silver_table(self.raw(name), name)
        return self._silver[name]

    @cached_property
    def calendar(self) -> DataFrame:
        return model.calendar(self.spark)

    @cached_property
    def items(self) -> DataFrame:
        """Silver order lines with exact cent costs and margins."""
        return model.order_item_cents(self.silver("order_lines"), self.silver("products"))

    @cached_property
    def orders(self) -> DataFrame:
        return self.silver("shop_orders")
