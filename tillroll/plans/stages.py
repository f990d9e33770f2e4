"""The stage chain every report starts from.

``raw`` -> ``deduped`` -> ``described`` -> ``clean``, then two independent
fact sets cut from ``clean``: ``sales`` (product sales with their value,
anonymous lines kept) and ``purchases`` (priced, positive lines of known
customers, with the month index).  All stages are lazy DataFrames; jobs that
reuse a stage many times store it first (see :mod:`tillroll.plans.jobs`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tillroll.operators import cleaning, customers, sales


@dataclass(frozen=True)
class Stages:
    raw: DataFrame

    @cached_property
    def deduped(self) -> DataFrame:
        return cleaning.deduplicate_lines(self.raw)

    @cached_property
    def described(self) -> DataFrame:
        return cleaning.drop_blank_descriptions(self.deduped)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.drop_unclear_descriptions(self.described)

    @cached_property
    def sales(self) -> DataFrame:
        return sales.sales_lines(self.clean)

    @cached_property
    def purchases(self) -> DataFrame:
        return customers.purchase_lines(self.clean)


@dataclass(frozen=True)
class StoredStages:
    """The later stages read from stored tables, for many reports in a row."""

    clean: DataFrame
    sales: DataFrame
    purchases: DataFrame
