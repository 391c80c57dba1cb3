"""Lazy building blocks shared by the jobs: validation, staging and reconciliation.

A :class:`Reconciliation` wires the landing tables of one folder into the
plans every report starts from. Nothing here runs a Spark job; each property
returns a lazy DataFrame, and the same DataFrame object is handed to every
consumer so Spark can reuse identical exchanges within one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stocktally.contracts import ADJUSTMENTS, INVENTORY, SALES
from stocktally.operators.acceptance import Validated, validate
from stocktally.operators.reconcile import reconcile_rows, reconciliation_columns
from stocktally.operators.staging import staged
from stocktally.sources.landing import Landing, load_landing


class Reconciliation:
    """Validation, staging and reconciliation of one set of landing tables."""

    def __init__(
        self,
        landing: Landing,
        validated: Validated | None = None,
        sales: DataFrame | None = None,
        inventory: DataFrame | None = None,
        adjustments: DataFrame | None = None,
    ):
        """``validated`` and the three staged tables may be given, for example when
        they were already computed or written; otherwise they are derived lazily."""
        self.landing = landing
        given = {
            "validated": validated,
            "sales": sales,
            "inventory": inventory,
            "adjustments": adjustments,
        }
        for name, value in given.items():
            if value is not None:
                self.__dict__[name] = value

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Reconciliation":
        return cls(load_landing(spark, folder))

    @cached_property
    def validated(self) -> Validated:
        return validate(self.landing)

    @property
    def files(self) -> DataFrame:
        return self.validated.files

    @property
    def days(self) -> DataFrame:
        return self.validated.days

    @cached_property
    def sales(self) -> DataFrame:
        return staged(self.validated, SALES)

    @cached_property
    def inventory(self) -> DataFrame:
        return staged(self.validated, INVENTORY)

    @cached_property
    def adjustments(self) -> DataFrame:
        return staged(self.validated, ADJUSTMENTS)

    @cached_property
    def rows(self) -> DataFrame:
        """Reconciliation rows of accepted days with the in_inventory and has_sales flags."""
        return reconcile_rows(self.sales, self.inventory, self.adjustments)

    @property
    def reconciliation(self) -> DataFrame:
        """The published reconciliation: business_date, sku and the fifteen report columns."""
        return self.rows.select(reconciliation_columns())
