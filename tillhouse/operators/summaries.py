"""Grouped aggregates that can be updated incrementally instead of recomputed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from tillhouse.operators.changes import CHANGE, DELETE, INSERT, UPDATE
from tillhouse.operators.columns import alias_columns
from tillhouse.operators.joins import null_safe_join


@dataclass(frozen=True)
class Summary:
    """An aggregate with one row per key, holding exact additive totals and the published measures derived from them.

    Names of totals start with an underscore, which hides them from readers of a stored table. The input row
    count, `_rows`, is always included; `totals` may override how it is computed.
    """

    name: str
    keys: tuple[str, ...]
    totals: Callable[[], dict[str, Column]]
    measures: Callable[[], dict[str, Column]]

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the summary of `df`, including its totals."""
        return self._totals_of(df).withColumns(self.measures())

    def changes(
        self, stored: DataFrame, added: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Return the changes to a `stored` summary from added and removed input rows, with their type in `CHANGE`.

        Groups with unchanged totals are omitted; groups with no remaining rows are marked for deletion.
        """
        delta = self._totals_of(added)
        total_cols = [name for name in delta.columns if name not in self.keys]
        if removed is not None:
            delta = delta.unionByName(
                self._totals_of(removed).withColumns(
                    {name: -col(name) for name in total_cols}
                )
            )
        delta = (
            delta.groupBy(*self.keys)
            .agg(
                struct(*(F.sum(name).alias(name) for name in total_cols)).alias(
                    "_shift"
                )
            )
            .filter(" OR ".join(f"_shift.{name} <> 0" for name in total_cols))
        )
        dtypes = dict(stored.dtypes)
        change_type = (
            when(col("_rows").isNull(), INSERT)
            .when(col("_rows") + col("_shift._rows") == 0, DELETE)
            .otherwise(UPDATE)
        )
        totals = {
            name: (zeroifnull(name) + zeroifnull(f"_shift.{name}")).cast(dtypes[name])
            for name in total_cols
        }
        joined = null_safe_join(
            delta, stored.select(*self.keys, *total_cols), self.keys, "left"
        )
        return joined.select(
            *self.keys, *alias_columns(totals), change_type.alias(CHANGE)
        ).withColumns(self.measures())

    def _totals_of(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *alias_columns({"_rows": count("*")} | self.totals())
        )
