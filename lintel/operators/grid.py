"""Time series gap filling: give every series a row for each period present in any series."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.functions.columns import typed_lit
from lintel.operators.trailing import series_window, with_rolling_period_totals


@dataclass(frozen=True)
class PeriodGrid:
    """A sorted array of distinct periods, bounded in size by the number of calendar periods.

    A row's ``slot`` is the 1-based index of its period in that array. Offsets measured in slots
    skip periods that are absent from every series.
    """

    periods: Column

    @classmethod
    def of(cls, rows: DataFrame) -> PeriodGrid:
        """Build one grid for a whole table. This rescans ``rows``, so pass them pre-shuffle."""
        periods_df = rows.select("period").distinct()
        return cls(periods_df.agg(F.sort_array(F.collect_list("period"))).scalar())

    @classmethod
    def listing(cls, periods: Iterable[int]) -> PeriodGrid:
        """Build a grid from a known collection of distinct periods."""
        return cls(typed_lit(sorted(periods), "array<int>"))

    @classmethod
    def within(cls, *keys: str) -> PeriodGrid:
        """Build a separate grid for each group of bounded size, such as one service response."""
        return cls(
            F.sort_array(F.collect_set("period").over(Window.partitionBy(*keys)))
        )

    def period_at(self, slot: Column) -> Column:
        """Return the period at the given slot."""
        return F.try_element_at(self.periods, slot)

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's ``slot``."""
        slot = F.array_position(self.periods, F.col("period"))
        return df.withColumn("slot", slot.cast("int"))

    def densify(
        self,
        df: DataFrame,
        series_keys: Sequence[str],
        counts: Mapping[str, str] | None = None,
        window_size: int = 1,
    ) -> DataFrame:
        """Add the missing rows of each series, with null values and ``observed`` set to false.

        ``df`` must have one row per series and period, and is not re-sorted if already in that
        order. Keys are compared null-safely. ``counts`` (output column: input column) adds rolling
        non-null counts over the last ``window_size`` rows to every row, including added ones.
        """
        return self._fill(self.place(df), series_keys, "period", counts, window_size)

    def densify_with_totals(
        self,
        df: DataFrame,
        series_keys: Sequence[str],
        totals: Mapping[str, str],
        window_size: int,
    ) -> DataFrame:
        """Densify and add rolling ``totals``, null unless all ``window_size`` rows have values.

        Added rows never have a total, so totals are computed first. This processes fewer rows and
        reuses the sort that gap filling needs anyway.
        """
        totals_df = with_rolling_period_totals(
            self.place(df), series_keys, totals, window_size, "slot"
        )
        return self._fill(totals_df, series_keys, "slot")

    def _fill(
        self,
        slotted_df: DataFrame,
        series_keys: Sequence[str],
        order_col: str,
        counts: Mapping[str, str] | None = None,
        window_size: int = 1,
    ) -> DataFrame:
        """Explode each row over the gap after it, and a series' first row over any leading gap."""
        window, counts = series_window(series_keys, order_col), counts or {}
        value_cols = [
            name
            for name in slotted_df.columns
            if name not in (*series_keys, "period", "slot")
        ]
        # Carry recent non-null slots along, since a window over the added rows would need a sort.
        lagged_slots = {
            f"_{name}_{offset}": F.lag(
                F.when(F.isnotnull(input_col), F.col("slot")), offset
            ).over(window)
            for name, input_col in counts.items()
            for offset in range(window_size)
        }
        spans_df = slotted_df.withColumns(
            {
                "_before": F.lag("slot").over(window),
                "_after": F.lead("slot").over(window),
                **lagged_slots,
            }
        ).withColumn("_periods", self.periods)
        first_slot = F.when(F.col("_before").isNull(), 1).otherwise(F.col("slot"))
        last_slot = F.coalesce(F.col("_after") - 1, F.size("_periods"))
        covered_periods = F.slice(
            "_periods", first_slot, last_slot - first_slot + 1
        ).alias("_covered")
        is_observed = F.col("_period") == F.col("period")

        def count_non_null(name: str) -> Column:
            slot = F.col("_first") + F.col("_step")
            distances = [
                slot - F.col(f"_{name}_{offset}") for offset in range(window_size)
            ]
            return sum(
                F.when(distance.between(0, window_size - 1), 1).otherwise(0)
                for distance in distances
            )

        return (
            spans_df.select(
                *series_keys,
                "period",
                *value_cols,
                *lagged_slots,
                first_slot.alias("_first"),
                covered_periods,
            )
            .select("*", F.posexplode_outer("_covered").alias("_step", "_period"))
            .select(
                *series_keys,
                F.col("_period").alias("period"),
                *[F.when(is_observed, F.col(name)).alias(name) for name in value_cols],
                is_observed.alias("observed"),
                *[count_non_null(name).alias(name) for name in counts],
            )
        )


def periods_in(rows: DataFrame) -> list[int]:
    """Collect the sorted distinct periods for naming columns. Four-digit years bound the size."""
    return sorted(row.period for row in rows.select("period").distinct().collect())


def interpolate(figures_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return a ``filled_value`` for every calendar period from each series' first to last value.

    Gaps are linearly interpolated between the surrounding values and flagged as ``estimated``.
    """
    window = series_window(series_keys)
    observed_df = figures_df.filter(F.col("obs_value").isNotNull()).withColumns(
        {
            "_run": F.lead("period").over(window) - F.col("period"),
            "_rise": F.lead("obs_value").over(window) - F.col("obs_value"),
        }
    )
    steps = F.sequence(F.lit(0), F.coalesce(F.col("_run") - 1, F.lit(0)))
    step, value = F.col("_step"), F.col("obs_value")
    interpolated = value + F.col("_rise") * step / F.col("_run")
    return observed_df.withColumn("_step", F.explode(steps)).select(
        *series_keys,
        (F.col("period") + step).alias("period"),
        F.when(step > 0, interpolated).otherwise(value).alias("filled_value"),
        (step > 0).alias("estimated"),
    )
