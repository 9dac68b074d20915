"""KPI goals set by management."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Goal:
    """An inclusive threshold for a ratio: a minimum by default, or a maximum if ``is_upper_limit`` is set."""

    limit: float
    is_upper_limit: bool = False

    def is_met_by(self, ratio: Column) -> Column:
        return (
            ratio <= lit(self.limit)
            if self.is_upper_limit
            else ratio >= lit(self.limit)
        )

    def assess(self, df: DataFrame, ratio: Column) -> DataFrame:
        """Add ``ratio`` and ``goal_met`` columns. ``goal_met`` is null when the ratio is null."""
        return df.withColumns({"ratio": ratio, "goal_met": self.is_met_by(ratio)})


# Minimum or maximum acceptable monthly ratio for each KPI.
GOALS = {
    "sales_achievement": Goal(1.0),
    "sales_conversion": Goal(0.7),
    "vendor_on_time": Goal(0.9),
    "budget_adherence": Goal(0.9, is_upper_limit=True),
    "slow_moving_share": Goal(0.25, is_upper_limit=True),
}
