"""Lag and rolling mean features for time series."""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from loadcast.columns import LABEL
from loadcast.functions.clock import epoch_hour, is_whole_hour
from loadcast.operators.groups import Groups


@dataclass(frozen=True)
class History:
    """Configuration for the lag and rolling mean features of a series.

    ``lags`` produces the ``lag_<n>h`` columns and ``means`` the ``rolling_<n>h_mean`` columns. A rolling mean ends
    ``shift`` steps before the current row and is null unless every step in its window has a value. With ``by="rows"``
    a step is one row, so gaps make the features look further back than their names suggest. With ``by="hours"`` a step
    is one elapsed hour, and only rows on the hour are kept.
    """

    lags: tuple[int, ...] = (24, 48, 168)
    means: tuple[int, ...] = (24, 168)
    shift: int = 1
    by: Literal["rows", "hours"] = "rows"
    column: str = LABEL
    prefix: str = ""

    @property
    def lag_columns(self) -> dict[str, int]:
        return {f"{self.prefix}lag_{steps}h": steps for steps in self.lags}

    @property
    def mean_columns(self) -> dict[str, int]:
        return {f"{self.prefix}rolling_{size}h_mean": size for size in self.means}

    @property
    def reach(self) -> int:
        """The maximum lookback in steps, which is also the number of later rows a reading can affect."""
        return max([*self.lags, *(size + self.shift - 1 for size in self.means)])

    def add_to(self, df: DataFrame, series: Groups) -> DataFrame:
        """Add the features to a DataFrame with one row per series and ``period``."""
        if self.by == "rows":
            return series.sliding(df, ["period"], self.over, self.reach)
        hourly = df.filter(is_whole_hour("period")).withColumn(
            "_hour", epoch_hour("period")
        )
        return series.sliding(hourly, ["_hour"], self.over, self.reach).drop("_hour")

    def over(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the features using the given window specification.

        Spark recomputes a sliding window sum for every row. To limit that cost, only a block the size of the windows'
        GCD (a day) is summed directly, and longer means combine block sums: 31 additions per row instead of 192.
        Differencing a cumulative sum would be cheaper, but one large spike would reduce the precision of every later
        mean.
        """
        value = col(self.column)
        columns = {
            name: self._earlier(value, steps, window)
            for name, steps in self.lag_columns.items()
        }
        if not self.means:
            return df.withColumns(columns)

        block_size = math.gcd(*self.means)
        block = (window.rowsBetween if self.by == "rows" else window.rangeBetween)(
            1 - block_size, 0
        )
        columns["_stretch_sum"] = when(
            count(value).over(block) == block_size, F.sum(value).over(block)
        )

        def rolling_mean(size: int) -> Column:
            sums = (
                self._earlier(col("_stretch_sum"), self.shift + i, window)
                for i in range(0, size, block_size)
            )
            return reduce(operator.add, sums) / size

        means = {name: rolling_mean(size) for name, size in self.mean_columns.items()}
        return df.withColumns(columns).withColumns(means).drop("_stretch_sum")

    def _earlier(self, value: Column, steps: int, window: WindowSpec) -> Column:
        if self.by == "rows":
            return lag(value, steps).over(window)
        return F.max(value).over(window.rangeBetween(-steps, -steps))


# Used by the feature table. Its means end one hour before each row, so they are unavailable to a day-ahead forecast.
TABLE_HISTORY = History()
DAY_AHEAD_HISTORY = History(shift=24)
CLOCK_HISTORY = History(by="hours")
