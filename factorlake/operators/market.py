"""Quartiles of all multiples of a market over long trailing windows.

A window of five years holds the multiples of every company on every day, millions of
values in a large market.  So each day is summed up first: its sorted multiples are cut
into runs of equal length, and the last value of a run stands for all of it.  Summaries of
days add up to one of a window, whose ranks are off by less than one run for each day.
Their size depends on the permitted error and not on the number of companies, and a long
history is spread over tasks that each hold two windows of days at most.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake import specs

# The kernel travels to the executors by value, so they need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP = ["Market", "item_cd"]
BANDS_SCHEMA = "Market string, item_cd int, date date, value_q float, window_values long, current float, band float"

#: Distinct values that are counted together, so that a rank is found without passing over all of them.
BLOCK = 512


def daily_summaries(multiples: DataFrame, quantiles: Sequence[float], runs: int) -> DataFrame:
    """Each day's multiples as at most `runs` weighted values (Market, item_cd, date, n, current, points, weights).

    `current` holds the day's exact nearest-rank quantiles.
    """
    day = Window.partitionBy(*GROUP, "date")
    ranked = multiples.select(*GROUP, "date", "multiple", F.row_number().over(day.orderBy("multiple")).alias("place"),
                              F.count("*").over(day).alias("n"))
    length = F.ceil(F.col("n") / runs)
    weight = (F.col("place") - 1) % length + 1
    point = F.when((weight == length) | (F.col("place") == F.col("n")), F.struct("multiple", weight.alias("weight")))
    own = [F.max(F.when(F.col("place") == F.bround(F.lit(q) * (F.col("n") - 1)) + 1, F.col("multiple"))) for q in quantiles]
    days = ranked.groupBy(*GROUP, "date").agg(F.max("n").alias("n"), F.array(*own).alias("current"), F.collect_list(point).alias("points"))
    return days.select(*GROUP, "date", "n", "current", F.col("points.multiple").alias("points"), F.col("points.weight").alias("weights"))


def window_bands(days: pd.DataFrame, quantiles: Sequence[float], window: int, min_days: int) -> pd.DataFrame:
    """Quantiles of the trailing window of each day of one stretch; earlier days only fill the windows."""
    days = days.sort_values("day", ignore_index=True)
    levels, places = np.unique(np.concatenate(days["points"].to_list()), return_inverse=True)
    weights = np.concatenate(days["weights"].to_list()).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(days["points"].map(len))])
    counts = np.zeros((len(levels) // BLOCK + 1, BLOCK), np.int64)
    blocks = np.zeros(len(counts), np.int64)
    q = np.array(quantiles)

    def add(row: int, sign: int) -> None:
        some = slice(bounds[row], bounds[row + 1])
        np.add.at(counts.reshape(-1), places[some], sign * weights[some])
        np.add.at(blocks, places[some] // BLOCK, sign * weights[some])

    numbers, first = days["day"].to_numpy(), days["stretch"].iloc[0] * window
    oldest, found = 0, []
    for row, day in enumerate(numbers):
        add(row, 1)
        if numbers[oldest] <= day - window:
            add(oldest, -1)
            oldest += 1
        if day < max(first, min_days - 1):
            continue
        up_to = np.cumsum(blocks)
        ranks = np.rint(q * (up_to[-1] - 1)).astype(np.int64) + 1
        for k, (rank, block) in enumerate(zip(ranks, np.searchsorted(up_to, ranks))):
            before = up_to[block] - blocks[block]
            level = block * BLOCK + np.searchsorted(np.cumsum(counts[block]), rank - before)
            found.append((days["date"][row], quantiles[k], up_to[-1], days["current"][row][k], levels[level]))
    out = pd.DataFrame(found, columns=["date", "value_q", "window_values", "current", "band"])
    return out.assign(Market=days["Market"].iloc[0], item_cd=days["item_cd"].iloc[0])[
        ["Market", "item_cd", "date", "value_q", "window_values", "current", "band"]]


def market_bands(multiples: DataFrame, companies: DataFrame, quantiles: Sequence[float] = tuple(specs.BAND_QUANTILES),
                 window: int = specs.BAND_WINDOW, min_days: int = specs.BAND_MIN_PERIODS, rank_error: float = 0.01) -> DataFrame:
    """A market's multiples of each day against all its companies' multiples of the last `window` days.

    `multiples` has (cmp_cd, item_cd, date, multiple) and counts where positive;
    `companies` names the Market of each Symbol.  Days are those on which the market
    has a multiple of the item; the first `min_days` - 1 have no rows.  `current` is the
    exact quantile of the day and window_values the exact size of the window.  `band` is
    a value of the window whose rank is off by less than `rank_error` times that size,
    and by nothing where no day has more than 1 / `rank_error` multiples.  Companies
    without a market form one group.
    """
    quantiles = list(quantiles)
    positive = multiples.where("multiple > 0").join(companies.select(F.col("Symbol").alias("cmp_cd"), "Market"), "cmp_cd")
    days = daily_summaries(positive, quantiles, math.ceil(1 / rank_error))
    days = days.withColumn("day", F.row_number().over(Window.partitionBy(*GROUP).orderBy("date")) - 1)
    stretch = F.floor(F.col("day") / window).cast("int")
    # A stretch of days also needs the days before it, which its first windows reach back to.
    spread = days.select("*", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        return window_bands(pdf, quantiles, window, min_days)

    return spread.groupBy(*GROUP, "stretch").applyInPandas(kernel, BANDS_SCHEMA)
