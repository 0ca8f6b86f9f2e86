"""Outlier-trimmed rolling quartile bands of each multiple and the upside they imply.

Catalyst re-aggregates a sliding frame for every row, so a rolling median or
quantile over 1,275 rows would sort the frame once per row.  The bands
therefore run as one Arrow-batched pandas kernel per company, which finds
the wanted places of all windows of a series at once (`window_values`).
A series holds one row per price day of one company, bounded by the
calendar (about 7,500 rows for 29 years) whatever the number of companies,
so no group grows with the data.  The input arrives partitioned by company
from the as-of window, so the grouping adds no shuffle.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake import specs
from factorlake.operators.valuation import NARROW_TYPES_SQL
from factorlake.session import partitions_by_size
from factorlake.sources.tables import MERGE_PRICE_DELIVERIES_SQL

# The kernels travel to the executors by value, so executors need numpy and
# pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES = ["cmp_cd", "item_cd"]


# ---------------------------------------------------------------- pandas kernels

def nearest_rank_index(q: float, n: np.ndarray) -> np.ndarray:
    """Zero-based sorted index q * (n - 1), rounded half to even."""
    return np.rint(q * (n - 1)).astype(np.int64)


def window_values(values: np.ndarray, first: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each row i, the value at sorted place `places[..., i]` (from 0) among rows first[i] to i.

    The rows' ranks are dealt out bit by bit, highest first, zeros before ones.
    Running counts of the zeros tell where each window's part went and how many
    of its values lie below, so all windows take one step a bit.
    """
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.arange(len(values), dtype=np.int32)
    places = places.astype(np.int32)
    low = np.broadcast_to(first.astype(np.int32), places.shape)
    high = np.broadcast_to(np.arange(1, len(values) + 1, dtype=np.int32), places.shape)
    found = np.zeros(places.shape, np.int32)
    zeros = np.zeros(len(values) + 1, np.int32)
    for bit in reversed(range(len(values).bit_length())):
        one = (ranks >> bit & 1).astype(bool)
        np.cumsum(~one, out=zeros[1:])
        low_zeros, high_zeros = zeros.take(low), zeros.take(high)
        below = high_zeros - low_zeros
        upper = places >= below
        places = places - below * upper
        low = np.where(upper, zeros[-1] + low - low_zeros, low_zeros)
        high = np.where(upper, zeros[-1] + high - high_zeros, high_zeros)
        found |= upper.astype(np.int32) << bit
        ranks = np.concatenate([ranks[~one], ranks[one]])
    return values[order[found]]


def window_starts(rows: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First row of the window that ends at each row, and the window's length."""
    last = np.arange(rows)
    first = np.maximum(last - window + 1, 0)
    return first, last - first + 1


def trim_series(multiple: np.ndarray, window: int = specs.BAND_WINDOW,
                factor: float = specs.OUTLIER_FACTOR):
    """Positive multiples and their trailing median; returns (positive mask, kept mask, median).

    The median runs over the last ``window`` positive rows, current row and
    earlier outliers included.
    """
    values = np.asarray(multiple, dtype="float64")
    positive = np.nan_to_num(values, nan=-1.0) > 0
    median = np.full(len(values), np.nan)
    kept = np.zeros(len(values), dtype=bool)
    if positive.any():
        some = values[positive]
        first, size = window_starts(len(some), window)
        med = window_values(some, first, np.stack([(size - 1) // 2, size // 2])).sum(axis=0) / 2
        median[positive] = med
        kept[positive] = some <= factor * med
    return positive, kept, median


def quantile_series(kept_values: np.ndarray, quantiles, window: int, min_periods: int) -> np.ndarray:
    """Nearest-rank quantiles (one row each) of the last ``window`` kept values; NaN below ``min_periods``."""
    values = np.asarray(kept_values, dtype="float64")
    if not len(values):
        return np.empty((len(quantiles), 0))
    first, size = window_starts(len(values), window)
    out = window_values(values, first, np.stack([nearest_rank_index(q, size) for q in quantiles]))
    return np.where(size >= min_periods, out, np.nan)


def band_series(kept_values: np.ndarray, q: float, window: int = specs.BAND_WINDOW,
                min_periods: int = specs.BAND_MIN_PERIODS) -> np.ndarray:
    """Nearest-rank quantile q of the last ``window`` kept values; NaN below ``min_periods``."""
    return quantile_series(kept_values, [q], window, min_periods)[0]


def band_series_bruteforce(kept_values, q, window=specs.BAND_WINDOW, min_periods=specs.BAND_MIN_PERIODS):
    """Brute-force version of :func:`band_series` that sorts every frame."""
    vals = np.asarray(kept_values, dtype="float64")
    out = np.full(len(vals), np.nan)
    for i in range(len(vals)):
        frame = np.sort(vals[max(0, i - window + 1): i + 1])
        if len(frame) >= min_periods:
            out[i] = frame[int(nearest_rank_index(q, np.array([len(frame)]))[0])]
    return out


def upside_values(history: np.ndarray, multiple: np.ndarray) -> np.ndarray:
    """history / multiple in double precision; null inputs, a zero multiple and ratios <= 0 give 0."""
    h = np.asarray(history, dtype="float64")
    m = np.asarray(multiple, dtype="float64")
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = h / m
    bad = ~np.isfinite(ratio) | (ratio <= 0) | np.isnan(h) | np.isnan(m) | (m == 0)
    return np.where(bad, 0.0, ratio)


def series_bands(pdf: pd.DataFrame, quantiles, window, min_periods, factor) -> pd.DataFrame:
    """All bands of one series: one row per input row and quantile, with history and upside."""
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    multiple = pdf["multiple"].to_numpy(dtype="float64", na_value=np.nan)
    _positive, kept, _median = trim_series(multiple, window, factor)
    kept_values = multiple[kept]
    frames = []
    for q in quantiles:
        band = np.full(len(pdf), np.nan)
        band[kept] = band_series(kept_values, q, window, min_periods)
        history = pd.Series(band).ffill().to_numpy()
        history32 = history.astype("float32")
        frames.append(pd.DataFrame({
            "date": pdf["date"].to_numpy(),
            "cmp_cd": pdf["cmp_cd"].to_numpy(),
            "item_cd": pdf["item_cd"].to_numpy(dtype="int32"),
            "history_multiple": np.nan_to_num(history32, nan=0.0).astype("float32"),
            "upside": upside_values(history32, multiple).astype("float32"),
            "value_q": np.float32(q),
            "traded": pdf["traded"].to_numpy(dtype=bool) if "traded" in pdf else True,
        }))
    return pd.concat(frames, ignore_index=True)


# ---------------------------------------------------------------- Spark wrappers

def carried(kept: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """The latest band of each row (one row of ``bands`` per quantile, for the kept rows only)."""
    found = ~np.isnan(bands)
    latest = np.maximum.accumulate(np.where(found, np.arange(1, bands.shape[1] + 1), 0), axis=1)
    known = np.concatenate([np.full((len(bands), 1), np.nan), bands], axis=1)
    filled = np.take_along_axis(known, np.concatenate([np.zeros((len(bands), 1), latest.dtype), latest], axis=1), axis=1)
    return filled[:, np.cumsum(kept)]


def history_columns(multiple: np.ndarray, quantiles, window, min_periods, factor) -> dict[str, np.ndarray]:
    """The band that each row of a series has from the rows up to it, as columns h0, h1, ... (NaN before any)."""
    _positive, kept, _median = trim_series(multiple, window, factor)
    history = carried(kept, quantile_series(multiple[kept], quantiles, window, min_periods)).astype("float32")
    return {f"h{k}": h for k, h in enumerate(history)}


def band_columns(multiple: np.ndarray, quantiles, window, min_periods, factor) -> dict[str, np.ndarray]:
    """One history (0 before any band) and upside column per quantile for a series in date order."""
    out = {}
    for k, history in enumerate(history_columns(multiple, quantiles, window, min_periods, factor).values()):
        out[f"h{k}"] = np.nan_to_num(history, nan=0.0)
        out[f"u{k}"] = upside_values(history, multiple).astype("float32")
    return out


def each_series(company: pd.DataFrame, compute) -> pd.DataFrame:
    """The rows of one company in order of item and day, with the columns that `compute` gives for each item's series.

    `compute` takes a series' multiples.  A column ``kept`` among its results,
    or a column ``traded`` of the rows, tells which rows to return.
    """
    order = np.lexsort((company["day"].to_numpy(), company["item_cd"].to_numpy()))
    items = company["item_cd"].to_numpy()[order]
    multiple = company["multiple"].to_numpy(dtype="float64", na_value=np.nan)[order]
    series = [compute(part) for part in np.split(multiple, np.flatnonzero(np.diff(items)) + 1)]
    out = {c: company[c].to_numpy()[order] for c in company.columns}
    out |= {c: np.concatenate([part[c] for part in series]) for c in series[0]}
    kept = out.pop("kept", out.pop("traded", None))
    return pd.DataFrame(out if kept is None else {c: values[kept.astype(bool)] for c, values in out.items()})


def per_company(multiples: DataFrame, compute, columns: list[str], traded_col: str | None = None) -> DataFrame:
    """Apply `compute` to every series; returns (cmp_cd, item_cd, date, multiple) and the float `columns`.

    Days travel as numbers, which pandas holds without an object for each.
    """
    rows = multiples.select("cmp_cd", F.col("item_cd").cast("int").alias("item_cd"), F.unix_date("date").alias("day"), F.col("multiple").cast("float").alias("multiple"),
                            *([F.coalesce(F.col(traded_col), F.lit(False)).alias("traded")] if traded_col else []))
    schema = "cmp_cd string, item_cd int, day int, multiple float, " + ", ".join(columns)

    def kernel(company: pd.DataFrame) -> pd.DataFrame:
        return each_series(company, compute)

    return rows.groupBy("cmp_cd").applyInPandas(kernel, schema).withColumn("date", F.date_from_unix_date("day"))


def series_bands_wide(pdf: pd.DataFrame, quantiles, window, min_periods, factor) -> pd.DataFrame:
    """All bands of one series, one row per input row with one history and upside column per quantile.

    Rows whose ``traded`` flag is false are dropped after the bands are
    computed (they still count in the frames and carry bands forward).
    """
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    multiple = pdf["multiple"].to_numpy(dtype="float64", na_value=np.nan)
    out = {"date": pdf["date"].to_numpy(), "cmp_cd": pdf["cmp_cd"].to_numpy(),
           "item_cd": pdf["item_cd"].to_numpy(dtype="int32"), **band_columns(multiple, quantiles, window, min_periods, factor)}
    wide = pd.DataFrame(out)
    if "traded" in pdf:
        wide = wide[pdf["traded"].to_numpy(dtype=bool)]
    return wide


def daily_bands(multiples: DataFrame, quantiles=tuple(specs.BAND_QUANTILES),
                window: int = specs.BAND_WINDOW, min_periods: int = specs.BAND_MIN_PERIODS,
                factor: float = specs.OUTLIER_FACTOR, traded_col: str | None = None) -> DataFrame:
    """Trim, band, carry and divide for every series in one pass.

    Returns one row per day, (date, cmp_cd, item_cd, h0, u0, h1, u1, ...), with
    the history and upside of each quantile.  With ``traded_col`` only rows
    where that flag is true are returned; the others still take part in every
    frame.
    """
    qs, w, mp, fac = list(quantiles), window, min_periods, factor
    figures = [f"{c}{k}" for k in range(len(qs)) for c in "hu"]
    wide = per_company(multiples, lambda m: band_columns(m, qs, w, mp, fac), [f"{c} float" for c in figures], traded_col)
    return wide.select("date", "cmp_cd", "item_cd", *figures)


def by_quantile(days: DataFrame, quantiles=tuple(specs.BAND_QUANTILES)) -> DataFrame:
    """One row per day and quantile from `daily_bands`: (date, cmp_cd, item_cd, history_multiple, upside, value_q)."""
    per_q = F.array(*[F.struct(F.col(f"h{k}").alias("history_multiple"), F.col(f"u{k}").alias("upside"),
                               F.lit(q).cast("float").alias("value_q")) for k, q in enumerate(quantiles)])
    return days.select("date", "cmp_cd", "item_cd", F.inline(per_q))


def build_bands(multiples: DataFrame, quantiles=tuple(specs.BAND_QUANTILES),
                window: int = specs.BAND_WINDOW, min_periods: int = specs.BAND_MIN_PERIODS,
                factor: float = specs.OUTLIER_FACTOR, traded_col: str | None = None) -> DataFrame:
    """The bands of `daily_bands` with one row per quantile."""
    return by_quantile(daily_bands(multiples, quantiles, window, min_periods, factor, traded_col), quantiles)


def trim_outliers(multiples: DataFrame, window: int = specs.BAND_WINDOW,
                  factor: float = specs.OUTLIER_FACTOR) -> DataFrame:
    """Positive multiples at most ``factor`` times their trailing median, with that median."""
    w, fac = window, factor

    def compute(multiple: np.ndarray) -> dict[str, np.ndarray]:
        _positive, kept, median = trim_series(multiple, w, fac)
        return {"kept": kept, "trailing_median": median}

    return per_company(multiples, compute, ["trailing_median double"]).select(
        "cmp_cd", "item_cd", "date", "multiple", "trailing_median")


TRIM_OUTLIERS_SQL = f"""
WITH positive AS (
  SELECT cmp_cd, item_cd, date, multiple FROM ({NARROW_TYPES_SQL}) WHERE multiple > 0
),
medians AS (
  SELECT *, median(CAST(multiple AS DOUBLE)) OVER (
           PARTITION BY cmp_cd, item_cd ORDER BY date ROWS BETWEEN 1274 PRECEDING AND CURRENT ROW) AS trailing_median
  FROM positive
)
SELECT cmp_cd, item_cd, date, multiple, trailing_median FROM medians WHERE multiple <= 3 * trailing_median
"""

ROLLING_QUANTILE_BANDS_SQL = f"""
WITH frames AS (
  SELECT cmp_cd, item_cd, date,
         list_sort(list(CAST(multiple AS DOUBLE)) OVER (
           PARTITION BY cmp_cd, item_cd ORDER BY date ROWS BETWEEN 1274 PRECEDING AND CURRENT ROW)) AS frame
  FROM ({TRIM_OUTLIERS_SQL})
),
quantiles AS (SELECT unnest([0.25, 0.5, 0.75]) AS q)
SELECT cmp_cd, item_cd, date, CAST(q AS FLOAT) AS value_q,
       CASE WHEN len(frame) >= 255
            THEN CAST(frame[CAST(round_even(q * (len(frame) - 1), 0) AS INTEGER) + 1] AS FLOAT) END AS band
FROM frames CROSS JOIN quantiles
"""


def rolling_quantile_bands(multiples: DataFrame, quantiles=tuple(specs.BAND_QUANTILES),
                           window: int = specs.BAND_WINDOW, min_periods: int = specs.BAND_MIN_PERIODS,
                           factor: float = specs.OUTLIER_FACTOR) -> DataFrame:
    """Per kept row and quantile, the nearest-rank band of the last ``window`` kept rows."""
    qs, w, mp, fac = list(quantiles), window, min_periods, factor

    def compute(multiple: np.ndarray) -> dict[str, np.ndarray]:
        _positive, kept, _median = trim_series(multiple, w, fac)
        out = {"kept": kept}
        for k, band in enumerate(quantile_series(multiple[kept], qs, w, mp)):
            out[f"b{k}"] = np.full(len(multiple), np.nan, "float32")
            out[f"b{k}"][kept] = band
        return out

    wide = per_company(multiples, compute, [f"b{k} float" for k in range(len(qs))])
    return wide.select("cmp_cd", "item_cd", "date", F.inline(F.array(*[
        F.struct(F.lit(q).cast("float").alias("value_q"), F.col(f"b{k}").alias("band")) for k, q in enumerate(qs)])))


def attach_bands(multiples: DataFrame, quantiles=tuple(specs.BAND_QUANTILES),
                 window: int = specs.BAND_WINDOW, min_periods: int = specs.BAND_MIN_PERIODS,
                 factor: float = specs.OUTLIER_FACTOR) -> DataFrame:
    """Every multiples row with the most recent band, outlier rows included (null before any band)."""
    qs, w, mp, fac = list(quantiles), window, min_periods, factor
    wide = per_company(multiples, lambda m: history_columns(m, qs, w, mp, fac), [f"h{k} float" for k in range(len(qs))])
    per_q = F.array(*[F.struct(F.lit(q).cast("float").alias("value_q"), F.col("multiple"), F.col(f"h{k}").alias("history_multiple"))
                      for k, q in enumerate(qs)])
    return wide.select("cmp_cd", "item_cd", "date", F.inline(per_q))


ATTACH_BANDS_SQL = f"""
WITH multiples AS ({NARROW_TYPES_SQL}),
bands AS (SELECT * FROM ({ROLLING_QUANTILE_BANDS_SQL}) WHERE band IS NOT NULL),
rows AS (
  SELECT m.cmp_cd, m.item_cd, m.date, CAST(q AS FLOAT) AS value_q, m.multiple
  FROM multiples m CROSS JOIN (SELECT unnest([0.25, 0.5, 0.75]) AS q)
)
SELECT r.cmp_cd, r.item_cd, r.date, r.value_q, r.multiple, b.band AS history_multiple
FROM rows r ASOF LEFT JOIN bands b
  ON r.cmp_cd = b.cmp_cd AND r.item_cd = b.item_cd AND r.value_q = b.value_q AND r.date >= b.date
"""


def upside_ratio(attached: DataFrame) -> DataFrame:
    """upside = history_multiple / multiple as a 32-bit float; 0 where undefined or not positive.

    A missing band is stored as history 0.  For dividend yield a higher yield
    scores lower: the formula is the same for every item.
    """
    h, m = F.col("history_multiple").cast("double"), F.col("multiple").cast("double")
    ratio = F.try_divide(h, m)
    upside = F.when(h.isNull() | m.isNull() | (m == 0) | ratio.isNull() | (ratio <= 0), F.lit(0.0)) \
        .otherwise(ratio)
    return attached.select(
        "cmp_cd", "item_cd", "date", "value_q",
        F.coalesce(F.col("history_multiple"), F.lit(0.0).cast("float")).cast("float").alias("history_multiple"),
        upside.cast("float").alias("upside"))


UPSIDE_RATIO_SQL = f"""
SELECT cmp_cd, item_cd, date, value_q, coalesce(history_multiple, CAST(0 AS FLOAT)) AS history_multiple,
       CAST(CASE WHEN multiple <> 0 AND CAST(history_multiple AS DOUBLE) / multiple > 0
                 THEN CAST(history_multiple AS DOUBLE) / multiple ELSE 0.0 END AS FLOAT) AS upside
FROM ({ATTACH_BANDS_SQL})
"""


def restrict_to_trading_days(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Keep rows whose (cmp_cd, date) has a reported (non-null) market cap in the merged prices."""
    reported = (prices.filter(F.col("market_cap").isNotNull())
                .select("cmp_cd", F.col("trade_date").alias("date")))
    n = partitions_by_size(prices)
    by_day = lambda df: df.repartition(n, "cmp_cd", "date")
    return by_day(rows).join(by_day(reported), ["cmp_cd", "date"], "left_semi").select(*rows.columns)


RESTRICT_TO_TRADING_DAYS_SQL = f"""
SELECT u.* FROM ({UPSIDE_RATIO_SQL}) u
WHERE EXISTS (SELECT 1 FROM ({MERGE_PRICE_DELIVERIES_SQL}) p
              WHERE p.cmp_cd = u.cmp_cd AND p.trade_date = u.date AND p.market_cap IS NOT NULL)
"""


def native_bands(multiples: DataFrame, quantiles=tuple(specs.BAND_QUANTILES), window: int = specs.BAND_WINDOW,
                 min_periods: int = specs.BAND_MIN_PERIODS, factor: float = specs.OUTLIER_FACTOR) -> DataFrame:
    """The rolling bands as plain Spark window frames, the cross-check of the pandas kernel.

    Same rows and values as :func:`rolling_quantile_bands`.  Every frame is
    re-aggregated per row (Catalyst does not slide a median or a sorted
    list), so this form costs O(n * window) and serves for checking only.
    """
    series = Window.partitionBy(*SERIES).orderBy("date")
    positive = multiples.filter(F.col("multiple") > 0).select(*SERIES, "date", "multiple")
    median = F.percentile(F.col("multiple").cast("double"), F.lit(0.5)).over(series.rowsBetween(-(window - 1), 0))
    kept = positive.withColumn("_median", median).filter(F.col("multiple") <= F.lit(factor) * F.col("_median"))
    frame = F.sort_array(F.collect_list(F.col("multiple").cast("double")).over(series.rowsBetween(-(window - 1), 0)))
    with_frame = kept.select(*SERIES, "date", frame.alias("_frame"))
    n = F.size("_frame")
    per_q = F.array(*[F.struct(F.lit(q).cast("float").alias("value_q"),
                               F.when(n >= min_periods,
                                      F.element_at("_frame", (F.bround(F.lit(q) * (n - 1), 0) + 1).cast("int")))
                               .cast("float").alias("band")) for q in quantiles])
    return with_frame.select(*SERIES, "date", F.inline(per_q))
