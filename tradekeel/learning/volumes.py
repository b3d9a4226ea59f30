"""Forecast the row count of each venue's daily file."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import date_literal, exprs
from tradekeel.quality.arrivals import with_venue_and_date
from tradekeel.quality.batches import compute_batch_sizes
from tradekeel.scratch import materialize

# Files that differ from the venue median by more than this factor are excluded from its baseline.
OUTLIER_FACTOR = 1.3


def forecast_file_volume(trades: DataFrame, cutoff: date) -> DataFrame:
    """Forecast ``expected_rows`` for files dated ``cutoff`` or later, based on earlier files.

    The forecast is the venue's baseline times a weekday factor shared by all venues. Both rely on
    medians, since the history contains the same drops and spikes the forecast is meant to detect.
    New venues fall back to the median baseline.
    """
    files = with_venue_and_date(materialize(compute_batch_sizes(trades)))
    history = files.filter(f"file_date < {date_literal(cutoff)}")
    weekday_factor = f"array({', '.join(f'{f}D' for f in _fit_weekday_factors(history))})[weekday(file_date)]"
    baselines = (
        _with_venue_median(
            history.selectExpr("venue", f"rows_loaded / {weekday_factor} AS size")
        )
        .filter(f"size BETWEEN median / {OUTLIER_FACTOR} AND median * {OUTLIER_FACTOR}")
        .groupBy("venue")
        .agg(F.expr("avg(size) AS level"))
    )
    return (
        files.filter(f"file_date >= {date_literal(cutoff)}")
        .join(baselines, "venue", "left")
        .withColumn(
            "typical", baselines.selectExpr("approx_percentile(level, 0.5)").scalar()
        )
        .selectExpr(
            "source_file",
            "rows_loaded",
            f"coalesce(level, typical) * {weekday_factor} AS expected_rows",
        )
    )


def _with_venue_median(files: DataFrame) -> DataFrame:
    """Add each venue's ``median`` size. Window partitions stay small, at one file per day."""
    return files.selectExpr(
        "*", "approx_percentile(size, 0.5) OVER (PARTITION BY venue) AS median"
    )


def _fit_weekday_factors(history: DataFrame) -> list[float]:
    """Estimate seasonality factors for Monday to Sunday, relative to the venue median.

    Factors are shrunk toward 1 when there are few samples.
    """
    weekday_stats = (
        _with_venue_median(history.selectExpr("*", "rows_loaded AS size"))
        .groupBy(F.expr("weekday(file_date)"))
        .agg(
            *exprs(
                "pow(approx_percentile(size / median, 0.5), count(*) / (count(*) + 1))"
            )
        )
    )
    factors = dict(weekday_stats.collect())
    return [factors.get(weekday, 1.0) for weekday in range(7)]
