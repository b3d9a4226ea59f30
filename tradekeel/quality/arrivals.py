"""Detect missing venue files and late-arriving trades.

Window functions here run over one row per calendar day, regardless of trade volume.
"""

from pyspark.sql import DataFrame

from tradekeel.functions.literals import exprs
from tradekeel.functions.parsing import file_date, file_venue
from tradekeel.scratch import checkpoint


def with_venue_and_date(files: DataFrame) -> DataFrame:
    """Keep files named ``trades_DATE_VENUE.csv`` and add their ``venue`` and ``file_date``."""
    return files.selectExpr(
        "*",
        f"{file_venue('source_file')} AS venue",
        f"{file_date('source_file')} AS file_date",
    ).filter("file_date IS NOT NULL")


def missing_trade_files(trades: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the dates since each venue's first file that have no loaded or pending file."""
    file_names = trades.select("source_file").union(deliveries.select("source_file"))
    # Checkpoint so the file name regex isn't pushed below the distinct and run on every trade.
    files = with_venue_and_date(checkpoint(file_names.distinct()))
    next_file_date = "lead(file_date) OVER (PARTITION BY venue ORDER BY file_date)"
    return (
        files.withColumn("newest", files.selectExpr("max(file_date)").scalar())
        .selectExpr(
            "*", f"datediff(coalesce({next_file_date} - 1, newest), file_date) AS owed"
        )
        .filter("owed > 0")
        .selectExpr("*", "explode(sequence(1, owed)) AS days_later")
        .selectExpr(
            "venue",
            "file_date + days_later AS batch_date",
            "file_date AS last_seen_date",
        )
    )


def late_trade_report(trades: DataFrame) -> DataFrame:
    """Return trade and file counts and cumulative arrival share by trade date and days of delay."""
    delay_expr = "datediff(date(ingested_at), date(trade_time))"
    return (
        trades.filter("ingested_at IS NOT NULL")
        .groupBy(
            *exprs("date(trade_time) AS trade_date", f"{delay_expr} AS delay_days")
        )
        .agg(*exprs("count(*) AS trades", "count(DISTINCT source_file) AS files"))
        .selectExpr(
            "*",
            """sum(trades) OVER (PARTITION BY trade_date ORDER BY delay_days)
                / sum(trades) OVER (PARTITION BY trade_date) AS arrived_share""",
        )
    )
