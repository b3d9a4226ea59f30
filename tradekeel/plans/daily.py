"""Daily pipeline: ingest landed input, then build and test the marts."""

from datetime import datetime

from pyspark.sql import SparkSession

from tradekeel.monitor.policy import decide_by_policy
from tradekeel.plans.marts import build_marts
from tradekeel.plans.monitoring import Decider, run_monitor
from tradekeel.plans.price_ingest import ingest_landed_prices
from tradekeel.plans.setup import init_warehouse
from tradekeel.plans.trade_ingest import ingest_trade_files
from tradekeel.quality.batches import Thresholds
from tradekeel.sources.landing import Landing
from tradekeel.sources.warehouse import Warehouse


def daily_run(
    spark: SparkSession,
    landing_location: str,
    warehouse_location: str,
    run_time: datetime,
    decide: Decider = decide_by_policy,
    limits: Thresholds = Thresholds(),
) -> Warehouse:
    """Ingest prices and trades, handle any resulting incidents, then rebuild the marts.

    Each stage commits atomically and processes only pending work, so repeating the call resumes
    an interrupted run. Failed checks are logged and do not stop the pipeline.
    """
    warehouse = init_warehouse(spark, warehouse_location, run_time)
    landing = Landing(spark, landing_location)
    ingest_landed_prices(warehouse, landing, run_time)
    ingest_trade_files(warehouse, landing, run_time, limits=limits)
    run_monitor(warehouse, run_time, decide)
    build_marts(warehouse, run_time, resume=True)
    return warehouse
