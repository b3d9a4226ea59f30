"""Export trades as date-partitioned CSV files with headers, in the layout used for ingestion.

Each run writes a full copy and then publishes a pointer to it. A rerun therefore replaces the
export atomically, and a failed run leaves the previous export intact.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradekeel.filesystem import Folder
from tradekeel.schemas import TRADE_KEY, TRADES

# Multiline CSV files are not splittable on read, so limit their size.
ROWS_PER_FILE = 1_000_000

_POINTER_PATH_TEMPLATE = "_current/{:06d}"
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_daily_csv(trades: DataFrame, location: str) -> str:
    """Write trades as CSV partitioned by ``trade_date`` and return the export path.

    Trades are already roughly clustered by date, so they are written without a shuffle.
    """
    target = Folder(trades.sparkSession, location)
    export_name = f"export-{uuid.uuid4().hex}"
    # A plain cast may format small decimals in scientific notation; try_cast never does.
    formatted_trades = trades.selectExpr(
        "date(trade_time) AS trade_date",
        *(
            f"nullif(try_cast({column} AS string), '') AS {column}"
            for column in TRADE_KEY
        ),
    )
    writer = formatted_trades.write.partitionBy("trade_date").option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer.options(**_CSV_OPTIONS).csv(target.child(export_name))
    while not target.publish(
        _POINTER_PATH_TEMPLATE.format(target.last_number(_POINTER_PATH_TEMPLATE) + 1),
        export_name,
    ):
        continue
    return target.child(export_name)


def export_exists(spark: SparkSession, location: str) -> bool:
    """Return whether an export to ``location`` has ever completed."""
    return Folder(spark, location).has(_POINTER_PATH_TEMPLATE.format(1))


def get_current_export_path(spark: SparkSession, location: str) -> str:
    """Return the path of the latest completed export under ``location``."""
    target = Folder(spark, location)
    latest_version = target.last_number(_POINTER_PATH_TEMPLATE)
    if not latest_version:
        raise FileNotFoundError(f"No completed export under {target.path}")
    return target.child(target.read(_POINTER_PATH_TEMPLATE.format(latest_version)))


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the current export's trades, including ``trade_date``. Empty fields are read as null."""
    columns_ddl = ", ".join(f"{name} {TRADES.columns[name]}" for name in TRADE_KEY)
    reader = spark.read.schema(f"{columns_ddl}, trade_date date").options(
        **_CSV_OPTIONS
    )
    trades = reader.csv(
        get_current_export_path(spark, location), multiLine=True, mode="FAILFAST"
    )
    return trades.selectExpr("trade_date", *TRADE_KEY)
