"""Find trades duplicated across files, which per-file checks can't detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import exprs
from tradekeel.operators.components import connected_components
from tradekeel.operators.duplicates import find_duplicate_keys
from tradekeel.operators.lookup import lookup_join
from tradekeel.quality.batches import HAS_SOURCE_FILE
from tradekeel.schemas import TRADE_KEY
from tradekeel.scratch import materialize


def _count_duplicate_trades_by_file(trades: DataFrame) -> DataFrame:
    """Return the minimum ``id`` and number of ``copies`` per file for each duplicated trade.

    Rows with a null quantity are excluded, since they can match without being the same trade.
    """
    comparable_trades = trades.filter(f"{HAS_SOURCE_FILE} AND quantity IS NOT NULL")
    duplicate_keys = find_duplicate_keys(comparable_trades, TRADE_KEY).selectExpr(
        *TRADE_KEY
    )
    return (
        lookup_join(
            comparable_trades, duplicate_keys, TRADE_KEY, "left_semi", nulls_equal=True
        )
        .groupBy(*TRADE_KEY, "source_file")
        .agg(*exprs("min(id) AS id", "count(*) AS copies"))
    )


def cross_file_duplicates(trades: DataFrame) -> DataFrame:
    """Return trades found in multiple files, with the first occurrence and file and copy counts."""
    return (
        _count_duplicate_trades_by_file(trades)
        .groupBy(*TRADE_KEY)
        .agg(
            *exprs(
                "min(id) AS first_id",
                "min_by(source_file, id) AS first_file",
                "count(*) AS files",
                "sum(copies) AS copies",
            )
        )
        .filter("files > 1")
        .selectExpr("first_id", *TRADE_KEY, "first_file", "files", "copies")
    )


def resend_file_clusters(trades: DataFrame) -> DataFrame:
    """Cluster files into connected components, where files that share a trade are connected.

    Each file containing a trade gets one edge, to that trade's minimum ``source_file``. This yields
    the same components as adding an edge for every pair.
    """
    trade_files = materialize(
        _count_duplicate_trades_by_file(trades).drop("id", "copies")
    )
    min_files = trade_files.groupBy(*TRADE_KEY).agg(
        F.expr("min(source_file) AS lowest")
    )
    edges = lookup_join(trade_files, min_files, TRADE_KEY, "inner", nulls_equal=True)
    members = connected_components(edges.select("source_file", "lowest"))
    members = members.toDF("source_file", "cluster_file")
    cluster_sizes = members.groupBy("cluster_file").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    files = (
        trades.filter(HAS_SOURCE_FILE)
        .select("source_file")
        .distinct()
        .join(members, "source_file", "left")
        .selectExpr(
            "source_file", "coalesce(cluster_file, source_file) AS cluster_file"
        )
    )
    return lookup_join(files, cluster_sizes, ["cluster_file"]).selectExpr(
        "source_file", "cluster_file", "coalesce(cluster_size, 1) AS cluster_size"
    )
