"""Rank batches by content anomalies that the five data quality checks don't cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import exprs, text, string_literals
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.ranking import number_rows_per_group
from tradekeel.quality import batches
from tradekeel.schemas import COINS, SIDES
from tradekeel.scratch import materialize
from tradekeel.valuation.staging import IS_STAGED, normalize_trades

_LOG_QUANTITY = f"if({IS_STAGED}, log10(double(quantity)), NULL)"

# Feature name -> (aggregate expression, lower bound on its standard deviation across batches).
BATCH_FEATURES = {
    "quantity_scale": (f"avg({_LOG_QUANTITY} - usual_log_quantity)", 0.02),
    "quantity_spread": (f"stddev({_LOG_QUANTITY} - usual_log_quantity)", 0.02),
    "sell_share": (
        f"avg(if(side IN ({string_literals(SIDES)}), int(side = 'sell'), NULL))",
        0.02,
    ),
    "unknown_side_share": (f"avg(int(side NOT IN ({string_literals(SIDES)})))", 0.02),
    "minor_coin_share": (f"avg(int(coin NOT IN ({string_literals(COINS)})))", 0.02),
    "not_positive_share": ("avg(int(quantity <= 0))", 0.02),
    "time_of_day": ("avg(hour(trade_time))", 0.25),
}
# Half the interquartile range of a normal distribution, in standard deviations.
_MAD_SCALE = 0.6745


def score_batch_anomalies(trades: DataFrame) -> DataFrame:
    """Compute each batch's ``anomaly_score``: the largest absolute robust z-score of its features.

    ``trait`` names that feature, with its ``observed`` value and median (``usual``). The baseline
    uses quartiles across batches, so it is robust to a minority of outliers. Scores are scaled down
    for small batches to allow for sampling variance. ``place`` ranks batches that pass all checks
    first, since they would otherwise go unreported.
    """
    batch_features = materialize(_compute_batch_features(trades))
    metrics = ("rows_loaded", *BATCH_FEATURES)
    quartiles = batch_features.selectExpr(
        *(
            f"approx_percentile({name}, array(0.25, 0.5, 0.75)) AS {name}"
            for name in metrics
        )
    ).first()
    median_rows = quartiles.rows_loaded[1] if quartiles.rows_loaded else 1
    size_adjustment = f"sqrt(greatest({median_rows} / rows_loaded, 1))"

    def score_feature(feature: str) -> str:
        q1, median, q3 = quartiles[feature] or (0.0, 0.0, 0.0)
        robust_std = max((q3 - q1) / 2 / _MAD_SCALE, BATCH_FEATURES[feature][1])
        return f"""struct(
            coalesce(abs({feature} - {median}D) / {robust_std}D / {size_adjustment}, 0) AS anomaly_score,
            {text(feature)} AS trait, {feature} AS observed, {median}D AS usual
        )"""

    thresholds = batches.Thresholds()
    scored = (
        batches.with_volume_baseline(batch_features)
        .selectExpr(
            "source_file",
            "rows_loaded",
            f"""{thresholds.duplicate_status} = 'pass' AND {thresholds.volume_status} = 'pass'
                AND bad_quantities = 0 AND has_all_columns AS passes_checks""",
            f"greatest({', '.join(map(score_feature, BATCH_FEATURES))}) AS oddest",
        )
        .selectExpr("* EXCEPT (oddest)", "oddest.*")
    )
    order_by = [F.desc("passes_checks"), F.desc("anomaly_score"), "source_file"]
    return number_rows_per_group(scored, [], order_by)


def _compute_batch_features(trades: DataFrame) -> DataFrame:
    normalized = normalize_trades(trades.filter(batches.HAS_SOURCE_FILE))
    baselines = normalized.groupBy("coin").agg(
        F.expr(f"avg({_LOG_QUANTITY}) AS usual_log_quantity")
    )
    features = (
        lookup_join(normalized, baselines, ["coin"])
        .groupBy("source_file")
        .agg(
            *exprs(
                "max(ingested_at) AS ingested_at",
                "count(side) > 0 AND count(quantity) + count(raw_quantity) > 0 AS has_all_columns",
                *(
                    f"round({agg_expr}, 6) AS {name}"
                    for name, (agg_expr, _) in BATCH_FEATURES.items()
                ),
            )
        )
    )
    return features.join(batches.compute_batch_metrics(trades), "source_file")
