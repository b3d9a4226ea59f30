"""Predict incident triage decisions and approval outcomes from the audit log."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradekeel.functions.literals import exprs, text, string_literals, timestamp
from tradekeel.monitor.feedback import with_verdicts
from tradekeel.monitor.policy import MOST_SEVERE_DECISION, KNOWN_CHECKS, with_severity
from tradekeel.operators.lookup import lookup_join
from tradekeel.reports.trends import with_measurement
from tradekeel.schemas import DECISIONS
from tradekeel.scratch import materialize

# L2 regularization strength as a pseudocount, so its effect shrinks as the audit log grows.
PRIOR_PSEUDOCOUNT = 3.0

_DECISIONS = f"array({string_literals(DECISIONS)})"
_ISSUE_KINDS = [f"check_name = {text(name)}" for name in KNOWN_CHECKS] + [
    f"coalesce(check_name NOT IN ({string_literals(KNOWN_CHECKS)}), true)"
]


def build_incident_features(issues: DataFrame) -> DataFrame:
    """Compute each file's ``policy_decision`` and its feature array, ``signs``.

    The features encode which checks failed or warned, and how severely.
    """
    features = [
        f"count_if({check_condition} AND status = '{status}') > 0"
        for check_condition in _ISSUE_KINDS
        for status in ("fail", "warning")
    ]
    features += [f"max(severity) = {level}" for level in range(len(DECISIONS))]
    features += [
        f"count_if(severity = {len(DECISIONS) - 1} AND status = 'fail') > 0",
        _max_clipped_measurement("duplicate_rows", at_most=1),
        f"log1p({_max_clipped_measurement('quantity_type_error', at_most=10**9)})",
    ]
    return (
        with_measurement(
            with_severity(issues), ["duplicate_rows", "quantity_type_error"]
        )
        .groupBy("source_file")
        .agg(
            *exprs(
                f"{MOST_SEVERE_DECISION} AS policy_decision",
                f"{_double_array(features)} AS signs",
            )
        )
    )


def learn_triage_decision(
    actions: DataFrame, issues: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict each decision made at or after ``cutoff`` using only its file's issues.

    The model is trained on decisions made before ``cutoff``.
    """
    labeled = actions.filter(
        f"decided_at IS NOT NULL AND decision IN ({string_literals(DECISIONS)})"
    )
    examples = lookup_join(
        labeled, build_incident_features(issues), ["source_file"], "inner"
    ).selectExpr(
        "id AS action_id",
        "decision",
        "signs AS features",
        f"array_position({_DECISIONS}, decision) - 1 AS label",
        f"decided_at < {timestamp(cutoff)} AS is_training",
    )
    return _with_class_probabilities(examples, len(DECISIONS)).selectExpr(
        "action_id",
        "decision",
        f"{_DECISIONS}[array_position(chances, array_max(chances)) - 1] AS predicted_decision",
        "array_max(chances) AS probability",
    )


def learn_approval_outcome(
    actions: DataFrame, feedback: DataFrame, issues: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the approval probability of each decision made at or after ``cutoff``.

    The model is trained on the verdicts for earlier decisions. Its features are the decision type,
    the confidence score, and whether the decision matches the rule-based policy.
    """
    policy_decisions = build_incident_features(issues).drop("signs")
    features = [
        "least(greatest(coalesce(confidence_score, 0), 0), 1)",
        "confidence_score IS NULL",
        "coalesce(decision = policy_decision, false)",
        "policy_decision IS NULL",
        *(f"decision <=> {text(decision)}" for decision in DECISIONS),
    ]
    examples = (
        lookup_join(with_verdicts(actions, feedback), policy_decisions, ["source_file"])
        .selectExpr(
            "id AS action_id",
            "verdict",
            f"{_double_array(features)} AS features",
            "int(verdict = 'approved') AS label",
            f"decided_at < {timestamp(cutoff)} AS is_training",
        )
        .filter("NOT is_training OR (is_training AND label IS NOT NULL)")
    )
    return _with_class_probabilities(examples, 2).selectExpr(
        "action_id", "verdict", "chances[1] AS approval_probability"
    )


def _max_clipped_measurement(check_name: str, at_most: int) -> str:
    return f"max(if(check_name = {text(check_name)}, least(greatest(measurement, 0), {at_most}), 0))"


def _double_array(values: list[str]) -> str:
    return f"array({', '.join(f'double({value})' for value in values)})"


def _with_class_probabilities(examples: DataFrame, num_classes: int) -> DataFrame:
    """Train on ``is_training`` rows and return the rest with class probabilities in ``chances``.

    Falls back to Laplace-smoothed class frequencies if the training set has fewer than two classes.
    """
    examples = materialize(examples).withColumn("features", array_to_vector("features"))
    train_df = examples.filter("is_training")
    test_df = examples.filter("NOT is_training")
    counts = train_df.selectExpr(
        *(f"count_if(label = {n})" for n in range(num_classes))
    ).first()
    if sum(count > 0 for count in counts) < 2:
        return test_df.withColumn(
            "chances",
            F.lit([(count + 1) / (sum(counts) + num_classes) for count in counts]),
        )
    model = LogisticRegression(regParam=PRIOR_PSEUDOCOUNT / sum(counts), tol=1e-4).fit(
        train_df
    )
    # Partition sums are merged in nondeterministic order; round off the floating-point noise.
    return (
        model.transform(test_df)
        .withColumn("chances", vector_to_array("probability"))
        .withColumn("chances", F.expr("transform(chances, chance -> round(chance, 6))"))
    )
