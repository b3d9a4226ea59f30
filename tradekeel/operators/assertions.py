"""Declarative column assertions: not null, unique and accepted values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tradekeel.functions.literals import exprs, text, string_literals
from tradekeel.scratch import materialize


@dataclass(frozen=True)
class Assertions:
    """Column constraints for a model. Null values can only fail ``not_null``."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def row_rules(self) -> list[tuple[str, str, str]]:
        """Return the column, assertion and failure predicate for each row-level rule."""
        return [(name, "not_null", f"{name} IS NULL") for name in self.not_null] + [
            (name, "accepted_values", f"{name} NOT IN ({string_literals(values)})")
            for name, values in self.accepted_values.items()
        ]


def count_failures(df: DataFrame, assertions: Assertions) -> DataFrame:
    """Return each assertion's ``failures``, ``status`` and input row count (``model_rows``).

    ``not_null`` counts rows; the other two count distinct failing values. All assertions share
    one scan, unless a ``unique`` column contains duplicates or isn't the only integer one.
    """
    integer_cols = [
        n for n in assertions.unique if isinstance(df.schema[n].dataType, IntegralType)
    ]
    id_col = integer_cols[0] if len(integer_cols) == 1 else None
    summary = _summarize(df, assertions, id_col)
    failure_counts = [
        _count_duplicates(
            df, name, _row_count_if_unique(summary) if name == id_col else None
        )
        for name in assertions.unique
    ]
    if assertions.row_rules():
        failure_counts.append(_count_rule_failures(summary, assertions))
    return reduce(DataFrame.unionByName, failure_counts).selectExpr(
        "column_name",
        "assertion",
        "failures",
        "if(failures = 0, 'pass', 'fail') AS status",
        "model_rows",
    )


def get_failing_rows(df: DataFrame, assertions: Assertions) -> DataFrame:
    """Return each row once per row-level rule it violates, with the rule and the ``bad_value``."""
    rules = assertions.row_rules()
    stack_args = ", ".join(
        f"{text(name)}, {text(assertion)}, cast({name} AS string), {predicate}"
        for name, assertion, predicate in rules
    )
    return (
        df.filter(" OR ".join(predicate for _, _, predicate in rules))
        .selectExpr(
            "*",
            f"stack({len(rules)}, {stack_args}) AS (column_name, assertion, bad_value, _fails)",
        )
        .filter("_fails")
        .drop("_fails")
    )


def _count_duplicates(df: DataFrame, column: str, row_count: int | None) -> DataFrame:
    """Count duplicated values. If the column is known to be unique, ``row_count`` skips the scan."""
    if row_count is None:
        value_counts = df.groupBy(column).agg(*exprs("count(*) AS _rows"))
        counts = value_counts.selectExpr(
            f"count_if(_rows > 1 AND {column} IS NOT NULL) AS failures",
            "coalesce(sum(_rows), 0) AS model_rows",
        )
    else:
        counts = df.sparkSession.sql(
            f"SELECT 0L AS failures, {row_count}L AS model_rows"
        )
    return counts.selectExpr(
        f"{text(column)} AS column_name", "'unique' AS assertion", "*"
    )


def _summarize(df: DataFrame, assertions: Assertions, id_col: str | None) -> DataFrame:
    """Count rows and nulls, grouped by invalid values and by block of 64 consecutive ids.

    Each id sets one bit in a 64-bit bitmap, so one shuffled row represents up to 64 ids.
    """
    group_exprs, agg_exprs = [], ["count(*) AS _rows"]
    for name, assertion, predicate in assertions.row_rules():
        if assertion == "not_null":
            agg_exprs.append(f"count_if({predicate}) AS _null_{name}")
        else:
            group_exprs.append(f"if({predicate}, {name}, NULL) AS _odd_{name}")
    if id_col:
        group_exprs.append(f"shiftright(bigint({id_col}), 6) AS _word")
        agg_exprs.append(f"bit_or(shiftleft(1L, int({id_col} & 63))) AS _bits")
        agg_exprs.append(f"count({id_col}) AS _ids")
    summary = df.groupBy(*exprs(*group_exprs)).agg(*exprs(*agg_exprs))
    return materialize(summary) if id_col else summary


def _row_count_if_unique(summary: DataFrame) -> int | None:
    """Return the row count if there are no duplicate ids, otherwise None."""
    id_blocks = summary.groupBy("_word").agg(
        *exprs(
            "sum(_rows) AS _rows", "sum(_ids) > bit_count(bit_or(_bits)) AS _repeats"
        )
    )
    row_count, has_duplicates = id_blocks.selectExpr(
        "coalesce(sum(_rows), 0)", "bool_or(_repeats)"
    ).first()
    return None if has_duplicates else row_count


def _count_rule_failures(summary: DataFrame, assertions: Assertions) -> DataFrame:
    count_templates = dict(
        not_null="coalesce(sum(_null_{}), 0)", accepted_values="count(DISTINCT _odd_{})"
    )
    result_exprs = (
        f"struct({text(name)}, {text(assertion)}, {count_templates[assertion].format(name)})"
        for name, assertion, _ in assertions.row_rules()
    )
    return summary.selectExpr(
        f"array({', '.join(result_exprs)}) AS _results",
        "coalesce(sum(_rows), 0) AS model_rows",
    ).selectExpr("inline(_results) AS (column_name, assertion, failures)", "model_rows")
