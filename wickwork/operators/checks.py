"""Declarative data-quality checks that scan each table once, unless it has duplicate keys."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.rows import union_by_name


class Rule(NamedTuple):
    """A column constraint. Nulls violate only :data:`NOT_NULL`.

    Row-level rules have a ``predicate``, which follows the column name in a SQL condition.
    Referential integrity rules have a ``parent``: the model and column that must hold each value.
    """

    name: str
    predicate: str | None = None
    parent: tuple[str, str] | None = None


NOT_NULL = Rule("not_null", "IS NOT NULL")
UNIQUE = Rule("unique")


def expression(predicate: str) -> Rule:
    return Rule("expression", predicate)


def accepted_values(*values: str) -> Rule:
    return Rule("accepted_values", f"IN ({', '.join(map(_quote_sql_literal, values))})")


def relationships(model: str, column: str) -> Rule:
    return Rule("relationships", parent=(model, column))


class Check(NamedTuple):
    model: str
    column: str
    rule: Rule

    def __str__(self) -> str:
        return f"{self.model}.{self.column} {self.rule.name}"

    def models(self) -> set[str]:
        """Return the names of the models that this check reads."""
        return {self.model, self.rule.parent[0]} if self.rule.parent else {self.model}

    def violation(self) -> str:
        """Return the SQL condition that matches rows violating a row-level rule."""
        return f"NOT (`{self.column}` {self.rule.predicate})"


def build_checks(**rules_by_model: Mapping[str, Sequence[Rule]]) -> list[Check]:
    """Build one check for each model, column and rule."""
    return [
        Check(model, column, rule)
        for model, rules_by_column in rules_by_model.items()
        for column, rules in rules_by_column.items()
        for rule in rules
    ]


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Count each check's ``failures``: failing rows, or duplicated values for ``unique``."""
    failure_counts = count_failures(models, checks, defaultdict(lambda: "NULL"))
    spark = next(iter(models.values())).sparkSession
    return build_check_results(
        spark, {check: failure_counts.get((check, None), 0) for check in checks}
    )


def count_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check], times: Mapping[str, str]
) -> dict[tuple[Check, date | None], int]:
    """Return nonzero failure counts per check and day. ``times`` maps models to time expressions.

    Each row emits evidence only for the checks that need it: a rule violation or a value to count.
    All evidence feeds one aggregation, which combines duplicates before the shuffle and checks
    referential integrity without a join. Uniqueness is checked within each day.

    Keys are shuffled as compact hashes. A check is rerun on raw values only if a hash repeats.
    """
    candidate_failures = _aggregate_failures(models, checks, times, digest_keys=True)
    failures = {
        (check, day): n
        for (check, day), n in candidate_failures.items()
        if check.rule != UNIQUE
    }
    if checks_to_verify := list(
        dict.fromkeys(check for check, _ in candidate_failures if check.rule == UNIQUE)
    ):
        failures |= _aggregate_failures(
            models, checks_to_verify, times, digest_keys=False
        )
    return failures


def _aggregate_failures(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    times: Mapping[str, str],
    digest_keys: bool,
) -> dict[tuple[Check, date | None], int]:
    evidence = union_by_name(
        models[model].selectExpr(
            f"date({times[model]}) AS day", f"explode({evidence_expr}) AS probe"
        )
        for model, evidence_expr in _build_evidence_exprs(checks, digest_keys).items()
    )
    group_keys = ("probe.check_no", "probe.value", "probe.digest", "probe.own", "day")
    value_counts = evidence.filter("probe IS NOT NULL").groupBy(*group_keys).count()
    is_unique_check = F.col("check_no").isin(
        [i for i, check in enumerate(checks) if check.rule == UNIQUE]
    )
    is_orphan = F.expr("min(own) OVER (PARTITION BY check_no, value, digest)")
    failure_counts = (
        value_counts.filter(~is_unique_check | (F.col("count") > 1))
        .withColumn(
            "failures", F.when(is_unique_check, 1).otherwise(F.col("count") * is_orphan)
        )
        .filter("failures > 0")
        .groupBy("check_no", "day")
        .sum("failures")
    )
    return {
        (checks[check_index], day): failures
        for check_index, day, failures in failure_counts.collect()
    }


def build_check_results(
    spark: SparkSession, failures: Mapping[Check, int]
) -> DataFrame:
    """Build a DataFrame with each check's failure count and ``passed`` flag."""
    rows_sql = ", ".join(
        f"struct({_quote_sql_literal(check.model)} AS model, {_build_check_label_sql(check)}, {count}L AS failures)"
        for check, count in failures.items()
    )
    return spark.sql(f"SELECT *, failures = 0 AS passed FROM inline(array({rows_sql}))")


def find_failing_rows(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once for every row-level check that it fails.

    Adds ``column_name``, ``check_name`` and, for ``expression`` rules, the numeric ``bad_value``.
    """
    checks = [check for check in checks if check.rule.predicate]

    def build_failure_expr(check: Check) -> str:
        bad_value = f"`{check.column}`" if check.rule.name == "expression" else "NULL"
        failure_struct = (
            f"struct({_build_check_label_sql(check)}, double({bad_value}) AS bad_value)"
        )
        return f"IF({check.violation()}, {failure_struct}, NULL)"

    return rows.filter(" OR ".join(check.violation() for check in checks)).selectExpr(
        "*",
        f"inline(array_compact(array({', '.join(map(build_failure_expr, checks))})))",
    )


def _build_evidence_exprs(checks: Sequence[Check], digest_keys: bool) -> dict[str, str]:
    """Build each model's SQL array of per-row evidence. Valid rows emit only values to count."""
    violations, rule_exprs, value_exprs = (defaultdict(list) for _ in range(3))

    def build_evidence(
        check_index: int, condition: str, value: str, is_checked_side: int
    ) -> str:
        if digest_keys and checks[check_index].rule == UNIQUE:
            value_fields = f"string(NULL) AS value, {_digest(value)} AS digest"
        else:
            value_fields = f"string({value}) AS value, bigint(NULL) AS digest"
        return f"IF({condition}, struct({check_index} AS check_no, {value_fields}, {is_checked_side} AS own), NULL)"

    def build_value_evidence(
        check_index: int, column: str, is_checked_side: int
    ) -> str:
        return build_evidence(
            check_index, f"`{column}` IS NOT NULL", f"`{column}`", is_checked_side
        )

    def build_evidence_array(model: str) -> str:
        has_violation = " OR ".join([*violations[model], "false"])
        all_exprs = rule_exprs[model] + value_exprs[model]
        value_only_exprs = value_exprs[model]
        return f"IF({has_violation}, array({', '.join(all_exprs)}), array({', '.join(value_only_exprs)}))"

    for check_index, check in enumerate(checks):
        if check.rule.predicate:
            violations[check.model].append(check.violation())
            rule_exprs[check.model].append(
                build_evidence(
                    check_index, check.violation(), "NULL", is_checked_side=1
                )
            )
        else:
            value_exprs[check.model].append(
                build_value_evidence(check_index, check.column, is_checked_side=1)
            )
        if check.rule.parent:
            parent_model, parent_column = check.rule.parent
            value_exprs[parent_model].append(
                build_value_evidence(check_index, parent_column, is_checked_side=0)
            )
    return {model: build_evidence_array(model) for model in rule_exprs | value_exprs}


def _digest(value: str) -> str:
    return f"xxhash64(string({value}))"


def _build_check_label_sql(check: Check) -> str:
    return f"{_quote_sql_literal(check.column)} AS column_name, {_quote_sql_literal(check.rule.name)} AS check_name"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
