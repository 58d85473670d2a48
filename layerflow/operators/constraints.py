"""Data rules on tables: required columns and named check predicates.

Rules are recorded in table properties. A checked write stages the offered
rows once, validates the staged copy with a single aggregate (one
``count_if`` per rule) and only then appends it, so the rows that are checked
are the rows that are written, and a rejected write leaves the table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators import tables
from layerflow.session import shared_root


class ConstraintViolation(ValueError):
    """A write or a new rule broke a rule; ``counts`` maps each rule to its violating rows."""

    def __init__(self, table: str, counts: dict[str, int]):
        broken = ", ".join(f"{rule} ({n} rows)" for rule, n in counts.items() if n)
        super().__init__(f"write to {table} rejected: {broken}")
        self.table = table
        self.counts = counts


def not_null_rule(column: str) -> str:
    return f"{column} IS NOT NULL"


def breaks_check(predicate: str) -> Column:
    """True only where the predicate is false; an unknown (NULL) result passes."""
    return F.coalesce(~F.expr(predicate), F.lit(False))


def required_columns(spark: SparkSession, table: str) -> list[str]:
    text = tables.table_properties(spark, table).get(tables.NOT_NULL_PROPERTY, "")
    return [c for c in text.split(",") if c]


def checks(spark: SparkSession, table: str) -> dict[str, str]:
    props = tables.table_properties(spark, table)
    return {k[len(tables.CHECK_PREFIX):]: v for k, v in props.items() if k.startswith(tables.CHECK_PREFIX)}


def rule_violations(df: DataFrame, not_null: list[str], named_checks: dict[str, str]) -> dict[str, int]:
    """Violating rows per rule, from one aggregate over ``df``."""
    exprs = {not_null_rule(c): F.count_if(F.col(c).isNull()) for c in not_null}
    exprs.update({name: F.count_if(breaks_check(pred)) for name, pred in named_checks.items()})
    if not exprs:
        return {}
    names = list(exprs)
    row = df.agg(*[exprs[n].alias(f"_r{i}") for i, n in enumerate(names)]).first()
    return {n: int(row[i]) for i, n in enumerate(names)}


def enforce_not_null(df: DataFrame, columns: list[str], table: str = "") -> dict[str, int]:
    """Raise :class:`ConstraintViolation` if a required column holds NULL; else return zero counts."""
    counts = rule_violations(df, columns, {})
    if any(counts.values()):
        raise ConstraintViolation(table, counts)
    return counts


def create_constrained_table(spark: SparkSession, table: str, schema, not_null: list[str], named_checks=None, reset=True) -> str:
    props = {tables.NOT_NULL_PROPERTY: ",".join(not_null)}
    for name, pred in (named_checks or {}).items():
        props[tables.CHECK_PREFIX + name] = pred
    return tables.provision_table(spark, table, schema, properties=props, reset=reset)


def add_check(spark: SparkSession, table: str, name: str, predicate: str) -> int:
    """Record rule ``name`` only if every existing row passes; return the violating rows."""
    violating = rule_violations(tables.read(spark, table), [], {name: predicate})[name]
    if violating == 0:
        tables.set_properties(spark, table, {tables.CHECK_PREFIX + name: predicate})
    return violating


def drop_check(spark: SparkSession, table: str, name: str) -> None:
    tables.unset_properties(spark, table, [tables.CHECK_PREFIX + name])


def checked_append(spark: SparkSession, table: str, df: DataFrame) -> int:
    """Append ``df`` if it keeps every recorded rule; otherwise raise and change nothing.

    Returns the number of rows appended.
    """
    stage = f"{shared_root(spark)}/layerflow/staging/{table.replace('.', '_')}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(stage)
    staged = spark.read.parquet(stage)
    counts = rule_violations(staged, required_columns(spark, table), checks(spark, table))
    if any(counts.values()):
        raise ConstraintViolation(table, counts)
    tables.append_to_table(spark, table, staged)
    return staged.count()


def write_outcomes(df: DataFrame, not_null: list[str], named_checks: dict[str, str]) -> DataFrame:
    """Outcome of offering each row as its own write: the first rule it breaks, or NULL.

    The rules look at one row at a time, so a one-row write's fate does not
    depend on other writes and all rows are judged in one pass.
    """
    outcome = F.lit(None).cast("string")
    for name, pred in reversed(list(named_checks.items())):
        outcome = F.when(breaks_check(pred), F.lit(name)).otherwise(outcome)
    for column in reversed(not_null):
        outcome = F.when(F.col(column).isNull(), F.lit(not_null_rule(column))).otherwise(outcome)
    return df.withColumn("broken_rule", outcome)
