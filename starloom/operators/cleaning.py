"""Ordered cleaning rules with an audit that accounts for every row.

A rule names a predicate that marks a row as broken. Rules apply in order, each
to the survivors of the ones before, so a row is removed by - and counted under -
the first rule it breaks. A predicate that is NULL (a missing measure) never
removes a row: missing values are kept and left for the load checks to reject.

The audit is one aggregation over the labelled rows, so it costs a single pass
and stays exact when a rule has no hits (``count_if`` gives 0, never NULL).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

STEP_COLUMN = "_first_broken_rule"


@dataclass(frozen=True)
class Rule:
    """One removal rule.

    ``breaks`` is true for rows the rule removes; NULL counts as not broken.
    ``keeps`` is an equivalent keep-predicate written so that Spark can push it to
    the scan where it only touches stored columns; it defaults to the negation of
    ``breaks`` with NULL kept.
    """

    step: str
    label: str
    breaks: Column
    keeps: Column | None = None

    def keep_predicate(self) -> Column:
        if self.keeps is not None:
            return self.keeps
        return ~F.coalesce(self.breaks, F.lit(False))


def impute(df: DataFrame, columns: Sequence[str], value: str = "Unknown") -> DataFrame:
    """Replace NULL with ``value`` in ``columns``; every other value stays exact."""
    cols = set(columns)
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(value)).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def null_cell_counts(columns: Sequence[str]) -> list[Column]:
    """One ``count_if(c IS NULL)`` aggregate per column, aliased by column name."""
    return [F.count_if(F.col(c).isNull()).alias(c) for c in columns]


def count_null_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Total NULL cells over ``columns``: one row ``n`` (0 on an empty table)."""
    total = sum((F.count_if(F.col(c).isNull()) for c in columns), F.lit(0).cast("long"))
    return df.agg(total.cast("long").alias("n"))


def null_cells_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL cells per column: one row per column, present also when it is 0."""
    counts = df.agg(*null_cell_counts(columns))
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls"))
                    for c in columns
                ]
            )
        )
    )


def first_broken_rule(rules: Sequence[Rule]) -> Column:
    """The step name of the first rule a row breaks, NULL when it breaks none."""
    expr = None
    for rule in rules:
        expr = F.when(rule.breaks, F.lit(rule.step)) if expr is None else expr.when(rule.breaks, F.lit(rule.step))
    return expr if expr is not None else F.lit(None).cast("string")


def label_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the first broken rule of each row as ``_first_broken_rule``."""
    return df.withColumn(STEP_COLUMN, first_broken_rule(rules))


def keep_clean(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that break no rule, as one conjunction of pushable keep-predicates."""
    out = df
    for rule in rules:
        out = out.filter(rule.keep_predicate())
    return out


AUDIT_IMPUTED = ("R1", "missing categoricals imputed")
AUDIT_FINAL = ("final", "rows left")


def audit_columns(rules: Sequence[Rule], imputed_columns: Sequence[str]) -> list[Column]:
    """The aggregates behind an audit of rows labelled by :func:`label_rows`.

    ``_imputed`` counts NULL cells in ``imputed_columns``, ``_rule_<i>`` the rows
    whose first broken rule is rule ``i`` and ``_final`` the rows breaking none.
    """
    step = F.col(STEP_COLUMN)
    null_cells = F.lit(0).cast("long")
    for c in imputed_columns:
        null_cells = null_cells + F.count_if(F.col(c).isNull())
    aggs = [null_cells.alias("_imputed")]
    aggs += [F.count_if(step == F.lit(r.step)).alias(f"_rule_{i}") for i, r in enumerate(rules)]
    aggs.append(F.count_if(step.isNull()).alias("_final"))
    return aggs


def audit_counters(labelled: DataFrame, rules: Sequence[Rule], imputed_columns: Sequence[str]) -> DataFrame:
    """One row of :func:`audit_columns`. Being a plain global aggregate, it also runs as a streaming aggregation."""
    return labelled.agg(*audit_columns(rules, imputed_columns))


def counters_to_audit(counters: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The audit rows (step, rule, unit, n) from a counters row, n never NULL."""
    entries = [(AUDIT_IMPUTED[0], AUDIT_IMPUTED[1], "cells", "_imputed")]
    entries += [(r.step, r.label, "rows", f"_rule_{i}") for i, r in enumerate(rules)]
    entries.append((AUDIT_FINAL[0], AUDIT_FINAL[1], "rows", "_final"))
    return counters.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("step"),
                        F.lit(label).alias("rule"),
                        F.lit(unit).alias("unit"),
                        F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias("n"),
                    )
                    for s, label, unit, c in entries
                ]
            )
        )
    )


def audit_counts(labelled: DataFrame, rules: Sequence[Rule], imputed_columns: Sequence[str]) -> DataFrame:
    """The audit of rows labelled by :func:`label_rows`.

    Rows: the imputed-cell count (unit ``cells``), one count per rule (unit
    ``rows``) and the rows left. The rule counts and the rows left add up to the
    input row count.
    """
    return counters_to_audit(audit_counters(labelled, rules, imputed_columns), rules)


def counted(labelled: DataFrame, rules: Sequence[Rule], imputed_columns: Sequence[str]) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """``labelled``, counted while it is computed, and a function that gives the audit afterwards.

    The audit costs no scan of its own. It counts the first action on the rows and waits for it. Rows that feed
    a shuffle can be counted twice if a lost executor's work is repeated; those of a final stage cannot.
    """
    seen, columns = Observation(), audit_columns(rules, imputed_columns)
    names = ["_imputed", *[f"_rule_{i}" for i in range(len(rules))], "_final"]

    def audit() -> DataFrame:
        found = seen.get
        row = tuple(int(found.get(name) or 0) for name in names)  # a table without partitions counts nothing
        counters = labelled.sparkSession.createDataFrame([row], ", ".join(f"{name} long" for name in names))
        return counters_to_audit(counters, rules)

    return labelled.observe(seen, *columns), audit


def rejected_rows(labelled: DataFrame) -> DataFrame:
    """Rows some rule removes, with the step of the first rule broken as ``step``."""
    return labelled.filter(F.col(STEP_COLUMN).isNotNull()).withColumnRenamed(STEP_COLUMN, "step")
