"""Validate tables against declarative rules and flag invalid rows for quarantine."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import create_small_df, union_by_name
from trastienda.warehouse.schema import (
    BIGINT,
    BOOLEAN,
    LOADED_TABLES,
    STAR_TABLES,
    TEXT,
    TableSpec,
)
from trastienda.warehouse.tables import Tables

ERROR, WARNING = "error", "warning"

# Rows with only warnings are stored in this table; rows with an error go to its quarantine.
RULE_VIOLATIONS = TableSpec(
    "rule_offenders",
    {
        "table_name": TEXT,
        "source_seq": BIGINT,
        "broken_rules": TEXT,
        "quarantined": BOOLEAN,
    },
    evidence={"record": TEXT},
)

_STRING_LITERAL_PATTERN = r"'(?:[^'\\]|\\.)*'" + r'|"(?:[^"\\]|\\.)*"'


class RuleError(ValueError):
    """Raised when a rule can't be applied."""


@dataclass(frozen=True)
class Rule:
    """A SQL `condition` that each row of a table must satisfy, unless a referenced column is null."""

    name: str
    table: str
    severity: str
    condition: str

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the rule."""
        identifiers = re.findall(
            r"\b\w+\b(?!\()",
            re.sub(_STRING_LITERAL_PATTERN, "", self.condition).lower(),
        )
        is_violated = ~F.expr(self.condition)
        for column in sorted(STAR_TABLES[self.table].columns.keys() & identifiers):
            is_violated &= F.isnotnull(column)
        return is_violated.eqNullSafe(True)


SHOP_RULES = (
    Rule("rating_range", "reviews", ERROR, "rating BETWEEN 1 AND 5"),
    Rule("price_positive", "competitor_pricing", ERROR, "competitor_price > 0"),
    Rule(
        "resolved_after_created", "support_tickets", ERROR, "resolved_at >= created_at"
    ),
    Rule(
        "converted_after_sent", "marketing_sends", ERROR, "conversion_date >= sent_date"
    ),
    Rule("opened_after_sent", "marketing_sends", WARNING, "open_date >= sent_date"),
    Rule("click_needs_open", "marketing_sends", WARNING, "opened OR NOT clicked"),
    Rule("currency_code", "orders", WARNING, r"currency RLIKE r'\A[A-Z]{3}\z'"),
)


def parse_rules(json_text: str) -> list[Rule]:
    """Parse rules from a JSON array of objects with name, table, severity and condition fields."""
    return [Rule(**fields) for fields in json.loads(json_text)]


class RuleValidator:
    """Validates tables against rules. Raises RuleError for an unknown table, column or severity."""

    def __init__(self, tables: Tables, rules: Iterable[Rule]) -> None:
        self._tables = tables
        self._rules = sorted(rules, key=astuple)
        if not self._rules:
            raise RuleError("there are no rules to apply")
        for rule in self._rules:
            if STAR_TABLES.get(rule.table) not in LOADED_TABLES:
                raise RuleError(
                    f"rule {rule.name} names the unknown table {rule.table}"
                )
            if rule.severity not in (ERROR, WARNING) or "," in rule.name:
                raise RuleError(
                    f"rule {rule.name} has an unknown severity, or a comma in its name"
                )
            try:
                tables[rule.table].select(rule.is_broken())
            except AnalysisException as error:
                raise RuleError(f"rule {rule.name}: {error.getMessage()}") from error

    def offenders(self) -> DataFrame:
        """Return one row per record that violates any rule, for writing to `RULE_VIOLATIONS`."""
        table_names = sorted({rule.table for rule in self._rules})
        return union_by_name(self._offenders_in(name) for name in table_names)

    def accepted(self, table: str) -> DataFrame:
        """Return the table's rows with no error-level violations, including rows with warnings."""
        return self._tables[table].filter(~_any_rule_violated(self._of(table, ERROR)))

    def report(self, violations: DataFrame) -> DataFrame:
        """Return the violation count for every rule, including rules with no violations."""
        schema = "rule string, table_name string, severity string, condition string"
        rules = create_small_df(
            violations.sparkSession, map(astuple, self._rules), schema
        )
        exploded = violations.withColumn(
            "rule", F.explode(F.split("broken_rules", ","))
        )
        counts = exploded.groupBy("rule", "table_name").agg(
            F.count("*").alias("offenders")
        )
        return rules.join(counts, ["rule", "table_name"], "left").fillna(
            {"offenders": 0}
        )

    def _of(self, table: str, *severities: str) -> list[Rule]:
        return [
            rule
            for rule in self._rules
            if rule.table == table and rule.severity in severities
        ]

    def _offenders_in(self, table: str) -> DataFrame:
        rules = self._of(table, ERROR, WARNING)
        has_error = _any_rule_violated(self._of(table, ERROR))
        violated_rules = F.concat_ws(
            ",", *(F.when(rule.is_broken(), rule.name) for rule in rules)
        )
        violations = self._tables[table].filter(_any_rule_violated(rules))
        return violations.select(
            F.lit(table).alias("table_name"),
            "source_seq",
            violated_rules.alias("broken_rules"),
            has_error.alias("quarantined"),
            F.when(has_error, violated_rules).alias("rejection"),
            F.to_json(F.struct("*")).alias("record"),
        )


def _any_rule_violated(rules: Sequence[Rule]) -> Column:
    return F.array_contains(
        F.array(F.lit(False), *(rule.is_broken() for rule in rules)), True
    )
