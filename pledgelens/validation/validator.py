"""Run the catalog's active rules over all snapshots in one query plan. Rules flag rows but never drop or fix them."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from pledgelens.catalog import Catalog
from pledgelens.errors import InvalidInput
from pledgelens.functions.sql import with_columns, only_if, project, named_struct
from pledgelens.operators.reshape import add_codegen_barrier, unpivot
from pledgelens.policy import FAIL
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import APPRAISAL_COLUMNS, APPRAISAL_TYPES, ROW_KEY
from pledgelens.session import run_concurrently
from pledgelens.validation.peers import with_id_row_count, hot_ids, with_id_rows
from pledgelens.validation.rules import Rule, standard_rules
from pledgelens.validation.staging import (
    ENRICHING_LOOKUPS,
    enrich_with_lookups,
    with_typed_columns,
)

EVIDENCE_COLUMNS = ("field_names", "observed", "expected")
INCIDENT_COLUMNS = (*ROW_KEY, "rule_id", "severity", *EVIDENCE_COLUMNS)

_SEVERITY_COUNT_COLUMNS = {"n_block": "BLOCK", "n_review": "REVIEW"}

# Approximate rule expression length (characters) per method that the JVM still compiles; see ``add_codegen_barrier``.
_MAX_EXPR_LENGTH_PER_METHOD = 3000


def reliability_level_expr(n_block: str = "n_block", n_review: str = "n_review") -> str:
    """Return a SQL expression that derives the reliability level from the failure counts per severity."""
    return f"CASE WHEN {n_block} > 0 THEN 'UNRELIABLE' WHEN {n_review} > 0 THEN 'REVIEW' ELSE 'RELIABLE' END"


def failed(rule: Rule) -> str:
    """Return a SQL predicate that is true when a validated row fails the rule."""
    return f"{rule.column} = '{FAIL}'"


def failure_count_expr(rules: Iterable[Rule]) -> str:
    """Return a SQL expression that counts how many of the given rules a validated row fails.

    Filter on this rather than on several status columns: Spark pushes each predicate down to the scan separately,
    duplicating all the parsing it depends on.
    """
    return "(" + (" + ".join(f"int({failed(rule)})" for rule in rules) or "0") + ")"


def check_rule(portfolio: Portfolio, rule: Rule) -> DataFrame:
    """Run a single rule regardless of the catalog, adding ``status`` and the rule's derived columns."""
    df = (
        rule.peers(portfolio.appraisals, portfolio)
        if rule.peers
        else portfolio.spread(portfolio.appraisals)
    )
    df = enrich_with_lookups(
        add_codegen_barrier(with_typed_columns(df, *rule.typed_fields)),
        portfolio,
        rule.lookups,
    )
    return project(project(df, "*", **rule.derived), "*", status=rule.status)


class Validator:
    """Apply a catalog's active rules to a portfolio. ``rules`` may replace or extend the built-in rules.

    Use ``in_place`` when the caller keeps all columns: the id rule then shuffles only rows that may have a duplicate
    id. This costs extra scans and does not leave the output partitioned for the loan join.
    """

    def __init__(
        self,
        portfolio: Portfolio,
        rules: Mapping[str, Rule] | None = None,
        catalog: Catalog | None = None,
        in_place: bool = False,
    ):
        self.portfolio = portfolio
        self.in_place = in_place
        portfolio.prepare(ENRICHING_LOOKUPS, catalog=True)
        self.catalog = catalog or portfolio.catalog
        self.rules = standard_rules(portfolio.policy) if rules is None else rules
        unimplemented = [
            entry.rule_id
            for entry in self.catalog.active
            if entry.rule_id not in self.rules
        ]
        if unimplemented:
            raise InvalidInput(
                f"active rules without an implementation: {', '.join(unimplemented)}"
            )
        self.active = [self.rules[entry.rule_id] for entry in self.catalog.active]
        self.row_rules = [rule for rule in self.active if rule.peers is None]
        self.id_rules = [rule for rule in self.active if rule.peers is with_id_rows]
        self.peer_rules = [
            rule for rule in self.active if rule.peers not in (None, with_id_rows)
        ]

    def validate(self, evidence: bool = False, **extra_exprs: str) -> DataFrame:
        """Return all appraisals with a status per active rule, ``n_block``, ``n_review``, ``level`` and ``id_rows``.

        Typed, lookup and derived columns are retained; Spark prunes any that are not selected. Row-level rules
        and ``extra_exprs`` are evaluated first, so little more than their results is shuffled. The shuffle by id
        comes last, which leaves the output partitioned for the loan join.
        """
        portfolio = self.portfolio
        if self.in_place:
            rows = self.judge_rows(
                with_id_row_count(portfolio), evidence, **extra_exprs
            )
            return self._graded(self._with_peers(rows), evidence)
        plan_row_rules = partial(
            self.judge_rows,
            portfolio.spread(portfolio.appraisals),
            evidence,
            **extra_exprs,
        )
        rows, _ = run_concurrently(
            portfolio.spark, [plan_row_rules, partial(hot_ids, portfolio)]
        )
        return self._graded(with_id_rows(self._with_peers(rows), portfolio), evidence)

    def judge_rows(
        self, appraisals: DataFrame, evidence: bool = False, **extra_exprs: str
    ) -> DataFrame:
        """Apply the row-level rules, including those that use lookups. Also supports streaming DataFrames."""
        rows = with_typed_columns(appraisals, *APPRAISAL_TYPES)
        for rule_group in _group_rules_for_codegen(
            [rule for rule in self.row_rules if not rule.lookups]
        ):
            rows = self.judge(add_codegen_barrier(rows), rule_group, evidence)
        rows = enrich_with_lookups(add_codegen_barrier(rows), self.portfolio)
        rows = self.judge(
            rows, [rule for rule in self.row_rules if rule.lookups], evidence
        )
        return project(rows, "*", **extra_exprs) if extra_exprs else rows

    def judge(
        self, rows: DataFrame, rules: Sequence[Rule], evidence: bool = False
    ) -> DataFrame:
        """Add a status column for each given rule and update the failure counts per severity."""
        derived_exprs = {
            name: expression
            for rule in rules
            for name, expression in rule.derived.items()
        }
        if derived_exprs:
            rows = project(rows, "*", **derived_exprs)
        rows = project(rows, "*", **{rule.column: rule.status for rule in rules})
        has_counts = "n_block" in rows.columns
        column_exprs = {
            count_column: f"{count_column if has_counts else 0} + {self.failures_at(severity, rules)}"
            for count_column, severity in _SEVERITY_COUNT_COLUMNS.items()
        }
        if evidence:
            for rule in rules:
                evidence_struct = named_struct(
                    **{name: getattr(rule, name) for name in EVIDENCE_COLUMNS}
                )
                column_exprs[f"{rule.column}_evidence"] = only_if(
                    failed(rule), evidence_struct
                )
        return with_columns(rows, **column_exprs)

    def failures_at(self, severity: str, rules: Sequence[Rule]) -> str:
        """Return a SQL expression that counts a row's failures among the rules of the given severity."""
        matching_rule_ids = {
            entry.rule_id
            for entry in self.catalog.entries
            if entry.severity == severity
        }
        return failure_count_expr(
            rule for rule in rules if rule.rule_id in matching_rule_ids
        )

    @property
    def evidence_columns(self) -> list[str]:
        return [f"{rule.column}_evidence" for rule in self.active]

    def table(self, validated_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the raw columns, failure counts, reliability level and a status per rule (null if inactive)."""
        status_exprs = [
            rule.column if rule in self.active else f"string(NULL) AS {rule.column}"
            for rule in self.rules.values()
        ]
        return validated_df.selectExpr(
            *APPRAISAL_COLUMNS,
            *_SEVERITY_COUNT_COLUMNS,
            "level",
            *status_exprs,
            *extra_columns,
        )

    def results(
        self, validated_df: DataFrame, id_columns: Sequence[str] = ROW_KEY
    ) -> DataFrame:
        """Unpivot to one row per appraisal and active rule, with ``rule_id`` and ``status``."""
        status_columns = {rule.rule_id: rule.column for rule in self.active}
        return unpivot(
            validated_df, id_columns, status_columns, "rule_id", "status", "STRING"
        )

    def failures(
        self, validated_df: DataFrame, id_columns: Sequence[str] = ROW_KEY
    ) -> DataFrame:
        """Return one row per failure, with ``rule_id``. Cheaper than ``incidents`` because it omits the evidence."""
        predicates = {rule.rule_id: failed(rule) for rule in self.active}
        return (
            unpivot(
                validated_df, id_columns, predicates, "rule_id", "_failed", "BOOLEAN"
            )
            .filter("_failed")
            .drop("_failed")
        )

    def incidents(
        self,
        validated_df: DataFrame,
        id_columns: Sequence[str] = ROW_KEY,
        rules: Sequence[Rule] | None = None,
    ) -> DataFrame:
        """Return one row per failure, with ``rule_id``, ``severity`` and evidence. Requires the evidence columns."""
        evidence_by_rule = {
            rule.rule_id: f"{rule.column}_evidence"
            for rule in (self.active if rules is None else rules)
        }
        evidence_type = (
            f"STRUCT<{', '.join(f'{name}: STRING' for name in EVIDENCE_COLUMNS)}>"
        )
        incidents_df = unpivot(
            validated_df,
            id_columns,
            evidence_by_rule,
            "rule_id",
            "_evidence",
            evidence_type,
        ).filter("_evidence IS NOT NULL")
        evidence_exprs = {name: f"_evidence.{name}" for name in EVIDENCE_COLUMNS}
        return project(
            incidents_df,
            *id_columns,
            "rule_id",
            **self.catalog.attributes("severity"),
            **evidence_exprs,
        )

    def _with_peers(self, rows: DataFrame) -> DataFrame:
        for rule in self.peer_rules:
            rows = rule.peers(rows, self.portfolio)
        return rows

    def _graded(self, rows: DataFrame, evidence: bool) -> DataFrame:
        return project(
            self.judge(rows, self.peer_rules + self.id_rules, evidence),
            "*",
            level=reliability_level_expr(),
        )


def _group_rules_for_codegen(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Split rules into groups that each fit in one generated method, estimated by expression length."""
    groups, remaining_chars = [], 0
    for rule in rules:
        if len(rule.logic) > remaining_chars:
            groups.append([])
            remaining_chars = _MAX_EXPR_LENGTH_PER_METHOD
        groups[-1].append(rule)
        remaining_chars -= len(rule.logic)
    return groups
