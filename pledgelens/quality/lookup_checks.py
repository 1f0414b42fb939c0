"""Checks for the manually maintained lookup tables, run first so that a typo can't misclassify a whole portfolio."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pledgelens.functions.geo import in_country
from pledgelens.functions.sql import literal, project, summarise
from pledgelens.operators.constraints import (
    OrderedPair,
    violates_pattern,
    find_orphan_keys,
    violates_domain,
    repeated_keys,
)
from pledgelens.operators.reshape import create_literal_df, union_by_name, unpivot
from pledgelens.policy import BUILDING_FLAGS, CURRENCIES, SEVERITIES, ZONES
from pledgelens.portfolio import Portfolio
from pledgelens.quality.extract_checks import APPRAISER_ID_PATTERN
from pledgelens.schemas import LOOKUP_KEYS

VERIFIED_LOOKUPS = (
    "districts",
    "property_types",
    "value_bands",
    "appraisers",
    "rule_catalog",
)


@dataclass(frozen=True)
class Check:
    """A check defined by a SQL predicate for violating rows, or a function returning violating keys and row counts."""

    table: str
    name: str
    offends: str | Callable[[DataFrame], DataFrame]
    verdict: str = "ERROR"


def build_lookup_checks(portfolio: Portfolio) -> dict[int, Check]:
    """Build the lookup checks, keyed by check number. Warnings flag incomplete data and never fail a run."""

    def make_unique_check(table: str) -> Check:
        return Check(
            table, "key is unique", lambda df: repeated_keys(df, LOOKUP_KEYS[table])
        )

    def make_domain_check(table: str, column: str, allowed: tuple[str, ...]) -> Check:
        return Check(
            table,
            f"{column} is one of {', '.join(allowed)}",
            violates_domain(column, allowed),
        )

    def find_unknown_types(bands_df: DataFrame) -> DataFrame:
        return find_orphan_keys(
            bands_df, portfolio.table("property_types"), ["property_type"]
        )

    is_outside_country = f"NOT coalesce({in_country('centre_lat', 'centre_lon', portfolio.policy)}, false)"
    checks = [
        make_unique_check("districts"),
        make_domain_check("districts", "zone_name", ZONES),
        Check("districts", "centre lies in the country", is_outside_country),
        Check("districts", "radius is positive", "radius_km <= 0"),
        make_unique_check("property_types"),
        make_domain_check("property_types", "building", BUILDING_FLAGS),
        Check(
            "property_types",
            "coverage range is in order",
            OrderedPair("coverage_min", "coverage_max").broken,
        ),
        make_unique_check("value_bands"),
        make_domain_check("value_bands", "zone_name", ZONES),
        make_domain_check("value_bands", "currency", CURRENCIES),
        Check("value_bands", "property type is listed", find_unknown_types),
        Check(
            "value_bands",
            "band has a width",
            OrderedPair("unit_min", "unit_max", strict=True).broken,
        ),
        make_unique_check("appraisers"),
        Check(
            "appraisers",
            "id has its format",
            violates_pattern("appraiser_id", APPRAISER_ID_PATTERN),
        ),
        make_unique_check("rule_catalog"),
        make_domain_check("rule_catalog", "severity", SEVERITIES),
        Check(
            "rule_catalog",
            "an inactive rule says why",
            "NOT active AND coalesce(inactive_reason, '') = ''",
        ),
        Check("districts", "centre has been verified", "NOT verified", "WARNING"),
        Check("value_bands", "band has been filled in", "unit_min IS NULL", "WARNING"),
    ]
    return dict(enumerate(checks, 1))


def find_violating_keys(portfolio: Portfolio) -> DataFrame:
    """Return each check's violations: ``check_no``, the ``offending_key`` as JSON, and its ``row_count``."""
    checks = build_lookup_checks(portfolio)
    violations = []
    for table in VERIFIED_LOOKUPS:
        df = portfolio.table(table)
        table_constraints = {
            check_no: check.offends
            for check_no, check in checks.items()
            if check.table == table
        }
        conditions = {
            str(check_no): constraint
            for check_no, constraint in table_constraints.items()
            if isinstance(constraint, str)
        }
        keyed_df = project(
            df, "*", offending_key=f"to_json(struct({', '.join(LOOKUP_KEYS[table])}))"
        )
        results_df = unpivot(
            keyed_df, ["offending_key"], conditions, "check_no", "offends", "BOOLEAN"
        )
        violations.append(
            project(
                results_df.filter("offends"),
                "int(check_no) AS check_no",
                "offending_key",
                row_count="1L",
            )
        )
        for check_no, constraint in table_constraints.items():
            if callable(constraint):
                keys_df = constraint(df)
                key_expr = f"to_json(struct({', '.join(name for name in keys_df.columns if name != 'row_count')}))"
                violations.append(
                    project(
                        keys_df,
                        check_no=str(check_no),
                        offending_key=key_expr,
                        row_count="row_count",
                    )
                )
    return union_by_name(violations)


def summarise_check_results(
    portfolio: Portfolio, violations_df: DataFrame
) -> DataFrame:
    """Return one row per check with its violating row count and a verdict of OK, WARNING or ERROR."""
    checks_df = create_literal_df(
        portfolio.spark,
        {
            "check_no": "INT",
            "table_name": "STRING",
            "check_name": "STRING",
            "otherwise": "STRING",
        },
        [
            (check_no, check.table, check.name, check.verdict)
            for check_no, check in build_lookup_checks(portfolio).items()
        ],
    )
    counts_df = summarise(violations_df, ["check_no"], found="sum(row_count)")
    return project(
        checks_df.join(counts_df, "check_no", "left"),
        "check_no",
        "table_name",
        "check_name",
        offending="coalesce(found, 0)",
        verdict="if(found IS NULL, 'OK', otherwise)",
    )


def profile_lookups(portfolio: Portfolio) -> DataFrame:
    """Count each lookup's rows, plus its distinct zones and active rows where those columns exist."""
    profiles = []
    for table in VERIFIED_LOOKUPS:
        df = portfolio.table(table)
        counts_df = summarise(
            df,
            [],
            row_count="count(*)",
            zones=(
                "count(DISTINCT zone_name)"
                if "zone_name" in df.columns
                else "bigint(NULL)"
            ),
            active="count_if(active)" if "active" in df.columns else "bigint(NULL)",
        )
        profiles.append(project(counts_df, f"{literal(table)} AS table_name", "*"))
    return union_by_name(profiles)
