"""Incremental monthly fact loads, for histories too large to rebuild at every month-end close."""

from functools import partial

from pyspark.sql import DataFrame

from pledgelens.functions.sql import project, summarise
from pledgelens.operators.reshape import create_literal_df, union_by_name
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import PLACE_KEY, ROW_KEY
from pledgelens.session import run_concurrently
from pledgelens.sources.scratch import checkpoint
from pledgelens.sources.store import Store
from pledgelens.validation.staging import enrich_with_lookups
from pledgelens.validation.validator import Validator
from pledgelens.warehouse import facts

# Surrogate keys change whenever a lookup gains a member, so incremental facts store natural keys instead.
_NATURAL_KEYS = (*PLACE_KEY, "property_type", "appraiser_id")
_VIOLATION_METRICS = ("repeated_keys", "unknown_places", "unknown_types")
_ROW_COUNT_METRICS = {
    "fact_collateral": "stored_rows",
    "fact_incident": "stored_incidents",
}


class IncrementalFacts:
    """Collateral and incident fact tables, partitioned by month. Each load commits both tables atomically."""

    def __init__(self, store: Store):
        self.store = store

    def load(self, portfolio: Portfolio, snapshot: str) -> bool:
        """Insert or overwrite one monthly partition and return whether the load was accepted.

        A snapshot with duplicate keys, unknown locations or unknown property types is rejected in full, and its
        violation counts are recorded. Any previously accepted load of that snapshot stays visible to readers.
        """
        snapshot_portfolio = portfolio.only([snapshot])
        metrics = _compute_preload_metrics(snapshot_portfolio)
        accepted = not any(metrics[name] for name in _VIOLATION_METRICS)
        draft = self.store.latest().successor()
        if accepted:
            writes = [
                partial(draft.write, name, df, snapshot)
                for name, df in _build_facts(snapshot_portfolio).items()
            ]
            run_concurrently(self.store.spark, writes)
        draft.notes.setdefault("loads", {})[snapshot] = {
            **metrics,
            "accepted": accepted,
        }
        self.store.commit(draft)
        return accepted

    def read(self, fact_name: str) -> DataFrame:
        """Read all accepted snapshots of ``fact_collateral`` or ``fact_incident``."""
        return self.store.latest().read(fact_name)

    def status(self) -> DataFrame:
        """Return each snapshot's latest load metrics and its stored row count in each fact table."""
        version = self.store.latest()
        schema = {
            "snapshot": "STRING",
            **dict.fromkeys(["received", *_VIOLATION_METRICS], "BIGINT"),
            "accepted": "BOOLEAN",
        }
        load_metrics = version.notes.get("loads", {})
        load_rows = [
            [snapshot, *map(metrics.get, list(schema)[1:])]
            for snapshot, metrics in load_metrics.items()
        ]
        dfs = [
            project(
                create_literal_df(self.store.spark, schema, load_rows),
                "*",
                **dict.fromkeys(_ROW_COUNT_METRICS.values(), "0L"),
            )
        ]
        for fact_name, count_column in _ROW_COUNT_METRICS.items():
            if version.parts(fact_name):
                dfs.append(
                    summarise(
                        version.read(fact_name),
                        ["snapshot"],
                        **{count_column: "count(*)"},
                    )
                )
        return summarise(
            union_by_name(dfs),
            ["snapshot"],
            **{name: f"max({name})" for name in dfs[0].columns[1:]},
        )


def _compute_preload_metrics(portfolio: Portfolio) -> dict[str, int]:
    key_counts_df = summarise(
        enrich_with_lookups(
            portfolio.appraisals, portfolio, ["districts", "property_types"]
        ),
        ROW_KEY,
        copies="count(*)",
        placed="count(known_district)",
        typed="count(known_type)",
    )
    metric_exprs = {
        "received": "copies",
        "repeated_keys": "copies - 1",
        "unknown_places": "copies - placed",
        "unknown_types": "copies - typed",
    }
    return (
        summarise(
            key_counts_df,
            [],
            **{
                name: f"coalesce(sum({expr}), 0)" for name, expr in metric_exprs.items()
            },
        )
        .first()
        .asDict()
    )


def _build_facts(portfolio: Portfolio) -> dict[str, DataFrame]:
    validator = Validator(portfolio)
    df = facts.with_balance(
        facts.with_appraisal_measures(validator.validate(evidence=True)),
        portfolio.loans,
    )
    df = facts.with_ranking_balance(df, portfolio.ranking_fx_rate)
    df = checkpoint(
        df.selectExpr(
            *facts.COLLATERAL_COLUMNS, *_NATURAL_KEYS, *validator.evidence_columns
        )
    )
    incidents_df = validator.incidents(
        df, [*ROW_KEY, *_NATURAL_KEYS, "value_date", "level"]
    )
    return {
        "fact_collateral": df.drop(*validator.evidence_columns),
        "fact_incident": project(incidents_df, "*", incidents="1"),
    }
