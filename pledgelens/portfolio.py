"""A lender's input tables, loaded lazily and validated once."""

import math
from collections.abc import Callable, Iterable
from decimal import Decimal
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from pledgelens.catalog import Catalog
from pledgelens.errors import InvalidInput, MissingInput
from pledgelens.functions.sql import is_one_of, literal
from pledgelens.operators.lookups import Lookup
from pledgelens.policy import Policy
from pledgelens.schemas import LOOKUP_KEYS
from pledgelens.session import run_concurrently
from pledgelens.sources.tables import InputFolder


class Portfolio:
    """The inputs to every job: extracts, lookup tables and the policy."""

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        policy: Policy = Policy(),
        count_splits: Callable[[], float] = lambda: math.inf,
    ):
        self.spark = spark
        self.policy = policy
        self.table = cache(load_table)
        self._splits = cache(count_splits)
        self._checked: dict[str, object] = {}
        self._hot_keys: dict[str, DataFrame | None] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, policy: Policy | None = None
    ) -> "Portfolio":
        """Create a portfolio from an input directory, using its policy unless ``policy`` overrides it."""
        inputs = InputFolder(spark, data_dir)
        return cls(
            spark,
            inputs.read,
            policy or inputs.policy(),
            partial(inputs.splits, "appraisals"),
        )

    @classmethod
    def of(
        cls, spark: SparkSession, policy: Policy = Policy(), **tables: DataFrame
    ) -> "Portfolio":
        """Create a portfolio from existing DataFrames, keyed by table name."""

        def load_table(name: str) -> DataFrame:
            if name not in tables:
                raise MissingInput(f"the portfolio has no table {name}")
            return tables[name]

        return cls(spark, load_table, policy)

    def replacing(
        self, snapshots: list[str] | None = None, **tables: DataFrame
    ) -> "Portfolio":
        """Return a copy with the given tables replaced. Pass ``snapshots``, if known, to avoid a scan."""

        def load_table(name: str) -> DataFrame:
            return tables[name] if name in tables else self.table(name)

        updated = Portfolio(self.spark, load_table, self.policy)
        if "appraisals" not in tables:
            updated._splits, updated._hot_keys = self._splits, self._hot_keys
        if LOOKUP_KEYS.keys().isdisjoint(tables):
            updated._checked = self._checked
        if snapshots is not None:
            updated.snapshots = snapshots
        return updated

    def only(self, snapshots: Iterable[str]) -> "Portfolio":
        """Filter to the given snapshots. Snapshots are independent, so a job can skip those it doesn't report on."""
        selected = set(snapshots)
        return self._filtered(
            is_one_of("snapshot", sorted(selected)),
            [s for s in self.snapshots if s in selected],
        )

    def without(self, snapshots: Iterable[str]) -> "Portfolio":
        """Exclude the given snapshots, such as one that is not ready for release."""
        excluded = set(snapshots)
        remaining = [
            snapshot for snapshot in self.snapshots if snapshot not in excluded
        ]
        return self._filtered(
            f"NOT {is_one_of('snapshot', sorted(excluded))}", remaining
        )

    def latest(self, count: int = 1) -> "Portfolio":
        """Filter to the latest ``count`` snapshots."""
        return self.only(self.snapshots[-count:])

    def endpoints(self) -> "Portfolio":
        """Filter to the earliest and latest snapshots."""
        return self.only(self.snapshots[:1] + self.snapshots[-1:])

    @property
    def appraisals(self) -> DataFrame:
        return self.table("appraisals")

    @property
    def loans(self) -> DataFrame:
        return self.table("loans")

    @cached_property
    def snapshots(self) -> list[str]:
        """The distinct snapshot months in the appraisals, oldest first."""
        return sorted(
            row.snapshot
            for row in self.appraisals.select("snapshot").distinct().collect()
        )

    @property
    def catalog(self) -> Catalog:
        return self._once("catalog", lambda: Catalog.read(self.table("rule_catalog")))

    def lookup(self, name: str) -> Lookup:
        """Return a validated lookup table, ready to join. Raises on duplicate keys."""
        return self._once(
            name, lambda: Lookup.checked(name, self.table(name), LOOKUP_KEYS[name])
        )

    def prepare(self, lookup_names: Iterable[str], catalog: bool = False) -> None:
        """Concurrently validate the given lookups and optionally load the catalog, for a job that needs them all."""
        tasks = [
            partial(self.lookup, name)
            for name in lookup_names
            if name not in self._checked
        ]
        if catalog and "catalog" not in self._checked:
            tasks.append(lambda: self.catalog)
        if len(tasks) > 1:
            run_concurrently(self.spark, tasks)

    @property
    def ranking_fx_rate(self) -> Decimal:
        """The exchange rate in CRC per USD. Used only for ranking and ratios; reported amounts are never converted."""
        return self._setting("ranking_fx_rate")

    @property
    def monthly_capacity(self) -> int:
        """The number of cases the team can process per month."""
        return int(self._setting("monthly_capacity"))

    def hot_keys(
        self, key_type: str, find_hot_keys: Callable[[DataFrame], DataFrame | None]
    ) -> DataFrame | None:
        """Return the appraisals' skewed keys of the given type. Detection runs once and is reused by all plans."""
        if key_type not in self._hot_keys:
            self._hot_keys[key_type] = find_hot_keys(self.appraisals)
        return self._hot_keys[key_type]

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition an extract across all cores before parsing if the input has too few splits."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return df if self._splits() >= parallelism else df.repartition(parallelism)

    def _setting(self, name: str) -> Decimal:
        rows = self._once(
            name,
            lambda: self.table("run_settings")
            .filter(f"setting_name = {literal(name)}")
            .take(2),
        )
        if not rows or rows[0].setting_value is None:
            raise MissingInput(f"run_settings lacks {name}")
        if len(rows) > 1 or rows[0].setting_value <= 0:
            raise InvalidInput(f"run_settings must give {name} one positive value")
        return rows[0].setting_value

    def _once[T](self, name: str, load_value: Callable[[], T]) -> T:
        """Memoize a value read from the lookup tables. The cache is shared with derived portfolios."""
        if name not in self._checked:
            self._checked[name] = load_value()
        return self._checked[name]

    def _filtered(self, condition: str, snapshots: list[str]) -> "Portfolio":
        def load_table(name: str) -> DataFrame:
            return (
                self.table(name)
                if name in LOOKUP_KEYS
                else self.table(name).filter(condition)
            )

        # Snapshots usually occupy separate input splits, so scale the split count by the fraction selected.
        selected_fraction = max(len(snapshots), 1) / max(len(self.snapshots), 1)
        subset = Portfolio(
            self.spark,
            load_table,
            self.policy,
            lambda: self._splits() * selected_fraction,
        )
        subset.snapshots, subset._checked = snapshots, self._checked
        return subset
