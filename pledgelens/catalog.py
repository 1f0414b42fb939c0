"""The rule catalog: each rule's active flag, severity and owner."""

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame

from pledgelens.errors import InvalidInput
from pledgelens.functions.sql import map_lookup

MAX_RULES = 10_000


@dataclass(frozen=True)
class CatalogEntry:
    rule_id: str
    rule_name: str | None
    dimension: str | None
    severity: str | None
    rule_owner: str | None
    active: bool | None


@dataclass(frozen=True)
class Catalog:
    """Catalog entries sorted by rule id. They determine which expressions are built, so they are collected eagerly."""

    entries: tuple[CatalogEntry, ...]

    @classmethod
    def read(cls, rule_catalog: DataFrame) -> "Catalog":
        rows = rule_catalog.selectExpr(
            *(column.name for column in fields(CatalogEntry))
        ).take(MAX_RULES + 1)
        ids = {row.rule_id for row in rows}
        if len(rows) > MAX_RULES or len(ids) < len(rows) or None in ids:
            raise InvalidInput(
                f"rule_catalog must hold at most {MAX_RULES} rules, each with an id of its own"
            )
        return cls(
            tuple(
                CatalogEntry(*row) for row in sorted(rows, key=lambda row: row.rule_id)
            )
        )

    @property
    def active(self) -> list[CatalogEntry]:
        return [entry for entry in self.entries if entry.active]

    def switched_on(self) -> "Catalog":
        """Return a copy of the catalog with every rule active."""
        return Catalog(tuple(replace(entry, active=True) for entry in self.entries))

    def attributes(self, *names: str) -> dict[str, str]:
        """Build SQL expressions that look up the given attributes, as strings, by the ``rule_id`` column."""
        return {
            name: f"string({map_lookup('rule_id', {entry.rule_id: getattr(entry, name) for entry in self.entries})})"
            for name in names
        }

    @property
    def rule_key(self) -> str:
        """SQL expression that maps the ``rule_id`` column to the rule's surrogate key."""
        return f"int({map_lookup('rule_id', {entry.rule_id: key for key, entry in enumerate(self.entries, 1)})})"
