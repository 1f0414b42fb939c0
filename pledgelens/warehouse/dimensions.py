"""Build the seven dimension tables.

Surrogate keys are assigned in natural key order, so adding a member can change existing keys. This is safe because
dimensions and facts are always built and published together.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from pledgelens.functions.calendar import (
    snapshot_end_date,
    date_key,
    month_name,
    snapshot_ordinal,
)
from pledgelens.functions.sql import (
    with_columns,
    literal,
    map_lookup,
    project,
    summarise,
)
from pledgelens.operators.lookups import Lookup
from pledgelens.operators.ranking import ascending, with_global_row_number
from pledgelens.operators.reshape import create_literal_df, union_by_name
from pledgelens.policy import LEVEL_ACTIONS, LEVELS, NOT_APPLICABLE, UNKNOWN
from pledgelens.portfolio import Portfolio
from pledgelens.schemas import PLACE_KEY
from pledgelens.validation.staging import with_typed_columns

UNKNOWN_KEY = -1
FACT_KEYS = (
    "snapshot_key",
    "value_date_key",
    "geography_key",
    "type_key",
    "appraiser_key",
    "level_key",
)

# The level key is also its rank: a higher key means less reliable.
LEVEL_KEY = map_lookup("level", {level: key for key, level in enumerate(LEVELS, 1)})
NEXT_ACTION = map_lookup("level", LEVEL_ACTIONS)

_LEVEL_DESCRIPTIONS = {
    "RELIABLE": "No rule fails.",
    "REVIEW": "Usable, but a rule asks for a second look.",
    "UNRELIABLE": "A blocking rule fails, so the value cannot be defended.",
}


def dim_snapshot(df: DataFrame) -> DataFrame:
    """Return one row per snapshot month, numbered consecutively. The global window runs over distinct months only."""
    months_df = project(
        df.select("snapshot").distinct(),
        "*",
        ordinal="row_number() OVER (ORDER BY snapshot)",
    )
    return project(
        months_df,
        "ordinal AS snapshot_key",
        "snapshot",
        close_date=snapshot_end_date(),
        label=f"concat({month_name(snapshot_end_date())}, ' ', left(snapshot, 4))",
        ordinal="ordinal",
    )


def dim_date(appraisals: DataFrame) -> DataFrame:
    """Return each day from the first inspection or valuation to the last valuation or report, plus an unknown member."""
    date_range_df = summarise(
        with_typed_columns(appraisals, "inspection_date", "value_date", "report_date"),
        [],
        first_day="min(least(typed_inspection_date, typed_value_date))",
        last_day="max(greatest(typed_report_date, typed_value_date))",
    )
    offsets_df = project(
        date_range_df.filter("first_day <= last_day"),
        "first_day",
        days="explode(sequence(0, datediff(last_day, first_day)))",
    )
    dates_df = project(offsets_df, day="date_add(first_day, days)")
    calendar_df = project(
        dates_df,
        date_key=date_key("day"),
        calendar_date="day",
        **calendar_attributes("day"),
    )
    return _with_unknown_member(
        calendar_df,
        {"date_key": UNKNOWN_KEY, "year_month": UNKNOWN, "month_label": UNKNOWN},
    )


def calendar_attributes(date_expr: str) -> dict[str, str]:
    """Return SQL expressions for the date dimension attributes. Null dates get the unknown member's values."""
    label_expr = (
        f"concat(left({month_name(date_expr)}, 3), ' ', left(string({date_expr}), 4))"
    )
    return {
        "year_no": f"year({date_expr})",
        "month_no": f"month({date_expr})",
        "quarter_no": f"quarter({date_expr})",
        "year_month": f"coalesce(left(string({date_expr}), 7), {literal(UNKNOWN)})",
        "month_label": f"coalesce({label_expr}, {literal(UNKNOWN)})",
    }


class Dimensions:
    """Build the lookup-based dimensions and assign their surrogate keys to fact rows."""

    def __init__(self, portfolio: Portfolio):
        self.portfolio = portfolio

    @cached_property
    def districts(self) -> Lookup:
        return self._numbered("districts", "geography_key")

    @cached_property
    def property_types(self) -> Lookup:
        return self._numbered("property_types", "type_key")

    @cached_property
    def appraisers(self) -> Lookup:
        return self._numbered("appraisers", "appraiser_key")

    def tables(self) -> dict[str, DataFrame]:
        """Return each dimension with all lookup attributes. Inactive members are kept as older rows reference them."""
        unknown_geography = dict.fromkeys([*PLACE_KEY, "zone_name"], UNKNOWN)
        unknown_type = {"property_type": UNKNOWN, "building": NOT_APPLICABLE}
        unknown_appraiser = {"appraiser_id": UNKNOWN, "active": False}
        level_rows = [
            (key, level, LEVEL_ACTIONS[level], _LEVEL_DESCRIPTIONS[level])
            for key, level in enumerate(LEVELS, 1)
        ]
        return {
            "dim_geography": _with_unknown_member(
                self.districts.rows, {"geography_key": UNKNOWN_KEY, **unknown_geography}
            ),
            "dim_property_type": _with_unknown_member(
                self.property_types.rows, {"type_key": UNKNOWN_KEY, **unknown_type}
            ),
            "dim_appraiser": _with_unknown_member(
                self.appraisers.rows,
                {"appraiser_key": UNKNOWN_KEY, **unknown_appraiser},
            ),
            "dim_rule": self._numbered("rule_catalog", "rule_key").rows,
            "dim_reliability": create_literal_df(
                self.portfolio.spark,
                {
                    "level_key": "INT",
                    "level": "STRING",
                    "next_action": "STRING",
                    "meaning": "STRING",
                },
                level_rows,
            ),
        }

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the six dimension keys. Requires the level, typed value date and raw location, type and appraiser."""
        return self.with_computed_keys(self.with_member_keys(df))

    def with_member_keys(self, df: DataFrame) -> DataFrame:
        """Add the geography, type and appraiser surrogate keys, which are much smaller than the natural keys."""
        df = self.districts.attach(df, "geography_key")
        df = self.property_types.attach(df, "type_key")
        df = self.appraisers.attach(df, "appraiser_key")
        key_columns = ("geography_key", "type_key", "appraiser_key")
        return with_columns(
            df, **{key: f"coalesce({key}, {UNKNOWN_KEY})" for key in key_columns}
        )

    def with_computed_keys(self, df: DataFrame) -> DataFrame:
        """Add the snapshot, date and level keys. No join is needed, as the date dimension covers every value date."""
        return with_columns(
            df,
            snapshot_key=snapshot_ordinal(self.portfolio.snapshots),
            value_date_key=f"coalesce({date_key('typed_value_date')}, {UNKNOWN_KEY})",
            level_key=LEVEL_KEY,
        )

    def _numbered(self, lookup_name: str, surrogate_key: str) -> Lookup:
        lookup = self.portfolio.lookup(lookup_name)
        if lookup.small:
            row_number_expr = f"row_number() OVER (ORDER BY {', '.join(lookup.keys)})"
            members_df = project(
                lookup.rows.coalesce(1), "*", **{surrogate_key: row_number_expr}
            )
        else:
            members_df = with_global_row_number(
                lookup.rows, ascending(*lookup.keys), surrogate_key
            )
        return lookup.holding(
            members_df.selectExpr(
                f"int({surrogate_key}) AS {surrogate_key}", *lookup.rows.columns
            )
        )


def list_dimension_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the members of all lookup dimensions, each with its surrogate key and main attribute."""
    # Dimension name -> (table, key column, member column, detail column).
    dimension_specs = {
        "geography": ("dim_geography", "geography_key", "district", "zone_name"),
        "property_type": ("dim_property_type", "type_key", "property_type", "building"),
        "appraiser": ("dim_appraiser", "appraiser_key", "appraiser_id", "active"),
        "rule": ("dim_rule", "rule_key", "rule_id", "severity"),
        "level": ("dim_reliability", "level_key", "level", "next_action"),
    }
    return union_by_name(
        project(
            tables[table],
            dimension_name=literal(name),
            member_key=key_column,
            member=member_column,
            **(
                {"province": "province", "canton": "canton"}
                if name == "geography"
                else {}
            ),
            detail=f"string({detail_column})",
        )
        for name, (
            table,
            key_column,
            member_column,
            detail_column,
        ) in dimension_specs.items()
    )


def _with_unknown_member(
    members_df: DataFrame, unknown_member: Mapping[str, object]
) -> DataFrame:
    dtypes = dict(members_df.dtypes)
    unknown_df = create_literal_df(
        members_df.sparkSession,
        {name: dtypes[name] for name in unknown_member},
        [list(unknown_member.values())],
    )
    return union_by_name([members_df, unknown_df])
