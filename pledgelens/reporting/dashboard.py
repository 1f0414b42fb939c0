"""Dashboard measures for all members of all slicers, plus two diagnostic charts per slice.

Each fact row is exploded into one row per slicer in the task that reads it, then pre-aggregated before any shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pledgelens.functions.numeric import fraction
from pledgelens.functions.sql import literal, project, named_struct, summarise
from pledgelens.operators.reshape import union_by_name
from pledgelens.policy import UNKNOWN
from pledgelens.reporting.drill import (
    APPRAISER_ATTRIBUTES,
    ATTRIBUTES,
    SLICE,
    Selection,
    get_measure_exprs,
    drill_across,
    apply_filters,
)
from pledgelens.schemas import PLACE_KEY

SLICE_MEASURES = (
    "row_count",
    "incidents",
    "flagged_rate",
    "previous_rate",
    "change_points",
    "direction",
    "median_age_days",
    "balance_crc",
    "balance_usd",
    "collateral_crc",
    "collateral_usd",
    "exposure_crc",
    "exposure_usd",
)

_SLICE_KEY = ("snapshot", *SLICE)


@dataclass(frozen=True)
class Slicer:
    """Grouping attributes shared by collateral and incidents. Their values name each member unless ``label`` is set."""

    attributes: Sequence[str]
    label: str | None = None

    @property
    def member(self) -> str:
        return (
            f"coalesce({self.label}, {literal(UNKNOWN)})"
            if self.label
            else _path(self.attributes)
        )

    @property
    def peers(self) -> str:
        """The SQL expression for the peer group key: the member without its appraiser attributes."""
        peer_attributes = [
            name for name in self.attributes if name not in APPRAISER_ATTRIBUTES
        ]
        return (
            self.member
            if len(peer_attributes) == len(self.attributes)
            else _path(peer_attributes)
        )


def _path(attributes: Sequence[str]) -> str:
    exprs = [f"string({name})" for name in attributes]
    return (
        exprs[0]
        if len(exprs) == 1
        else f"array_join(array({', '.join(exprs)}), ' / ', '')"
    )


def _make_place_slicer(depth: int) -> Slicer:
    return Slicer(
        PLACE_KEY[:depth], f"if(known_district, {_path(PLACE_KEY[:depth])}, NULL)"
    )


SLICERS = {
    "ZONE": Slicer(["zone_name"]),
    "PROVINCE": _make_place_slicer(1),
    "CANTON": _make_place_slicer(2),
    "DISTRICT": _make_place_slicer(3),
    "TYPE": Slicer(["property_type"]),
    "APPRAISER": Slicer(["appraiser_id"]),
    "LEVEL": Slicer(["level"]),
    "YEAR": Slicer(["year_no"], "lpad(year_no, 4, '0')"),
    "QUARTER": Slicer(
        ["year_no", "quarter_no"], "concat(lpad(year_no, 4, '0'), '-Q', quarter_no)"
    ),
    "MONTH": Slicer(["year_month"]),
}


def compute_slice_measures(
    facts: Mapping[str, DataFrame],
    slicers: Mapping[str, Slicer] = SLICERS,
    where: Selection | None = None,
) -> DataFrame:
    """Compute the ``SLICE_MEASURES`` per snapshot, slicer and member.

    Rule filters affect only the incident count. Snapshot filters preserve the previous snapshot's rate.
    """
    return drill_across(
        _explode_by_slicer(facts, slicers), SLICE_MEASURES, _SLICE_KEY, where
    )


def build_diagnostic_charts(
    facts: Mapping[str, DataFrame],
    slicers: Mapping[str, Slicer] = SLICERS,
    where: Selection | None = None,
) -> DataFrame:
    """Build the bar (``item_rate``) and line (``line_rate``) series of two charts for every slice.

    RULE is a Pareto chart of the selected rules. APPRAISER compares each appraiser's defect rate with the slice's
    overall rate, which ignores any filtering or slicing by appraiser.
    """
    facts = _explode_by_slicer(facts, slicers)
    pareto_df = drill_across(
        facts,
        ["incidents", "incident_share", "running_share"],
        [*_SLICE_KEY, "rule_id"],
        where,
    )

    peer_attributes = [
        name for name in ATTRIBUTES["collateral"] if name not in APPRAISER_ATTRIBUTES
    ]
    group_keys = [*_SLICE_KEY, "peers", *APPRAISER_ATTRIBUTES]
    counts_df = summarise(
        apply_filters(facts["collateral"], where, peer_attributes),
        group_keys,
        **get_measure_exprs("row_count", "flagged"),
    )
    peer_window = "OVER (PARTITION BY snapshot, slicer, peers)"
    rates_df = project(
        counts_df,
        "*",
        overall_rate=fraction(
            f"sum(flagged) {peer_window}", f"sum(row_count) {peer_window}"
        ),
    )

    def build_chart(name: str, df: DataFrame, *exprs: str) -> DataFrame:
        columns = dict(zip(("item", "row_count", "item_rate", "line_rate"), exprs))
        return project(df, *_SLICE_KEY, chart=literal(name), **columns)

    appraisers_df = apply_filters(rates_df, where, APPRAISER_ATTRIBUTES)
    return union_by_name(
        [
            build_chart(
                "RULE",
                pareto_df,
                "rule_id",
                "incidents",
                "incident_share",
                "running_share",
            ),
            build_chart(
                "APPRAISER",
                appraisers_df,
                "appraiser_id",
                "row_count",
                "flagged / row_count",
                "overall_rate",
            ),
        ]
    )


def _explode_by_slicer(
    facts: Mapping[str, DataFrame], slicers: Mapping[str, Slicer]
) -> dict[str, DataFrame]:
    structs = [
        named_struct(slicer=literal(name), member=slicer.member, peers=slicer.peers)
        for name, slicer in slicers.items()
    ]
    explode_expr = f"inline(array({', '.join(structs)}))"
    return {
        name: facts[name].selectExpr("*", explode_expr)
        for name in ("collateral", "incidents")
    }
