"""Defect injection recipes for each rule, modelled on common appraisal and data entry errors.

Recipe expressions can reference a row's typed and lookup columns, its pre-injection statuses, and three independent
random values in [0, 1): ``pick`` selects the recipe, ``size`` scales the defect, and ``turn`` drives other choices.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pledgelens.functions.calendar import snapshot_end_date
from pledgelens.functions.draws import uniform_between, uniform_int_between
from pledgelens.functions.sql import map_lookup
from pledgelens.functions.text import plain
from pledgelens.policy import PASS, Policy
from pledgelens.schemas import APPRAISAL_TYPES

RANDOM_COLUMNS = ("pick", "size", "turn")

_KM_PER_DEGREE = 111.0

# Value per square metre used when adding a building to a property type that forbids one.
_BUILDING_COST = {"CRC": 450_000, "USD": 900}
_BUILDING_VALUE = "typed_built_area * typed_built_unit_value"
_TOTAL_IS_VALID = f"r03 = '{PASS}'"


@dataclass(frozen=True)
class DefectRecipe:
    """A mutation that violates a rule. A row labelled with that rule gets the first matching recipe."""

    rule_id: str
    name: str
    changes: Mapping[str, str]
    when: str = "true"
    also_breaks: tuple[str, ...] = ()
    readable: bool = True

    @property
    def readings(self) -> dict[str, str]:
        """SQL expressions for the updated typed columns; null where the cast fails."""
        return {
            f"typed_{name}": f"try_cast({value} AS {APPRAISAL_TYPES[name].simpleString()})"
            for name, value in self.changes.items()
            if name in APPRAISAL_TYPES
        }

    @property
    def suits(self) -> str:
        """SQL predicate checking that ``when`` holds and, if ``readable`` is set, every new value casts to its type."""
        cast_checks = (
            [f"{cast_expr} IS NOT NULL" for cast_expr in self.readings.values()]
            if self.readable
            else []
        )
        return " AND ".join([f"({self.when})", *cast_checks])


def build_recipes(policy: Policy) -> list[DefectRecipe]:
    """Build all recipes. The duplicate id recipe also needs ``pair_id``, the id to assign to both rows of a pair."""
    return [
        DefectRecipe(
            "R01", "shared id", {"appraisal_id": "pair_id"}, "pair_id IS NOT NULL"
        ),
        *_missing_field_recipes(),
        *_invalid_total_recipes(policy),
        *_invalid_building_recipes(policy),
        *_invalid_date_recipes(policy),
        *_invalid_location_recipes(),
        *_invalid_price_recipes(policy),
        _stale_valuation_recipe(policy),
    ]


def _missing_field_recipes() -> list[DefectRecipe]:
    blank = f"array('', 'N/A', ' ')[{uniform_int_between(0, 2, 'size')}]"
    conditions = {
        "built_unit_value": "typed_built_area > 0 AND turn < 0.25",
        "appraiser_id": "pick < 0.25",
        "parcel_id": "pick < 0.5",
        "report_date": "pick < 0.75",
        "works_value": "true",
    }
    return [
        DefectRecipe("R02", f"no {name}", {name: blank}, condition, readable=False)
        for name, condition in conditions.items()
    ]


def _invalid_total_recipes(policy: Policy) -> list[DefectRecipe]:
    error = f"greatest(abs(typed_total_value) * {_random_factor(0.03, 0.20)}, 2 * {_rounding_step(policy)})"
    high_total, low_total = (
        _round_to_step(f"typed_total_value {sign} {error}", policy) for sign in "+-"
    )
    return [
        DefectRecipe(
            "R03", "total too high", {"total_value": high_total}, "pick < 0.5"
        ),
        DefectRecipe("R03", "total too low", {"total_value": low_total}),
        DefectRecipe("R03", "total too high", {"total_value": high_total}),
    ]


def _invalid_building_recipes(policy: Policy) -> list[DefectRecipe]:
    """Build recipes that add or remove a building. Some leave the total unchanged, which also violates R03."""

    def build_variants(
        name: str, flag: str, area: str, price: str
    ) -> list[DefectRecipe]:
        changes = {"built_area": area, "built_unit_value": price}
        condition = f"building = '{flag}'"
        exceeds_tolerance = (
            f"abs({area} * {price} - {_BUILDING_VALUE}) > {_rounding_step(policy)}"
        )
        return [
            DefectRecipe(
                "R04", name, changes, f"{condition} AND NOT {_TOTAL_IS_VALID}"
            ),
            DefectRecipe(
                "R04",
                f"{name}, old total",
                changes,
                f"{condition} AND pick < 0.4 AND {exceeds_tolerance}",
                ("R03",),
            ),
            DefectRecipe(
                "R04",
                name,
                {
                    **changes,
                    "total_value": _total_value(policy, building=f"{area} * {price}"),
                },
                condition,
            ),
        ]

    area = uniform_int_between(60, 300, "size")
    cost = map_lookup("currency", _BUILDING_COST, 1000)
    return [
        *build_variants("building added", "FORBIDDEN", area, cost),
        *build_variants("building removed", "REQUIRED", "0", "0"),
    ]


def _invalid_date_recipes(policy: Policy) -> list[DefectRecipe]:
    def shift_date(base_date: str, low: int, high: int) -> str:
        return f"date_add({base_date}, {uniform_int_between(low, high, 'size')})"

    long_gap = policy.max_days_to_value + 15
    return [
        DefectRecipe(
            "R05",
            "inspected late",
            {"inspection_date": shift_date("typed_value_date", 5, 40)},
            "pick < 0.4",
        ),
        DefectRecipe(
            "R05",
            "reported early",
            {"report_date": shift_date("typed_value_date", -30, -3)},
            "pick < 0.7",
        ),
        DefectRecipe(
            "R05",
            "reported in the future",
            {"report_date": shift_date(snapshot_end_date(), 60, 180)},
            "pick < 0.85",
        ),
        DefectRecipe(
            "R05",
            "long gap",
            {
                "inspection_date": shift_date(
                    "typed_value_date", -long_gap - 74, -long_gap
                )
            },
        ),
    ]


def _invalid_location_recipes() -> list[DefectRecipe]:
    offset_degrees = (
        f"((radius_km + {uniform_between(40, 120, 'size')}) / {_KM_PER_DEGREE})"
    )
    shifted_coords = {
        "latitude": plain(f"centre_lat + {offset_degrees} * sin(2 * pi() * turn)"),
        "longitude": plain(
            f"centre_lon + {offset_degrees} * cos(2 * pi() * turn) / cos(radians(centre_lat))"
        ),
    }
    return [
        DefectRecipe(
            "R06", "point moved", shifted_coords, "pick >= 0.2 AND radius_km < 500"
        ),
        DefectRecipe(
            "R06",
            "coordinates swapped",
            {"latitude": "longitude", "longitude": "latitude"},
        ),
    ]


def _invalid_price_recipes(policy: Policy) -> list[DefectRecipe]:
    """Build recipes that move the land price outside its band, recomputing the total if it was valid."""

    def build_variants(
        name: str, price: str, condition: str = "true"
    ) -> list[DefectRecipe]:
        price = f"try_cast({price} AS DECIMAL(16, 2))"
        return [
            DefectRecipe(
                "R07",
                name,
                {"land_unit_value": price},
                f"{condition} AND NOT {_TOTAL_IS_VALID}",
            ),
            DefectRecipe(
                "R07",
                name,
                {
                    "land_unit_value": price,
                    "total_value": _total_value(policy, land_price=price),
                },
                condition,
            ),
        ]

    return [
        *build_variants(
            "price too low",
            f"unit_min * {_random_factor(0.2, 0.6)}",
            "pick >= 0.65 AND unit_min >= 1",
        ),
        *build_variants(
            "price too high",
            f"unit_max + greatest(abs(unit_max) * {_random_factor(0.6, 3.0)}, 1)",
        ),
    ]


def _stale_valuation_recipe(policy: Policy) -> DefectRecipe:
    """Build a recipe that backdates the value date past the age limit, shifting the other two dates to match."""
    months = uniform_int_between(
        policy.max_age_months + 1, policy.max_age_months + 36, "size"
    )
    stale_date = f"date_sub(add_months({snapshot_end_date()}, -{months}), {uniform_int_between(0, 27, 'pick')})"
    dates = {
        "inspection_date": f"date_sub({stale_date}, {uniform_int_between(0, policy.max_days_to_value, 'turn')})",
        "value_date": stale_date,
        "report_date": f"date_add({stale_date}, {uniform_int_between(0, policy.max_days_to_report, 'turn')})",
    }
    return DefectRecipe("R08", "stale value", dates)


def _total_value(
    policy: Policy,
    land_price: str = "typed_land_unit_value",
    building: str = _BUILDING_VALUE,
) -> str:
    return _round_to_step(
        f"typed_land_area * {land_price} + {building} + typed_works_value", policy
    )


def _round_to_step(amount: str, policy: Policy) -> str:
    return f"try_cast(round(({amount}) / {_rounding_step(policy)}) * {_rounding_step(policy)} AS DECIMAL(18, 2))"


def _rounding_step(policy: Policy) -> str:
    return map_lookup("currency", policy.rounding_steps)


def _random_factor(low: float, high: float) -> str:
    return f"CAST({uniform_between(low, high, 'size')} AS DECIMAL(4, 2))"
