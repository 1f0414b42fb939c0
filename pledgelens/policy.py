"""The lender's validation thresholds and the constants shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

PASS = "PASS"
FAIL = "FAIL"
NOT_APPLICABLE = "NOT_APPLICABLE"
UNKNOWN = "UNKNOWN"

# Reliability levels from best to worst, mapped to the required action.
LEVEL_ACTIONS = {
    "RELIABLE": "NONE",
    "REVIEW": "DOCUMENT_CHECK",
    "UNRELIABLE": "REINSPECTION",
}
LEVELS = tuple(LEVEL_ACTIONS)

# Allowed values for the enumerated fields.
CURRENCIES = ("CRC", "USD")
ZONES = ("METRO_CORE", "METRO_RING", "MID_CITY", "RURAL", "COAST")
BUILDING_FLAGS = ("REQUIRED", "FORBIDDEN", "OPTIONAL")
SEVERITIES = ("BLOCK", "REVIEW")
PURPOSES = ("mortgage", "leasing", "revaluation", "insurance", "accounting", "sale")
LOAN_STATUSES = ("ACTIVE", "CANCELLED")


@dataclass(frozen=True)
class Policy:
    """Validation rule thresholds. The rule catalog defines which rules are active and their severity."""

    rounding_steps: Mapping[str, int] = field(
        default_factory=lambda: {"CRC": 1000, "USD": 1}
    )
    max_days_to_value: int = 30
    max_days_to_report: int = 15
    latitude_range: tuple[float, float] = (8.0, 11.3)
    longitude_range: tuple[float, float] = (-86.0, -82.5)
    max_age_months: int = 24
    point_digits: int = 6
