"""Data quality and exposure analysis for loan collateral, on Spark."""

from pledgelens.policy import Policy
from pledgelens.portfolio import Portfolio
from pledgelens.validation.rules import Rule, standard_rules
from pledgelens.validation.validator import Validator

__all__ = ["Policy", "Portfolio", "Rule", "Validator", "standard_rules"]
