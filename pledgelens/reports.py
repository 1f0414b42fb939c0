"""Discovery of the reports that can be run against an input directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

REPORT_PACKAGES = (
    "validation",
    "quality",
    "warehouse",
    "reporting",
    "history",
    "calibration",
    "evaluation",
    "models",
    "plans",
)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions defined in each package's ``queries`` module, by name."""
    reports = {}
    for package in REPORT_PACKAGES:
        module = importlib.import_module(f"pledgelens.{package}.queries")
        for name, member in vars(module).items():
            is_public_module_function = (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_public_module_function and list(inspect.signature(member).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                reports[name] = member
    return reports
