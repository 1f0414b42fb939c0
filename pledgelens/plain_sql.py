"""Reference implementations in plain SQL, run in DuckDB over views named after the input tables.

Each statement lives in the ``sql`` folder next to the code it verifies. It is written for clarity rather than
scale and shares no logic with that code, so tests can compare the two. A statement may depend on others,
which it declares in a ``-- uses:`` line.
"""

from pathlib import Path

STATEMENT_PATHS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}

# Free-text columns that appear in a result but not in its reference SQL.
FREE_TEXT_COLUMNS = {
    "extract_incidents": ("observed", "expected"),
    "fact_incident": ("observed", "expected"),
    "incident_digest": ("detail",),
    "work_list": ("detail",),
    "verify_lookups": ("check_name",),
    "build_warehouse": ("check_name",),
    "memo_figures": ("headline",),
    "strategy_uplift": ("headline",),
}

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Load a statement by name, with its dependencies prepended as common table expressions (CTEs)."""
    return inline_dependencies(STATEMENT_PATHS[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Return the SQL with its transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        lines = [
            line.removeprefix(_USES_DIRECTIVE)
            for line in text.splitlines()
            if line.startswith(_USES_DIRECTIVE)
        ]
        for name in " ".join(lines).replace(",", " ").split():
            if name not in dependencies:
                body = STATEMENT_PATHS[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if dependencies else sql
