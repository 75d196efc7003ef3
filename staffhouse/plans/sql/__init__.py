"""DuckDB statements of what the warehouse jobs return, used to test them.

``warehouse_load_rules.sql`` states the load rules over the landing tables as
one WITH clause; every other file continues it with one job's result.  The
landing tables must be registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources

RULES_FILE = "warehouse_load_rules.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def oracle_query(name: str) -> str:
    """The full DuckDB query for the job ``name``."""
    return _read(RULES_FILE).rstrip() + "\n" + _read(f"{name}.sql")


def oracle_queries() -> dict[str, str]:
    """Every job that has a DuckDB statement, by job name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != RULES_FILE
    )
    return {name: oracle_query(name) for name in names}
