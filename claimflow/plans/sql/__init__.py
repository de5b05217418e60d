"""Expected-result SQL for DuckDB stating what several jobs return.

Each ``NAME.sql`` file computes the result of the job of the same name over
the input tables, registered as views under their table names. The tests run
both and compare. The SQL is an independent statement of the semantics, not
how the Spark jobs compute them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The expected-result SQL text of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_all() -> dict[str, str]:
    """Every expected-result SQL text, keyed by job name."""
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    }
