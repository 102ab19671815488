"""Reference SQL for DuckDB: independent statements of what some queries return,
used by the tests to check the Spark jobs. Each file in ``sql/`` is named for the
query whose result it computes."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("parity.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
