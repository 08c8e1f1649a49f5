"""Reference SQL of the batch jobs, for DuckDB over views named after the tables.

Each ``sql/<job>.sql`` states in plain SQL what the job of that name returns, as a
second, independent computation to test the Spark job against. Files share the
definitions in ``sql/common.sql`` (verdicts, ok readings, zones); a file that starts
with a comma continues that ``WITH`` list with CTEs of its own.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("zonestream.plans") / "sql"
COMMON = "common"


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != f"{COMMON}.sql")


def reference_sql(name: str, records: str = "sensor_messages") -> str:
    """The complete DuckDB query for job ``name``; ``records`` names the relation
    of topic records the shared definitions read (a view or a parenthesised query)."""
    body = (_SQL / f"{name}.sql").read_text().strip()
    common = (_SQL / f"{COMMON}.sql").read_text().strip()
    common = common.replace("FROM sensor_messages", f"FROM {records}")
    return f"WITH\n{common}\n{body}"

