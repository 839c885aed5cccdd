"""DuckDB statements of what the warehouse jobs return, used as test oracles.

``warehouse.sql`` defines the warehouse as a chain of CTEs over the landed
tables; each ``<query>.sql`` holds the final statement of one query, either a
SELECT over those CTEs or, when it starts with a comma, more CTEs followed by
its SELECT.
"""

from importlib import resources


def names() -> list:
    """Queries that have a DuckDB statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "warehouse.sql")


def statement(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    base = resources.files(__package__)
    ctes = (base / "warehouse.sql").read_text(encoding="utf-8").rstrip()
    final = (base / f"{name}.sql").read_text(encoding="utf-8")
    final = "\n".join(line for line in final.splitlines() if not line.startswith("-- "))
    return ctes + ("\n" if final.lstrip().startswith(",") else "\n") + final
