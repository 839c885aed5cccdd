"""Run the DuckDB statements of the warehouse over the landed tables and
compare them with Spark results, ignoring row order."""

import math

import duckdb

from skyledger.plans import sql as statements

TABLES = ["sighting_reports", "extra_report_lines", "airport_sites", "launch_records",
          "pageview_responses", "launch_pages"]


def duckdb_rows(raw_dir: str, name: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    rel = con.execute(statements.statement(name))
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _sort_key(row):
    # Floats are ordered coarsely so that last-bit differences (summation
    # order) do not reorder rows; other values are ordered exactly.
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, "nan" if math.isnan(x) else f"{round(x, 3):.3f}"))
        elif hasattr(x, "isoformat"):
            out.append((2, x.isoformat()))
        else:
            out.append((3, repr(x)))
    return out


def _same(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, float) or isinstance(y, float):
        return x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=rel)
    return x == y


def compare(spark_rows, duck_rows, rel: float = 1e-9):
    """Differences between two row multisets (empty when equal): rows are
    matched after sorting, doubles within a relative tolerance."""
    a = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    diffs = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(u, v, rel) for u, v in zip(x, y)):
            diffs.append(f"spark {x} != duckdb {y}")
            if len(diffs) > 5:
                break
    return diffs
