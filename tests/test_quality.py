"""Quality checks on small made-up tables with planted faults."""
from skyledger.plans.analytics import preview_rows
from skyledger.plans.staging import quarantine_reasons
from skyledger.plans.warehouse import create_star_schema
from skyledger.sources.json_sources import flatten_json_pages


def test_each_fault_of_a_line_has_its_reason(spark):
    good = {"datetime": "10/10/1999 20:30", "city": "reno", "state": "nv", "country": "us", "shape": "disk",
            "duration_seconds": "5", "date_posted": "10/12/1999", "latitude": "1", "longitude": "2"}
    faults = [("data_invalida", "datetime", "13/45/1999 20:30"), ("postagem_invalida", "date_posted", "soon"),
              ("lag_fora_do_intervalo", "date_posted", "1/1/1990"), ("duracao_invalida", "duration_seconds", "long"),
              ("duracao_suspeita", "duration_seconds", "90000"), ("coordenada_invalida", "latitude", "north")]
    lines = [good] + [good | {column: value} for _, column, value in faults]
    raw = spark.createDataFrame([(i, *line.values()) for i, line in enumerate(lines)],
                                "line_no long, " + ", ".join(f"{c} string" for c in good))
    got = sorted(map(tuple, quarantine_reasons(raw).collect()))
    assert got == [(i + 1, reason, value) for i, (reason, _, value) in enumerate(faults)]


def test_a_page_fetched_twice_counts_once(spark):
    body = '{"results": [{"id": "a", "status": {"id": 1}}, {"id": "b"}]}'
    launches = flatten_json_pages(spark.createDataFrame([(1, body), (2, body)], "fetch_no long, body string"))
    assert sorted((r["id"], r["status.id"]) for r in launches.collect()) == [("a", 1), ("b", None)]


def test_preview_follows_the_given_order(spark):
    assert [r.id for r in preview_rows(spark.range(9), 2, ["id"]).collect()] == [0, 1]
