"""Scans and sinks round trips in fresh scratch folders."""

import csv
import io
import os
import tempfile
from random import Random

import pytest

from skyledger.plans.staging import stage_export, stage_reports
from skyledger.plans.warehouse import Warehouse, create_star_schema, processed_tables, reload_table, reload_warehouse
from skyledger.schemas import EXTRA_REPORT, SIGHTING_REPORTS, STAGING, STAR_TABLES
from skyledger.sources import read_report_export, scan_csv, scan_jsonl, scan_parquet, write_parquet


def test_scan_latin1_csv_with_spaced_header_and_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "reports.csv")
    # Made-up export rows; the last header name ends in a space as in the real export.
    text = 'datetime,city,"longitude "\n10/10/1949 20:30,s\xe3o paulo,-46.6\n1/1/2000 0:00,NA,"1,5"\n'
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    rows = scan_csv(spark, path, encoding="latin-1", null_tokens=["NA"]).collect()
    assert [r["city"] for r in rows] == ["são paulo", None]
    assert rows[1]["longitude "] == "1,5"


def test_scan_jsonl_keeps_malformed_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "extra.jsonl")
    # Made-up lines: one valid object and one truncated.
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"city": "Ab", "cluster": 3}\n{"city": "Cd", "clu\n')
    rows = scan_jsonl(spark, path, EXTRA_REPORT).collect()
    assert rows[0]["city"] == "Ab" and rows[0]["cluster"] == 3 and rows[0]["_corrupt_record"] is None
    assert rows[1]["_corrupt_record"] is not None


def test_write_parquet_replaces_and_scan_prunes(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "stage")
    write_parquet(spark.range(5).selectExpr("id", "id * 2 AS twice"), path)
    write_parquet(spark.range(3).selectExpr("id", "id * 2 AS twice"), path)
    df = scan_parquet(spark, path, columns=["twice"], view="stage_view")
    assert sorted(r.twice for r in df.collect()) == [0, 2, 4]
    assert spark.sql("SELECT count(*) FROM stage_view").first()[0] == 3


def test_reload_table_is_idempotent_and_fills_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS reload_test LOCATION '{folder}/db'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS reload_test.t (a INT, b STRING, c DOUBLE, d INT DEFAULT 7) USING parquet "
              f"LOCATION '{folder}/t'")
    df = spark.createDataFrame([(1, "x", 9)], "a long, b string, extra int")
    reload_table(df, "reload_test.t")
    reload_table(df, "reload_test.t")
    rows = spark.table("reload_test.t").collect()
    assert [tuple(r) for r in rows] == [(1, "x", None, 7)]


def test_export_stages_like_its_landed_lines(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "export.csv")
    # Made-up reports under the headers of the real export.
    with open(path, "wb") as f:
        f.write(("datetime,city,state,country,shape,duration (seconds),duration (hours/min),comments,date posted,"
                 "latitude,longitude \n"
                 '10/10/1949 20:30,s\xe3o paulo,,br,disk,2700,45 minutes,"low, slow",4/27/2004,-23.5,-46.6\n'
                 "1/2/2000 0:00,reno,nv,us,,12,,,1/5/2000,39.5,-119.8\n").encode("latin-1"))
    landed = spark.createDataFrame([
        (1, "10/10/1949 20:30", "s\xe3o paulo", None, "br", "disk", "2700", "45 minutes", "low, slow", "4/27/2004",
         "-23.5", "-46.6"),
        (2, "1/2/2000 0:00", "reno", "nv", "us", None, "12", None, None, "1/5/2000", "39.5", "-119.8")],
        SIGHTING_REPORTS)
    got = sorted(stage_reports(read_report_export(spark, path)).collect())
    assert got == sorted(stage_reports(landed).collect()) and len(got) == 2


def _csv(rows, newline="\r\n"):
    out = io.StringIO()
    csv.writer(out, lineterminator=newline).writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("split_size", ["64", "1000", "128m"])
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_records_keep_their_positions_however_files_are_split(spark, split_size, newline):
    folder = tempfile.mkdtemp(prefix="run-")
    random = Random(7)
    # Made-up records with line breaks, quotes and commas inside fields, and words that some readers take for nulls.
    texts = ["", "NA", "null", "n/a", "caf\xe9", 'say "hi"', "a, b", "two\nlines", "\n", 'x\n"\n"\n,', "\n\n\nlong " * 30, "plain"]
    rows = [[random.choice(texts), str(i), random.choice(texts)] for i in range(400)]
    for name, part in (("a.csv", rows[:150]), ("b.csv", rows[150:])):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(_csv([["left", "i", "right "], *part], newline).encode("latin-1"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    try:
        got = scan_csv(spark, folder, encoding="latin-1", number="at").orderBy("at").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in got] == [(i + 1, *(v or None for v in row)) for i, row in enumerate(rows)]


def test_staged_export_keeps_positions_and_words(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up export: the second report has no valid time, the third a line break and the word NA.
    with open(os.path.join(folder, "export.csv"), "wb") as f:
        f.write(_csv([["datetime", "city", "state", "country", "shape", "duration (seconds)", "duration (hours/min)", "comments",
                       "date posted", "latitude", "longitude "],
                      ["1/2/2000 5:07", "reno", "nv", "us", "disk", "12", "", "", "1/5/2000", "39.5", "-119.8"],
                      ["soon", "reno", "nv", "us", "disk", "12", "", "", "1/5/2000", "39.5", "-119.8"],
                      ["1/2/2000 6:00", "na", "NA", "", "", "", "", "two\nlines", "", "", ""]]).encode("latin-1"))
    create_star_schema(spark, "export_test", f"{folder}/db", tables=[STAGING])
    wh = Warehouse(spark, "export_test", f"{folder}/db")
    for _ in range(2):
        rows = stage_export(spark, f"{folder}/export.csv", wh).orderBy("line_no").collect()
    assert [(r.line_no, r.data_completa.hour, r.cidade, r.estado, r.pais, r.shape) for r in rows] == [
        (1, 5, "reno", "nv", "us", "disk"), (3, 6, "na", "na", "us", "unknown")]


def test_reload_fills_what_files_lack_by_the_tables_defaults(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    create_star_schema(spark, "reload_star_test", f"{folder}/db")
    wh = Warehouse(spark, "reload_star_test", f"{folder}/db")
    wh.replace("dim_fonte", spark.createDataFrame([(9, "kept")], "sk_fonte int, nome_fonte string"))
    # Made-up files: a fact whose columns stand in another order and partly lack, a dimension with one too many.
    spark.createDataFrame([(5.0, 3, 8), (None, 4, 9)], "latitude double, sk_local long, sk_avistamento int").write.parquet(
        f"{folder}/files/fato_avistamento.parquet")
    spark.createDataFrame([("x", 3, "reno")], "more string, sk_local int, cidade string").write.parquet(
        f"{folder}/files/dim_local.parquet")
    for _ in range(2):
        report = reload_warehouse(wh, processed_tables(spark, f"{folder}/files")).collect()
    fact = wh["fato_avistamento"].orderBy("sk_avistamento").collect()
    assert [(r.sk_avistamento, r.sk_local, r.latitude, r.duracao_suspeita, r.quantidade_relato, r.sk_tempo) for r in fact] == [
        (8, 3, 5.0, False, 1, None), (9, 4, None, False, 1, None)]
    got = {(r.tabela, r.coluna): (r.origem, r.linhas, r.preenchidas) for r in report}
    assert len(got) == len(report) == sum(len(t.columns) for t in STAR_TABLES)
    assert got["fato_avistamento", "latitude"] == ("arquivo", 2, 1)
    assert got["fato_avistamento", "quantidade_relato"] == ("padrao", 2, 2)
    assert got["fato_avistamento", "sk_tempo"] == ("padrao", 2, 0)
    assert got["dim_local", "cidade"] == ("arquivo", 1, 1) and got["dim_local", "regiao"] == ("padrao", 1, 0)
    assert got["dim_fonte", "nome_fonte"] == ("mantida", 1, 1) and got["dim_tempo", "ano"] == ("mantida", 0, 0)


def test_csv_records_are_parsed_once_under_a_filter(spark, tmp_path):
    from skyledger.sources.csv_records import scan_csv
    (tmp_path / "a.csv").write_text("a,b\n1,2\n,3\n")
    rows = scan_csv(spark, str(tmp_path / "a.csv"), number="n").where("a IS NOT NULL AND b <> 'x'")
    assert [tuple(r) for r in rows.collect()] == [(1, "1", "2")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
