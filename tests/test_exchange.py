from __future__ import annotations

from ratewise.sources import exchange


def test_no_csv_file_grows_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exchange, "ROWS_A_FILE", 10)
    rows = spark.range(95).selectExpr("id", "concat('two\n\"lines\" ', id) text").coalesce(1)
    exchange.write_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 10
    assert sorted(exchange.read_csv(spark, str(tmp_path / "csv"), rows.schema).collect()) == sorted(rows.collect())
