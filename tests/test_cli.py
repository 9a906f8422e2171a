"""The command-line runner prints or writes a query's result."""

from roadlens.__main__ import available, main


def test_lists_queries():
    names = available()
    assert "hourly_distribution" in names and "clean_incidents" in names


def test_show_and_write(spark, small_dir, scratch, capsys):
    main(["top_areas", small_dir, "--show", "3"])
    assert "area_name" in capsys.readouterr().out
    main(["hour_ranking", small_dir, "--out", f"{scratch}/hours", "--format", "csv"])
    back = spark.read.option("header", True).csv(f"{scratch}/hours")
    assert back.columns == ["hour", "incident_count", "hour_label"]
    assert back.count() == 24
