"""The command line runs the warehouse jobs."""

import json

from conftest import data_dir
from pyspark.sql import functions as F

from vintagepanel.__main__ import main
from vintagepanel.plans import jobs
from vintagepanel.sources import snapshots, tables

HEADER = 'Entity,Code,Year,"Unemployment, total (% of total labor force) (modeled ILO estimate)"'


def test_cli_commands(spark, tmp_path, capsys):
    small = data_dir("sf0.001")
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    jobs.seed_warehouse(
        wh, spark.read.parquet(f"{small}/rate_history.parquet"), spark.read.parquet(f"{small}/rate_mart.parquet")
    )
    csv = tmp_path / "release.csv"
    # Made-up extract rows for the test.
    csv.write_text(HEADER + '\n"Nordby, East",NBE,2023,4.5\n"Nordby, East",NBE,2022,4.0\n', encoding="utf-8")

    assert main(["run-release", "--warehouse", wh.root, "--csv", str(csv), "--load-date", "2025-07-01"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["mart_rows"] == tables.read_mart(spark, wh.mart).count()
    assert tables.read_mart(spark, wh.mart).where(F.col("entity") == "Nordby, East").count() == 2

    assert main(["load-release", "--warehouse", wh.root, "--load-date", "2025-07-01"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["valid"] is True

    assert main(["refresh-views", "--warehouse", wh.root]) == 0
    views = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(views) == {"mv_top_unemployment_countries", "mv_unemployment_trends", "mv_unemployment_by_category"}

    landed = str(tmp_path / "landed")
    raw = spark.read.parquet(f"{small}/raw_extract.parquet")
    snapshots.write_snapshots(raw.where(F.col("load_date") == "2025-02-01"), landed)
    assert main(["rebuild", "--warehouse", str(tmp_path / "fresh"), "--snapshots", landed]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"releases": 1, "rejected": 0}


def test_rejected_release_exits_with_an_error(tmp_path, spark, capsys):
    csv = tmp_path / "bad.csv"
    # Made-up extract with an impossible rate; no mart is stored yet.
    csv.write_text(HEADER + "\nNordby,NBE,2023,123456.0\n", encoding="utf-8")
    command = ["run-release", "--warehouse", str(tmp_path / "empty"), "--csv", str(csv), "--load-date", "2025-07-01"]
    assert main(command) == 2
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["valid"] is False and out["mart_rows"] == 0
