"""CSV extracts and dated snapshots keep every value exactly."""

from conftest import data_dir, spark_rows
from pyspark.sql import functions as F

from vintagepanel.operators.conform import select_entities
from vintagepanel.sources import snapshots
from vintagepanel.sources.extract import read_extract

HEADER = 'Entity,Code,Year,"Unemployment, total (% of total labor force) (modeled ILO estimate)"'


def test_csv_quotes_commas_blanks_and_nulls(spark, tmp_path):
    # Made-up extract lines exercising quoting and empty fields.
    body = "\n".join([
        HEADER,
        '"Corin, Rep.",COR,2021,21.5',
        '"The ""Hills"" Area",HIL,2020,3.999999',
        ' Padded ,PAD,2019,-0.25',
        'Ålvik Økonomi,ÅLV,2018,1e-06',
        ',,,',
        'World,,2022,',
    ])
    path = tmp_path / "extract.csv"
    path.write_text(body + "\n", encoding="utf-8")
    got = sorted(spark_rows(read_extract(spark, str(path)))[1], key=str)
    assert got == sorted([
        ("Corin, Rep.", "COR", 2021, 21.5),
        ('The "Hills" Area', "HIL", 2020, 3.999999),
        (" Padded ", "PAD", 2019, -0.25),
        ("Ålvik Økonomi", "ÅLV", 2018, 1e-06),
        (None, None, None, None),
        ("World", None, 2022, None),
    ], key=str)


def test_header_only_csv_gives_typed_empty_result(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text(HEADER + "\n", encoding="utf-8")
    df = read_extract(spark, str(path))
    assert df.count() == 0
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string", "int", "double"]


def test_snapshots_one_folder_per_date_and_rewrite_replaces_one(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_extract.parquet")
    root = str(tmp_path / "snap")
    snapshots.write_snapshots(raw, root)
    dates = snapshots.snapshot_dates(spark, root)
    assert dates == sorted(r[0] for r in raw.select("load_date").distinct().collect())
    day = "2025-05-01"
    back = snapshots.read_snapshot(spark, root, day)
    assert back.columns == raw.columns
    assert sorted(spark_rows(back)[1], key=str) == sorted(spark_rows(raw.where(F.col("load_date") == day))[1], key=str)
    snapshots.write_snapshot(raw.where(F.col("load_date") == day).limit(3), root, day)
    assert snapshots.read_snapshot(spark, root, day).count() == 3
    other = "2025-04-01"
    assert snapshots.read_snapshot(spark, root, other).count() == raw.where(F.col("load_date") == other).count()


def test_select_entities_exact_codes(spark):
    rows = [("d", "A", "ABC", 1, 1.0), ("d", "B", " ABC", 1, 1.0), ("d", "C", None, 1, 1.0), ("d", "D", "abc", 1, 1.0)]
    raw = spark.createDataFrame(rows, "load_date string, entity string, code string, year int, unemployment_total_pct double")
    assert [r.entity for r in select_entities(raw, "ABC~XYZ").collect()] == ["A"]
    assert select_entities(raw, "").count() == 0
