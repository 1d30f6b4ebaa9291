"""CSV with JSON cells round-trips exactly; lenient defaults and latest-per-entity on small cases."""

import datetime as dt
import tempfile

from folders import data_dir
from pyspark.sql import functions as F

from marquee.operators import clean, history
from marquee.sources.tables import SCHEMAS, csv_records, read_csv_table, read_table, write_csv_table


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[key] is None, r[key], str(r)))


def test_csv_round_trip_keeps_json_cells_blanks_and_nulls(spark):
    for name, key in (("movies", 0), ("credits", 0)):
        original = read_table(spark, data_dir("odd"), name)
        folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
        write_csv_table(original, folder)
        back = read_csv_table(spark, folder, name)
        assert back.columns == original.columns
        assert _rows(back.select(*original.columns), 0) == _rows(original, 0)


def test_csv_cells_survive_whatever_they_hold_and_wherever_the_file_is_cut(spark):
    cells = [None, "", " ", "  padded ", "a\nb", "a\r\nb\r\n", "\r", "end\r", "\n\n", 'say "hi", then', '"', '""', '\\"', "back\\",
             "null", "NULL", "NaN", "\\N", "007", "1e5", "2020-01-01", "title", "#note", "a,b", "é 日本", '[{"name": "x, \\"y\\""}', "long " * 300]
    names = SCHEMAS["movies"].fieldNames()
    rows = []
    for i, cell in enumerate(cells * 3):
        row = dict.fromkeys(names) | {"id": i, "title": cell, "overview": cells[i * 7 % len(cells)], "popularity": i / 7,
                                      "spoken_languages": cell}
        rows.append(tuple(row[n] for n in names))
    original = spark.createDataFrame(rows, SCHEMAS["movies"]).coalesce(1)
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    write_csv_table(original, folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        back = read_csv_table(spark, folder, "movies")
        assert csv_records(spark, folder).count() == len(rows)
        got = _rows(back, 0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == rows
    write_csv_table(original.limit(0), folder)
    empty = read_csv_table(spark, folder, "movies")
    assert empty.columns == names and empty.count() == 0


def test_csv_with_carriage_returns_at_line_ends(spark, tmp_path):
    (tmp_path / "credits.csv").write_bytes(b'id,title,cast,crew\r\n1,"a\r\nb",[],x\r\n\r\n2,,"",y\r\n')
    assert _rows(read_csv_table(spark, str(tmp_path), "credits"), 0) == [(1, "a\r\nb", "[]", "x"), (2, None, "", "y")]


def test_credits_key_named_id_is_accepted(spark):
    credits = read_table(spark, data_dir("odd"), "credits").withColumnRenamed("movie_id", "id")
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    write_csv_table(credits, folder)
    back = read_csv_table(spark, folder, "credits")
    assert "movie_id" in back.columns and back.count() == credits.count()


def test_fill_defaults_casts_leniently_then_fills(spark):
    df = spark.createDataFrame([("12", None, None), ("x", "a", 1), (None, "", 2)], "runtime string, name string, gender int")
    out = clean.fill_defaults(df, {"name": "", "gender": 0}, {"runtime": "double"})
    assert [tuple(r) for r in out.orderBy(F.col("gender"), F.col("name")).collect()] == [
        (12.0, "", 0), (None, "a", 1), (None, "", 2)]


def test_latest_value_takes_last_row_by_date_then_key(spark):
    d = dt.date
    rows = [("Ann", 1.0, d(2000, 1, 1), 1), ("ann", 2.0, d(2001, 1, 1), 2), ("ANN", 3.0, d(2001, 1, 1), 3),
            ("Bo", 5.0, d(1999, 1, 1), 4)]
    df = spark.createDataFrame(rows, "name string, v double, day date, id int")
    got = {r["name"]: r["v"] for r in history.latest_value(df, "name", "v", "day", "id").collect()}
    assert got == {"ann": 3.0, "bo": 5.0}
