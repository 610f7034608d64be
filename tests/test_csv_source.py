import csv
import datetime as dt
import os
import random
import tempfile

import pytest

from touchline.schemas import PLAYERS
from touchline.sources import csv_files, feeds
from touchline.sources.csv_files import read_records


def test_csv_snapshot_binds_by_header_and_keeps_file_order(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "players.csv")
    # Made-up rows; headers are deliberately out of order and use missing tokens.
    with open(path, "w") as f:
        f.write("Name,PlayerID,MarketValue,TeamID,DateOfBirth,Position,Nationality,ContractUntil,Extra\n")
        f.write("Ana,10,100,1,1998-06-15,GK,NA,2026-06-30,x\n")
        f.write("Bo,20,\"1,250,000\",2,2000-01-05,DF, ,2026-06-30,y\n")
        f.write("Cy ,30,250.5,N/A,2019-05-32,MF,Utopia,None,z\n")
        f.write("Ana,10,150.00,1,1998-06-15,GK,Utopia,2026-06-30,w\n")
    raw = feeds.read_csv_snapshot(spark, path, PLAYERS, 1, "2025-01-01 00:00:00")
    assert raw.columns[:3] == ["snapshot_id", "line_no", "snapshot_ts"]
    order = [r.PlayerID for r in raw.orderBy("line_no").collect()]
    assert order == ["10", "20", "30", "10"]
    parsed = feeds.ingest(raw, PLAYERS)
    got = {r.player_id: r for r in feeds.keep_last(parsed, "player_id").collect()}
    # Bo's money has a thousands separator and Cy's date does not exist: both lines drop.
    assert set(got) == {10}
    assert float(got[10].market_value) == 150.0 and got[10].nationality == "Utopia"
    rejects = sorted((r.column_name, r.raw_value) for r in feeds.rejects(raw, PLAYERS).collect())
    assert rejects == [("DateOfBirth", "2019-05-32"), ("MarketValue", "1,250,000")]
    assert parsed.filter(parsed.player_id == 10).count() == 2
    assert raw.select("snapshot_ts").first()[0] == dt.datetime(2025, 1, 1, 0, 0)


def test_several_csv_files_are_numbered_one_after_the_other(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows; the later file is the shorter one, so its lines would win only by file order.
    for name, lines in (("part-a.csv", ["10,Ana", "20,Bo", "30,Cy", "10,Anna"]), ("part-b.csv", ["10,Anita", "20,Bob"])):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(["PlayerID,Name", *lines]) + "\n")
    raw = feeds.read_csv_snapshot(spark, folder, PLAYERS, 1, "2025-01-01 00:00:00")
    assert [r.Name for r in raw.orderBy("line_no").collect()] == ["Ana", "Bo", "Cy", "Anna", "Anita", "Bob"]
    assert raw.select("line_no").distinct().count() == 6
    last = feeds.keep_last(feeds.ingest(raw, PLAYERS), "player_id").collect()
    assert {r.player_id: r.player_name for r in last} == {10: "Anita", 20: "Bob", 30: "Cy"}


@pytest.fixture
def small_splits(spark):
    """Input splits of 2,000 bytes, as if files were many times the size of a split."""
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_fields_with_line_breaks_in_files_cut_anywhere(spark, small_splits, tmp_path):
    # Made-up fields of quotes, commas and line breaks; some are longer than a split.
    draw, want = random.Random(1), {}
    for number, (end, quoting) in enumerate([("\n", csv.QUOTE_MINIMAL), ("\r\n", csv.QUOTE_MINIMAL), ("\n", csv.QUOTE_ALL)]):
        names = draw.sample("ABC", 3)
        with open(tmp_path / f"{number}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=end, quoting=quoting)
            writer.writerow(names)
            for record in range(1, 300):
                row = {name: "".join(draw.choices(["a", "b", '"', ",", "\n", " ", "é", "\r\n"], k=draw.choice([1, 3, 9, 5000 if record % 97 == 0 else 5])))
                       for name in "ABC"}
                writer.writerow([row[name] for name in names])
                want[number, record] = (row["A"], row["B"], row["C"], None)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    found = read_records(spark, str(tmp_path), ["A", "B", "C", "D"]).collect()
    assert len(found) == len(want)
    assert {(int(row["_file"][-5]), row["_record"]): tuple(row)[2:] for row in found} == want


def test_files_without_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B\n")
    (tmp_path / "b.csv").write_text("")
    assert read_records(spark, str(tmp_path), ["A"]).count() == 0
    (tmp_path / "c.csv").write_text("B,A\n1,2\n\n3\n")
    assert [tuple(row)[1:] for row in read_records(spark, str(tmp_path), ["A", "B"]).orderBy("_record").collect()] == [(1, "2", "1"), (3, None, "3")]


def test_lines_are_counted_without_a_shuffle(spark, small_splits, tmp_path):
    # Made-up lines.
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("PlayerID,Name\n" + '1,"An\nna"\n2,Bo\n' * 1_000)
    lines = csv_files._lines(spark, str(tmp_path))
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    records = read_records(spark, str(tmp_path), ["PlayerID", "Name"])
    assert records.groupBy("PlayerID", "Name").count().sort("PlayerID").collect() == [("1", "An\nna", 2_000), ("2", "Bo", 2_000)]
    assert records.select("_file", "_record").distinct().count() == 4_000
