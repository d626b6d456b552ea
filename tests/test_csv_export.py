"""CSV exports with line breaks inside fields: every value survives, and many tasks read one file. Rows are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest

from ratewise.sources import csv_export

SCHEMA = "review_id BIGINT, text STRING, overall INT, name STRING"
ODD = [None, "", "nan", " both ends ", "\ttab\t", 'say "hi"', '"', '""', "a,b", "one\ntwo", "one\r\ntwo\r\n", "\n\n", "back\\slash \\\" \\n",
       "日本語 😀 é", "ends with quote\"", "\"\n\"", ",", "#", "null", "NULL", "'", "\r", "a\rb"]


def write_csv(path: str, rows, line_end: str = "\n", header=("", "review_id", "text", "overall", "name")) -> None:
    """As pandas writes it: null is empty, everything that needs it is quoted, and so is ''."""
    def field(value):
        if value is None:
            return ""
        value = str(value)
        quoted = value == "" or any(c in value for c in ',"\n\r')
        return '"' + value.replace('"', '""') + '"' if quoted else value
    with open(path, "w", newline="", encoding="utf-8") as out:
        for row in [header, *((i, *r) for i, r in enumerate(rows))]:
            out.write(",".join("" if row is header and v == "" else field(v) for v in row) + line_end)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_every_value_survives(spark, tmp_dir, line_end):
    rows = [(i, text, i % 6 or None, ODD[-i % len(ODD)]) for i, text in enumerate(ODD)] * 2
    write_csv(f"{tmp_dir}/a.csv", rows, line_end)
    write_csv(f"{tmp_dir}/b.csv", rows[:3], line_end)
    found = csv_export.import_csv_export(spark, f"{tmp_dir}/*.csv", f"{tmp_dir}/table", SCHEMA)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows + rows[:3], key=str)


def test_one_file_is_read_by_many_tasks(spark, tmp_dir):
    """Blocks end anywhere: in a word, inside quotes, and within a field longer than several blocks."""
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(["word ", "\n", '"', ",", "\r\n", "é", ""], k=rng.randrange(60))), 3, None) for i in range(900)]
    rows[400] = (400, "long\n" * 9000, 1, 'after "it"')
    rows[500] = (500, "no break " * 4000, 1, "")
    write_csv(f"{tmp_dir}/one.csv", rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert csv_export.numbered_lines(spark, f"{tmp_dir}/one.csv").select("block").distinct().count() > 20
        found = csv_export.read_csv_export(spark, f"{tmp_dir}/one.csv", SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == rows
    with open(f"{tmp_dir}/one.csv", newline="", encoding="utf-8") as lines:
        assert len(list(csv.reader(lines))) == 901


def test_faults_are_reported(spark, tmp_dir):
    write_csv(f"{tmp_dir}/short.csv", [(1, "a", 2)], header=("", "review_id", "text", "overall"))
    with pytest.raises(ValueError, match="name"):
        csv_export.read_csv_export(spark, f"{tmp_dir}/short.csv", SCHEMA)
    with open(f"{tmp_dir}/open.csv", "w") as out:
        out.write('review_id,text,overall,name\n1,"never closed,2,x\n')
    with pytest.raises(ValueError, match="never ends"):
        csv_export.read_csv_export(spark, f"{tmp_dir}/open.csv", SCHEMA)
    write_csv(f"{tmp_dir}/empty.csv", [])
    assert csv_export.read_csv_export(spark, f"{tmp_dir}/empty.csv", SCHEMA).collect() == []
