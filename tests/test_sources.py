"""Tests for reading external files and round-tripping output tables."""

import csv
import gzip
import random
from datetime import date

import pytest

from quotelens.functions.frames import create_literal_table
from quotelens.operators.series import parse_observations
from quotelens.queries.quotes import quote_files_preprocess
from quotelens.schemas import QUOTE_COLUMNS
from quotelens.sources.csv import read_csv, write_csv
from quotelens.sources.filesystem import read_json
from quotelens.sources.outputs import MissingTableError, OutputFolder
from quotelens.sources.text_files import read_quote_lines, read_series_files
from tests.builders import make_quote_line, write_master_data

HEADER = ",".join(QUOTE_COLUMNS)


def test_csv_round_trips_special_characters_and_is_readable_by_stdlib(spark, tmp_path):
    # Synthetic text, deliberately full of special characters.
    alphabet = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "\0",
        "﻿",
        "東",
    ]
    rng = random.Random(2)

    def make_text():
        return "".join(rng.choices(alphabet, k=rng.randrange(1, 5)))

    rows = [
        (make_text(), number, rng.lognormvariate(0, 30), make_text())
        for number in range(3000)
    ]
    rows += [(None, 3000, None, None), ("null", 3001, 5e-324, "x" * 100_000)]
    df = create_literal_table(
        spark, rows, "first string, number bigint, amount double, last string"
    )
    write_csv(df, str(tmp_path))

    assert read_csv(spark, str(tmp_path), df.schema).orderBy("number").collect() == rows
    records = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    actual = {
        int(record["number"]): (record["first"], record["last"]) for record in records
    }
    assert actual == {
        number: (first or "", last or "") for first, number, _, last in rows
    }


def test_csv_export_overwrites_previous_output(spark, tmp_path):
    schema = "name string, day date"
    write_csv(
        create_literal_table(spark, [("old", None)] * 9, schema).repartition(3),
        str(tmp_path),
    )
    new_df = create_literal_table(spark, [("", date(1000, 2, 1))], schema)
    write_csv(new_df, str(tmp_path))
    assert read_csv(spark, str(tmp_path), new_df.schema).collect() == [
        (None, date(1000, 2, 1))
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    files = {
        "a 1+1%.csv": [f"a{number}" for number in range(900)],
        "b.csv": ["b0", "", "b2"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert sorted(read_quote_lines(session, str(tmp_path)).collect()) == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_processes_uploads_and_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    csv_lines = [
        "﻿" + HEADER,
        make_quote_line(
            quote_id="A", supplier_name='"Nuts, ""Bolts"" \\"', order_volume="1.2e3"
        ),
        make_quote_line(quote_id="B", supplier_name='"never closed'),
        "   ",
        make_quote_line(quote_id="C", unit_price="n/a"),
        make_quote_line(quote_id="D") + ",extra",
    ]
    gzip_lines = [HEADER, *(make_quote_line(quote_id=quote_id) for quote_id in "ABC")]
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    (uploads_dir / "1.csv").write_text("\n".join(csv_lines), encoding="utf-8")
    (uploads_dir / "2.csv.gz").write_bytes(
        gzip.compress("\n".join(gzip_lines).encode())
    )
    output = OutputFolder(spark, str(tmp_path / "out"))

    write_master_data(spark, tmp_path)
    processed_df = quote_files_preprocess(
        spark, str(tmp_path), output.root, files_dir=str(uploads_dir)
    )

    valid_df = processed_df.select("quote_id", "supplier_name", "order_volume")
    assert sorted(valid_df.collect()) == [
        ("A", 'Nuts, "Bolts" \\', 1200),
        ("B", "Example Works", 1000),
    ]
    malformed_df = output.read("malformed_lines").drop("line_id")
    assert sorted(malformed_df.collect()) == [
        ("1.csv", 3, csv_lines[2]),
        ("1.csv", 6, csv_lines[5]),
    ]
    report = read_json(spark, output.path("processed_uploads_quality.json"))
    assert (report["raw"]["rows"], report["duplicates_dropped"]) == (5, 2)


def test_series_file_columns_are_read_by_position(spark, tmp_path):
    (tmp_path / "tin.csv").write_text(
        'DAY,TIN\n2022-01-03,1.5\n2022-01-04,.\n"2022-01-05","2"\n'
    )
    (tmp_path / "zinc.csv").write_text(
        "when,price\n2022-02-01,12,5\n<html>\n2022-02-02,-3\n"
    )
    observations_df = parse_observations(
        read_series_files(spark, str(tmp_path), feed="fallback")
    )
    assert sorted(observations_df.collect()) == [
        ("tin", "fallback", date(2022, 1, 3), 1.5),
        ("tin", "fallback", date(2022, 1, 5), 2.0),
        ("zinc", "fallback", date(2022, 2, 2), -3.0),
    ]


def test_table_without_success_marker_is_treated_as_missing(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.write("numbers", spark.range(3))
    assert output.read("numbers").count() == 3
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    with pytest.raises(MissingTableError, match="numbers, letters"):
        output.require("numbers", "letters")
