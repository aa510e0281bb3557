"""Tests for multiline CSV records, checked against a sequential reference parser.

The malformed lines in these files are synthetic test data.
"""

import csv
import random
import re

from quotelens.cli import main
from quotelens.plans.preparation import QuoteLog, publish_quote_files
from quotelens.schemas import QUOTE_COLUMNS
from quotelens.session import temporary_settings
from quotelens.sources.outputs import OutputFolder
from tests.builders import make_catalogues, column, make_quote_line

FIELD = r'(?:"(?:[^"]|"")*"|[^",]*)'
RECORD = re.compile(rf"{FIELD}(?:,{FIELD}){{{len(QUOTE_COLUMNS) - 1}}}")

# Valid both as the start of a record and as the end of one opened by an identical line.
AMBIGUOUS_LINE = '"' + "," * (len(QUOTE_COLUMNS) - 1)


def parse_records_sequentially(text):
    """Return the starting line number, line count, status and supplier name of each record."""
    lines, start, records = text.split("\n"), 1, []
    while start < len(lines):
        end = start + 1
        while "".join(lines[start:end]).count('"') % 2 and end < len(lines):
            end += 1
        if RECORD.fullmatch(record := "\n".join(lines[start:end])):
            supplier_name = next(csv.reader([record]))[2] or None
            records.append((start + 1, end - start, "accepted", supplier_name))
            start = end
            continue
        if lines[start].strip(" "):
            records.append((start + 1, 1, "malformed", None))
        start += 1
    return records


def test_quarantines_only_first_line_of_malformed_record(either_spark, tmp_path):
    names = [
        '"two\nlines"',
        '"a\n\n  \nb ""c"", d\r\n"',
        '"open',
        'mis"placed',
        '"a\nb"x',
        "plain",
    ]
    fragments = [
        *(make_quote_line(supplier_name=name) for name in names),
        "",
        "  ",
        "cut,off",
        AMBIGUOUS_LINE,
    ]
    rng = random.Random(1)
    files = {
        f"in/{n}.csv": ['"header', *rng.choices(fragments, k=150)] for n in range(3)
    }
    files["in/deeper/ü +%.csv"] = ["header", *[AMBIGUOUS_LINE] * 5]
    files["in/never closed.csv"] = ["header", fragments[2], *[make_quote_line()] * 99]
    (tmp_path / "in" / "deeper").mkdir(parents=True)
    expected = []
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
        expected += [
            (name[3:], *record)
            for record in parse_records_sequentially("\n".join(lines))
        ]

    output = OutputFolder(either_spark, f"{tmp_path}/out")
    with temporary_settings(either_spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        records_df = publish_quote_files(f"{tmp_path}/in", output)
    actual_df = records_df.select(
        "file_name", "line_no", "n_lines", "status", "supplier_name"
    )
    assert sorted(actual_df.collect()) == sorted(expected)
    assert {row[2] for row in expected} >= {1, 2, 5}

    quarantined = output.read("malformed_lines").collect()
    assert len(quarantined) + output.read("accepted_quotes").count() == len(expected)
    for row in quarantined:
        assert (
            "\n".join(files[f"in/{row.file_name}"]).split("\n")[row.line_no - 1]
            == row.line_text
        )


def test_load_command_overwrites_preprocessing_input_table(spark, tmp_path):
    for name in ('"Old\nWorks"', '"New\nWorks"'):
        (tmp_path / "quotes.csv").write_text(
            f"header\n{make_quote_line(supplier_name=name)}\n"
        )
        main(
            [
                "load",
                "--files-dir",
                f"{tmp_path}/quotes.csv",
                "--output-dir",
                f"{tmp_path}/out",
            ]
        )
    accepted_df = OutputFolder(spark, f"{tmp_path}/out").read("accepted_quotes")
    processed_df = QuoteLog(accepted_df, *make_catalogues(spark)).processed
    assert column(processed_df, "supplier_name") == ["New\nWorks"]


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert (
        publish_quote_files(str(tmp_path), OutputFolder.at(spark, None)).collect() == []
    )
