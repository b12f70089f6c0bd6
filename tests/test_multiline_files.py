"""Records over several lines, against a plain character-by-character reading of the same files."""

import datetime as dt
from collections import defaultdict

import pytest
from ridelake.sources.multiline_files import delivered_day, join_quoted_lines


def plain_records(rows):
    """(file, first line) -> bytes of each record, and the files that end inside quotes."""
    files = defaultdict(dict)
    for name, number, line in rows:
        files[name][number] = bytes(line)
    records, cut_off = {}, set()
    for name, lines in files.items():
        found, start, inside = {}, None, False
        for number in sorted(lines):
            if inside:
                found[start] += b"\n" + lines[number]
            else:
                start, found[number] = number, lines[number]
            inside ^= lines[number].count(b'"') % 2 == 1
        if inside:
            cut_off.add(name)
        else:
            records |= {(name, n): line for n, line in found.items()}
    return records, cut_off


@pytest.mark.parametrize("block_lines", [3, 50_000])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_match_a_plain_reading(spark, data_root, folder, block_lines):
    files = spark.read.parquet(f"{data_root}/{folder}/multiline_files.parquet")
    want, cut_off = plain_records([tuple(r) for r in files.select("source_file", "line_no", "line").collect()])
    got = join_quoted_lines(files, block_lines).collect()
    assert {(r.source_file, r.line_no): bytes(r.line) for r in got if r.line_no} == want
    assert {r.source_file for r in got if not r.line_no} == cut_off
    assert len(got) == len(want) + len(cut_off)


def test_day_shapes(spark):
    shapes = {
        "3/4/2024": dt.date(2024, 4, 3), "03-04-24": dt.date(2024, 4, 3), " 03.04.69 ": dt.date(1969, 4, 3),
        "03.04.68": dt.date(2068, 4, 3), "2024-04-03 23:59:59": dt.date(2024, 4, 3), "3/4/2024 24:00:00": None,
        "3/4-2024": None, "31/02/2024": None, "2024-4-3": None, "3/4/202": None, "sin fecha": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in shapes], "t string").select("t", delivered_day("t").alias("d"))
    assert {r.t: r.d for r in df.collect()} == shapes
