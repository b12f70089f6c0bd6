"""Delivered files whose quoted fields hold line breaks.

Whether a line starts a record depends on all quotes before it in its file.
Files are cut into blocks of lines: each block is counted on its own, and only
one row per block is looked at in file order, so a very large file spreads over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import strip_blanks
from ridelake.sources.delivered_files import LATIN1

BLOCK_LINES = 50_000

_TIME = r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DAY = r"^([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{4}|[0-9]{2})\z"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def join_quoted_lines(files: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Raw lines joined to records: (source_file, line_no of the first line, line).

    A line that ends inside double quotes continues on the next one, and the
    record keeps the line break.  Lines listed repeatedly count once.  A file
    that ends inside quotes gives one record with the number 0 and no content.
    """
    # Read as Latin-1, every byte is one character, whatever the file's encoding.
    text = F.decode("line", LATIN1)
    lines = files.dropDuplicates(["source_file", "line_no"]).select(
        "source_file",
        "line_no",
        text.alias("text"),
        (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))).alias("quotes"),
        F.floor(F.col("line_no") / block_lines).alias("block"),
    )
    in_file = Window.partitionBy("source_file").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("source_file", "block").agg(F.sum("quotes").alias("n")).select(
        "source_file",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("quotes_before"),
        (F.sum("n").over(Window.partitionBy("source_file")) % 2 == 1).alias("open"),
    )
    in_block = Window.partitionBy("source_file", "block").orderBy("line_no")
    before = F.col("quotes_before") + F.sum("quotes").over(in_block) - F.col("quotes")
    starts = lines.join(blocks.where("not open"), ["source_file", "block"]).withColumn("start", F.when(before % 2 == 0, F.col("line_no")))
    # The record that is still open where a block begins.
    carried = starts.groupBy("source_file", "block").agg(F.max("start").alias("last")).select("source_file", "block", F.max("last").over(earlier).alias("carried"))
    placed = starts.withColumn("start", F.max("start").over(in_block)).join(carried, ["source_file", "block"])
    records = placed.groupBy("source_file", F.coalesce("start", "carried").alias("line_no")).agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
    whole = records.select("source_file", "line_no", F.encode(F.array_join("parts.text", "\n"), LATIN1).alias("line"))
    cut_off = blocks.where("open").select("source_file", F.lit(0).cast("bigint").alias("line_no"), F.lit(None).cast("binary").alias("line")).distinct()
    return whole.unionByName(cut_off)


def delivered_day(c: Column | str) -> Column:
    """The day in any delivered shape: day-first with ``/``, ``-`` or ``.``, or ISO; a valid time may follow.

    Two-digit years from 69 on are in the 1900s.  Any other text and days that
    don't exist give null.
    """
    text = F.regexp_replace(strip_blanks(F.col(c) if isinstance(c, str) else c), _TIME, "")
    part = lambda i: F.regexp_extract(text, _DAY, i)
    century = F.when(F.length(part(4)) == 4, F.lit("")).when(part(4) < "69", F.lit("20")).otherwise(F.lit("19"))
    dayfirst = F.concat(century, part(4), F.lit("-"), part(3), F.lit("-"), part(1))
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd")).when(text.rlike(_DAY), F.try_to_date(dayfirst, "yyyy-M-d"))
