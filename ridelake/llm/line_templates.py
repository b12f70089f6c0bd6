"""Lines that recur across documents, found as templates and dropped.

A line's template is the line with its variable fields (anything holding a
digit or the signs of addresses, paths and settings) as wildcards, if enough
fixed words remain.  So "Version 3 of the licence" and "Version 4 of the licence"
are one template, but two rows of numbers are not.

Fields of plain words are found by a tree of fixed depth: its first level is
the number of tokens, the next two are the leading tokens.  Where most lines of
a leaf have the same word, that word is fixed, and the other places are
wildcards.  So "Posted by Anna Smith in News" and "Posted by Bob Jones in Sport"
become one template once a few such lines are known.

Documents that are copies of each other share every line without any of it
being boilerplate; they also share the words around it and count once.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.spans import whole_text
from ridelake.sources.tables import new_work_path

_VARIABLE = r"(?<!\S)[^\s0-9@/_=\\]*+[0-9@/_=\\]\S*+"
#: Two letters of a script that writes words without spaces; they say as much as a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{2}"
#: Shorter lines, such as a bracket or a bullet, are no passage of their own.
_LEAST_LENGTH = 4
#: Lines have a place in the tree from this many tokens.
_LEAST_TOKENS = 4
#: Different lines that have to agree before plain words count as a variable field.
_LEAST_VARIANTS = 5
#: Word hashes that stand for a document, and the share of them that copies have in common.
_LOWEST = 64
_ALIKE = 0.7


def _masked(line: Column) -> Column:
    """The line with wildcards for fields that show their nature; null where there are none."""
    # Few lines hold a variable field, and a glance at the letters costs less than the masking.
    return F.when(line.rlike(r"[0-9@/_=\\]"), F.when(line.rlike(_UNSPACED), F.regexp_replace(line, r"[0-9]+", " * ")).otherwise(F.regexp_replace(line, _VARIABLE, "*")))


def templates(text: Column) -> Column:
    """The (template, leaf) of each line of ``text`` as numbers; template 0 for lines too short to say anything.

    A line with few fixed words, such as a menu entry or a row of numbers, is
    its own template.  The leaf is the line's place in the tree, null for lines
    of few tokens.
    """
    def placed(line: Column, mask: Column) -> Column:
        tokens = F.split(mask, " ")
        fixed = F.size(F.filter(tokens, lambda w: w.rlike(r"\p{L}")))
        shape = F.when(mask.isNotNull() & (fixed >= 2) & (2 * fixed >= F.size(tokens)), mask).otherwise(line)
        says = (F.length(F.trim(line)) >= _LEAST_LENGTH) | line.rlike(_UNSPACED)
        every = F.coalesce(mask, line)
        n = F.length(every) - F.length(F.replace(every, F.lit(" "), F.lit(""))) + 1
        leaf = F.when(says & (n >= _LEAST_TOKENS), F.xxhash64(n, F.substring_index(every, " ", 2)))
        return F.struct(F.when(says, F.xxhash64(F.trim(shape))).otherwise(F.lit(0).cast("long")).alias("template"), leaf.alias("leaf"))

    lines = F.split(text, "\n", -1)
    return F.zip_with(lines, F.transform(lines, _masked), placed)


def varied_templates(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """(template, general): templates that differ only in plain words at variable places, and the number they share.

    Each different line has one vote in its leaf, however often it occurs.
    """
    spark, path = documents.sparkSession, new_work_path(documents.sparkSession, "template-tree")
    known = lines.select(F.explode("templates").alias("at")).select("at.*").where("leaf is not null").distinct()
    known.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= _LEAST_VARIANTS).write.parquet(f"{path}/leaves")
    # Most leaves hold a line or two; only those of the others are read again, for their words.
    placed = F.zip_with(F.split("text", "\n", -1), templates(F.col("text")), lambda line, at: F.struct(line.alias("line"), at.template.alias("template"), at.leaf.alias("leaf")))
    shared = whole_text(documents.select("text")).select(F.explode(placed).alias("at")).select("at.*").join(spark.read.parquet(f"{path}/leaves"), "leaf")
    line = F.col("line")
    shared.dropDuplicates(["template"]).select("leaf", "n", "template", F.split(F.coalesce(_masked(line), line), " ").alias("tokens")).write.parquet(f"{path}/lines")
    held = spark.read.parquet(f"{path}/lines")
    words = held.select("leaf", "n", F.posexplode("tokens").alias("place", "word")).where(F.col("word").rlike(r"\p{L}"))
    fixed = words.groupBy("leaf", "n", "place", "word").agg(F.count("*").alias("votes")).where("2 * votes > n")
    fixed.groupBy("leaf").agg(F.collect_list(F.struct("place", "word")).alias("fixed")).write.parquet(f"{path}/fixed")
    fits = F.forall("fixed", lambda f: F.get("tokens", f.place) == f.word) & (F.size("fixed") >= 3) & (2 * F.size("fixed") >= F.size("tokens"))
    fitting = held.join(spark.read.parquet(f"{path}/fixed"), "leaf").where(fits).select("leaf", "template")
    agreed = fitting.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= _LEAST_VARIANTS)
    fitting.join(agreed, "leaf", "left_semi").select("template", F.xxhash64("leaf", F.lit("*")).alias("general")).write.parquet(f"{path}/general")
    return spark.read.parquet(f"{path}/general")


def with_lowest_words(lines: DataFrame) -> DataFrame:
    """``lines`` with the lowest word hashes of ``text`` as ``lowest`` and those found in each line as ``own``."""
    words = F.transform(F.split("text", "\n", -1), lambda line: F.transform(F.split(line, " "), lambda w: F.hash(w)))
    hashed = lines.withColumn("_words", words)
    lowest = hashed.withColumn("lowest", F.slice(F.sort_array(F.array_distinct(F.flatten("_words"))), 1, _LOWEST))
    return lowest.withColumn("own", F.transform("_words", lambda line: F.array_intersect("lowest", line))).drop("_words")


def line_places(lines: DataFrame, varied: DataFrame) -> DataFrame:
    """(doc_id, _text, line, template) for every line that says something, with the general template where there is one."""
    each = lines.select("doc_id", "_text", F.posexplode("templates").alias("line", "at")).select("doc_id", "_text", "line", "at.template").where("template <> 0")
    return each.join(varied, "template", "left").select("doc_id", "_text", "line", F.coalesce("general", "template").alias("template"))


def recurring_templates(lines: DataFrame, held: DataFrame, least_documents: float = 3) -> DataFrame:
    """Templates that recur in at least ``least_documents`` unlike documents.

    ``lines`` has the rows (_text, lowest, own), ``held`` their :func:`line_places`.

    Documents are compared by the words outside the line in question, so the
    line itself never makes them alike.  Each turn takes one document of a
    template and sets those like it aside; what is left after the turns is
    one more document unlike all before, however many copies any of them has.
    """
    spark, path = lines.sparkSession, new_work_path(lines.sparkSession, "unlike-documents")
    frequent = held.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents)
    places = held.join(frequent, "template", "left_semi").groupBy("_text").agg(F.collect_set(F.struct("template", "line")).alias("places"))
    found = lines.dropDuplicates(["_text"]).select("_text", "lowest", "own").join(places, "_text").select("lowest", "own", F.explode("places").alias("at"))
    found.select("at.template", F.array_except("lowest", F.get("own", F.col("at.line"))).alias("others")).distinct().write.parquet(f"{path}/0")
    turns = max(0, ceil(least_documents) - 1)
    for turn in range(turns):
        left = spark.read.parquet(f"{path}/{turn}")
        first = left.groupBy("template").agg(F.min("others").alias("first"))
        alike = F.size(F.array_intersect("others", "first")) >= _ALIKE * F.greatest(F.size("others"), F.size("first"))
        left.join(first, "template").where(~alike).select("template", "others").write.parquet(f"{path}/{turn + 1}")
    return spark.read.parquet(f"{path}/{turns}").select("template").distinct()


def drop_recurring_lines(documents: DataFrame, least_documents: float = 3, report: bool = False) -> DataFrame:
    """``documents`` without the lines whose template recurs across documents.

    All rows and columns stay; a document can end up with an empty text, a
    null text stays null, and n_chars follows the text where there is one.
    With ``report``, the columns are doc_id, text, n_lines and dropped (line
    numbers from 0) instead.
    """
    spark, path = documents.sparkSession, new_work_path(documents.sparkSession, "line-templates")
    text = F.col("text")
    with_lowest_words(whole_text(documents.select("doc_id", "text"))).select("doc_id", F.xxhash64("text").alias("_text"), templates(text).alias("templates"), "lowest", "own").write.parquet(path)
    lines = spark.read.parquet(path)
    each = line_places(lines, varied_templates(documents, lines))
    dropped = each.join(recurring_templates(lines, each, least_documents), "template", "left_semi").groupBy(F.col("doc_id").alias("_doc"), F.col("_text").alias("_of")).agg(F.collect_set("line").alias("_dropped"))
    own = F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))
    # Packed away, the documents' own columns can't clash with the keys.
    packed = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    joined = documents.select("doc_id", "text", own.alias("_own"), packed).join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_own") == F.col("_of")), "left")
    kept = F.array_join(F.filter(F.transform(F.split(text, "\n", -1), lambda line, i: F.when(~F.array_contains("_dropped", i), line)), lambda line: line.isNotNull()), "\n")
    text_left = F.when(F.col("_dropped").isNull(), text).otherwise(kept)
    if report:
        return joined.select("doc_id", text_left.alias("text"), F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1)).cast("long").alias("n_lines"), F.array_sort(F.coalesce("_dropped", F.array().cast("array<int>"))).alias("dropped"))
    length = F.when(F.col("_dropped").isNull(), F.col("document.n_chars")).otherwise(F.length(text_left)) if "n_chars" in documents.columns else None
    changed = {"text": text_left, "n_chars": length}
    own_column = lambda c: F.col(f"document.`{c}`") if changed.get(c) is None else changed[c].cast(documents.schema[c].dataType)
    return joined.select(*[own_column(c).alias(c) for c in documents.columns])
