"""Text cleaning expressions that follow Python's string semantics.

Delivered labels are cleaned the way Python's ``str.strip``, ``str.title`` and
``str.capitalize`` would clean them.  Spark's ``trim`` and ``initcap`` differ
(``trim`` keeps tabs and no-break spaces; ``initcap`` only starts words after
white space), so these helpers are built from regular expressions and
higher-order array functions that run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the delivered files use for "missing" (the default
# missing-value markers of the CSV reader the files were produced for).
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode white space plus the information separators U+001C..U+001F, which
# Python also strips.
_BLANKS = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Letters that have case.  A title-cased word is a run of these.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_RUNS_PATTERN = rf"([{_CASED}]+|[^{_CASED}]+)"
_CASED_START = rf"^[{_CASED}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null when the whole value equals one of the missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs and no-break spaces included."""
    return F.btrim(_col(c), F.lit(_BLANKS))


# Private-use character plus a blank, put before every word start so that
# ``initcap`` (which capitalises after blanks) capitalises exactly there.
_MARK = "\ue000 "
_WORD_START = rf"(?<![{_CASED}])(?=[{_CASED}])"


def _title_by_runs(c: Column) -> Column:
    runs = F.regexp_extract_all(c, F.lit(_RUNS_PATTERN), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_CASED_START),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(fixed, "")


def title_case(c: Column | str) -> Column:
    """Title-case a label: a letter after a cased letter is lower case, any other is upper case.

    Digits, apostrophes, periods, hyphens and blanks end a word, so
    ``o'higgins s.a.`` becomes ``O'Higgins S.A.``.  Every word start gets a
    marker ending in a blank, ``initcap`` lower-cases the value and
    title-cases the letter after each blank, and the markers are removed.
    Values that already contain the marker are split into cased and uncased
    runs instead.  In plain ASCII words between blanks, ``initcap`` alone does
    the same.
    """
    c = _col(c)
    marked = F.regexp_replace(c, _WORD_START, _MARK)
    fast = F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))
    return F.when(c.rlike(r"^[A-Za-z ]*\z"), F.initcap(c)).when(F.contains(c, F.lit(_MARK)), _title_by_runs(c)).otherwise(fast)


def capitalize_first(c: Column | str) -> Column:
    """First character upper case, every other character lower case; null stays null."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
