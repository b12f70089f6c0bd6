"""String helpers agree with Python's str methods on generated labels."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.functions import capitalize_first, strip_blanks, title_case

# Letters, marks and separators that occur in place and operator names.
LABEL_CHARS = st.sampled_from(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") +
                              list("áéíóúüñÁÉÍÓÚÜÑçÇ") + list(" .'-_/0123456789\t") + ["\xa0", " "])
LABELS = st.lists(st.text(alphabet=LABEL_CHARS, max_size=24), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(LABELS)
def test_helpers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v", title_case("v").alias("t"), strip_blanks("v").alias("s"), capitalize_first("v").alias("c")
    ).collect()
    for r in rows:
        assert r.t == r.v.title()
        assert r.s == r.v.strip()
        assert r.c == r.v.capitalize()
