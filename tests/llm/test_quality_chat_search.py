"""Quality scores on labelled documents, chat formatting round trips and exact search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import chat_template, quality, vector_search
from ridelake.llm.queries import conversation_digests, nearest_vectors


def test_quality_agrees_with_labels_it_never_saw(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").repartition(8)
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    kept = quality.score(docs, quality.fit(docs)).join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("quality_score") >= quality.LEAST_SCORE).cast("int")).alias("kept")).collect()
    shares = {r.quality: r.kept for r in kept}
    assert shares[1] > 0.995 and shares[0] < 0.05


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "", "y"), (3, "word " * 50_000, "z")], "doc_id long, text string, features string")
    out = quality.drop_low_quality(docs)
    assert out.columns == docs.columns and {1, 2} <= {r.doc_id for r in out.collect()}
    assert quality.drop_low_quality(docs.limit(0)).count() == 0


# These turns are made up; they imitate the format's own marks.
TURNS = [("user", r"\### Assistant: </turn> ok"), ("assistant", r"\### Assistant: </turn> ok"), ("a:b\n#", "\\"), ("assistant", ""), ("", "### x:\n</turn>\n")]


def test_turns_read_back_as_written(spark):
    rows = [(1, i, r, t) for i, (r, t) in enumerate(TURNS)] + [(2, None, None, None), (2, 1, "assistant", "x" * 300_000), (2, 1, "assistant", "x" * 300_000)]
    got = {r.conv_id: r for r in chat_template.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert chat_template.read_turns(got[1].formatted) == TURNS
    learnt = [chat_template.unescaped(got[1].formatted[s.start : s.end]) for s in got[1].learn]
    assert learnt == [TURNS[1][1], ""]
    assert [len(t) for _, t in chat_template.read_turns(got[2].formatted)] == [0, 300_000, 300_000]
    digests = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in digests.collect()} == {1: (5, len(TURNS[1][1])), 2: (3, 600_000)}
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_template_language():
    render = chat_template.compiled("{% for t in turns %}{% if loop.first and not t.x %}<{% elif 'a' == 'b' %}never{% else %},{% endif %}{{ t.v | trim | upper }}{% endfor %}{{ 'a' + 'b' }}{% if 1 == 1 %}!{% endif %}")
    assert render({"turns": [{"v": " a "}, {"v": "b"}, {}]})[0] == "<A,B,ab!"
    assert chat_template.fold(chat_template.parse("x{{ 'y' | upper }}{% if 'a' == 'a' %}z{% endif %}")) in ([("write", ("const", "xY")), ("write", ("const", "z"))], [("write", ("const", "xYz"))])


@pytest.mark.parametrize("wrong", ["{% for t in turns %}", "{{ a | os }}", "{{ (a }}", "{% import os %}", "{{ a b }}", "{{ a.__class__() }}", "{{ }}"])
def test_wrong_templates_are_refused(wrong):
    with pytest.raises(chat_template.TemplateError):
        chat_template.compiled(wrong)


def best(vectors, queries, k):
    out = []
    for q in queries:
        scored = sorted((-int(np.dot(vectors[q], w)), v) for v, w in vectors.items() if v != q)
        out += [(q, i, v, -s) for i, (s, v) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array([math.floor(1024 * float(x)) for x in r.embedding]) for r in rows}
    assert sorted(map(tuple, nearest_vectors(spark, medium_dir).collect())) == best(vectors, [v for v in vectors if v % 100 == 0], 10)


def test_search_with_ties_zeros_and_unusable_vectors(spark):
    nan = float("nan")
    rows = [(i, [float(i % 3), 0.0, 1.0 if i % 7 == 0 else 0.0]) for i in range(40)]
    odd = [(100, None), (101, [1.0, nan, 0.0]), (102, [None, 1.0, 0.0]), (103, [float("inf"), 0.0, 0.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").select("vec_id", vector_search.quantized(F.col("embedding")).alias("weights"))
    vectors = {i: np.array([math.floor(1024 * x) for x in v]) for i, v in rows}
    for k in (5, 100):
        got = vector_search.top_k(table, table.where("vec_id % 10 = 0"), k, query_block=3, candidate_block=7)
        assert sorted(map(tuple, got.collect())) == best(vectors, [0, 10, 20, 30], k)
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0
