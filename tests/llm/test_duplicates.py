"""Exact and near duplicates and recurring lines, against brute force."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ridelake.llm import exact_duplicates, line_templates, near_duplicates
from ridelake.llm.components import components
from ridelake.llm.queries import exact_duplicate_documents, near_duplicate_documents


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n)]


def normalized(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.fixture(scope="module")
def stored(spark, medium_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}


def classes_by_comparison(texts):
    """Components of all pairs whose five-word shingles have a similarity of 0.8 or more."""
    shingles = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts.items() for w in [t.split()]}
    lead = {i: i for i in texts}

    def find(i):
        while lead[i] != i:
            i = lead[i]
        return i

    ids = sorted(texts)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            a, b = shingles[i], shingles[j]
            if min(len(a), len(b)) >= 0.8 * max(len(a), len(b)) and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((find(i), find(j)))
                lead[high] = low
    return {i: find(i) for i in ids}


def test_near_duplicates_match_all_pairs(spark, medium_dir, stored):
    got = {r.doc_id: r.class_id for r in near_duplicate_documents(spark, medium_dir).collect()}
    assert got == classes_by_comparison(stored)


def test_edited_copies_of_one_text_find_each_other(spark):
    base, texts = words(1, 300), []
    for i in range(400):
        own = list(base)
        for at in random.Random(i).sample(range(300), 5):
            own[at] = f"edit{i}x{at}"
        texts.append(" ".join(own))
    rows = [(0, " ".join(base)), *enumerate(texts, 1), (900, " ".join(words(2, 300)))]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in got if r.doc_id < 900} == {0}
    assert [r.doc_id for r in got if r.kept and r.doc_id < 900] == [0]


def classes_of(spark, texts):
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {r.doc_id: r.class_id for r in rows}


def test_successive_versions_are_one_class(spark):
    text, versions = words(20, 200), []
    for i in range(200):
        text[(i * 37) % 200] = f"version{i}"
        versions.append(" ".join(text))
    assert set(classes_of(spark, versions).values()) == {0}


def test_forms_find_their_edited_copies(spark):
    """Also those whose sketches all fall on the common text, which they share with every other form."""
    form = words(21, 300)
    filled = [[*form[:150], *words(800 + i, 60), *form[150:]] for i in range(150)]
    edited = [[*f[:20], "edited", *f[21:]] for f in filled]
    got = classes_of(spark, [" ".join(f) for f in filled + edited])
    assert all(got[150 + i] == got[i] for i in range(150))
    assert len(set(got.values())) >= 150  # unlike forms stay apart


def test_only_texts_that_may_be_similar_are_compared_further(spark):
    """Many texts share much of a form; no similar pair is lost, and few others are compared."""
    form, texts = words(23, 300), []
    for i in range(120):
        own = list(form)
        for at in random.Random(i).sample(range(300), 7 + i % 4):
            own[at] = f"entry{i}x{at}"
        texts += [" ".join(own)] + [" ".join([*own[:150], "more", *own[150:]])] * (i < 20)
    shingles = [near_duplicates.Shingler().shingles(t) for t in texts]
    similar = {frozenset((i, j)) for i, a in enumerate(shingles) for j, b in enumerate(shingles[:i]) if near_duplicates.aligned_similarity(a, b) > 0}
    rows = [(x, i, i, len(own)) for i, own in enumerate(shingles) for x in own.view("int64").tolist()]
    found = [frozenset(r) for r in near_duplicates.early_matches(spark.createDataFrame(rows, "shingle long, id long, class long, n long")).collect()]
    assert len(similar) >= 20 and similar <= set(found)
    assert len(found) < 10 * len(texts)


def test_scripts_without_spaces_count_letters(spark):
    """Random letters, made up for the test."""
    draw = random.Random(22)
    text = "".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(2000))
    other = "".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(2000))
    assert classes_of(spark, [text, text[:900] + "x" + text[901:], other]) == {0: 0, 1: 0, 2: 2}


def test_unlike_texts_with_a_common_passage_stay_apart(spark):
    passage = " ".join(words(3, 120))
    rows = [(i, " ".join(words(100 + i, 90)) + " " + passage) for i in range(200)]
    rows += [(1000 + i, t + " end") for i, t in rows[:20]]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == i for i in range(200))
    assert all(got[1000 + i] == i for i in range(20))


def test_odd_rows_keep_columns(spark):
    rows = [(1, None, "x"), (2, "", "y"), (2, "", "y"), (None, "a b", None), (4, "a b", None), (5, "a", None), (6, " ".join(words(5, 30_000)), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    out = near_duplicates.drop_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted(str(r.doc_id) for r in out.collect()) in (["1", "4", "5", "6"], ["1", "5", "6", "None"])
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0
    groups = exact_duplicates.exact_duplicate_groups(docs).collect()
    assert len(groups) == len(rows) and sum(r.kept for r in groups) == 4
    assert exact_duplicates.exact_duplicate_groups(docs.limit(0)).count() == 0


def test_exact_duplicates_match_whole_texts(spark, medium_dir, stored):
    groups = {}
    for i, t in sorted(stored.items()):
        groups.setdefault(normalized(t), []).append(i)
    rows = exact_duplicate_documents(spark, medium_dir).collect()
    assert len(rows) == len(stored)
    for r in rows:
        text = normalized(stored[r.doc_id])
        assert (r.keep_id, r.group_size, r.kept) == (groups[text][0], len(groups[text]), r.doc_id == groups[text][0])
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_chunks_follow_the_content():
    data = " ".join(words(7, 40_000)).encode()
    ends = exact_duplicates.cuts(data)
    assert ends[-1] == len(data) and max(b - a for a, b in zip([0, *ends], ends)) <= exact_duplicates.MOST_BYTES
    shifted = {data[a:b] for a, b in zip([0, *ends], ends)} & {(b"new " + data)[a:b] for e in [exact_duplicates.cuts(b"new " + data)] for a, b in zip([0, *e], e)}
    assert len(shifted) >= len(ends) - 3
    assert max(exact_duplicates.cuts(b"a" * 200_000)) == 200_000


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_recurring_lines_go_and_copies_stay(spark):
    unique = [" ".join(words(500 + i, 40)) for i in range(40)]
    docs = [(i, f"Licensed under version {i} of the terms.\n{t}\n\nok", -1) for i, t in enumerate(unique)]
    copy = "\n".join(" ".join(words(700 + k, 20)) for k in range(5))
    docs += [(100 + i, f"{copy} e{i}", -1) for i in range(50)]
    docs += [(200, None, None), (201, "", 0)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string, n_chars long")).collect()}
    assert all(got[i].text == f"{t}\n\nok" and got[i].n_chars == len(t) + 4 for i, t in enumerate(unique))
    assert all(got[100 + i].text == f"{copy} e{i}" for i in range(50))
    assert got[200].text is None and got[201].text == ""
    assert line_templates.drop_recurring_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def texts_left(spark, texts):
    rows = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def test_no_word_of_a_recurring_line_makes_documents_copies(spark):
    own = [" ".join(words(2000 + i, 100)) for i in range(600)]
    passages = [" ".join(words(3000 + k, 60)) for k in range(60)]
    assert texts_left(spark, [f"{passages[i // 10]}\n{t}" for i, t in enumerate(own)]) == own


def test_many_copies_do_not_hide_other_documents(spark):
    page = " ".join(words(4000, 80))
    own = [f"{page} e{i}" for i in range(300)] + [" ".join(words(4001 + i, 80)) for i in range(20)]
    assert texts_left(spark, [f"Reproduced with the kind permission of its authors.\n{t}" for t in own]) == own


def test_lines_of_variable_fields_go_only_if_they_recur_themselves(spark):
    own = [f"{i} {i + 7} {i * 3}\nx_{i} = a[{i}]\nmean {i}.5 7/{i} {i}\n" + " ".join(words(5000 + i, 50)) for i in range(20)]
    assert texts_left(spark, [f"10 20 30 40\n{t}" for t in own]) == own


def test_short_lines_and_scripts_without_spaces(spark):
    own = [" ".join(words(6000 + i, 50)) + "\n}" for i in range(20)]
    assert texts_left(spark, [f"Read more\n首页\n未经许可不得转载本网站的任何内容\n版权所有{2000 + i}年本网站保留所有权利\nสงวนลิขสิทธิ์ตามกฎหมาย\n{t}" for i, t in enumerate(own)]) == own


def test_fields_of_plain_words_share_a_template(spark):
    """Made-up bylines go, and other lines of the same length and beginning stay."""
    names = [w.title() for w in words(7000, 60)]
    own = [" ".join(words(7001 + i, 50)) for i in range(20)]
    unlike = [f"Posted by {' '.join(words(7100 + i, 4))}" for i in range(4)]
    prose = [f"Then she {' '.join(words(7200 + i, 6))}" for i in range(20)]
    texts = [f"Posted by {names[i]} {names[20 + i]} in {names[40 + i]}\n{prose[i]}\n{t}" for i, t in enumerate(own)]
    kept = [f"{line}\n{' '.join(words(7300 + i, 50))}" for i, line in enumerate(unlike)]
    assert texts_left(spark, texts + kept) == [f"{prose[i]}\n{t}" for i, t in enumerate(own)] + kept


def general_by_comparison(lines):
    """Groups of different lines that the template tree joins, found with plain dictionaries."""
    leaves = {}
    for line in set(lines):
        tokens = line.split(" ")
        if len(tokens) >= 4:
            leaves.setdefault((len(tokens), *tokens[:2]), []).append(tokens)
    groups = set()
    for (n, *_), held in leaves.items():
        columns = [max(set(c), key=c.count) if max(map(c.count, c)) * 2 > len(held) else None for c in zip(*held)]
        fixed = [(i, w) for i, w in enumerate(columns) if w]
        fit = [" ".join(t) for t in held if all(t[i] == w for i, w in fixed)]
        if len(fixed) >= 3 and 2 * len(fixed) >= n and len(fit) >= 5:
            groups.add(frozenset(fit))
    return groups


def test_template_tree_matches_plain_grouping(spark):
    rng = random.Random(8)
    lines = [" ".join(rng.choice(choice) for choice in (["ab", "cd"], ["ef"], ["gh", "ij", "kl"], ["mn"] * 9 + ["op"], ["qr"] * 3 + ["st"], words(9, 9))[: rng.randint(3, 6)]) for _ in range(400)]
    docs = spark.createDataFrame([(i, "\n".join(lines[i : i + 4])) for i in range(0, 400, 4)] + [(1000, None), (1001, "")], "doc_id long, text string")
    known = docs.select(line_templates.templates(F.col("text")).alias("templates"))
    number = {line: t for line, t in spark.createDataFrame([(x,) for x in set(lines)], "text string").select("text", line_templates.templates(F.col("text"))[0].template).collect()}
    groups = {}
    for template, general in line_templates.varied_templates(docs, known).collect():
        groups.setdefault(general, set()).add(template)
    expected = general_by_comparison(lines)
    assert expected and {frozenset(g) for g in groups.values()} == {frozenset(number[line] for line in g) for g in expected}
