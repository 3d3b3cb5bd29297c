"""Held-out accuracy of the quality classifier, and its handling of odd input."""

from __future__ import annotations

import random

import numpy as np

from marquee.llm import ordinal_quality


def made_up_texts(n):
    """Invented texts with grades: shouted or insulting words lower the grade, one point each."""
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(3000)]
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=rng.randrange(30, 200))
        grade = 2
        if rng.random() < 0.3:
            words = [w.upper() + "!!" for w in words]
            grade -= 1
        if rng.random() < 0.3:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["blargh", "zonkers", "Blargh.", "frump"]))
            grade -= 1
        rows.append((i, " ".join(words), grade))
    return rows


def test_held_out_grades(spark):
    rows = made_up_texts(1500)
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = ordinal_quality.fit(docs.drop("grade"), docs.where("doc_id < 1000").select("doc_id", "grade"), top=2)
    assert np.all(np.diff(model[1]) >= 0)
    scored = {r.doc_id: r for r in ordinal_quality.score(docs, model).collect()}
    assert len(scored) == 1500
    held_out = [(scored[i], grade) for i, _, grade in rows if i >= 1000]
    assert np.mean([(s.top_probability >= 0.5) == (g == 2) for s, g in held_out]) > 0.93
    means = [np.mean([s.expected_grade for s, g in held_out if g == k]) for k in range(3)]
    assert means[0] < means[1] < means[2]


def test_no_grades_empty_table_and_odd_texts(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "x " * 200_000), (3, "  \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as grade", "'a' as id")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, None), (None, 1, 1), (2, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    assert ordinal_quality.graded(docs, labels).count() == 5
    unrated = ordinal_quality.graded(docs, labels.where("false")).collect()
    assert len(unrated) == 5 and all(r.kept and r.top_probability is None for r in unrated)
    assert ordinal_quality.graded(docs.where("false"), labels).count() == 0
    good = ordinal_quality.good_documents(docs, labels.where("false"))
    assert good.columns == docs.columns and sorted(map(str, good.collect())) == sorted(map(str, docs.collect()))
