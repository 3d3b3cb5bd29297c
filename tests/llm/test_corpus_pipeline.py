"""Every stage of the corpus pipeline takes effect, and keeps what it should."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_in_turn(spark, table_folder):
    # invented words, insults and credentials
    rng = random.Random(4)
    words = [f"word{i}" for i in range(2000)]
    rows, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=80)
        bad = i % 5 == 0
        if bad:
            text[::8] = ["blargh"] * 10
        if i % 5 == 1:
            text[40] = f"token=made{i}up{i}secret"
        rows.append((i, " ".join(text), "en", f"src{i % 3}", 0))
        labels.append((i, 1, int(bad)))
    copies = [(1000 + i, rows[i][1] + " end", "en", "src0", 0) for i in range(2, 600, 5)]
    folder = table_folder(
        documents=spark.createDataFrame(rows + copies, "doc_id long, text string, lang string, source string, n_chars long"),
        labels=spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int"))
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        seen.append(docs.collect())
    good, single, clean, mixed = seen
    assert {r.doc_id for r in good} == {i for i, *_ in rows + copies if i >= 1000 or i % 5}
    assert {r.doc_id for r in single} == {i for i in range(600) if i % 5}
    assert len(clean) == len(single) and not any("secret" in r.text.replace("[secret]", "") for r in clean)
    assert sum("[secret]" in r.text for r in clean) == 120
    assert abs(len(mixed) - len(clean)) < 20 and len({r.doc_id for r in mixed}) < len(clean)
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in mixed}
