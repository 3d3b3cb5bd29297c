"""Secret scans against Python's regular expressions.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from marquee.llm import secrets

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def direct(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    names = ("assign", "access", "hex")
    digest = hashlib.sha256(",".join(f"{names[k]}:{s}:{e}" for s, k, e in sorted(spans)).encode()).hexdigest()
    return tuple(sum(k == n for _, k, _ in spans) for n in range(3)) + (digest,)


def odd_texts():
    rng = random.Random(8)
    parts = ["password=", "Token : '", "api_key\": \"", "APIKEY=", "secret", "\n", " ", "é𝄞", "AKIA", "0123456789abcdef",
             "deadbeef", "ABCDEF0123456789", "=", ":", "x9_-", "ſecret=", "toKen=", "....", "AKIAAKIA", "Zz"]
    return [None, "", "token=secret:abcdefghijklmnop", "é" * 9 + "0" * 16 + " " + "0" * 15] + [
        "".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(400)]


def test_base_spans_equal_python(spark, table_folder):
    rows = [(i, t, f"s{i % 4}") for i, t in enumerate(odd_texts())]
    folder = table_folder(documents=spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = {r.doc_id: tuple(r)[1:5] for r in secrets.document_secrets(spark, folder).collect()}
    assert got == {i: direct(t) for i, t, _ in rows}


def test_ownership_and_redaction(spark):
    shared, own, opaque = "token=examplevalue123", "token=ownervalue98765", "Qx7Lm2Vt9Rk4Wp8Zc3Ny"
    rows = [(i, f"a {shared} b", f"s{i}", 0) for i in range(5)]
    rows += [(7, f"é {own} mid {opaque}", "s1", 0), (None, None, None, None), (8, "plain words", "s2", 11), (8, "plain words", "s2", 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = secrets.find_secrets(docs.withColumn("repo", docs.doc_id), "source", "repo").collect()
    live = {r.doc_id: [(s.kind, s.start, s.live) for s in r.secrets] for r in found}
    assert live[0] == [(0, 2, False)] and live[7] == [(0, 2, True), (5, 28, True)] and live[8] == []
    clean = sorted(map(tuple, secrets.redact_live(docs).collect()), key=str)
    want = [r for r in rows if r[0] != 7] + [(7, "é [secret] mid [secret]", "s1", 23)]
    assert clean == sorted(want, key=str)
    assert secrets.redact_live(docs.where("false")).count() == 0


def test_one_owners_secret_is_live_however_often_it_is_repeated(spark):
    footer, opaque, two = "token=footervalue1234", "Hb5Nq8Xs2Ty7Lk4Vd9Wm", "token=sharedvalue1234"
    rows = [(i, f"{footer} {opaque}", "s1", 0) for i in range(30)] + [(100 + i, two, f"s{i % 2}", 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    clean = {r.doc_id: r.text for r in secrets.redact_live(docs).collect()}
    assert clean == {i: "[secret] [secret]" if i < 100 else two for i, *_ in rows}
