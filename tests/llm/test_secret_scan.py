"""The forest keeps credentials and drops look-alikes.  All credentials here are made up for the test."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from basketry.llm import secret_scan


def made_up_rows():
    draw = random.Random(2)
    rows, secrets = [], set()
    some = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    for i in range(400):
        words = draw.choices(["value", "report", "number", "station", "language"], k=30)
        kind = i % 5
        if kind == 0:
            secret = "AKIA" + some(string.ascii_uppercase + string.digits, 16)
            words.insert(7, secret)
        elif kind == 1:
            secret = some("0123456789abcdef", 18)
            words.insert(7, f"password={secret}")
        elif kind == 2:
            secret = some("0123456789abcdef", 40)
            words[5:5] = ["token", "=", f'"{secret}"']
        else:
            secret = None
            words.insert(7, f"station.{i}@report{i % 9}.example.com" if kind == 3 else f"report-number-station-{i}")
        if secret:
            secrets.add((i, secret))
        rows.append((i, " ".join(words), "src/main", 1.0))
    return rows, secrets


def test_finds_secrets_only(spark):
    rows, secrets = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, label double").repartition(3)
    got = {(r.doc_id, r.value) for r in secret_scan.scan(docs).collect()}
    assert len(got & secrets) >= 0.98 * len(secrets)
    assert len(got - secrets) <= 0.02 * len(secrets)


def test_hashes_and_uuids_are_no_secrets(spark):
    """Made-up commit hashes, checksums and UUIDs in plain sentences, beside the credentials."""
    rows, secrets = made_up_rows()
    draw = random.Random(5)
    some = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    for i in range(300):
        value = [some(40), "-".join(map(some, (8, 4, 4, 4, 12))), some(64)][i % 3]
        words = ["the", "build", "of", "commit", value, "was", "green"]
        rows.append((1000 + i, " ".join(words), "src/main", 1.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, label double").repartition(3)
    got = {(r.doc_id, r.value) for r in secret_scan.scan(docs).collect()}
    assert len(got & secrets) >= 0.98 * len(secrets)
    assert len({i for i, _ in got if i >= 1000}) <= 6


def test_odd_rows(spark):
    key = "AKIA" + "0123456789ABCDEF"
    rows = [(1, None, None), (2, "", "x"), (3, key, None), (3, key, None), (None, f"a {key}\n\t b " + "word " * 100_000, "x"), (5, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = secret_scan.scan(docs).collect()  # nothing harmless to learn from
    assert sorted((r.doc_id or 0, r.word_no, r.value, r.score) for r in got) == [(0, 1, key, None), (3, 0, key, None), (3, 0, key, None)]
    assert secret_scan.scan(docs.filter(F.lit(False))).count() == 0


def test_short_and_packed_values(spark):
    rows, _ = made_up_rows()
    key = "AKIA" + "0123456789ABCDEF"
    packed = {
        1000: ("login with password=hunter2 today", {"hunter2"}),
        1001: ('{"user":"ann","password":"s3same","token":"0123456789abcdef01"}', {"s3same", "0123456789abcdef01"}),
        1002: (f"ann,{key},berlin,{key[::-1]}0", {key}),
        1003: ("https://a.example.com/x?token=abc123&api_key=fedcba9876543210ff", {"abc123", "fedcba9876543210ff"}),
        1004: ("password: hunter3", {"hunter3"}),
    }
    rows += [(i, text, "src/main", 1.0) for i, (text, _) in packed.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, label double")
    got = {(r.doc_id, r.value) for r in secret_scan.scan(docs).collect()}
    assert {(i, value) for i, (_, values) in packed.items() for value in values} <= got
    assert not {value for i, value in got if i >= 1000} & {"ann", "berlin", "login", "today"}
