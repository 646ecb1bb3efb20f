"""Removal of repeated bytes against a plain version, on texts that the tests make up."""

import hashlib
import random

import numpy as np
import pytest

from netpulse.llm import jobs, suffixes

SCHEMA = "doc_id long, text string, shelf string, id int"


def plainly(texts):
    """Per id: bytes, removed bytes, removed runs and the rest, by looking every 50 bytes up."""
    first, out = {}, {}
    texts = {i: (text or "").encode() for i, text in sorted(texts.items())}
    for i, data in texts.items():
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = True
        rest = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), rest)
    return out


def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(3000)]
    docs = [" ".join(rng.choices(words, k=rng.choice([3, 40, 300]))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=30))
    docs += [f"{docs[i]}{shared}{docs[i + 1]}" for i in range(25)] + docs[:6] * 3
    for i in range(20, 30):
        at = rng.randrange(len(docs[i]))
        docs.append(docs[i][:at] + "ü" + docs[i][at + 1 :])
    odd = [None, "", "x" * 49, "x" * 50, "x" * 5000, "x" * 5000 + "y", "ab" * 400, "\0" * 120, "\0" * 60, "é" * 80, "a" + "é" * 80, "é" * 25, "z" * 50 + "é" * 25 + "z" * 50]
    return dict(enumerate(docs + odd))


@pytest.mark.parametrize("splitting", [1, 1000])
def test_removed_bytes_equal_the_plain_version(spark, monkeypatch, splitting):
    # With many buckets for few texts, frequent tokens are dealt over several of them.
    monkeypatch.setattr(suffixes, "BUCKET", suffixes.BUCKET // splitting)
    monkeypatch.setattr(suffixes, "SHELF", suffixes.SHELF // splitting)
    given = texts()
    table = spark.createDataFrame([(i * 7 % 1009, text, "s", 1) for i, text in given.items()], SCHEMA).repartition(5)
    got = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in suffixes.remove_repeated_bytes(table).collect()}
    assert got == plainly({i * 7 % 1009: text for i, text in given.items()})


def test_passage_in_every_document(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "BUCKET", 2000)
    rng = random.Random(2)
    shared = "".join(rng.choices("abcdefghijklmnop", k=90))
    given = {i: "".join(rng.choices("qrstuvw", k=30)) + shared + "".join(rng.choices("qrstuvw", k=30)) for i in range(400)}
    table = spark.createDataFrame(list(given.items()), "doc_id long, text string")
    got = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in suffixes.remove_repeated_bytes(table).collect()}
    assert got == plainly(given)


def test_job_and_empty_table(spark, tmp_path):
    rows = [(2, "word " * 30, "s", 1), (1, "word " * 30, "s", 1), (3, None, "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, jobs.unrepeated_bytes(spark, str(tmp_path)).collect()))
    nothing = hashlib.sha256(b"").hexdigest()
    assert got == [(1, 150, 0, 0, hashlib.sha256(b"word " * 30).hexdigest()), (2, 150, 150, 1, nothing), (3, 0, 0, 0, nothing)]
    assert suffixes.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_suffixes_are_sorted_by_fifty_bytes():
    rng = np.random.default_rng(0)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:1900] = data[:900]
    starts = np.arange(2950)
    order, new = suffixes.sorted_suffixes(data, starts)
    found = [data[i : i + 50].tobytes() for i in order]
    assert found == sorted(found) and sorted(order) == list(starts)
    assert new.tolist() == [True] + [a != b for a, b in zip(found, found[1:])]
