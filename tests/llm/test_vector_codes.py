"""Vector codes against a plain version of the same arithmetic."""

import numpy as np
import pytest

from netpulse.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plainly(vectors, parts=8, entries=16, rounds=6):
    """Codes and errors by comparing every part with every entry."""
    whole = np.floor(np.asarray(vectors, np.float32).astype(float) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distance = np.stack([((whole[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        code = distance.argmin(2)
        if left:
            for p in range(parts):
                for k in set(code[:, p]):
                    mine = whole[code[:, p] == k, p]
                    books[p, k] = mine.sum(0) // len(mine)
    return ["".join(f"{c:02x}" for c in row) for row in code], distance.min(2).sum(1).tolist(), books


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    some = rng.normal(size=(300, 16)).round(1)
    return np.concatenate([some, some[:40], np.zeros((3, 16)), rng.normal(size=(50, 16)) / 100]).astype(np.float32)


def test_codes_equal_the_plain_version(spark, vectors):
    rows = [(i, [float(x) for x in v], i % 3 or None, "old") for i, v in enumerate(vectors)]
    odd = [(1000, None, 1, "old"), (1001, [None] * 16, 1, "old"), (1002, [float("nan")] * 16, 1, "old"), (1003, [float("inf")] + [0.0] * 15, 1, "old")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(7)
    found = vector_codes.compress(table, keep=("label", "embedding"))
    codes, errors, books = plainly(vectors)
    assert (found.codebooks == books).all()
    got = {row.vec_id: row for row in found.table.collect()}
    assert set(got) == set(range(len(vectors)))
    assert [(got[i].code, got[i].error) for i in range(len(vectors))] == list(zip(codes, errors))
    assert got[1].label == 1 and got[0].label is None and len(got[0].embedding) == 16


def test_job_sums_errors_by_label_and_nulls_together(spark, vectors, tmp_path):
    spark.createDataFrame([(i, [float(x) for x in v], i % 3 or None, "old") for i, v in enumerate(vectors)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.vector_code_table(spark, str(tmp_path)).toPandas().set_index("vec_id").sort_index()
    assert list(got.columns) == ["code", "error", "label_error", "codebooks_sha256"]
    assert (got.label_error == got.error.groupby(got.index % 3).transform("sum")).all()
    assert got.codebooks_sha256.nunique() == 1 and len(got.codebooks_sha256[0]) == 64


def test_few_short_long_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 9, 1, ""), (2, [0.5], 1, ""), (3, [], 1, ""), (3, [], 1, ""), (4, [1e30] * 9, 1, "")], SCHEMA)
    rows = sorted((row.vec_id, row.error) for row in vector_codes.compress(few).table.collect())
    assert rows == [(1, 0), (2, 0), (3, 0), (3, 0), (4, 0)]
    none = vector_codes.compress(few.where("vec_id > 9"))
    assert none.table.collect() == [] and len(none.sha256()) == 64


def test_trie_shares_prefixes_and_keeps_weights():
    parts = np.array([[2, 1], [1, 5], [2, 1], [1, 4]])
    leaves, counts, leaf = vector_codes.trie(parts)
    assert leaves.tolist() == [[1, 4], [1, 5], [2, 1]] and counts.tolist() == [1, 1, 2] and leaf.tolist() == [2, 1, 2, 0]
    entry, distance = vector_codes.nearest(leaves, np.array([[2, 1], [1, 5], [1, 5]]))
    assert entry.tolist() == [1, 1, 0] and distance.tolist() == [1, 0, 0]
