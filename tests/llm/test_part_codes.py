"""Codes of vectors against plain assignment and averaging; the vectors are
made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from sensorspark.llm import part_codes


def _plain(rows, parts=8, entries=16, rounds=6):
    """``{vec_id: (code, error, digest)}`` of vectors of one length."""
    rows = sorted((i, v) for i, v, _ in rows)
    x = np.floor(np.array([v for _, v in rows], float) * 4096).astype(int)
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        gaps = np.stack([((x[:, p, None] - books[p]) ** 2).sum(-1) for p in range(parts)], axis=1)
        code = gaps.argmin(axis=2)
        for p, e in np.ndindex(*books.shape[:2]):
            own = x[code[:, p] == e, p]
            if len(own) and not last:
                books[p, e] = own.sum(axis=0) // len(own)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return {i: (c.astype(np.uint8).tobytes(), int(g), digest) for (i, _), c, g in zip(rows, code, gaps.min(axis=2).sum(axis=1))}


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("code", part_codes.F.lit("x"))


@pytest.mark.parametrize("kind", ["spread", "copies", "few"])
def test_codes_equal_plain_rounds(spark, kind):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=({"few": 9}.get(kind, 700), 32))
    if kind == "copies":
        vectors[100:600] = vectors[7]
        vectors[600:] = np.round(vectors[600:])
    rows = [(i * 3, v.tolist(), i % 4) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [math.nan] * 32, 1), (-3, [math.inf] * 32, 1), (-4, [None] * 32, 1)]
    found = part_codes.compress(_frame(spark, rows + odd), block_rows=150, leaf=8).collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"], r["codebooks_sha256"]) for r in found} == _plain(rows)


def test_each_length_has_its_own_codebooks(spark):
    rng = np.random.default_rng(6)
    short, long = ([(base + i, rng.normal(size=n).tolist(), None) for i in range(60)] for base, n in ((0, 12), (100, 16)))
    found = part_codes.compress(_frame(spark, short + long)).collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"], r["codebooks_sha256"]) for r in found} == _plain(short) | _plain(long)


def test_errors_are_summed_by_label_with_nulls_together(spark, scratch_dir):
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=16).tolist(), [None, 1, 2][i % 3]) for i in range(90)]
    rows.append(rows[50])
    _frame(spark, rows).write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = part_codes.compressed_vectors(spark, scratch_dir).join(_frame(spark, rows[:90]).select("vec_id", "label"), "vec_id").toPandas()
    assert len(found) == 91
    sums = found.fillna({"label": -1}).groupby("label")["error"].transform("sum")
    assert (found["label_error"] == sums).all()


def test_no_vectors_and_too_large_ones(spark):
    assert part_codes.compress(_frame(spark, [])).count() == part_codes.compress(_frame(spark, [(1, None, 1)])).count() == 0
    with pytest.raises(ValueError, match="too large"):
        part_codes.compress(_frame(spark, [(1, [1e300] * 8, 1)]))
