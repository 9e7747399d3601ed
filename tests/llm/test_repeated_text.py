"""Removed passages equal those that comparing all strings finds."""

import hashlib
import random

import pytest

from fieldbook.llm import repeated_text as R


def _expected(docs, length):
    """Kept bytes by trying every string in corpus order."""
    seen, out = set(), []
    for _, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i : i + length])
        out.append((bytes(b for i, b in enumerate(data) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone)))
    return out


def _corpus(rng, n):
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(40)]
    shared = [" ".join(rng.choices(words, k=rng.randint(20, 60))) for _ in range(6)]
    docs = []
    for i in range(n):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(rng.choices(words, k=rng.randint(1, 50))) for _ in range(rng.randint(1, 4))]
        docs.append((i, " ".join(parts)[rng.randint(0, 9) :]))
    return docs + [(n, docs[3][1]), (n + 1, "a" * 500), (n + 2, "ab" * 160 + "x" + "ab" * 90), (n + 3, None), (n + 4, ""), (n + 5, "a" * 99), (None, docs[5][1])]


@pytest.mark.parametrize("length", [100, 20])
def test_removed_bytes_match_every_string(spark, length):
    docs = _corpus(random.Random(length), 90)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, places string").repartition(5)
    got = sorted(R.remove_repeats(df, length).collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    found = [(bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"])) for r in got]
    assert found == _expected(docs, length)


def test_repeated_rows_are_one_document(spark):
    text = " ".join(str(i * i) for i in range(200))
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"], len(r["kept"])) for r in R.remove_repeats(df).collect()) == [(1, len(text)), (1, len(text)), (2, 0)]


def test_report_of_an_empty_table_and_a_very_long_text(spark, workdir):
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefgh ", k=1_500_000))
    for name, rows in (("none", []), ("long", [(1, long), (2, long[700_000:900_000])])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/{name}/documents.parquet")
        got = [tuple(r) for r in R.repeated_text_report(spark, f"{workdir}/{name}").orderBy("doc_id").collect()]
        expected = [(1, len(long), 0, 0, hashlib.sha256(long.encode()).hexdigest()), (2, 200_000, 200_000, 1, hashlib.sha256(b"").hexdigest())]
        assert got == (expected if rows else [])
