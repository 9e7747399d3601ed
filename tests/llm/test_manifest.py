"""Manifests equal trees that are built level by level in memory."""

import random
import zlib
from hashlib import sha256

import pytest

from fieldbook.llm import manifest as M


def _h(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _reduced(nodes):
    """The root, and every node's siblings level by level."""
    levels, siblings = [nodes], [[] for _ in nodes]
    while len(levels[-1]) > 1:
        now = levels[-1]
        for i in range(len(nodes)):
            at = i // 8 ** (len(levels) - 1)
            first = at - at % 8
            siblings[i].append(("".join(now[first:at]), "".join(now[at + 1 : first + 8])))
        levels.append([_h("".join(now[i : i + 8])) for i in range(0, len(now), 8)])
    return levels[-1][0], siblings


def _expected(rows):
    """Report rows of documents with distinct ids."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0])) for x in langs}
    built = {x: _reduced([_leaf(r) for r in trees[x]]) for x in langs}
    root, top = _reduced([built[x][0] for x in langs])
    for i, x in enumerate(langs):
        for r, own in zip(trees[x], built[x][1], strict=True):
            path = own + top[i]
            text = r[4]
            if zlib.crc32(("" if r[0] is None else str(r[0])).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            now = _leaf((*r[:4], text))
            for before, after in path:
                now = _h(before + now + after)
            yield r[0], _leaf(r), built[x][0], root, _h("".join(a + b for a, b in path)), now, now == root


def _rows(rng, n):
    # Ids lie close together, far apart and below zero.
    ids = rng.sample(range(-40, n), n // 2) + [i * 10**14 + rng.randint(0, 9) for i in range(1, n - n // 2 + 1)]
    return [(i, rng.choice(["web", None, "ñ"]), rng.choice(["en", "en", "en", "de", "", None, "éx"]), rng.choice([None, 7]), rng.choice(["Añb C", "x", "", None])) for i in ids]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("n", [1, 9, 700])
def test_report_matches_trees_in_memory(spark, workdir, n):
    rows = _rows(random.Random(n), n)
    rows += [(None, "s", "en", 1, "No Id")] if n > 9 else []
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{workdir}/documents.parquet")
    assert sorted(map(str, map(tuple, M.manifest_report(spark, workdir).collect()))) == sorted(map(str, _expected(rows)))


def test_trees_deeper_than_one_task(spark, workdir):
    rows = [(i, "s", "en" if i % 50 else "de", 1, f"T{i}") for i in range(9000)] + [(9001, "s", "fr", 1, "x" * 2_000_000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    assert sorted(map(str, map(tuple, M.manifest_report(spark, workdir).collect()))) == sorted(map(str, _expected(rows)))


def test_repeated_ids_and_an_empty_table(spark, workdir):
    rows = [(1, "s", "en", 1, "b"), (1, "s", "en", 1, "b"), (1, "t", "en", 1, "b"), (2, "s", "en", 1, "b")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/some/documents.parquet")
    got = [(r["doc_id"], r["leaf"], r["verified"]) for r in M.manifest_report(spark, f"{workdir}/some").collect()]
    kept = min(_leaf(rows[0]), _leaf(rows[2]))
    assert sorted(got) == sorted((r[0], _leaf(r), _leaf(r) == kept or r[0] == 2) for r in rows)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/none/documents.parquet")
    assert M.manifest_report(spark, f"{workdir}/none").collect() == []
