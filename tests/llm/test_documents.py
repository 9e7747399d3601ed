"""Document operators on small made-up texts, checked against brute force."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldbook.llm import bpe, compression_quality, packing, personal_data, quality_rules, shingle_join, token_store, toxicity
from fieldbook.llm.word_tokens import WordTokens, tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, row string, n long"


def made_up(n=240):
    """Random words; every sixth document insults, every seventh is mostly symbols."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(900)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(60, 140))
        if i % 6 == 0:
            text[5:9] = ["zzinsultzz"] * 4
        if i % 7 == 0:
            text = [w + "###" for w in text]
        rows.append((i, " ".join(text), "en", "web", "x", i))
    return rows


ODD = [(1000, None, None, None, None, None), (1001, "", "en", None, "y", 1), (1002, " \n\t ", "xx", "one", None, 2), (1003, "word", "en", "web", "z", 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up() + ODD, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 7 != 0), int(i % 6 == 0)) for i in range(240)], "doc_id long, quality int, toxic int")


def test_toxic_documents_are_found_and_others_kept(docs, labels):
    kept = toxicity.drop_toxic_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert not ids & set(range(0, 240, 6))
    assert ids >= {i for i in range(240) if i % 6} | {1000, 1001, 1002, 1003}


def test_rare_insults_enter_the_vocabulary(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1200):  # every second text holds an invented insult, every 50th one of another language
        insult = "qqrareqq" if i % 50 == 0 else "zzinsultzz" if i % 2 == 0 else ""
        rows.append((i, " ".join(["".join(rng.choices("abcdefghij", k=6)) for _ in range(12)] + [insult]), 1 - i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    kept = toxicity.drop_toxic_documents(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert {r["doc_id"] for r in kept.collect()} == set(range(1, 1200, 2))


def test_nearest_examples_match_brute_force():
    examples = [(row[1], int(row[0] % 6 == 0)) for row in made_up()]
    index = toxicity.ExampleIndex(examples, 0.2)
    reader = toxicity.WordReader(index)
    vectors = [reader.vector(t) for t, _ in examples]
    dense = np.zeros((len(examples), len(index.idf)))
    for i, (ids, w) in enumerate(vectors):
        dense[i, ids] = w
    for i in range(0, 60, 6):
        score = (dense @ dense[i]).round(12)
        best = [k for k in np.lexsort((np.arange(len(score)), -score)) if score[k] > 0][: toxicity.NEIGHBOURS]
        assert [at for _, at in index.nearest(*vectors[i])] == best


def test_compression_scores_separate_held_out_text(docs, labels):
    scores = compression_quality.quality_scores(docs, compression_quality.learn(docs, labels)).join(labels, "doc_id").collect()
    bad, good = ([r["score"] for r in scores if r["quality"] == side] for side in (0, 1))
    assert max(bad) < min(good)


def test_repeated_windows_match_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(200)] + [None, "", "a b", "a\n\na\nb\n a"]
    rows = quality_rules.measure(spark.createDataFrame([(t,) for t in texts], "text string")).select("text", "m.*").collect()
    for row in rows:
        found = (row["text"] or "").split()
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(found), len(covered))


def test_limits_reject_symbols_and_keep_columns(docs):
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(240) if i % 7}


def test_limits_hold_where_many_documents_are_poor(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):  # 40 % are full of symbols, made up for the test
        text = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(80)]
        rows.append((i, " ".join(w + "##" * (i % 5 < 2) for w in text), "en", "web"))
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(400) if i % 5 >= 2}


@pytest.mark.parametrize(("words", "percent", "tile"), [(3, 90, 4096), (5, 80, 5)])
def test_similar_documents_match_brute_force(spark, monkeypatch, words, percent, tile):
    monkeypatch.setattr(shingle_join, "TILE", tile)
    rng = random.Random(9)
    texts = []
    for _ in range(12):
        base = [rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(rng.randint(1, 120))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randint(0, 9))
            texts.append(" ".join(copy))
    texts += [None, "", "A b", "a B", "a  b\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    part = list(range(len(texts)))
    for i, k in itertools.combinations(part[:], 2):
        if sets[i] and 100 * len(sets[i] & sets[k]) >= percent * len(sets[i] | sets[k]):
            a, b = sorted((part[i], part[k]))
            part = [a if p == b else p for p in part]
    rows = shingle_join.similar_documents(docs, words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), part[i]) for i in range(len(texts))}
    kept = shingle_join.keep_one_of_each(docs, words, percent)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(part))


def test_linked_sets_share_a_run():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        for n in (*range(1, 40), 300, 5000):
            for _ in range(20):
                union = np.unique(rng.integers(0, 2**62, n).astype(np.uint64))
                apart = rng.permutation(n)[: n * (100 - percent) // 100]
                side = rng.random(len(apart)) < 0.5
                a, b = np.delete(union, apart[side]), np.delete(union, apart[~side])
                keys = (shingle_join.run_keys(x, percent) for x in (a, b))
                assert np.array_equal(a, b) or np.intersect1d(*keys).size


def test_parity_sketch_never_exceeds_the_difference():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 2**62, n).astype(np.uint64)) for n in rng.integers(1, 400, 2))
        a = np.unique(np.concatenate([a, b[: len(b) // 2]]))
        bits = [np.frombuffer(shingle_join.sketch(x), np.uint8) for x in (a, b)]
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= len(np.setxor1d(a, b))


def test_personal_data_is_redacted(spark):
    # Invented contact details and card numbers.
    texts = ["call +1 (303) 555-0142 or a.b@mail.example.com", "at 10.0.0.7 and 300.1.1.1", "4111 1111 1111 1111", None, "no data, 12 words"]
    rows = personal_data.redact(spark.createDataFrame([(t, 1) for t in texts], "text string, row int"), None)
    assert rows.columns == ["text", "row"]
    assert [r["text"] for r in rows.collect()] == ["call [PHONE] or [EMAIL]", "at [IP] and 300.1.1.1", "[CARD]", None, "no data, 12 words"]


def test_numbers_in_short_groups_are_found(spark):
    # Invented phone and card numbers.
    texts = ["ring +33 6 12 34 56 78 now", "paid by 41 11 11 11 11 11 11 11", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1"]
    rows = personal_data.redact(spark.createDataFrame([(t,) for t in texts], "text string"), None)
    assert [r["text"] for r in rows.collect()] == ["ring [PHONE] now", "paid by [CARD]", "[CARD]"]


def test_common_loose_formats_are_added(spark):
    # Invented phone numbers and addresses; the part numbers only look like phone numbers.
    texts = []
    for i in range(100, 160):
        texts += [f"call +1 (303) 555-0{i} today", f"write to u{i}@mail.example.com today", f"ring (303) 555-0{i} today", f"ask name{i} [at] site [dot] org today"]
        texts.append(f"part 303-555-0{i}-7 came")
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    clean = [r["text"] for r in personal_data.redact(docs, personal_data.learn(docs)).collect()]
    assert {t for t in clean if t.startswith(("ring", "ask"))} == {"ring [PHONE] today", "ask [EMAIL] today"}
    assert all(a == b for a, b in zip(texts, clean, strict=True) if a.startswith("part"))


def test_a_repeated_passage_does_not_fill_the_sample(spark):
    # Invented card numbers: one fails the check-digit rule, the other, in very many texts, passes it.
    for common, rare in (("4111 1111 1111 1111", "4111 1111 1111 1112"), ("4111 1111 1111 1112", "4111 1111 1111 1111")):
        docs = spark.createDataFrame([(f"paid by {common} today",)] * 300 + [(f"or by {rare} then",)], "text string")
        assert personal_data.learn(docs) is not None


def test_trees_learn_from_every_example(spark, monkeypatch):
    seen = []

    class Watched(personal_data.GBTClassifier):
        def fit(self, rows):
            seen.append(rows.agg(F.sum("weight")).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Watched)
    # Invented card numbers, more than 20,000 of them for training, of which some fail the check-digit rule.
    number = F.concat_ws(" ", F.lit("4111"), *(F.lpad((F.col("id") * k % 10_000).cast("string"), 4, "0") for k in (1, 7, 13)))
    docs = spark.range(40_000).select(F.concat(F.lit("paid by "), number, F.lit(" for order "), F.col("id").cast("string")).alias("text"))
    each = personal_data._examples(docs).distinct()
    assert personal_data.learn(docs) is not None
    assert seen == [each.where("h % 4 != 0").count()] and seen[0] > 20_000


def test_printed_trees_score_like_the_formula(spark):
    trees = [(1.0, "  If (feature 3 <= 0.5)\n   Predict: -1.0\n  Else (feature 3 > 0.5)\n   Predict: 1.0")]
    model = personal_data.SpanModel(trees, 0.5)
    values = {k: F.col("id").cast("double") for k in personal_data.FEATURES}
    scores = [r[0] for r in spark.range(2).select(model.score(values)).collect()]
    assert scores == pytest.approx([1 / (1 + np.exp(2)), 1 / (1 + np.exp(-2))])


def test_prefix_encoding_equals_the_library():
    text = tokenizer_json("byte_bpe_50k.json")
    own, library = bpe.PrefixBpe(text), Tokenizer.from_str(text)
    rng = random.Random(1)
    for _ in range(3000):
        sample = "".join(rng.choices(rng.choice(["ab the", "aaaaa ", "01 9.", "é€字 \n", "'s re<|endoftext|>"]), k=rng.randint(0, 30)))
        ids = library.encode(sample, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(sample), "<u4").tolist() == ids
        assert own.decode(own.encode(sample)) == sample


def test_wavelet_matrix_answers_like_the_sequence():
    rng = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 3000):
        ids = rng.integers(0, 300, n).astype(np.uint32)
        matrix = token_store.WaveletMatrix.build(ids)
        assert (matrix.ids() == ids).all() and (matrix.access(np.arange(n)) == ids).all()
        for token in (0, 7, 5000):
            assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist()
            assert matrix.count(token, n // 2) == (ids[: n // 2] == token).sum()


def test_stored_and_packed_ids_are_those_of_the_texts(spark, docs, workdir):
    text = tokenizer_json("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    ids = {r["doc_id"]: library.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}
    path = os.path.join(workdir, "shards")
    token_store.write_shards(docs, path, text, shard_tokens=5000)
    start = 0
    for row in sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r["doc_id"]):
        assert row["start"] == start and np.frombuffer(row["ids"], "<u4").tolist() == [*ids[row["doc_id"]], 2]
        start += row["n_tokens"]
    pieces = packing.pack_documents(docs, text, size=256).collect()
    found = {k: b"".join(p["ids"] for p in sorted(g, key=lambda p: p["start"])) for k, g in itertools.groupby(sorted(pieces, key=lambda p: p["doc_id"]), key=lambda p: p["doc_id"])}
    assert {k: np.frombuffer(v, "<u4").tolist() for k, v in found.items()} == {k: [*v, 1] for k, v in ids.items()}
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), key=lambda p: p["sequence_id"]):
        at = 0
        for piece in group:
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= 256 and at & (at - 1) == 0


def test_words_with_marks_encode_like_the_library():
    text = tokenizer_json("word_bpe_49k.json")
    own, library = WordTokens(text), Tokenizer.from_str(text)
    for word in ['"a1"###', "It's,", "ÀB.", "x<|endoftext|>.", "...", "A.B!", "don't?!", "#1#", "\u0130.", "TAR\u0130H\u0130.", "e\u0301!"]:
        assert np.frombuffer(own.encode([word], 9)[0], "<u4").tolist()[:-1] == library.encode(word, add_special_tokens=False).ids


def test_new_words_reach_the_library_together():
    text = tokenizer_json("word_bpe_49k.json")
    own, library = WordTokens(text), Tokenizer.from_str(text)
    calls = []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return library.encode_batch_fast(texts, **options)

    own.tokenizer = Counting()
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdeéßжд", k=rng.randint(1, 12))) + rng.choice(["", ",", "?!"]) for _ in range(40)) for _ in range(50)]
    found = own.encode([*texts, None], 9)
    assert len(calls) < 10
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [[*library.encode(t, add_special_tokens=False).ids, 9] for t in [*texts, ""]]


def test_hilbert_neighbours_touch():
    for d in (2, 3):
        cells = np.array(list(itertools.product(range(8), repeat=d)))
        keys = packing.hilbert_keys(cells, 3)
        assert sorted(keys.tolist()) == list(range(8**d))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_tables(spark, labels):
    none = spark.createDataFrame([], SCHEMA)
    text = tokenizer_json("word_bpe_49k.json")
    assert toxicity.drop_toxic_documents(none, labels).count() == 0
    assert quality_rules.keep_good_documents(none).count() == 0
    assert shingle_join.keep_one_of_each(none).count() == 0
    assert personal_data.redact(none, personal_data.learn(none)).count() == 0
    assert packing.pack_documents(none, text).count() == 0
    assert compression_quality.quality_scores(none, compression_quality.learn(none, labels)).count() == 0
