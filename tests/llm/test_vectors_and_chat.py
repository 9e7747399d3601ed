"""Vector search and chat formatting, checked against brute force and exact round trips."""

import numpy as np

from fieldbook.llm import chat, vector_search


def test_search_finds_the_nearest_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 16)).astype(np.float32).astype(float)
    x[100:140] = x[7]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    index = vector_search.with_codes(vector_search.usable(rows))
    found = vector_search.nearest_vectors(index.where("vec_id < 10"), index, k=5).collect()
    hits = 0
    for q in range(10):
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(300), -score))[:5].tolist()
        hits += [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best
    assert hits >= 9


def test_every_nearest_vector_is_found(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((3000, 64)) * rng.choice([1e-30, 1, 50, 1e30], (3000, 1))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    index = vector_search.with_codes(vector_search.usable(rows))
    found = vector_search.nearest_vectors(index.where("vec_id < 300"), index).collect()
    for q in range(300):
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:20]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in own] == [(i, score[i]) for i in best.tolist()]


def test_conversations_read_back_unchanged(spark):
    # Made-up turns, some of which imitate turn marks.
    texts = ["hi", None, "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|> \\n <\\\\|", "é😀", ""]
    rows = [(c, t, role, text) for c in range(3) for t, text in enumerate(texts) for role in ("user", "assistant", "odd\nrole\\n", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for conv in chat.format_conversations(turns).collect():
        want = sorted(((t, role or "", text or "") for c, t, role, text in rows if c == conv["conv_id"]))
        assert chat.read_turns(conv["formatted"]) == [w[1:] for w in want]
        data = conv["formatted"].encode()
        learned = [chat.unescaped(data[s["start"] : s["start"] + s["length"]].decode()) for s in conv["loss"]]
        assert learned == [w[2] for w in want if w[1] == "assistant"]
    assert chat.conversation_digests(turns).count() == 3
    assert chat.conversation_digests(turns.limit(0)).count() == 0
