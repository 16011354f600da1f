"""Chat windows read back, and neighbours found against brute force."""

import numpy as np
from pyspark.sql import functions as F

from vintagepanel.llm import chat_windows, neighbour_graph

TURNS = "conv_id long, turn long, role string, text string, window string"


def test_conversations_are_read_back_whole(spark):
    # Made-up chat turns, some with template marks and nothing else.
    marks = "<|end|></s>[INST] <|text|> <⁠|end|>"
    rows = [(1, 0, "system", "be brief", "x")] + [(1, k, ("assistant", "user")[k % 2], f"{marks} {k} " * 60, "x") for k in range(1, 12)]
    rows += [(2, None, None, None, "x"), (2, 1, "assistant", "", None), (2, 1, "assistant", "", None), (None, 1, "user", "hi", "x")]
    windows = chat_windows.training_windows(spark.createDataFrame(rows, TURNS), budget=2000).cache()
    assert windows.where("conv_id = 1").count() > 2
    assert all(w.formatted.startswith("<|turn|>system<|text|>be brief") for w in windows.where("conv_id = 1").collect())
    back = {r.conv_id: r for r in chat_windows.read_conversations(windows).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [r[2:4] for r in rows[:12]]
    assert back[1].targets == "".join(r[3] for r in rows[:12] if r[2] == "assistant")
    assert [(t.role, t.text) for t in back[2].turns] == [("", ""), ("assistant", ""), ("assistant", "")]
    assert len(back[None].turns) == 1


def test_repeated_turns_fit_the_budget(spark):
    # Made-up turns: one takes more than a whole window, the others a few tokens each; a token is a character here.
    sizes = [5, 30, 20, 300, 10, 25, 40, 30, 10, 1, 1, 60, 45, 5, 20]
    rows = [(1, k, "system" if k == 0 else ("assistant", "user")[k % 2], chr(97 + k) * size, None) for k, size in enumerate(sizes)]
    for history in (0, 2, 4):
        windows = chat_windows.training_windows(spark.createDataFrame(rows, TURNS), budget=100, history=history, tokens=F.char_length)
        found = windows.withColumn("turns", chat_windows.read_turns(F.col("formatted"))).orderBy("window").collect()
        begin = 0
        for w in found:
            texts = [t.text for t in w.turns]
            context, new = texts[: w.context_turns], texts[w.context_turns :]
            assert new == [r[3] for r in rows[begin : begin + len(new)]]
            want, room = [], 100 - sum(map(len, new)) - (sizes[0] if begin else 0)
            for r in reversed(rows[max(1, begin - history) : begin]):
                room -= len(r[3])
                if room < 0:
                    break
                want.insert(0, r[3])
            assert context == ([rows[0][3]] if begin else []) + want
            begin += len(new)
        assert begin == len(rows)
        assert len(found) > 3


def test_neighbours_against_brute_force(spark):
    x = np.random.default_rng(3).standard_normal((400, 16))
    x[7] = x[8]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)] + [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [None] * 16, "x"), (903, [float("nan")] * 16, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    found = neighbour_graph.nearest(vectors, F.col("vec_id") % 20 == 0, k=10, rounds=2).toPandas()
    hits = []
    for query, part in found.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        assert part.sort_values("rank").score.is_monotonic_decreasing
        assert np.allclose(part.score, score[part.vec_id])
        hits.append(len(set(part.vec_id) & set(np.argsort(-score)[:10])) / 10)
    assert len(hits) == 20 and np.mean(hits) >= 0.9


def test_copies_in_many_blocks_find_the_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BLOCK_VECTORS", 40)
    x = np.random.default_rng(5).standard_normal((900, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[300:] = x[300]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest(vectors, F.col("vec_id") % 50 == 0, k=10, rounds=2).toPandas()
    copies = found[found.query_id > 310].sort_values(["query_id", "rank"])
    assert copies.groupby("query_id").vec_id.apply(list).map(lambda ids: ids == list(range(300, 310))).all()
    hits = []
    for query, part in found[found.query_id < 300].groupby("query_id"):
        score = (x @ x[query]).round(9)
        score[query] = -np.inf
        hits.append(len(set(part.vec_id) & set(np.argsort(-score, kind="stable")[:10])) / 10)
    assert np.mean(hits) >= 0.9


def test_odd_vectors_leave_the_others_neighbours_alone(spark):
    x = np.random.default_rng(6).standard_normal((300, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    # Made-up odd rows: one with a huge component, one longer than the rest.
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, [1e6] + [0.0] * 15), (901, [0.5] * 17)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest(vectors, F.col("vec_id") % 30 == 0, k=10, rounds=2).toPandas()
    hits = []
    for query, part in found[found.query_id < 300].groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        hits.append(len(set(part.vec_id) & set(np.argsort(-score)[:9])) / 9)
    assert len(hits) == 10 and np.mean(hits) >= 0.9
