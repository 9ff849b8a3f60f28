"""Embeddings, mixing and packing against plain versions, and the pipeline end to end."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtwire.llm import embedding_copies, mixing, neighbours, packing
from courtwire.llm.queries import vocabulary

VECTORS = "vec_id long, embedding array<float>, label int, n_links int, rank string"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    rows = draw.standard_normal((400, 16))
    rows[300:380] = rows[0] + 0.05 * draw.standard_normal((80, 16))
    rows[380:] = rows[10]
    found = [(k, [float(np.float32(x)) for x in v], k % 2 if k < 300 else 0, 1, "r") for k, v in enumerate(rows)]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    return found + [(1000 + k, v, 0, 1, "r") for k, v in enumerate(bad)] + [(1010, found[0][1], None, 1, "r")]


def usable(vectors):
    rows = [r for r in vectors if r[0] < 1000 or r[0] == 1010]
    x = np.array([r[1] for r in rows], dtype=np.float64)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    return rows, unit @ unit.T


@pytest.mark.parametrize("chunk", [4096, 30])
def test_near_duplicate_embeddings_match_all_pairs(spark, vectors, chunk):
    rows, cosine = usable(vectors)
    label = np.array([-1 - k if r[2] is None else r[2] for k, r in enumerate(rows)])
    linked = (cosine >= 0.98) & (label[:, None] == label[None])
    np.fill_diagonal(linked, False)
    group = np.array([r[0] for r in rows])
    for _ in rows:
        group = np.minimum(group, np.where(linked, group[None], 1 << 40).min(axis=1))
    want = {r[0]: (int(n), int(g)) for r, n, g in zip(rows, linked.sum(axis=1), group)}
    df = spark.createDataFrame(vectors, VECTORS)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_copies.near_duplicates(df, chunk=chunk).collect()}
    assert {k: got[k] for k in want} == want
    assert all(got[1000 + k] == (0, 1000 + k) for k in range(5))


def test_nearest_neighbours_reach_the_recall(spark, vectors):
    rows, cosine = usable(vectors)
    np.fill_diagonal(cosine, -9)
    df = spark.createDataFrame(vectors, VECTORS)
    found = neighbours.nearest(df, df.where("vec_id % 10 = 0"), shard_rows=150).collect()
    best = {r[0]: sorted(cosine[k])[-5:] for k, r in enumerate(rows) if r[0] % 10 == 0}
    hits = sum(r.score >= best[r.query_id][0] - 1e-9 for r in found)
    assert len(found) == 5 * len(best) and hits >= 0.9 * len(found)
    assert neighbours.nearest(df.where("vec_id < 3"), df.where("vec_id = 0")).count() == 2


@pytest.mark.parametrize("copies", [1, 2, 4, 5])
def test_every_query_has_all_its_neighbours(spark, copies):
    """Near copies fill the top of every tree with the same few rows; ties go to the smaller id."""
    draw = np.random.default_rng(copies)
    rows = np.repeat(draw.standard_normal((900 // copies, 12)), copies, axis=0)
    rows[copies:] *= 1 + 1e-3 * draw.standard_normal((len(rows) - copies, 12))
    df = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 9 = 0")).toPandas()
    sizes = found.groupby("query_id").size()
    assert len(sizes) == (len(rows) + 8) // 9 and (sizes == 5).all()
    for _, own in found.sort_values("rank").groupby("query_id"):
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        places = list(zip(-own["score"], own["vec_id"]))
        assert places == sorted(places)
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist()[: copies - 1] == list(range(1, copies))
    assert neighbours.nearest(df.where("false"), df).count() == 0


def test_a_mix_meets_its_targets(spark):
    """One source holds a third of all rows, one is too small for its share, one has no name."""
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(1 + id % 97 as int))").alias("text"),
        F.expr("case when id % 3 = 0 then 'hot' when id % 3 = 1 then concat('s', id % 5) when id < 60 then 'tiny' else null end")
        .alias("source"), F.lit(1).alias("draw")).union(spark.createDataFrame(
            [(9000, None, "hot", 1), (9001, "", "void", 1)], "doc_id long, text string, source string, draw int"))
    found = mixing.mix(rows).toPandas()
    assert len(found) == rows.count() and found["copies"].between(0, 3).all()
    assert (found["taken"] == found["size"] * found["copies"]).all()
    sources = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert math.isclose(sources["target"].sum(), sources["size"].sum())
    assert sources.loc["tiny", "target"] == 3 * sources.loc["tiny", "size"] == sources.loc["tiny", "taken"]
    assert ((sources["taken"] - sources["target"]).abs() <= 0.01 * sources["target"] + 20).all()
    again = mixing.mix(rows.repartition(5)).toPandas()
    assert found.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()


def test_rates_are_those_of_least_entropy(spark):
    """Sizes of one class each, so that a plain solver must find the same lambda."""
    sizes = {"less": [3, 3, 10, 40, 200], "more": [1, 2, 5, 9, 70], "equal": [4, 8]}
    targets = {"less": 90.0, "more": 150.0, "equal": 12.0}
    rows = [(k, targets[k], [{"held": float(s * v.count(s)), "size": float(s)} for s in sorted(set(v))]) for k, v in sizes.items()]
    df = spark.createDataFrame(rows, "k string, target double, classes array<struct<held:double,size:double>>")
    got = {r.k: r.at for r in df.select("k", mixing.tilt(F.col("classes"), F.col("target")).alias("at")).collect()}
    for k, v in sizes.items():
        low, high = -50.0, 50.0
        for _ in range(200):
            middle = (low + high) / 2
            over = sum(s * min(3, math.exp(min(9, middle * s))) for s in v) > targets[k]
            low, high = (low, middle) if over else (middle, high)
        assert got[k] == pytest.approx(low, abs=1e-9)


def test_longer_documents_make_up_for_a_source(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(1 + id % 50 as int))").alias("text"),
                                    F.expr("if(id % 4 = 0, 'a', 'b')").alias("source"))
    rates = mixing.mix(docs).groupBy("source", "size").agg(F.min("rate").alias("low"), F.max("rate").alias("high"), F.avg("copies").alias("copies"))
    found = rates.orderBy("source", "size").toPandas()
    assert (found["low"] == found["high"]).all() and (found["copies"] - found["low"]).abs().mean() < 0.2
    assert found[found["source"] == "a"]["low"].is_monotonic_increasing and found[found["source"] == "b"]["low"].is_monotonic_decreasing


def test_targets_share_by_weight_up_to_three_times_the_size(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 10), ("c", 70), (None, 20)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # b is full at 30; the other 170 go to a, c and the nameless source as 1 : 3 : 1.
    assert got == pytest.approx({"a": 34, "b": 30, "c": 102, None: 34})


def plain_best_fit(lengths: list[int], capacities: tuple[int, ...]) -> tuple[list[int], list[int]]:
    """Each piece's sequence and each sequence's final capacity, by looking at every open sequence."""
    order = sorted(range(len(lengths)), key=lambda k: -lengths[k])
    place, room, used, touched = [0] * len(lengths), [], [], []
    for step, k in enumerate(order):
        n = lengths[k]
        fits = [b for b in range(len(room)) if room[b] >= n]
        if fits:
            chosen = min(fits, key=lambda b: (room[b], -touched[b]))
        else:
            def cost(c):
                later = sum(lengths[j] for j in order[step + 1:] if lengths[j] <= c - n)
                return c * (1 + c / packing.ATTENTION_EQUALS) / min(c, n + later)
            chosen = len(room)
            room.append(min((c for c in capacities if c >= n), key=lambda c: (cost(c), c)))
            used.append(0)
            touched.append(0)
        place[k], touched[chosen] = chosen, step
        room[chosen] -= n
        used[chosen] += n
    return place, [min(c for c in capacities if c >= u) for u in used]


@pytest.mark.parametrize("seed", range(12))
def test_best_fit_equals_a_plain_search(seed):
    rnd = np.random.default_rng(seed)
    lengths = rnd.integers(1, [20, 64, 33][seed % 3], rnd.integers(0, 200), endpoint=True)
    place, offset, capacity = packing.best_fit(lengths, (8, 16, 32, 64))
    assert (place.tolist(), capacity.tolist()) == plain_best_fit(lengths.tolist(), (8, 16, 32, 64))


def test_packing_keeps_every_token_once(spark):
    texts = [(k, "word " * (k * 37 % 900)) for k in range(300)] + [(900, None), (901, "many words " * 9000), (5, "again")]
    counted = packing.count_tokens(spark.createDataFrame(texts, "doc_id long, text string"), vocabulary())
    found = packing.pack(counted, pieces_a_shard=100).toPandas()
    totals = counted.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).toPandas().set_index("doc_id")["n"]
    assert found.groupby("doc_id")["n_tokens"].sum().to_dict() == totals.to_dict()
    for _, pieces in found.dropna().groupby("sequence_id"):
        pieces = pieces.sort_values("start")
        ends = (pieces["start"] + pieces["n_tokens"]).tolist()
        assert pieces["start"].tolist() == [0, *ends[:-1]] and ends[-1] <= pieces["capacity"].iloc[0]
        assert pieces["capacity"].iloc[0] == min(c for c in packing.CAPACITIES if c >= ends[-1])


def test_pipeline_runs_over_the_small_tables(spark, tiny):
    found = corpus_pipeline.run(spark, tiny)
    ids = {r[0] for r in found.select("doc_id").distinct().collect()}
    assert ids and ids <= {r[0] for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id").collect()}
