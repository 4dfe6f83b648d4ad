"""Operators that compare rows with each other, against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

import corpus_pipeline
from quarry.llm import nearest, simhash
from quarry.session import table


def _groups(keys: list[int], distance: int) -> dict[int, int]:
    """The smallest linked key of every key."""
    label = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            least = min(label[b] for b in keys if (a ^ b).bit_count() <= distance)
            changed |= least < label[a]
            label[a] = min(label[a], least)
    return label


def test_trie_join_finds_the_groups_of_brute_force():
    draw = np.random.default_rng(1)
    for _ in range(10):
        centres = draw.integers(0, 2**63, 12).tolist()
        keys = sorted({c ^ sum(1 << int(b) for b in set(draw.integers(0, 63, 3))) for c in centres for _ in range(8)})
        want = _groups(keys, 3)
        got = simhash.linked_within(np.array(keys, np.uint64), 3, 0)
        assert [keys[i] for i in got] == [want[k] for k in keys]


def test_one_document_of_each_group_stays(spark, odd_dir):
    docs = table(spark, odd_dir, "documents")
    prints = [simhash.fingerprint(r.text or "") & (2**64 - 1) for r in docs.select("text").collect()]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(_groups(sorted(set(prints)), 3).values()))


def test_the_first_copy_stays_with_all_its_columns(spark):
    # Made-up rows: copies, a repeated key, rows without a key, and columns named like those that the operator adds.
    same, other = "one two three four five six", "completely different words stand in this text"
    rows = [(3, same, "c", 1), (2, same, "b", 2), (2, same, "b", 2), (None, same, "n", 3), (None, other, "m", 4), (None, other, "m", 4), (7, None, "e", 5), (8, "", "f", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component int")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(2, same, "b", 2), (7, None, "e", 5), (None, other, "m", 4)]


def test_near_copies_of_an_empty_table(spark):
    assert simhash.keep_one_of_each(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_neighbours_reach_nine_tenths_of_the_exact_ones(spark, sf001):
    rows = table(spark, sf001, "embeddings").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found: dict[int, list] = {}
    for r in nearest.embedding_neighbours(spark, sf001).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, got in found.items():
        score = x @ x[ids == q][0]
        best = [i for i in ids[np.lexsort((ids, -score))].tolist() if i != q][:20]
        assert len(got) == 20 and q not in got
        hits += len(set(best) & set(got))
    assert set(found) == set(ids[ids % 20 == 0].tolist()) and hits >= 0.9 * 20 * len(found)


def _answers(spark, x: np.ndarray, k: int) -> tuple[list[list[int]], list[list[int]]]:
    """The neighbours found for every vector, and the exact ones."""
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found: list[list[int]] = [[] for _ in x]
    for r in nearest.nearest(vectors, lambda key: key >= 0, k=k).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    return found, [[i for i in np.argsort(-(x @ v)).tolist() if i != n][:k] for n, v in enumerate(x)]


def test_a_small_table_gives_all_its_vectors(spark):
    found, exact = _answers(spark, np.random.default_rng(5).normal(size=(15, 8)), 20)
    assert found == exact


def test_one_very_long_vector_takes_no_neighbours_from_the_others(spark):
    x = np.random.default_rng(6).normal(size=(400, 8))
    x[7] *= 10000
    found, exact = _answers(spark, x, 20)
    assert all(len(f) == 20 for f in found)
    assert all((7 in f) == (7 in e) for f, e in zip(found, exact))
    assert sum(len(set(f) & set(e)) for f, e in zip(found, exact)) >= 0.9 * 20 * len(x)


def test_ties_of_different_vectors_go_to_the_smaller_ids():
    ids = np.random.default_rng(7).permutation(60)
    query = pa.table({"rep": [99], "vector": [[1.0] * 60]})
    members = pa.table({"rep": ids, "vector": np.eye(60).tolist()})
    assert nearest._best(5)(query, members)["member"].to_pylist() == [0, 1, 2, 3, 4]


def test_equal_vectors_go_by_id_and_unsound_ones_are_left_out(spark):
    rows = [(k, [1.0, 2.0]) for k in range(40)] + [(40, None), (41, [0.0, 0.0]), (42, [float("nan"), 1.0]), (43, [None, 1.0]), (5, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(vectors, lambda key: key == 3, k=4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 0, 5.0), (2, 1, 5.0), (3, 2, 5.0), (4, 4, 5.0)]


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd_dir):
    docs = table(spark, odd_dir, "documents")
    out = corpus_pipeline.run(spark, odd_dir)
    assert 0 < out.count() < docs.count() and {"doc_id", "token_ids", "n_tokens"} <= set(out.columns)
