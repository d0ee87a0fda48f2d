"""Source mixing: targets by hand-made water levels, and samples that meet them."""

from __future__ import annotations

import pytest

from roadlens.llm.mixing import cycled_weights, mix_sources, source_targets


def _level_targets(sizes: dict, weights: dict) -> dict:
    """Share out again and again until no source is above three times its size."""
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        total = sum(weights[s] for s in sizes if s not in full)
        targets = {s: 3.0 * sizes[s] if s in full else left * weights[s] / total for s in sizes}
        more = {s for s in sizes if targets[s] > 3 * sizes[s]}
        if not more - full:
            return targets
        full |= more


def test_targets_share_out_what_full_sources_cannot_take(spark):
    sizes = {"a": 10, "b": 1000, "c": 40, None: 2000, "é": 0}
    weights = {"a": 5, "b": 2, "c": 1, "é": 5, None: 2}
    table = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight int")
    found = {row["source"]: row["target"] for row in source_targets(table).collect()}
    assert found == pytest.approx(_level_targets(sizes, weights))


def test_mix_meets_every_target_to_the_word(spark):
    # Invented documents: one far longer than the rest, null and empty texts, a null source, repeated rows and ids.
    rows = [(i, f"s{i % 4}", "word " * (i % 13), i, 1) for i in range(400)]
    rows += [(400, "s1", "long " * 5000, 0, 1), (401, "s2", None, 0, 1), (402, None, " \t\n", 0, 1), (403, None, "a b c", 0, 1)]
    rows += [(None, "s3", "x y z", 0, 1)] * 3 + rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long, target int")
    weights = cycled_weights(docs)
    assert {row["source"]: row["weight"] for row in weights.collect()} == {"s0": 5, "s1": 2, "s2": 1, "s3": 5, None: 2}
    found = mix_sources(docs, weights).collect()
    assert len(found) == len(rows)
    sizes, targets, taken = {}, {}, {}
    for row in found:
        assert 0 <= row["taken"] <= 3 * row["size"]
        sizes[row["source"]] = sizes.get(row["source"], 0) + row["size"]
        taken[row["source"]] = taken.get(row["source"], 0) + row["taken"]
        targets[row["source"]] = row["target"]
    assert targets == pytest.approx(_level_targets(sizes, {"s0": 5, "s1": 2, "s2": 1, "s3": 5, None: 2}))
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in taken)
    assert all(row["source_size"] == sizes[row["source"]] for row in found)
    again = mix_sources(docs.repartition(7), weights).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_preferred_documents_are_sampled_more(spark):
    rows = [(i, "big", "a b c d", 9.0 if i % 2 else 1.0) for i in range(2000)] + [(-i, "small", "a b", None) for i in range(1, 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, liked double")
    weights = spark.createDataFrame([("big", 1), ("small", 2)], "source string, weight int")
    taken = mix_sources(docs, weights, preference="liked").where("source = 'big' and taken > 0").collect()
    odd = sum(row["doc_id"] % 2 for row in taken)
    # Half of the documents fit: with nine times the odds, three in four of them are preferred ones.
    assert len(taken) == 1000 and 700 < odd < 800


def test_empty_table_and_texts_without_words(spark):
    docs = spark.createDataFrame([(1, "a", ""), (2, None, None)], "doc_id long, source string, text string")
    assert [row["taken"] for row in mix_sources(docs, cycled_weights(docs)).collect()] == [0, 0]
    none = docs.where("false")
    assert mix_sources(none, cycled_weights(none)).collect() == []
