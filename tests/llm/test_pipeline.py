"""What each stage of the corpus pipeline keeps, on a small corpus with planted cases."""

from __future__ import annotations

import random

import corpus_pipeline
from roadlens.llm import near_duplicates, quality


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdegiklmnoprstu", k=pick.randint(3, 9))) for _ in range(n))


def _corpus() -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Invented documents: plain ones, shouted junk, a near copy, a shared passage, and a benchmark item."""
    docs = [(i, _prose(i, 120)) for i in range(60)]
    docs += [(100 + i, "BUY!!! $$$ 100% ### " * (10 + i)) for i in range(60)]
    docs.append((200, docs[3][1] + " end"))
    passage, item = _prose(900, 70), _prose(901, 30)
    docs += [(201, f"{_prose(902, 80)} {passage}"), (202, f"{passage} {_prose(903, 80)}"), (203, f"{_prose(904, 50)} {item} {_prose(905, 50)}"), (204, None)]
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 0) for i in range(60)]
    return docs, labels, [(1, item)]


def test_every_stage_drops_its_own_cases_only(spark, tmp_path):
    docs, labels, items = _corpus()
    rows = [(i, text, "en", None, len(text or ""), "kept") for i, text in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, extra string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, gone = kept.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r.text for r in kept.collect()}
        kept = corpus_pipeline.materialize(stage(spark, kept, str(tmp_path)), "stage")
        assert kept.columns == columns
        after = {r.doc_id: r.text for r in kept.collect()}
        gone[name] = {i for i in before if i not in after or after[i] != before[i]}
    assert {i for i in gone["quality"] if i != 204} == set(range(100, 160))
    assert gone["near duplicates"] == {200}
    assert gone["repeated passages"] - {204} == {202}
    assert gone["decontamination"] == {203}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} - {204} == {*range(60), 201, 202}
    assert all(r.offset + r.length <= 2048 for r in packed)


def test_good_documents_keep_their_columns_and_rows_without_labels(spark):
    docs, labels, _ = _corpus()
    table = spark.createDataFrame([(i, text, i) for i, text in docs], "doc_id long, text string, score long")
    good = quality.good_documents(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert good.columns == table.columns
    assert {*range(60), 201, 202, 203} <= {r.doc_id for r in good.collect()} <= {*range(60), 200, 201, 202, 203, 204}


def test_one_document_of_a_star_of_copies_is_kept(spark):
    """The last of many near copies links them all."""
    base = _prose(1, 200).split()
    rows = [(i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(0, 190, 10)] + [(999, " ".join(base))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1
