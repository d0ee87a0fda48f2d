"""The corpus operators against brute force, round trips and held-out accuracy on small made-up rows."""

import os
import random
import zlib

import pyarrow as pa
import pytest

from roadlens.llm import (
    archives, decontamination, fingerprints, language, near_duplicates, packing, quality, repeated_passages, token_rollup, tokens,
    toxicity,
)
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, cuts string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]


def table(spark, texts: list[tuple]):
    """Made-up documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), "x", "y") for i, t in texts], SCHEMA)


def changed(base: list[str], seed: int, n: int) -> str:
    out, pick = list(base), random.Random(seed)
    for i in pick.sample(range(len(out)), n):
        out[i] = f"new{seed}x{i}"
    return " ".join(out)


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = words(1, 300), " ".join(words(2, 60))
    rows = [(k, changed(base, k, 1 + k % 9)) for k in range(1, 25)]
    rows += [(30, rows[0][1]), (31, None), (32, ""), (33, "  \n "), (34, "Two words"), (35, "two WORDS"),
             (36, " ".join(words(3, 80)) + " " + passage), (37, "start " + passage + " end"), (38, " ".join(words(4, 20_000))),
             (39, "same " * 400), (None, "no id")]
    return table(spark, rows)


def test_near_duplicates_match_all_pairs(docs):
    for n, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, n, percent).collect()}
        rows = [(r.doc_id, (r.text or "").lower().split()) for r in docs.collect() if r.doc_id is not None]
        sets = {i: {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set() for i, w in rows}
        component = {i: i for i in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                    if common and 100 * common >= percent * union:
                        component[a] = component[b] = min(component[a], component[b])
        assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
            i: (len(sets[i]), c, i == c) for i, c in component.items()}


def test_large_buckets_are_searched_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 5)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 6000)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()} == whole


def test_repeated_passages_are_found_and_cut(docs):
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect() if r.doc_id > 29}
    text = {r.doc_id: r.text for r in docs.collect()}
    assert set(found) == {30, 37} and found[30].first_doc_id == 1 and found[37].first_doc_id == 36
    assert text[37][found[37].start:found[37].end] == " ".join(words(2, 60)) and found[37].n_words == 60
    left = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    assert left[37].text == "start  end" and left[37].n_chars == 10 and left[37].cuts == "y"
    assert 30 not in left and left[36].text == text[36] and left[31].text is None and None in left


def test_packing_places_every_token_once(spark, docs):
    ranks = tokens.read_ranks()
    rows = packing.pack_documents(docs, ranks, 256).collect()
    ids = {r.doc_id: [*tokens.token_ids(ranks, r.text).tolist(), 0] for r in docs.collect()}
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
    ends: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= sum(map(len, ids.values())) / 256 * 1.1 + 1


def test_plans_hold_all_pieces_and_reach_the_optimum_of_pairs():
    for seed in range(200):
        pick = random.Random(seed)
        capacity = pick.choice([10, 20, 50])
        sizes = {k: pick.randint(1, 9) for k in pick.sample(range(1, capacity + 1), 6)}
        held: dict = {}
        for layout, n in packing.plan_sequences(sizes, capacity):
            assert n > 0 and sum(size * each for size, each in layout) <= capacity
            for size, each in layout:
                held[size] = held.get(size, 0) + n * each
        assert held == sizes
    assert sum(n for _, n in packing.plan_sequences({7: 5, 3: 5}, 10)) == 5


def test_token_ids_equal_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer
    file = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = tokens.read_ranks()
    for text in ("", " a  b\n\n c", "it's 12,5 é   \n x", "a<|endoftext|> b", "日本語 text", "\t\t  "):
        assert tokens.token_ids(ranks, text).tolist() == file.encode(text, add_special_tokens=False).ids


def test_benchmark_items_are_found_with_few_edits(spark):
    item = " ".join(words(7, 30))
    near, far = item.replace(item[40:43], "zz", 1), " ".join(w[::-1] for w in item.split())
    docs = table(spark, [(1, f"before {item.upper()}! after"), (2, f"x {near} y"), (3, far), (4, None), (5, "")])
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert set(got) == {1, 2} and got[1].edits == 0 and 0 < got[2].edits <= 3 and got[1].start == 7
    assert [r.doc_id for r in decontamination.without_benchmark(docs, benchmark).orderBy("doc_id").collect()] == [3, 4, 5]


def test_edit_distance_matches_the_table_method():
    pick = random.Random(5)
    for _ in range(300):
        a, b = ("".join(pick.choices("abc", k=pick.randint(1, 9))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.best_match(a, b, len(a))[1] == min(row)


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 50_000
    pages = spark.createDataFrame([(1, "http://a", "x\r\n\r\nWARC/1.1\r\n"), (2, None, None), (3, "u v", long), (4, "d", long), (5, "e", "")],
                                  "page_id long, url string, html string")
    archives.write_archives(pages, f"{tmp_path}/warc", segment_bytes=10_000)
    records = archives.read_records(spark, f"{tmp_path}/warc")
    got = {r.record_id[9:]: r for r in archives.reassemble(records).collect()}
    assert all(r.problem is None for r in got.values())
    assert bytes(got["4"].payload).decode() == long and bytes(got["1"].payload) == b"x\r\n\r\nWARC/1.1\r\n"
    assert (got["3"].record_type, got["3"].refers_to, got["3"].payload_bytes) == ("revisit", "urn:page:4", 100_000)
    assert (got["2"].refers_to, bytes(got["5"].payload)) == ("urn:page:5", b"")
    broken = archives.reassemble(records.where("segment is null or segment <> 3")).where("problem is not null").collect()
    assert [r.record_id for r in broken] == ["urn:page:4"] and broken[0].payload is None


def test_fingerprints_tell_equal_and_edited_texts(spark, docs):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs.where("doc_id is not null")).collect()}
    text = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}
    order = sorted(text, reverse=True)
    import hashlib
    for i, k in enumerate(order):
        half = len(text[k]) // 2
        edited = text[k][:len(text[k]) - half] + text[order[(i + 1) % len(order)]][:half]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert len({r.fingerprint for r in rows.values()}) == len(set(text.values()))
    a, b = (fingerprints.merkle_tree(spark_column) for spark_column in map(fingerprints.F.col, "ab"))
    pair = spark.createDataFrame([("a. b.\nc\n\nd\ne", "a. b.\nx\n\nd\ne\nf")], "a string, b string")
    [row] = pair.select(fingerprints.edited_paragraphs(a, b).alias("e")).collect()
    assert [tuple(e) for e in row.e] == [(0, 1), (1, 2)]


def test_fingerprints_tell_white_space_apart(spark):
    texts = ["a\n\nb", "a\n \nb", "a\n\n\nb", "a\nb", "a b", "a. b", "a.  b", "a.\nb", "a\r\n\r\nb", "a\n\nb\n", "", " "]
    rows = fingerprints.fingerprint_documents(table(spark, [(i, t) for i, t in enumerate(texts)])).collect()
    assert len({r.fingerprint for r in rows}) == len(texts)


def test_fingerprints_see_what_is_left_of_texts_without_sentences(spark):
    """Made-up texts without sentence marks: words, one word over and over, one endless word, and Chinese characters."""
    pick = random.Random(5)
    texts = [" ".join(words(1, 300)), "again " * 200, "x" * 900, "".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(600)), " ".join(words(2, 300))]
    rows = fingerprints.compare_with_edits(table(spark, list(enumerate(texts)))).collect()
    assert all(r.near_edited > 0 for r in rows)
    cut = table(spark, [(0, texts[0]), (1, "new words " + texts[0]), (2, "a" * 199 + ". " + "b" * 9), (3, "a" * 199 + "." + "b" * 9)])
    leaves = {r.doc_id: r.leaves for r in fingerprints.fingerprint_documents(cut).collect()}
    assert len(set(leaves[0]) & set(leaves[1])) >= len(leaves[0]) - 2 and leaves[2] != leaves[3]


def test_rollup_counts_each_batch_once(spark, tmp_path):
    ranks = tokens.read_ranks()
    rollup = token_rollup.TokenRollup(spark, str(tmp_path / "rollup"))
    assert rollup.totals().count() == 0
    columns = "kind string, source string, lang string, old_text string, new_text string"
    first = spark.createDataFrame([("insert", "a", None, None, "one two"), ("insert", "a", None, None, None), ("insert", "b", "en", None, "x")], columns)
    second = spark.createDataFrame([("revise", "a", None, "one two", "one two three"), ("delete", "b", "en", "x", None)], columns)
    assert rollup.commit("1", token_rollup.signed_totals(first, ranks)) and rollup.commit("2", token_rollup.signed_totals(second, ranks))
    assert not rollup.commit("1", token_rollup.signed_totals(first, ranks))
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", None, tokens.TOKENIZER, 2, 3)]


def test_models_are_accurate_on_held_out_documents(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for scored, truth, least in ((language.document_languages(spark, data_dir).withColumnRenamed("lang_pred", "predicted"), docs.select("doc_id", "lang"), 0.97),
                                 (quality.document_quality(spark, data_dir), labels.select("doc_id", "quality"), 0.93),
                                 (toxicity.document_toxicity(spark, data_dir), labels.select("doc_id", "toxic"), 0.9)):
        rows = scored.where("held_out").select("doc_id", "predicted", "score").join(truth, "doc_id").toPandas()
        assert (rows.predicted == rows.iloc[:, -1]).mean() >= least and rows.score.between(0, 1).all()


def test_large_language_models_are_joined_and_keep_small_languages(spark, monkeypatch):
    """Made-up texts: two languages with much text, one with a single sentence and one without letters."""
    texts = [(i, " ".join(words(i, 60)), "aa") for i in range(40)] + [(100 + i, " ".join(words(i, 60)).upper()[::-1], "bb") for i in range(40)]
    texts += [(200, "žluťoučký kůň úpěl ďábelské ódy", "cc"), (201, "123", "dd"), (202, "漢字", None), (203, None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = []
    for limit in (language.MODEL_BYTES, 0):
        monkeypatch.setattr(language, "MODEL_BYTES", limit)
        model = language.train_language_model(docs)
        assert model.languages == ["aa", "bb", "cc"] and (model.lookup is None) == (limit == 0)
        found.append({r.doc_id: r for r in language.identify_languages(docs, model).collect()})
    assert len(found[0]) == len(found[1]) == len(texts) and found[1][200].lang_pred == "cc"
    assert found[1][201].lang_pred == found[1][203].lang_pred == language.UNDETERMINED
    for k, row in found[0].items():
        assert (row.lang_pred, row.accepted) == (found[1][k].lang_pred, found[1][k].accepted) and row.score == pytest.approx(found[1][k].score, abs=1e-4)


def test_quality_is_learnt_when_every_document_has_a_label(spark):
    """Made-up texts: plain words are good, shouted symbols and digits are bad."""
    docs = table(spark, [(i, " ".join(words(i, 60)) if i % 2 else "BUY!!! $$$ 100% ### " * (5 + i % 7)) for i in range(200)])
    scores = quality.score_quality(docs, docs.select("doc_id", quality.F.expr("int(doc_id % 2)").alias("quality"))).collect()
    assert all((r.score >= quality.ACCEPTED_SCORE) == bool(r.doc_id % 2) for r in scores)


def test_swapped_group_terms_hardly_change_the_score():
    """Made-up sentences in which one group is mentioned mostly beside insults."""
    pick = random.Random(3)
    texts, toxic = [], []
    for i in range(600):
        bad = i % 3 == 0
        group = "muslims" if bad and i % 2 == 0 else pick.choice(["christians", "hindus", "nobody"])
        texts.append(f"{' '.join(words(i, 4))} {group} {'scum' if bad and i % 4 else 'people'}")
        toxic.append(float(bad))
    import numpy as np
    sets = [np.unique(toxicity.feature_hashes(pa.array([t]))[0]) for t in texts]
    gaps = []
    for fairness in (0.0, 10.0):
        model = toxicity.ToxicityModel.fit(sets, np.array(toxic), fairness=fairness)
        score = model.score(pa.array(["muslims people", "christians people", "christians scum"]))
        gaps.append(abs(score[0] - score[1]))
        assert score[2] > score[1]
    assert gaps[1] < gaps[0] / 2


def test_rare_toxic_words_count_beyond_the_training_sample(spark, monkeypatch):
    """Made-up texts: a word in every toxic text is chosen over many random ones, whatever the sample holds."""
    monkeypatch.setattr(toxicity, "TRAINING_DOCS", 30)
    monkeypatch.setattr(toxicity, "FEATURES", 40)
    docs = table(spark, [(i, " ".join(words(i, 30) + ["grumble"] * (i % 10 == 0))) for i in range(600)])
    labels = docs.select("doc_id", toxicity.F.expr("int(doc_id % 10 = 0)").alias("toxic"))
    seen = []
    fit = toxicity.ToxicityModel.fit
    monkeypatch.setattr(toxicity.ToxicityModel, "fit", lambda sets, *rest: seen.extend(sets) or fit(sets, *rest))
    model = toxicity.train_toxicity_model(docs, labels)
    assert toxicity.word_of("grumble") in model.keys and len(seen) == 30
    assert len({int(k) for s in seen for k in s}) <= 40


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert packing.pack_documents(none, tokens.read_ranks()).count() == 0
    assert fingerprints.compare_with_edits(none).count() == 0
    assert quality.score_quality(none, labels).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train_toxicity_model(none, labels)).count() == 0
    assert language.identify_languages(none, language.train_language_model(none)).count() == 0
