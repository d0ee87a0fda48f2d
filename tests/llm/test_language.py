"""The language model's probabilities against Kneser-Ney estimates worked out one by one."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from roadlens.llm import language

TEXTS = {"aa": ["the cat sat on the mat", "the hat", "a cat that sat", ""], "bb": ["le chat est la", "la table et le chat", "été 𐐨𐐩"]}


class _KneserNey:
    """Interpolated Kneser-Ney over characters; contexts and probabilities are looked up in dictionaries."""

    def __init__(self, texts: list[str]):
        full = Counter(gram for text in texts for gram in self.grams(text))
        self.levels = {language.ORDER: full}
        for order in range(language.ORDER - 1, 0, -1):
            self.levels[order] = Counter(gram[-order:] for gram in self.levels[order + 1])
        self.totals = {order: defaultdict(list) for order in self.levels}
        for order, level in self.levels.items():
            for gram, n in level.items():
                self.totals[order][gram[:-1]].append(n)

    @staticmethod
    def grams(text: str) -> list[str]:
        clean = " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())
        padded = " " * (language.ORDER - 1) + clean + " "
        return [padded[i:i + language.ORDER] for i in range(len(padded) - language.ORDER + 1)] if clean else []

    def p(self, gram: str) -> float:
        if not gram:
            return language.UNSEEN
        level = self.levels[len(gram)]
        ones, twos = (sum(n == k for n in level.values()) for k in (1, 2))
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        after = self.totals[len(gram)].get(gram[:-1])
        if not after:
            return self.p(gram[1:])
        return (max(level[gram] - discount, 0) + discount * len(after) * self.p(gram[1:])) / sum(after)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, text) for lang, texts in TEXTS.items() for text in texts]
    counts = spark.createDataFrame(rows, "lang string, text string").mapInArrow(language._count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(language.F.sum("n").alias("n"))
    return language.LanguageModel(["aa", "bb"], language.log_probabilities(counts, ["aa", "bb"]))


def test_cross_entropy_is_that_of_kneser_ney(spark, model):
    asked = ["the chat", "xyz", "tha tabla", "q the zebra", "été", "漢字 cat", "𐐪", "the cat sat on the mat", "12", None]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    models = [_KneserNey(texts) for texts in TEXTS.values()]
    joined = {r.doc_id: r.entropy for r in model.cross_entropy(docs).collect()}
    lookup = language.Lookup.load(model.table, 2)
    for k, (text, row) in enumerate(zip(asked, lookup.cross_entropy(asked))):
        grams = _KneserNey.grams(text or "")
        if not grams:
            assert joined[k] is None and all(map(math.isnan, row))
            continue
        want = [-sum(math.log(m.p(gram)) for gram in grams) / len(grams) for m in models]
        assert row == pytest.approx(want, rel=1e-5) and joined[k] == pytest.approx(want, rel=1e-5)


def test_probabilities_after_a_context_add_up_to_one_at_most(model):
    lookup = language.Lookup.load(model.table, 2)
    letters = sorted({c for texts in TEXTS.values() for text in texts for c in text if c.isalpha()})
    # The rest is kept for letters that no text has.
    for context in ("the", " ca", "xat", "zzz", "le "):
        sums = [0.0, 0.0]
        for letter in [*letters, " "]:
            value = 0
            for c in context + letter:
                code = ord(c) if ord(c) <= 0xFFFF else 0xD800 + ord(c) % 8448
                value = value << 16 | code
            for k, log in enumerate(lookup.log_probabilities(np.array([value], dtype=np.uint64))[0]):
                sums[k] += math.exp(log)
        assert all(0.5 < total <= 1 + 1e-6 for total in sums), (context, sums)


def test_every_text_takes_part_in_learning_and_in_calibration(spark, monkeypatch):
    """Made-up texts: each has a letter of its own, and there are more of them than a small sample would hold."""
    rows = [(i, f"{chr(0x4E00 + i)} the cat sat on the mat" if i % 2 else f"{chr(0x4E00 + i)} le chat est la", "ab"[i % 2]) for i in range(1400)]
    judged = []
    calibrate = language.LanguageModel.calibrate
    monkeypatch.setattr(language.LanguageModel, "calibrate", lambda self, texts: (judged.append(texts.count()), calibrate(self, texts)))
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert judged == [1400] and np.isfinite(model.limits).all()
    known = model.lookup.keys[1]
    assert all(0x4E00 + i in known for i in range(1400))
