"""Phrase mining against a count of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from roadlens.llm.collocations import DoubleArray, collocations


def _expected(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts[lang, tuple(words[i:i + k])] += 1
    frequent = {key: f for key, f in counts.items() if f >= min_count}
    found = []
    for (lang, words), a in frequent.items():
        inside = any(other == lang and longer != words and f >= a and any(
            longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
            for (other, longer), f in frequent.items())
        if len(words) == 1 or inside:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * sizes[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


def _odd_rows() -> list[tuple]:
    """Invented texts over few words, so that phrases repeat; with null, empty, long and repeated ones."""
    rng = np.random.default_rng(4)
    words = ["New", "york", "city", "é", " x", "of", "the", "THE", "a.b", "z", "😀"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(n)), lang)
            for n, lang in [(30, "en")] * 20 + [(25, "fr")] * 8 + [(4000, "en"), (40, None), (3, "de")]]
    return rows + [(None, "en"), ("", "fr"), (" \n ", None), ("rare", "xx")] + rows[:3] * 2


def test_phrases_equal_a_count_of_all_phrases(spark):
    rows = _odd_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, f long, phrase string")
    for trie_rows, top in ((1000, 1000), (60, 5)):  # tries at all levels; at the first ones only
        expected = _expected(rows, 4, top)
        assert len(expected) > min(top, 30)
        found = collocations(docs, min_count=4, top=top, trie_rows=trie_rows).orderBy("lang", "rank").collect()
        assert [tuple(row) for row in found] == expected


def test_no_phrases_in_an_empty_table_or_rare_words(spark):
    docs = spark.createDataFrame([("only once", "en"), (None, None)], "text string, lang string")
    assert collocations(docs).count() == 0
    assert collocations(docs.where("false")).count() == 0


def test_double_array_holds_exactly_what_was_added():
    rng = np.random.default_rng(1)
    for words in (1, 2, 70, 5000):
        trie = DoubleArray(words, 3)
        pairs = np.unique(np.stack([rng.integers(1, 4, 3000), (words * rng.random(3000) ** 3).astype(int)]), axis=1)
        for _ in range(3):
            trie.add(*pairs)
            states = trie.step(*pairs)
            assert (states > 0).all() and len(np.unique(states)) == len(states)
            asked = rng.choice(pairs[0], 5000), rng.integers(-1, words, 5000)
            known = set(zip(*pairs.tolist()))
            assert ((trie.step(*asked) > 0) == [pair in known for pair in zip(*(a.tolist() for a in asked))]).all()
            pairs = np.unique(np.stack([rng.choice(states, 2000), rng.integers(0, words, 2000)]), axis=1)
