"""Near words and their groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from paylens.llm import spelling_variants as sv
from tests.llm.corpora import documents


def apart_by_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:n] + long[n + 1:] == short for n in range(len(long)))


def similar_words(seed, count, letters="abé", sizes=(7, 11)):
    """Made-up words, many of which are near each other."""
    pick = random.Random(seed)
    words = ["".join(pick.choice(letters) for _ in range(pick.randint(*sizes))) for _ in range(count)]
    for word in words[:count // 2]:
        n = pick.randrange(len(word) + 1)
        words.append(word[:n] + pick.choice(["", pick.choice("abz")]) + word[n + pick.randint(0, 1):])
    return sorted({w for w in words if len(w) >= sizes[0]} | {"a" * 7, "a" * 8, "a" * 9, "ab" * 1000, "ab" * 999 + "a"})


def grouped(words, times=10):
    """Expected rows by comparing all words."""
    near = {w: [v for v in words if apart_by_one(w, v)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= times * words[word] else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, words[word], len(near[word]), words[form] if form else None))
    return rows


@pytest.mark.parametrize("seed", range(6))
def test_index_finds_all_near_words_once(seed):
    words = similar_words(seed, 150, sizes=(2, 9) if seed % 2 else (7, 11))
    found = []
    for front in (True, False):
        a, b = sv.find_near(words, np.ones(len(words), bool), front)
        found += [(words[i], words[j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if len(a) <= len(b) and apart_by_one(a, b)}


@pytest.mark.parametrize("most", [sv.MOST_ALIKE, 7])
def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch, most):
    monkeypatch.setattr(sv, "MOST_ALIKE", most)
    monkeypatch.setattr(sv, "ROWS_PER_TASK", 300)
    pick = random.Random(1)
    words = {w: pick.choice([2, 3, 20, 25, 200, 250, 3000]) for w in similar_words(9, 200)}
    rows = sv.spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n int, form string")).collect()
    assert len(rows) == len(words) and {tuple(r) for r in rows} == grouped(words)


def test_words_of_texts(spark):
    texts = ["Straßen STRASSEN, Übungen|übungen x", None, "", "straßen\nCafés-Cafés don't", "straßen Übungen"]
    runs = sv.letter_runs(documents(spark, texts), 5)
    assert sorted(r.word for r in runs.where("doc_id = 3").collect()) == ["cafés", "cafés", "straßen"]
    assert {(r.word, r.n) for r in sv.count_words(runs).collect()} == {("straßen", 3), ("Übungen", 2)}


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
