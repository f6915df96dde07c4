"""Quality rules and language identification: exact counts and held-out accuracy."""

import random
import re
from collections import Counter

import pytest

from paylens.llm.language_id import identify_language, train_language
from paylens.llm.quality_filter import judge_quality, train_quality
from tests.llm.corpora import ODD_TEXTS, documents, prose

LETTERS = {"aa": "abcdefg", "bb": "cdefghi", "cc": "äöüßefgh"}


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(triples)
    repeated = {n + k for n, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


@pytest.fixture(scope="module")
def judged(spark):
    good = [prose(n, 60 + n) for n in range(300)]
    bad = [re.sub(" ", "## ", prose(1000 + n, 60 + n)) for n in range(100)]
    texts = good + bad + ODD_TEXTS + ["a b\na b\n\n \nc d\na b", "x y z x y z " * 20, "one two three four\n" * 3 + prose(3, 60)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(n, int(n < 300), 0) for n in range(400) if n % 3] + [(9999, 1, 0), (1, None, 0)],
                                   "doc_id long, quality int, toxic int")
    return texts, judge_quality(docs, train_quality(docs, labels)).orderBy("doc_id").collect()


def test_counts_equal_those_of_the_patterns(judged):
    texts, rows = judged
    assert [tuple(r)[1:7] for r in rows] == [counts(t) for t in texts]
    assert not any(r.kept and r.base_failed for r in rows)


def test_verdicts_on_unlabelled_rows(judged):
    held_out = [r for r in judged[1] if r.doc_id < 400 and r.doc_id % 3 == 0]
    right = [r.kept == (r.doc_id < 300) for r in held_out]
    assert sum(right) >= 0.98 * len(right)


def test_without_labels_only_the_rules_hold(spark):
    docs = documents(spark, [prose(1, 60), prose(2, 10)])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.kept for r in judge_quality(docs, train_quality(docs, none)).orderBy("doc_id").collect()] == [True, False]


def test_languages_of_held_out_texts(spark):
    names = [*LETTERS] * 80
    docs = documents(spark, [prose(n, 30, LETTERS[name]) for n, name in enumerate(names)], lang=names)
    model = train_language(docs.where("doc_id % 4 != 2"))
    assert model.languages == sorted(LETTERS)
    rows = identify_language(docs.where("doc_id % 4 = 2").drop("lang"), model).collect()
    assert sum(r.lang_pred == names[r.doc_id] for r in rows) >= 0.97 * len(rows)
    assert sum(r.accepted for r in rows) >= 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)

    odd = [None, "", "12 !?", "漢字かな交じり文です。", "x"]
    found = identify_language(documents(spark, odd), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:3]] == ["und"] * 3 and not any(r.accepted or r.score for r in found[:3])
    assert found[3].lang_pred in LETTERS and not found[3].accepted  # nothing in it was learned


def test_unknown_languages_are_rejected(spark):
    # Made-up languages for the test: each builds its words from syllables of its own.
    syllables = {"aa": "ba do ki lu men tor san vi".split(), "bb": "sch ei ung ber ge lich ten aus".split()}

    def text(name, seed):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(syllables[name], k=pick.randint(1, 3))) for _ in range(pick.randint(8, 80)))

    names = [*syllables] * 400
    docs = documents(spark, [text(name, n) for n, name in enumerate(names)], lang=names)
    model = train_language(docs.where("doc_id % 4 != 2"))
    known = identify_language(docs.where("doc_id % 4 = 2"), model).collect()
    assert sum(r.accepted for r in known) >= 0.99 * len(known)
    scripts = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщ", "αβγδεζηθικλμνξοπρστυφχψω", "ابتثجحخدذرزسشصضطظعغ", "".join(map(chr, range(0x4E00, 0x5000)))]
    unknown = identify_language(documents(spark, [prose(n, 40, scripts[n % 5]) for n in range(200)]), model).collect()
    assert sum(r.accepted for r in unknown) <= 0.02 * len(unknown)


def test_nothing_to_learn_from(spark):
    model = train_language(documents(spark, ["a"], lang=[None]))
    found = identify_language(documents(spark, ["some text", None]), model).collect()
    assert [(r.lang_pred, r.accepted) for r in sorted(found)] == [("und", True), ("und", False)]
    assert identify_language(documents(spark, []), train_language(documents(spark, [], lang=[]))).collect() == []
