"""Near-duplicate classes against all pairs."""

import random

from paylens.llm.near_duplicates import near_duplicates
from tests.llm.corpora import ODD_TEXTS, documents, prose


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def expected(texts, threshold=0.8):
    sets, parent = list(map(shingles, texts)), list(range(len(texts)))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return list(map(root, range(len(texts))))


def edited(text, seed, changes):
    words, pick = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(1000)}"
    return " ".join(words)


def test_classes_equal_those_of_all_pairs(spark):
    texts = list(ODD_TEXTS)
    for group in range(12):
        base = prose(group, 60 + 40 * group)
        texts += [base, base, base + " ", prose(900 + group, 300)]
        texts += [edited(base, n, changes) for n, changes in enumerate((1, 1, 2, 2, 3, 9, 30))]
    chain = prose(77, 400)
    for step in range(8):  # neighbours are alike, the ends are not
        chain = edited(chain, step, 6)
        texts.append(chain)
    random.Random(4).shuffle(texts)
    rows = near_duplicates(documents(spark, texts).repartition(4)).orderBy("doc_id").collect()
    assert [r.class_id for r in rows] == expected(texts)
    assert all(r.representative == (r.doc_id == r.class_id) for r in rows)


def test_one_large_group_and_a_common_passage(spark):
    base, passage = prose(1, 150), prose(2, 40)
    texts = [edited(base, n, 1) for n in range(150)] + [passage + " " + prose(100 + n, 60) for n in range(150)]
    rows = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in rows] == [0] * 150 + list(range(150, 300))


def test_pairs_among_documents_that_share_most_of_their_text(spark):
    passage, texts = prose(3, 160), []
    for n in range(120):  # 0.74 alike because of the passage, 0.84 in pairs
        texts += [" ".join([passage, prose(1000 + n, 12), prose(2000 + 2 * n + k, 16)]) for k in range(2)]
    random.Random(5).shuffle(texts)
    classes = expected(texts)
    assert len(set(classes)) == 120
    rows = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in rows] == classes


def test_copies_that_repeat_a_passage(spark):
    texts = []
    for n in range(20):
        base = prose(3000 + n, 300)
        texts += [base, " ".join([base] + [" ".join(base.split()[-30:])] * 30)]
    rows = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in rows] == [n // 2 * 2 for n in range(40)]


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
