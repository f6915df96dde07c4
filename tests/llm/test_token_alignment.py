"""Token alignment against a comparison of every pair of tokens."""

import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from paylens.llm.byte_pairs import printable_bytes
from paylens.llm.corpus import tokenizer_file
from paylens.llm.token_alignment import align_tokens, overlaps, ranks, with_link_counts
from tests.llm.corpora import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, "Überraschung, größer als ½ 中文字符 and ordinary words", " led  by spaces ", "<s>x</s> <0x41>", *(prose(n, 30 * n) for n in range(5)),
         "repeated text", "repeated text"]


def spans(ends):
    return list(zip([0, *ends[:-1]], ends, strict=True))


def plain(text, byte_level, pieces):
    """Groups and links of one text, by comparing every pair of tokens."""
    letters = printable_bytes()
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    a_bytes = [bytes(letters[c] for c in byte_level.id_to_token(n)) for n in a]
    b_bytes = [bytes([int(pieces.id_to_piece(n)[3:5], 16)]) if pieces.is_byte(n) else pieces.id_to_piece(n).replace("▁", " ").encode() for n in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], []
    a_ends, b_ends = (np.cumsum([len(x) for x in tokens]).tolist() for tokens in (a_bytes, b_bytes))
    links = [(a[i], b[j]) for i, (s, e) in enumerate(spans(a_ends)) for j, (t, f) in enumerate(spans(b_ends)) if max(s, t) < min(e, f)]
    groups = [([n for n, end in zip(a, a_ends, strict=True) if s < end <= e], [n for n, end in zip(b, b_ends, strict=True) if s < end <= e])
              for s, e in spans(sorted({*a_ends} & {*b_ends}))]
    return a, b, groups, links


def test_alignment_equals_a_comparison_of_all_tokens(spark):
    texts = [t if t is None or len(t) < 5000 else t[:5000] for t in TEXTS]
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    model = tokenizer_file("piece_bpe_32k.model")
    expected = [plain(t or "", byte_level, sentencepiece.SentencePieceProcessor(model_proto=model)) for t in texts]
    counts = Counter(link for *_, links in expected for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    aligned = align_tokens(documents(spark, texts), tokenizer_file("byte_bpe_50k.json"), model)
    rows = {r.doc_id: r for r in with_link_counts(aligned).collect()}
    assert len(rows) == len(texts)
    for n, (a, b, groups, links) in enumerate(expected):
        row = rows[n]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)


def test_ranks_from_any_start():
    pick = np.random.default_rng(5)
    for size in (1, 2, 7, 300):
        ends = np.unique(pick.integers(0, 1000, size))
        keys = np.sort(pick.integers(0, ends[-1] + 1, 50))
        assert (ranks(keys, ends, pick.integers(0, len(ends), 50)) == np.searchsorted(ends, keys)).all()


def test_the_shorter_list_may_be_either():
    a, b = np.array([2, 3, 6]), np.array([1, 3, 4, 5, 6])
    found = overlaps(a, b, np.array([0, 3]), np.array([0, 5]))
    turned = overlaps(b, a, np.array([0, 5]), np.array([0, 3]))
    links = {(0, 0), (0, 1), (1, 1), (2, 2), (2, 3), (2, 4)}
    assert {*zip(found.a.tolist(), found.b.tolist(), strict=True)} == {*zip(turned.b.tolist(), turned.a.tolist(), strict=True)} == links
    assert found.a_closes.tolist() == turned.b_closes.tolist() == [1, 2] and found.b_closes.tolist() == [1, 4]


def test_no_documents(spark):
    aligned = align_tokens(documents(spark, []), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert with_link_counts(aligned).collect() == []
