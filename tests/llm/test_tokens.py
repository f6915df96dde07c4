"""Encoding, counting, storing and packing of token ids against the tokenizer libraries."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paylens.llm.byte_pairs import BytePairs, decode_ids, encode_texts
from paylens.llm.chunk_ids import ChunkIds
from paylens.llm.corpus import tokenizer_file
from paylens.llm.library_ids import Library, library_ids
from paylens.llm.packing import best_fit, cut_texts, pack, pack_documents, sequences
from paylens.llm.token_counts import PrefixCounts, count_tokens
from paylens.llm.token_files import find_documents, read_token_files, with_checksum, write_token_files
from tests.llm.corpora import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, *(prose(n, 40 * n) for n in range(12))]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_encoding_and_decoding_equal_the_library(spark):
    tokenizer, expected = tokenizer_file("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    rows = decode_ids(encode_texts(documents(spark, TEXTS), tokenizer), tokenizer).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = expected.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.ids) == packed(ids)
        assert row.text == expected.decode(ids, skip_special_tokens=False)


def test_part_of_a_letter_decodes_as_the_library_does():
    pairs, expected = BytePairs(tokenizer_file("byte_bpe_50k.json")), library("byte_bpe_50k.json")
    ids = expected.encode("\U0001F600é", add_special_tokens=False).ids
    for n in range(len(ids) + 1):
        assert pairs.decode(np.array(ids[:n], np.int64)).decode("utf-8", "replace") == expected.decode(ids[:n])


def test_counts_equal_the_library(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = count_tokens(documents(spark, TEXTS), model, limit=100).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(expected.encode(text)))
        assert row.over_limit == (row.n_tokens > 100)
        assert len(expected.encode(text[:row.fits_chars])) <= 100


def test_counts_at_every_prefix():
    model = tokenizer_file("piece_bpe_32k.model")
    expected, counts = sentencepiece.SentencePieceProcessor(model_proto=model), PrefixCounts(model)
    for text in [t[:120] for t in TEXTS if t] + ["The quick brown fox's  jumps,   over\tit", "    "]:
        wanted = [len(expected.encode(text[:n])) for n in range(len(text) + 1)]
        assert list(counts.at_prefixes(text)) == wanted
        for budget in (0, 1, 7, 30):
            assert counts.longest_prefix(text, budget) == max(n for n, tokens in enumerate(wanted) if tokens <= budget)


def test_token_files_round_trip(spark, tmp_path):
    tokenizer, expected = tokenizer_file("word_bpe_49k.json"), library("word_bpe_49k.json")
    folder = str(tmp_path / "tokens")
    write_token_files(documents(spark, TEXTS, first_id=5).orderBy("text"), tokenizer, folder, end_id=2, fold=True)
    stored = read_token_files(spark, folder)
    start, rows = 0, sorted(stored.collect())
    sums = {r.doc_id: r.ids_crc32 for r in with_checksum(stored).collect()}
    assert [r.doc_id for r in rows] == list(range(5, 5 + len(TEXTS)))
    for row in rows:
        ids = [*expected.encode(TEXTS[row.doc_id - 5] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, list(row.ids)) == (start, len(ids), ids)
        assert sums[row.doc_id] == zlib.crc32(packed(ids))
        start += len(ids)


def test_empty_tables(spark, tmp_path):
    none = documents(spark, [])
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    assert decode_ids(encode_texts(none, tokenizer), tokenizer).count() == 0
    assert count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert pack_documents(none, tokenizer).count() == 0
    write_token_files(none, tokenizer, str(tmp_path / "none"), end_id=2)
    assert with_checksum(read_token_files(spark, str(tmp_path / "none"))).count() == 0


def test_packing_keeps_every_token_in_place(spark):
    docs, tokenizer, expected = documents(spark, TEXTS), tokenizer_file("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    placed = pack_documents(docs, tokenizer, capacity=64)
    rows = placed.collect()
    ids = {n: [*expected.encode(t or "", add_special_tokens=False).ids, 0] for n, t in enumerate(TEXTS)}
    pieces, bins = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        bins[row.sequence_id].append(row)
        assert row.ids_crc32 == zlib.crc32(packed(ids[row.doc_id][row.start:row.start + row.length]))
    for doc_id, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.length for r in own[1:]] == [64] * (len(own) - 1)
        assert [r.start for r in own] == [sum(r.length for r in own[:n]) for n in range(len(own))]
        assert sum(r.length for r in own) == len(ids[doc_id])
    for own in bins.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:n]) for n in range(len(own))]
        assert sum(r.length for r in own) <= 64
    assert len(bins) <= 1.02 * -(-sum(map(len, ids.values())) // 64) + 1
    for row in sequences(docs, placed, tokenizer).collect():
        assert bytes(row.ids) == packed([i for r in bins[row.sequence_id] for i in ids[r.doc_id][r.start:r.start + r.length]])


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_respects_every_capacity(spark, rule):
    lengths = [1 + (37 * n) % 50 for n in range(400)]
    pieces = spark.createDataFrame([(n, 0, 0, size, 0) for n, size in enumerate(lengths)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    bins = defaultdict(list)
    for row in pack(pieces, 100, max_documents=5, max_attention=4000, rule=rule).collect():
        bins[row.sequence_id].append(row.length)
    assert sum(map(len, bins.values())) == 400
    assert all(sum(b) <= 100 and len(b) <= 5 and sum(x * x for x in b) <= 4000 for b in bins.values())


def test_best_fit_prefers_the_fullest_sequence():
    sizes = np.array([[70.0], [60.0], [40.0], [30.0]])
    assert best_fit(sizes, np.array([100.0]), np.array([1.0])).tolist() == [0, 1, 1, 0]


def test_texts_without_spaces_are_not_remembered():
    counts, ids = PrefixCounts(tokenizer_file("piece_bpe_32k.model")), library_ids(tokenizer_file("byte_bpe_50k.json"))
    for n in range(50):
        text = chr(0x4E00 + n) * 2000 + " word"
        assert counts.count(text) > 2000 and len(ids.ids([text])[0]) > 2000
    assert max(map(len, [*counts.known, *ids.first, *ids.spaced])) <= 40


@pytest.mark.parametrize("name,fold", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_random_texts_equal_the_library(name, fold):
    pick = random.Random(7)
    bits = ["<|endoftext|>", "<|ENDOFTEXT|>", "İ", "İ-", "Hello", "WORLD", " ", "  ", "\n", "-", "'S", "é", "É", "1", ".", "中" * 50, "̇", "ß"]
    texts = ["".join(pick.choice(bits) for _ in range(pick.randint(0, 9))) for _ in range(3000)]
    expected = [packed(e.ids) for e in library(name).encode_batch(texts, add_special_tokens=False)]
    assert library_ids(tokenizer_file(name), fold).ids(texts) == expected


def test_a_lookup_skips_most_rows(spark, tmp_path):
    docs = documents(spark, [f"word{n}" for n in range(6000)])
    write_token_files(docs.coalesce(1), tokenizer_file("word_bpe_49k.json"), str(tmp_path / "ids"), end_id=2, fold=True)
    found = find_documents(spark, str(tmp_path / "ids"), [4321])
    assert [r.doc_id for r in found.collect()] == [4321]
    scan = spark.read.orc(str(tmp_path / "ids")).where("doc_id = 4321").select("doc_id", "ids")
    execution = scan._jdf.queryExecution()
    assert execution.executedPlan().executeCollect() and len(scan.take(1)) == 1
    read = execution.executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 0 < read <= 1000


@pytest.mark.parametrize("name,fold", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_of_joined_texts_equal_the_library(name, fold):
    # Texts made up for the test, special strings included.
    parts = ["a", "B", "İ", "-", ".", " ", "  ", "\n", "　", "\x1c", "\x85", "\t", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "'s", "9", "word"]
    pick = random.Random(5)
    texts = ["", " ", "a ", *("".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(3000))]
    expected = [found.ids for found in Library(tokenizer_file(name)).tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    ids, starts = library_ids(tokenizer_file(name), fold).joined(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == expected


def test_line_breaks_make_no_new_words():
    library, encoded = Library(tokenizer_file("word_bpe_49k.json")), []
    words = ChunkIds(lambda texts: encoded.extend(texts) or library.encode(texts), fold=True, one_space=library.one_space)
    words.joined(pa.array(["one two three.\nTwo", "one three.\nOne two.\nThree"]))
    assert sorted(encoded) == [" one", " three", " two", ".", "one"]


def test_packing_looks_up_repeated_words_once():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    tokenizer, texts = tokenizer_file("byte_bpe_50k.json"), ["one two three" + " two three" * 500, "", "two" + " three" * 300]
    known = ChunkIds(Library(tokenizer).encode)
    known.spaced = Counted()
    pieces = cut_texts(pa.record_batch([pa.array([4, 5, 6]), pa.array(texts)], ["doc_id", "text"]), known, 400, 0).to_pylist()
    assert known.spaced.lookups <= 5
    ids = {n: [*library("byte_bpe_50k.json").encode(t, add_special_tokens=False).ids, 0] for n, t in enumerate(texts, 4)}
    assert [(p["doc_id"], p["piece"], p["start"], p["length"]) for p in pieces] == [
        (4, 0, 0, 204), (4, 1, 204, 400), (4, 2, 604, 400), (5, 0, 0, 1), (6, 0, 0, 302)]
    assert all(p["ids_crc32"] == zlib.crc32(packed(ids[p["doc_id"]][p["start"]:p["start"] + p["length"]])) for p in pieces)
