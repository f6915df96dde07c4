"""Token ids as the tokenizers library gives them, with each distinct word encoded once."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

from paylens.llm.byte_pairs import WORDS, BytePairs
from paylens.llm.chunk_ids import ChunkIds

RUN = 64  # words encoded as one text


def ranked(content: bytes) -> tiktoken.Encoding | None:
    """The same vocabulary in an encoder that is several times faster on plain words, if its ids follow the order of its merges."""
    pairs = BytePairs(content)
    if pairs.merged.tolist() != list(range(256, 256 + len(pairs.merged))):
        return None
    ends = pairs.piece_ends
    names = [pairs.piece_bytes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)][:256 + len(pairs.merged)]
    return tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks={name: n for n, name in enumerate(names)}, special_tokens={})


class Library:
    """The tokenizer in this JSON, without added special tokens, truncation or padding.

    ``plain`` reads the strings of special tokens inside texts as ordinary text.
    """

    def __init__(self, content: bytes, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        # Words show in the ids: vocabularies mark either a word's last token or, with a space, its first.
        settings = json.loads(content)
        suffix = settings["model"].get("end_of_word_suffix")
        normalizer = settings.get("normalizer") or {}
        self.one_space = any(step.get("pattern") == {"Regex": r"\s+"} and step["content"] == " "
                             for step in normalizer.get("normalizers", [normalizer]))
        self.marks_end = bool(suffix)
        vocab = self.tokenizer.get_vocab()
        self.edge = np.zeros(max(vocab.values()) + 1, bool)
        self.edge[[n for piece, n in vocab.items() if (piece.endswith(suffix) if suffix else piece.startswith("Ġ"))]] = True
        self.ranked = None if suffix else ranked(content)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words = [t for t in texts if t[:1] == " " and t[1:].isalpha()]
        known = self.encode_words(words) if len(words) > 1 else {}
        others = [t for t in texts if t not in known]
        for text, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[text] = np.array(found.ids, "<u4").tobytes()
        return list(map(known.__getitem__, texts))

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters behind one space each, many encoded as one text and told apart by their edges.

        Leaves out runs with a word that the tokenizer cuts up.
        """
        known = {}
        runs = [words[n:n + RUN] for n in range(0, len(words), RUN)]
        joined = list(map("".join, runs))
        if self.ranked:
            encoded = map(self.ranked.encode_ordinary, joined)
        else:
            encoded = (found.ids for found in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False))
        for run, found in zip(runs, encoded, strict=True):
            ids = np.array(found, "<u4")
            edges = 4 * (np.flatnonzero(self.edge[ids]) + self.marks_end)
            if len(edges) == len(run):
                cuts, packed = edges.tolist(), ids.tobytes()
                cuts = [0, *cuts] if self.marks_end else [*cuts, len(packed)]
                known.update(zip(run, [packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], strict=True))
        return known


@lru_cache(maxsize=2)
def library_ids(tokenizer: bytes, fold: bool = False, plain: bool = False) -> ChunkIds:
    """Ids of whole texts under this tokenizer file.

    ``fold`` is for tokenizers that lower case, ``plain`` reads the strings of
    special tokens as ordinary text. Call it inside a task; later
    tasks of the same worker process find its words again.
    """
    library = Library(tokenizer, plain)
    return ChunkIds(library.encode, fold=fold, one_space=library.one_space)
