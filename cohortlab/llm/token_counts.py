"""Counts the tokens of a word-end BPE vocabulary without building token lists."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.word_table import WordTable, once_per_worker
from cohortlab.llm.words import NOT_SPACE, document_key, slices, split_words, utf8
from cohortlab.session import ship_kernels


class PieceCounter:
    """Token counts of pre-tokens, merged many at a time.

    Pre-tokens lie one after another in a flat array of symbol ids. In each round every pre-token
    applies its lowest-ranked pair, all of its occurrences at once, until no pre-token has a pair left.
    """

    def __init__(self, vocabulary_json: str):
        from tokenizers import Tokenizer

        loaded = json.loads(vocabulary_json)
        model = loaded["model"]
        self.vocabulary, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = np.array([[self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]] for a, b in pairs], np.int64)
        keys = ids[:, 0] << 32 | ids[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, ids[order, 2]
        tokenizer = Tokenizer.from_str(vocabulary_json)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special = sorted((t["content"] for t in loaded["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def merge(self, pieces: list[str]) -> np.ndarray:
        """How many symbols are left of each non-empty pre-token."""
        lookup, end = self.vocabulary, self.end
        symbols = np.array([s for p in pieces for s in (*map(lookup.__getitem__, p[:-1]), lookup[p[-1] + end])], np.int64)
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        counts = np.zeros(len(pieces), np.int64)
        none = len(self.keys)
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, keys), none - 1)
            fits = (self.keys[place] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(fits, self.ranks[place], none), none)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            done = lowest == none
            counts += np.bincount(owner[done], minlength=len(counts))
            chosen = np.flatnonzero((ranks == lowest) & ~done)
            if len(chosen):
                # In a run such as "aaaa" pairs overlap: every other one is merged, from the left.
                fresh = np.append(True, np.diff(chosen) > 1)
                run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
                chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
                symbols[chosen] = self.merged[place[chosen]]
            keep = ~done
            keep[chosen + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word (a run without ASCII white space), special tokens in it included."""
        pieces, owner = [], []
        counts = np.zeros(len(words), np.int64)
        for i, word in enumerate(w.decode() for w in words):
            if word.isascii() and word.isalpha():
                pieces.append(self.normalize(word))
                owner.append(i)
                continue
            parts = [word]
            if self.special:
                parts = self.special.split(word)
                counts[i] = len(parts) - 1
            for part in parts:
                split = [p for p, _ in self.split(self.normalize(part)) if p] if part else []
                pieces += split
                owner += [i] * len(split)
        np.add.at(counts, np.array(owner, np.int64), self.merge(pieces))
        return counts


class TokenCounter:
    """Tokens of whole texts, from the counts of their distinct words."""

    def __init__(self, vocabulary_json: str):
        self.pieces = PieceCounter(vocabulary_json)
        self.table = WordTable(self.learn, self.clear)
        self.clear()

    def clear(self) -> None:
        self.counts = np.zeros(0, np.int64)

    def learn(self, words: list[bytes]) -> None:
        self.counts = np.concatenate([self.counts, self.pieces.count(words)])

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, bounds = utf8(texts)
        starts, ends, first = split_words(data, bounds, NOT_SPACE)
        numbers = self.table.number(data, starts, ends)
        return np.diff(np.concatenate([[0], np.cumsum(self.counts[numbers])])[first])


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Returns ``key`` (``doc_id``, or a hash of the text where that is null), ``n_bytes`` and ``n_tokens`` for each row.

    ``tokenizer`` is the path of a tokenizer file with a BPE model that marks word ends and drops white
    space. It is read on the driver and sent to the tasks. Special tokens are counted where their strings
    stand in a text; none are added. Null and empty texts have no tokens.
    """
    ship_kernels()
    with open(tokenizer, encoding="utf-8") as file:
        counter = docs.sparkSession.sparkContext.broadcast({"arguments": [file.read()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = once_per_worker(counter.value, TokenCounter)
        for batch in slices(batches, limit=2 << 20):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.diff(utf8(texts)[1])), pa.array(tokens(texts))], ["key", "n_bytes", "n_tokens"])

    return docs.select(document_key().alias("key"), F.col("text")).mapInArrow(count, "key long, n_bytes long, n_tokens long")
