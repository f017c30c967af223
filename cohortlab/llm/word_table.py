"""Looks up a value for every word of many texts while working each distinct word out once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from cohortlab.llm.words import hash_words

MOST_WORDS = 1 << 21


def once_per_worker(shared: dict, make: Callable):
    """``make(*shared["arguments"])``, made on first use and kept in ``shared``.

    As a broadcast value, ``shared`` lives as long as the Python worker, so what a word table has learned in one task serves
    the next. It is sent without the object, whose class workers may not be able to import.
    """
    if "made" not in shared:
        shared["made"] = make(*shared["arguments"])
    return shared["made"]


class WordTable:
    """Numbers distinct byte strings in order of appearance; ``learn`` is given each batch of new ones.

    Texts repeat their words, so the work left per word is one hash and one binary search. The table is
    emptied when it holds ``MOST_WORDS`` words, which bounds memory and changes no result.
    """

    def __init__(self, learn: Callable[[list[bytes]], None], clear: Callable[[], None]):
        self.learn, self.clear = learn, clear
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def number(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word ``data[starts[i]:ends[i]]``."""
        if len(self.hashes) > MOST_WORDS:
            self.clear()
            self.hashes, self.numbers = self.hashes[:0], self.numbers[:0]
        distinct, at, index = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            self.learn([raw[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
            self.numbers = np.insert(self.numbers, place[new], len(self.hashes) + np.arange(len(new)))
            self.hashes = np.insert(self.hashes, place[new], distinct[new])
            place = np.searchsorted(self.hashes, distinct)
        return self.numbers[place][index] if len(index) else np.zeros(0, np.int64)
