"""Count the word pieces of texts by greedy longest match, in linear time.

The vocabulary becomes a trie.  Every node knows where matching goes on
when the next character doesn't fit (its failure link), and how many
pieces are finished on the way there.  A word is read once from left to
right; counts are added up, and no piece is ever built.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from citelink.llm.words import batches, hashed_words

#: A vocabulary writes this at the end of pieces that end a word; here it is one character.
WORD_END, END = "</w>", ""
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
KEPT_WORDS = 1_000_000


def byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if it can be printed, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b if b in printed else next(other)) for b in range(256)]


class PieceCounter:
    def __init__(self, pieces: list[str]):
        self.next: dict[tuple[int, str], int] = {}
        parent, letter, whole = [0], [""], [False]
        for piece in [*pieces, WORD_END]:
            node = 0
            for c in piece.replace(WORD_END, END):
                child = self.next.get((node, c))
                if child is None:
                    child = self.next[node, c] = len(parent)
                    parent.append(node)
                    letter.append(c)
                    whole.append(False)
                node = child
            whole[node] = True
        bare_end = node  # what is left of a word whose last piece could also go on; it is no piece
        n = len(parent)
        depth = np.zeros(n, dtype=np.int64)
        for node in range(1, n):
            depth[node] = depth[parent[node]] + 1
        #: -1: there is no way on, as the text read so far can't be cut into pieces.
        self.link, self.popped = [-1] * n, [0] * n
        for node in np.argsort(depth, kind="stable")[1:].tolist():
            if whole[node]:
                self.link[node], self.popped[node] = 0, int(node != bare_end)
                continue
            back, popped = self.link[parent[node]], self.popped[parent[node]]
            while back >= 0:
                child = self.next.get((back, letter[node]))
                if child is not None:
                    self.link[node], self.popped[node] = child, popped
                    break
                popped += self.popped[back]
                back = self.link[back]
        self._bytes = byte_letters()

    def word(self, word: str) -> int:
        """The number of pieces of one word; 1, for the unknown piece, if it can't be cut into pieces."""
        node, count = 0, 0
        for c in [*map(self._bytes.__getitem__, word.encode("utf-8", "replace")), END]:
            while (child := self.next.get((node, c))) is None:
                count += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = child
        while node:
            count += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 1
        return count

    def text(self, text: str) -> int:
        return sum(map(self.word, WORDS.findall(unicodedata.normalize("NFC", text).lower())))


_counters: dict[str, tuple[PieceCounter, dict[int, int]]] = {}


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for each row of ``docs(doc_id, text)``.

    ``tokenizer`` is the text of a tokenizer file whose vocabulary marks word
    ends.  ``n_words`` counts runs without white space.  A null or empty text
    has none of both.
    """
    pieces = json.dumps(sorted(json.loads(tokenizer)["model"]["vocab"]))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if pieces not in _counters:
            _counters[pieces] = PieceCounter(json.loads(pieces)), {}
        counter, known = _counters[pieces]  # each distinct word is read once per worker
        for frame in frames:
            for part in batches(frame):
                words = hashed_words(part["text"].tolist())
                distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                if len(known) > KEPT_WORDS:
                    known.clear()
                data = words.data.tobytes()
                for key, a, b in zip(distinct.tolist(), words.starts[first].tolist(), words.ends[first].tolist()):
                    if key not in known:
                        known[key] = counter.text(data[a:b].decode("utf-8"))
                counts = np.array([known[key] for key in distinct.tolist()], dtype=np.int64)[which]
                total = np.concatenate(([0], np.cumsum(counts)))
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").array, "n_words": np.diff(words.bounds),
                                    "n_tokens": np.diff(total[words.bounds])})

    return docs.select("doc_id", "text").mapInPandas(counted, "doc_id long, n_words long, n_tokens long")
