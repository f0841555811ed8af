"""Fast, exact encoding of texts with a public tokenizer file.

The tokenizers library encodes each distinct word once per worker; the
ids of texts are then gathered from a table of words.  For tokenizers
that lower-case text and mark word ends, this gives the same ids as
encoding whole texts, because no piece reaches across white space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np

from citelink.llm.words import hashed_words, release_memory

#: Distinct words that a worker remembers; when there are more, it forgets those that its last texts lack.
KEPT_WORDS = 1_000_000
#: Lower-case words that normalising leaves alone.
PLAIN = re.compile("[a-zà-öø-ÿ]+")
#: Characters that are encoded at a time; longer texts are cut at white space, which no piece reaches across.
AT_ONCE = 1_000_000
SPACE = re.compile("[ \t-\r]")
_FULL_STOP, _COMMA = 46, 44


def _lots(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of the texts in order, about ``AT_ONCE`` characters each time, with the number of the text that each is from."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        text, at = text or "", 0
        while at < len(text):
            space = SPACE.search(text, at + AT_ONCE - size) if len(text) - at > AT_ONCE - size else None
            end = space.start() if space else len(text)
            owners.append(i)
            parts.append(text[at:end])
            at, size = end, size + end - at
            if size >= AT_ONCE:
                yield owners, parts
                owners, parts, size = [], [], 0
    yield owners, parts


class WordEncoder:
    """Encodes lists of texts; ``definition`` is the text of a tokenizer file."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_str(definition)
        self._plain = Tokenizer.from_str(definition)
        self._plain.normalizer = None
        self._plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._whole.get_vocab(with_added_tokens=True)
        self._last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._last[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._marks = np.zeros(256, dtype=np.uint32)
        for mark in (_FULL_STOP, _COMMA):
            self._marks[mark], = self._whole.encode(chr(mark), add_special_tokens=False).ids
        self._hashes = np.empty(0, dtype=np.uint64)  # sorted
        self._starts = np.empty(0, dtype=np.int64)
        self._counts = np.empty(0, dtype=np.int64)
        self._pool = np.empty(0, dtype=np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` and their number per word."""
        plain = [i for i, w in enumerate(words) if PLAIN.fullmatch(w)]
        hard = sorted(set(range(len(words))).difference(plain))
        counts = np.zeros(len(words), dtype=np.int64)
        ids = np.empty(0, dtype=np.uint32)
        if plain:
            text = " ".join([words[i] for i in plain])
            ids = np.array(self._plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends = np.flatnonzero(self._last[ids]) + 1
            if len(ends) != len(plain):
                raise ValueError("this tokenizer doesn't mark word ends")
            counts[plain] = np.diff(ends, prepend=0)
        rest = [e.ids for e in self._whole.encode_batch_fast([words[i] for i in hard], add_special_tokens=False)]
        counts[hard] = [len(r) for r in rest]
        order = np.argsort(np.array(plain + hard, dtype=np.int64))
        own = counts[plain + hard]
        ids = np.concatenate([ids, *(np.array(r, dtype=np.uint32) for r in rest if r)])
        return _gathered(ids, (np.cumsum(own) - own)[order], own[order]), counts

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, counts = self._encode_words(words)
        starts = np.cumsum(counts) - counts + len(self._pool)
        self._pool = np.concatenate([self._pool, ids])
        merged = np.concatenate([self._hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self._hashes = merged[order]
        self._starts = np.concatenate([self._starts, starts])[order]
        self._counts = np.concatenate([self._counts, counts])[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self._hashes, hashes), max(len(self._hashes) - 1, 0))
        return at, (self._hashes[at] == hashes) if len(self._hashes) else np.zeros(len(hashes), dtype=bool)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start (one entry more than texts)."""
        ids, counts = [np.empty(0, dtype=np.uint32)], np.zeros(len(texts), dtype=np.int64)
        for owners, parts in _lots(texts):
            found, at = self._encode(parts)
            ids.append(found)
            np.add.at(counts, owners, np.diff(at))
        return np.concatenate(ids), np.concatenate(([0], np.cumsum(counts)))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = hashed_words(texts, cut=(_FULL_STOP, _COMMA))
        distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self._hashes) + len(distinct) > KEPT_WORDS:
            at, known = self._find(distinct)
            kept = at[known]
            self._pool = _gathered(self._pool, self._starts[kept], self._counts[kept])
            self._hashes, self._counts = self._hashes[kept], self._counts[kept]
            self._starts = np.cumsum(self._counts) - self._counts
        at, known = self._find(distinct)
        if not known.all():
            new = first[~known]
            data = found.data.tobytes().lower()  # A-Z only, as the words' hashes have it
            self._learn(distinct[~known], [data[a:b].decode("utf-8", "replace") for a, b in
                                           zip(found.starts[new].tolist(), found.ends[new].tolist())])
            at, known = self._find(distinct)
        at = at[which]
        marks = self._marks[found.cut]
        cut = found.cut > 0
        counts = self._counts[at] + cut
        ends = np.cumsum(counts)
        ids = _gathered(self._pool, self._starts[at], counts, room=1)
        ids[ends[cut] - 1] = marks[cut]
        return ids, np.concatenate(([0], ends))[found.bounds]


def _gathered(pool: np.ndarray, starts: np.ndarray, counts: np.ndarray, room: int = 0) -> np.ndarray:
    """The slices ``pool[start : start + count]``, one after another; ``room``: how far one may reach past the end."""
    if not len(counts):
        return np.empty(0, dtype=pool.dtype)
    shift = starts - (np.cumsum(counts) - counts)
    at = np.repeat(shift, counts) + np.arange(counts.sum())
    return (np.concatenate([pool, np.zeros(room, dtype=pool.dtype)]) if room else pool)[at]


_encoders: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition; it keeps its words between tasks."""
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def forget() -> None:
    """Drop this worker's encoders; it may go on with tasks that need the memory."""
    _encoders.clear()
    release_memory()


def definition(path: str) -> str:
    """The text of a tokenizer file, read where the job starts, so executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
