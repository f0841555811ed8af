"""Remove passages that stand elsewhere in the corpus already.

A sliding span is the shortest run of at least ``sentences`` consecutive
sentences with at least ``least_words`` words, from each sentence onward
and from each sentence back.  Equal spans anywhere in the corpus meet by
hash; the first one, by ``doc_id`` and place, stays, and sentences that any
other one covers are removed.  Every span is sent once, packed with many
others whose hashes are near.  Of equal ones that one task finds, only the
first can stay, so the others needn't meet any, however many documents have them.

Sentences end at a full stop, question or exclamation mark before white
space, or at a line break.  Those of more than ``LONGEST`` words are cut
before the word with the smallest hash of every ``WINDOW`` words in a row, so
a passage is cut alike wherever it stands in a sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm.frames import free_name, small_join, written
from citelink.llm.words import BASE, INVERSE, batches, hashed_words, mix, packed_numbers, power, unpacked_numbers

LONGEST = 12
#: Cuts are at most so far apart, and so many words at each end of a passage may stay.
WINDOW = 8
#: The spans of about so much text are compared by one task.
SHARD_BYTES = 32_000_000
#: So many spans are packed at once on their way there.
SENT_SPANS = 500_000


class Spans(NamedTuple):
    """Spans of words by hash, document, first word and number of words."""

    hashes: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def at(self, which: np.ndarray | slice) -> Spans:
        return Spans(*(x[which] for x in self))

    def later(self) -> tuple[np.ndarray, np.ndarray]:
        """Whether an equal span stands before each one, by document and place; and the order by hash."""
        order = np.lexsort((self.starts, self.ids, self.hashes))
        new = np.append(True, self.hashes[order][1:] != self.hashes[order][:-1])
        first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = np.empty(len(order), dtype=bool)
        later[order] = (self.ids[order] != self.ids[first]) | (self.starts[order] != self.starts[first])
        return later, order


def _cuts(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where long sentences are cut, given the hash of each word and whether it begins a sentence."""
    start = np.flatnonzero(begins)
    length = np.diff(np.append(start, len(hashes)))
    left = np.repeat(start + length, length) - np.arange(len(hashes))  # words to the end of the sentence
    window = np.flatnonzero((np.repeat(length, length) > LONGEST) & (left >= WINDOW))
    smallest = window
    for i in range(1, WINDOW):
        smallest = np.where(hashes[window + i] <= hashes[smallest], window + i, smallest)
    return smallest


def spans(texts: list[str | None], sentences: int, least_words: int) -> tuple[np.ndarray, ...]:
    """``text, first word, last word + 1, hash`` of every span, words counted in their text."""
    words = hashed_words(texts)
    n = len(words.hashes)
    if not n:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64))
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    lines = np.concatenate(([0], np.cumsum(words.data == 10)))
    ends = np.isin(words.data[words.ends - 1], [33, 46, 63])
    ends[:-1] |= (lines[words.starts[1:]] > lines[words.ends[:-1]]) | (text[1:] != text[:-1])
    ends[-1] = True
    begins = np.concatenate(([True], ends[:-1]))
    begins[_cuts(words.hashes, begins)] = True
    start = np.flatnonzero(begins)  # of each sentence
    stop = np.append(start[1:], n)
    i = np.arange(len(start))
    onward = np.maximum(i + sentences - 1, np.searchsorted(stop, start + least_words))
    back = np.minimum(i - sentences + 1, np.searchsorted(start, stop - least_words, side="right") - 1)
    first, last = np.concatenate([i, back]), np.concatenate([onward, i])
    inside = (first >= 0) & (last < len(start))
    first, last = first[inside], last[inside]
    inside = text[start[first]] == text[start[last]]
    first, last = np.divmod(np.unique(first[inside] * len(start) + last[inside]), len(start))
    a, b = start[first], stop[last]
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words.hashes * power(BASE, n - 1))))
    hashes = mix((sums[b] - sums[a]) * power(INVERSE, n)[a] + (b - a).astype(np.uint64))
    return text[a], a - words.bounds[text[a]], b - words.bounds[text[a]], hashes


def cut(text: str, ranges: np.ndarray) -> str:
    """``text`` without the words of the given ranges; the white space before a range stays, that after it goes."""
    words = hashed_words([text])
    data, out, at = words.data[:-1].tobytes(), [], 0
    starts = np.append(words.starts, len(data))
    for a, b in ranges:
        if a < len(words.starts):
            out.append(data[at:starts[a]])
            at = int(starts[min(b, len(words.starts))])
    return b"".join([*out, data[at:]]).decode("utf-8").strip()


def without_repeats(docs: DataFrame, sentences: int = 3, least_words: int = 20, removed: str | None = None) -> DataFrame:
    """``docs`` with the repeated spans cut out of ``text``; all rows and other columns stay.

    ``removed`` names a further column for the number of words cut.  A text
    that is all repeats becomes empty; null and empty texts stay as they are.
    Rows that share a ``doc_id`` should share their text; equal rows count as
    one document.  Rows with a null ``doc_id`` stay as they are.
    """

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    bounds = np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64)  # hashes where the next shard begins

    def sent(held: list[Spans]) -> pd.DataFrame:
        """Spans for the shard of their hash, in few long rows."""
        all_spans = Spans(*map(np.concatenate, zip(*held)))
        later, order = all_spans.later()
        rows: list[tuple] = []
        if later.any():
            rows.append((int(all_spans.hashes[0] % np.uint64(shards)), None, *map(packed_numbers, all_spans.at(later)[1:])))
        first = all_spans.at(order[~later[order]])
        cuts = np.searchsorted(first.hashes, bounds)
        for shard, (i, j) in enumerate(zip([0, *cuts], [*cuts, len(first.hashes)])):
            if j > i:
                own = first.at(slice(i, j))
                rows.append((shard, packed_numbers(np.diff(own.hashes.view(np.int64), prepend=0)), *map(packed_numbers, own[1:])))
        return pd.DataFrame(rows, columns=["shard", "hashes", "ids", "starts", "lengths"])

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[Spans] = []
        for frame in frames:
            for part in batches(frame, 2_000_000):
                text, a, b, hashes = spans(part["text"].tolist(), sentences, least_words)
                if len(text):
                    held.append(Spans(hashes, part["doc_id"].to_numpy(np.int64)[text], a, b - a))
                if sum(len(s.ids) for s in held) >= SENT_SPANS:
                    yield sent(held)
                    held = []
        if held:
            yield sent(held)

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        """The spans of a shard that stand elsewhere before; those known to do so pass through."""
        alone = [Spans(np.empty(0, np.uint64), *map(unpacked_numbers, r[2:])) for r in rows.itertuples(index=False) if r.hashes is None]
        held = [Spans(np.cumsum(unpacked_numbers(r.hashes)).view(np.uint64), *map(unpacked_numbers, r[2:]))
                for r in rows.itertuples(index=False) if r.hashes is not None]
        if held:
            met = Spans(*map(np.concatenate, zip(*held)))
            alone.append(met.at(met.later()[0]))
        ids, a, length = (np.concatenate([s[i] for s in alone]) for i in (1, 2, 3))
        return pd.DataFrame({"doc_id": ids, "a": a.astype(np.int32), "b": (a + length).astype(np.int32)})

    every = docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        found, "shard int, hashes binary, ids binary, starts binary, lengths binary")
    later = every.groupBy("shard").applyInPandas(compared, "doc_id long, a int, b int")

    @F.pandas_udf("array<int>")
    def merged(ranges: pd.Series) -> pd.Series:
        """Sorted ranges that don't touch, as first, last + 1, first, ..."""
        out = []
        for own in ranges:
            joined: list[int] = []
            for a, b in sorted((r["a"], r["b"]) for r in own):
                if joined and a <= joined[-1]:
                    joined[-1] = max(b, joined[-1])
                else:
                    joined += [a, b]
            out.append(joined)
        return pd.Series(out)

    # At most two spans a sentence of one document.
    marked = later.groupBy("doc_id").agg(F.collect_set(F.struct("a", "b")).alias("ranges"))
    ranges = free_name(docs, "ranges")
    marked = written(marked.select("doc_id", merged("ranges").alias(ranges)), "removed-spans")

    @F.pandas_udf("string")
    def shortened(text: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or r is None else cut(t, np.asarray(r).reshape(-1, 2)) for t, r in zip(text, own)], dtype=object)

    joined = small_join(docs, marked, "doc_id", "left")
    lengths = F.aggregate(F.sequence(F.lit(0), F.size(ranges) - 1, F.lit(1)), F.lit(0).cast("long"),
                          lambda n, i: n + F.when(i % 2 == 1, F.col(ranges)[i]).otherwise(-F.col(ranges)[i]))
    count = {removed: F.when(F.col(ranges).isNull(), F.lit(0).cast("long")).otherwise(lengths)} if removed else {}
    changed = joined.withColumns({**count, "text": F.when(F.col(ranges).isNull(), F.col("text")).otherwise(shortened("text", ranges))})
    return changed.select(*docs.columns, *count)
