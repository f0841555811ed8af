"""Tell good documents from bad ones by perplexity under a language model.

The model is an interpolated modified Kneser-Ney trigram model of words,
trained on trusted documents.  Neither its counts nor its probabilities
ever meet in one place:

1. words that make up a set share of any language form the vocabulary; all
   others count as rare words, or as odd ones if they hold other
   characters than letters
2. documents become word numbers, and the trigrams of trusted ones are
   counted
3. joins between the counts of each order give every n-gram a value: what
   it adds to the cost of a text that holds it
4. the cost of a text is the sum over its words and n-grams, so n-grams can
   be looked up independently.  Those that make up a set share of the
   corpus are known to all tasks; all others are sent to shards of the
   model, a lot of documents at a time.  Each shard answers a lot with sums for
   its documents, and the answers to a lot are added up together
5. a limit for each language, a high quantile of trusted documents that the
   model hasn't seen, tells which documents go.  Where there are few of
   these, documents are compared with the usual cost of their own language
6. a second limit of the same kind is on each document's oddest word, the one
   that trusted text has most seldom for its share of all documents.  So a
   few insults in a long text of good prose decide

The model has every pair and trigram of the trusted text, so it grows with that.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.llm.frames import small_join, without_ids, written
from citelink.llm.words import batches, mix, packed_numbers, release_memory, unpacked_numbers

#: A word belongs to the vocabulary from this share of a language's words on, so each language adds at most 100,000.
WORD_SHARE = 1e-5
#: Different words that a task counts before it hands them on.
KEPT_WORDS = 100_000
#: A task doesn't hand on words below this part of ``WORD_SHARE`` in what it counted, so a word's sum lacks so much at most.
LEFT_OUT = 0.1
#: All tasks know n-grams from this share of all pairs and trigrams on, so there are at most two million.
FREQUENT_SHARE = 5e-7
#: Keys have so many bits more than it takes to number the n-grams, so a strange n-gram has the key of a known one with a chance of 1 in 16,000.
SPARE_BITS = 14
#: So many n-grams are packed at once on their way to the shards.
PACKED_NGRAMS = 1_000_000
#: Size of a lot of documents, with four bytes for each word; a task needs some forty times as much memory to look up its n-grams.
LOT_BYTES = 1_500_000
#: A task hands on its counts of trigrams when it has so many different ones.
KEPT_TRIGRAMS = 500_000
#: Each shard of the model answers for about so many words of text.
SHARD_WORDS = 4_000_000
#: What each rare word costs more than the class of rare words, as there are very many of them.
RARE_COST = 12.0
#: A text is judged as if it had this many words of average cost more, so that a few odd words don't decide.
PRIOR_WORDS = 20
#: One trusted document in so many isn't trained on; the limits come from these.
HELD_OUT = 5
#: A language has a limit of its own from so many held-out documents on.
LEAST_HELD_OUT = 50
START, RARE, ODD, END, FIRST = 0, 1, 2, 3, 4
_BITS = 21
_PAIR = -1 << 63  # the sign tells codes of pairs from those of trigrams


class Model(NamedTuple):
    """Costs are negative natural logarithms of probabilities."""

    word_costs: np.ndarray  # of each word of the vocabulary
    back_off: np.ndarray  # what it costs to ignore the word before
    values: DataFrame  # key, value, n of every n-gram, by ``_keys``
    bits: int  # of each key


def _language() -> Column:
    """Documents of unknown language are a language of their own."""
    return F.coalesce("lang", F.lit(""))


def split(text: str | None) -> list[str]:
    return (text or "").lower().replace(".", " ").replace(",", " ").split()


def numbers(text: str | None, words: dict[str, int]) -> np.ndarray:
    get = words.get
    return np.array([get(w) or (RARE if w.isalpha() else ODD) for w in split(text)], dtype=np.int64)


def _vocabulary(docs: DataFrame) -> tuple[dict[str, int], int]:
    """The common words of each language, and the number of words in all documents.

    All words with a share of at least ``WORD_SHARE`` in a language are there, and maybe some that lack up to a tenth of it.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: defaultdict[str, Counter[str]] = defaultdict(Counter)

        def rows() -> pd.DataFrame:
            found: list[tuple[str, str | None, int]] = []
            for lang, own in counts.items():
                total = own.total()
                found += [(lang, None, total), *((lang, w, n) for w, n in own.items() if n >= LEFT_OUT * WORD_SHARE * total)]
            counts.clear()
            release_memory()
            return pd.DataFrame(found, columns=["lang", "word", "n"])

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                counts[lang].update(split(text))
            if sum(map(len, counts.values())) > KEPT_WORDS:
                yield rows()
        yield rows()

    texts = docs.select(_language().alias("lang"), "text")
    counts = written(texts.mapInPandas(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
                     "word-counts", compression="zstd")
    totals = written(counts.where("word is null").select("lang", F.col("n").alias("total")), "language-sizes")
    common = small_join(counts.where("word is not null"), totals, "lang", "inner").where(
        F.col("n") >= (1 - LEFT_OUT) * WORD_SHARE * F.col("total")).select("word").distinct()
    words = {w: i for i, w in enumerate(sorted(r["word"] for r in common.collect()), FIRST)}
    if len(words) + FIRST > 1 << _BITS:
        raise ValueError(f"{len(words)} words are common in some language, more than the model can number; are the languages right?")
    return words, totals.agg(F.sum("total")).first()[0] or 0


def _numbered(docs: DataFrame, words: dict[str, int]) -> DataFrame:
    """``row, doc_id, lang, n_words, ids``: the words of every document as 32-bit numbers."""
    def numbered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = [numbers(t, words) for t in frame["text"]]
            release_memory()
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64").array, "lang": frame["lang"].to_numpy(),
                                "n_words": [len(i) for i in ids], "ids": [i.astype("<u4").tobytes() for i in ids]})

    rows = docs.select("doc_id", "lang", "text").mapInPandas(numbered, "doc_id long, lang string, n_words long, ids binary")
    return written(rows.withColumn("row", F.monotonically_increasing_id()), "word-numbers", compression="zstd")


def _framed(ids: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in a row, each text after two starts and before an end, and the text of each word."""
    texts = [np.frombuffer(i, dtype="<u4") for i in ids]
    before, after = np.array([START, START], dtype="<u4"), np.array([END], dtype="<u4")
    words = np.concatenate([x for t in texts for x in (before, t, after)]).astype(np.int64)
    return words, np.repeat(np.arange(len(texts)), [len(t) + 3 for t in texts])


def _trigrams(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each trigram that lies in one text, and its text."""
    whole = text[2:] == text[:-2]
    return ((words[:-2] << 2 * _BITS) | (words[1:-1] << _BITS) | words[2:])[whole], text[2:][whole]


def _pairs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    whole = text[1:] == text[:-1]
    return ((words[:-1] << _BITS) | words[1:] | _PAIR)[whole], text[1:][whole]


def _keys(codes: np.ndarray, bits: int) -> np.ndarray:
    """Evenly spread keys of so many bits."""
    return (mix(codes) >> np.uint64(64 - bits)).astype(np.int64)


def _discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney smoothing takes off counts of one, two, and three or more."""
    of = {r["n"]: r["types"] for r in counts.where("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("types")).collect()}
    n1, n2, n3, n4 = (of.get(i, 0) for i in range(1, 5))
    if not n1 or not n2 or not n3:
        return [0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), i + 0.9) for i, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]


def _discounted(counts: DataFrame, discounts: list[float]) -> tuple[DataFrame, DataFrame]:
    """``counts(code, n, ...)`` with ``own`` and ``back_off``, and ``context, total, back_off`` of what stands before the last words.

    ``own`` is the probability an n-gram has before shorter ones add to it, ``back_off`` the share left to those.
    """
    # Contexts and discounts follow from the other columns, so they aren't sent along.
    n, context = F.col("n"), F.shiftright("code", _BITS)
    taken = F.when(n == 1, discounts[0]).when(n == 2, discounts[1]).otherwise(discounts[2])
    contexts = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("back_off"))
    own = counts.join(contexts, context == F.col("context"))
    return own.select(*counts.columns, ((n - taken) / F.col("total")).alias("own"), "back_off"), contexts


def train(ids: DataFrame, trusted: DataFrame, n_words: int) -> Model:
    """Fit the model to the rows of ``ids(doc_id, ids)`` whose ``doc_id`` is in ``trusted``; ``n_words`` is the vocabulary's size."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for frame in frames:
            for part in batches(frame, text="ids"):
                merged, which = np.unique(np.concatenate([codes, _trigrams(*_framed(part["ids"]))[0]]), return_inverse=True)
                counts = np.bincount(which, np.concatenate([counts, np.ones(len(which) - len(counts))]), len(merged)).astype(np.int64)
                codes = merged
                if len(codes) > KEPT_TRIGRAMS:
                    yield pd.DataFrame({"code": codes, "n": counts})
                    codes, counts = codes[:0], counts[:0]
        yield pd.DataFrame({"code": codes, "n": counts})

    own = small_join(ids.select("doc_id", "ids"), trusted, "doc_id", "left_semi")
    three = written(own.mapInPandas(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "trigrams", compression="zstd")
    # Shorter n-grams count by how many different words stand before them.
    shorter = lambda table, order: table.select(F.col("code").bitwiseAND((1 << order * _BITS) - 1).alias("code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("n"))
    two = written(shorter(three, 2), "bigrams", compression="zstd")
    single = np.full(n_words, 0.5)
    for row in shorter(two, 1).collect():  # the vocabulary
        single[row["code"]] += row["n"]
    single /= single.sum()
    pairs, words_before = _discounted(two, _discounts(two))
    back_off = np.ones(n_words)
    for row in words_before.collect():  # the vocabulary
        back_off[row["context"]] = row["back_off"]
    words = F.broadcast(ids.sparkSession.createDataFrame([(i, float(p)) for i, p in enumerate(single)], "word long, p double"))

    value = lambda lower: (-F.log1p(F.col("own") / (F.col("back_off") * lower))).cast("float").alias("value")
    pairs = pairs.join(words, F.col("code").bitwiseAND((1 << _BITS) - 1) == F.col("word"))
    pair_p = F.col("own") + F.col("back_off") * F.col("p")
    pairs = written(pairs.select("code", "n", value(F.col("p")), pair_p.cast("float").alias("pair_p")), "pairs", compression="zstd")
    # The last two words of every trigram are among the pairs.
    ends = pairs.select(F.col("code").alias("pair"), "pair_p")
    trigrams = three.join(ends, F.col("code").bitwiseAND((1 << 2 * _BITS) - 1) == F.col("pair")).select("code", "n", "pair_p")
    trigrams, pairs_before = _discounted(trigrams, _discounts(three))
    # A text pays for a pair as the last two words of a trigram, and again if it has to ignore the word before the next one.
    both = pairs.select("code", "n", "value").union(pairs_before.select("context", "total", (-F.log("back_off")).cast("float"))).groupBy("code").agg(
        F.max("n").alias("n"), F.sum("value").alias("value"))
    every = both.withColumn("code", F.col("code").bitwiseOR(_PAIR)).union(
        trigrams.select("code", "n", value(F.col("pair_p"))))

    bits = min(SPARE_BITS + (three.count() + two.count()).bit_length(), 62)

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"key": _keys(frame["code"].to_numpy(), bits), "value": frame["value"].astype(np.float32), "n": frame["n"]})

    return Model(-np.log(single), -np.log(back_off), written(every.mapInPandas(keyed, "key long, value float, n long"), "ngrams", compression="zstd"), bits)


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each wanted key, 0 without one, and whether there is one; ``keys`` are in order."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return np.where(known, values[at], 0), known


def costs(ids: DataFrame, model: Model, shards: int) -> DataFrame:
    """``row, cost``: the summed cost of all words of each row of ``ids(row, ids)``."""
    # Pairs before others add up to all trigrams, so the share of all pairs and trigrams bounds both.
    least = FREQUENT_SHARE * (model.values.agg(F.sum("n")).first()[0] or 0)
    frequent = model.values.where(F.col("n") >= least).select("key", "value").toArrow()
    order = np.argsort(frequent["key"].to_numpy())
    shared = ids.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy()[order], frequent["value"].to_numpy()[order], model.word_costs, model.back_off))
    width, bits = -(-(1 << model.bits) // shards), model.bits

    def asked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values, word_costs, back_off = shared.value
        for frame in frames:
            for part in batches(frame, LOT_BYTES, text="ids"):
                words, text = _framed(part["ids"])
                inner = np.flatnonzero(text[2:] == text[:-2]) + 2
                alone = word_costs[words[inner]] + back_off[words[inner - 1]] + np.isin(words[inner], (RARE, ODD)) * RARE_COST
                cost = np.bincount(text[inner], alone, len(part))
                wanted, owner = [], []
                for codes, of in (_pairs(words, text), _trigrams(words, text)):
                    key = _keys(codes, bits)
                    value, known = _found(keys, values, key)
                    cost += np.bincount(of, value, len(part))
                    wanted.append(key[~known])
                    owner.append(of[~known])
                wanted, owner, rows = np.concatenate(wanted), np.concatenate(owner), part["row"].to_numpy()
                order = np.argsort(wanted)
                wanted, owner = wanted[order], owner[order]
                cuts = np.searchsorted(wanted, np.arange(shards + 1) * width)
                own = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pd.DataFrame({
                    "lot": int(rows[0]), "shard": [int(rows[0] % shards), *(s for s, _, _ in own)],
                    "owners": [packed_numbers(np.diff(rows, prepend=0)), *(packed_numbers(owner[a:b]) for _, a, b in own)],
                    "keys": [None, *(packed_numbers(np.diff(wanted[a:b], prepend=0)) for _, a, b in own)],
                    "costs": [cost.tobytes(), *[None] * len(own)]})

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The n-grams of each shard, in few long rows."""
        def rows(held: list[pd.DataFrame]) -> pd.DataFrame:
            ngrams = pd.concat(held).sort_values("key")
            keys, values = ngrams["key"].to_numpy(), ngrams["value"].to_numpy("<f4")
            cuts = np.searchsorted(keys, np.arange(shards + 1) * width)
            return pd.DataFrame([(s, packed_numbers(np.diff(keys[a:b], prepend=0)), values[a:b].tobytes())
                                 for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], columns=["shard", "keys", "values"])

        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= PACKED_NGRAMS:
                yield rows(held)
                held = []
        if held:
            yield rows(held)

    def answered(questions: pd.DataFrame, ngrams: pd.DataFrame) -> pd.DataFrame:
        """What the shard's n-grams add to the texts of each lot; the costs that a lot has already pass through."""
        keys = np.concatenate([np.empty(0, dtype=np.int64), *(np.cumsum(unpacked_numbers(k)) for k in ngrams["keys"])])
        order = np.argsort(keys)
        keys, values, found = keys[order], np.frombuffer(b"".join(ngrams["values"]), dtype="<f4")[order], []
        for q in questions.itertuples():
            if q.costs is not None:
                found.append((q.lot, q.owners, None, q.costs))
                continue
            value, known = _found(keys, values, np.cumsum(unpacked_numbers(q.keys)))
            texts, which = np.unique(unpacked_numbers(q.owners)[known], return_inverse=True)
            found.append((q.lot, None, texts.astype("<i4").tobytes(), np.bincount(which, value[known], len(texts)).astype("<f4").tobytes()))
        return pd.DataFrame(found, columns=["lot", "rows", "texts", "costs"])

    def added(answers: pd.DataFrame) -> pd.DataFrame:
        first = answers[answers["rows"].notna()].iloc[0]
        cost = np.frombuffer(first["costs"]).copy()
        # In a fixed order, so that equal runs give equal sums.
        for texts, more in sorted(answers.loc[answers["rows"].isna(), ["texts", "costs"]].itertuples(index=False, name=None)):
            cost[np.frombuffer(texts, dtype="<i4")] += np.frombuffer(more, dtype="<f4")
        return pd.DataFrame({"row": np.cumsum(unpacked_numbers(first["rows"])), "cost": cost})

    questions = ids.select("row", "ids").mapInPandas(asked, "lot long, shard long, owners binary, keys binary, costs binary")
    ngrams = model.values.where(F.col("n") < least).select("key", "value").mapInPandas(packed, "shard long, keys binary, values binary")
    answers = questions.groupBy("shard").cogroup(ngrams.groupBy("shard")).applyInPandas(answered, "lot long, rows binary, texts binary, costs binary")
    return answers.groupBy("lot").applyInPandas(added, "row long, cost double")


def _oddness(ids: DataFrame, word_costs: np.ndarray) -> np.ndarray:
    """What each word of the vocabulary costs more than it would by its share of all documents; 0 for rare words."""
    n_words = len(word_costs)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(n_words, dtype=np.int64)
        for frame in frames:
            for part in batches(frame, text="ids"):
                counts += np.bincount(np.frombuffer(b"".join(part["ids"]), dtype="<u4"), minlength=n_words)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"word": found, "n": counts[found]})

    counts = np.zeros(n_words)
    for row in ids.select("ids").mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():  # the vocabulary
        counts[row["word"]] = row["n"]
    odd = np.maximum(word_costs + np.log(np.maximum(counts, 1) / max(counts.sum(), 1)), 0)
    odd[:FIRST] = 0
    return odd


def judged(docs: DataFrame, labels: DataFrame, share: float = 0.998, room: float = 1.02) -> DataFrame:
    """Perplexity of each row of ``docs(doc_id, text, lang)`` and whether it is good enough.

    Trusted documents are those that ``labels(doc_id, quality, toxic)`` calls
    good and not toxic.  Costs per word are measured by what is usual in a
    language: the mean of its held-out trusted documents, or the median of
    all its documents if fewer than ``LEAST_HELD_OUT`` are held out.  The
    limit is the ``share`` quantile of the language's held-out documents, or
    else of those of all languages, times ``room``.  The oddest word of a
    document has such a limit too, by its distance from the language's median.
    Returns ``doc_id, lang, n_words, perplexity, perplexity_limit, oddest_word,
    oddest_word_limit, kept``.  Null and empty texts have no words and are
    rejected.  Without trusted documents all others are kept.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    words, total = _vocabulary(docs)
    ids = _numbered(docs, words)
    model = train(ids, trusted.where(~held_out), len(words) + FIRST)
    odd = docs.sparkSession.sparkContext.broadcast(_oddness(ids, model.word_costs))

    @F.pandas_udf("double")
    def oddest(ids: pd.Series) -> pd.Series:
        return pd.Series([odd.value[np.frombuffer(i, dtype="<u4")].max(initial=0) for i in ids], dtype=float)

    found = ids.withColumn("oddest_word", oddest("ids")).drop("ids").join(costs(ids, model, total // SHARD_WORDS + 1), "row").drop("row")
    found = written(found.withColumn("language", _language()), "document-costs")
    unseen = written(found.where("n_words > 0").join(trusted.where(held_out), "doc_id", "left_semi"), "held-out-costs")
    means = unseen.groupBy("language").agg((F.sum("cost") / F.sum("n_words")).alias("mean"), F.count(F.lit(1)).alias("n"))
    medians = found.where("n_words > 0").groupBy("language").agg(
        F.percentile_approx(F.col("cost") / F.col("n_words"), 0.5, 10_000).alias("median"),
        F.percentile_approx("oddest_word", 0.5, 10_000).alias("usual_word"))
    own = F.coalesce(F.col("n") >= LEAST_HELD_OUT, F.lit(False))
    usual = written(medians.join(means, "language", "left").select(
        "language", "usual_word", own.alias("own"), F.when(own, F.col("mean")).otherwise(F.col("median")).alias("usual")), "usual-costs")
    cost = (F.col("cost") + PRIOR_WORDS * F.col("usual")) / (F.col("n_words") + PRIOR_WORDS)
    times = F.percentile_approx(cost / F.col("usual"), share, 10_000) * room
    above = F.percentile_approx(F.col("oddest_word") - F.col("usual_word"), share, 10_000)
    unseen = small_join(unseen, usual, "language", "inner")
    every = [math.inf if x is None else x for x in unseen.agg(times, above).first()]
    limits = unseen.where("own").groupBy("language").agg(times.alias("times"), above.alias("above"))
    limits = written(usual.join(limits, "language", "left").select(
        "language", "usual", "usual_word", (F.col("usual") * F.coalesce("times", F.lit(every[0]))).alias("limit"),
        F.coalesce("above", F.lit(every[1])).alias("above")), "limits")
    good = (F.col("n_words") > 0) & (cost <= F.col("limit")) & (F.col("oddest_word") - F.col("usual_word") <= F.col("above"))
    return small_join(found, limits, "language", "left").select(
        "doc_id", "lang", "n_words", F.exp(cost).alias("perplexity"), F.exp("limit").alias("perplexity_limit"),
        "oddest_word", (F.col("usual_word") + F.col("above")).alias("oddest_word_limit"), good.alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are good enough."""
    return without_ids(docs, written(judged(docs, labels).where("not kept").select("doc_id"), "rejected"))
