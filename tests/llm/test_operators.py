"""Operators on small tables with nulls, empty texts, ties and extra columns. All rows are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from citelink.llm import decontaminate, licenses, main_text, near_duplicates, near_vectors, packing, quality, repeated_spans, token_counts
from citelink.llm import token_files, tokens
from citelink.llm.frames import written
from citelink.session import run_folder

SCHEMA = "doc_id long, text string, lang string, hash string, ranges string"
_random = random.Random(3)
WORDS = ["".join(_random.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(400)]


def prose(seed: int, n: int = 120) -> str:
    own = random.Random(seed)
    words = [own.choice(WORDS) for _ in range(n)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))


def documents(spark, texts: dict[int, str | None]):
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    return tokens.definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_files_and_packing(spark, definition):
    texts = {7: "a b", 1: None, 3: "", 5: prose(1, 900), 9: "a b"}
    for docs in (documents(spark, texts), documents(spark, texts).limit(0)):
        path = run_folder(spark, "test")
        token_files.write_token_files(docs, path, definition, end_id=1)
        rows = sorted(token_files.read_token_files(spark, path).collect())
        if not docs.count():
            assert rows == []
            continue
        assert [r.doc_id for r in rows] == [1, 3, 5, 7, 9] and [r.start for r in rows][:3] == [0, 1, 2]
        ids, _ = tokens.encoder(definition).encode(["a b"])
        assert np.frombuffer(rows[3].ids, "<u4").tolist() == [*ids, 1]
    docs = documents(spark, texts)
    placed = written(packing.best_fit(written(packing.token_pieces(docs, definition, 64, end_id=0), "pieces"), 64), "placed")
    sizes = [r.n for r in packing.sequences(placed).select((F.length("ids") / 4).cast("int").alias("n")).collect()]
    assert max(sizes) <= 64 and sum(sizes) == placed.agg(F.sum("length")).first()[0] and len(sizes) == -(-sum(sizes) // 64)
    counts = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, definition).collect()}
    assert counts[1] == counts[3] == (0, 0) and counts[7] == counts[9] == (2, 2)


def test_near_duplicates(spark):
    base = prose(1).split()
    near = base[:60] + ["changed"] + base[61:]
    texts = {5: " ".join(base), 2: " ".join(near), 9: " ".join(base).upper(), 3: prose(2), 4: None, 6: "", 8: "one", 10: "One"}
    found = near_duplicates.near_duplicates(documents(spark, texts), size=2)
    groups = {r.doc_id: (r.component_id, r.kept) for r in found.collect()}
    assert groups == {2: (2, True), 5: (2, False), 9: (2, False), 3: (3, True), 4: (4, True), 6: (6, True), 8: (8, True), 10: (8, False)}


def test_near_vectors(spark):
    a, b = np.eye(8)[0], np.eye(8)[1]
    rows = [(1, a, 1), (2, a + 0.2 * b, 1), (3, a + 0.5 * b, 1), (4, a, 2), (5, a, 1), (6, 0 * a, 1), (7, a * 1e-200, 1), (8, a, None), (9, a * np.nan, 1)]
    rows = [(i, v.tolist(), label) for i, v, label in rows] + [(10, None, 1), (11, [None, 1.0], 1)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    links = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert links == {1: (3, 1), 2: (4, 1), 3: (1, 1), 5: (3, 1), 7: (3, 1), **{i: (0, i) for i in (4, 6, 8, 9, 10, 11)}}


def test_repeated_passages(spark):
    shared = prose(5, 63)
    texts = {1: f"{prose(1, 45)}\n{shared}", 2: f"{shared}\n{prose(2, 45)}", 3: None, 4: "", 5: shared, 6: prose(6, 45)}
    docs = documents(spark, texts)
    found = repeated_spans.without_repeats(docs, removed="n_removed")
    rows = {r.doc_id: (r.text, r.n_removed) for r in found.collect()}
    assert found.columns == [*docs.columns, "n_removed"]
    assert rows == {1: (texts[1], 0), 2: (prose(2, 45), 63), 3: (None, 0), 4: ("", 0), 5: ("", 63), 6: (texts[6], 0)}


def test_repeated_passage_inside_long_sentences(spark):
    shared = prose(5, 60).replace(".", "")
    texts = {i: f"{prose(10 + i, 20 + i)} {shared} {prose(40 + i, 30)}".replace(".", "") for i in range(12)}
    rows = {r.doc_id: r.n_removed for r in repeated_spans.without_repeats(documents(spark, texts), removed="n_removed").collect()}
    assert rows.pop(0) == 0 and all(60 - 2 * 7 <= n <= 60 for n in rows.values())


def test_benchmark_leaks(spark):
    item = prose(8, 40)
    items = spark.createDataFrame([(1, item), (2, prose(9, 30)), (3, None), (4, "too short")], "item_id long, text string")
    texts = {1: f"{prose(1)} {item.upper()} {prose(2)}", 2: prose(3), 3: None, 4: "", 5: item, 6: " ".join(item.split()[:20])}
    found = decontaminate.contaminated(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, round(r.similarity, 6)) for r in found) == [(1, 1, 120, 1.0), (5, 1, 0, 1.0)]


def test_licenses(spark):
    notice = licenses.NOTICES["bsd"][0].replace("binary", "other")
    texts = {1: "Under the MIT license; under the mit LICENSE.", 2: notice, 3: None, 4: "by nc cc by nc cc", 5: "under the mit"}
    rows = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.scan(documents(spark, texts)).collect()}
    assert rows[1] == (8, 2, 0, 4, "mit", "mit") and rows[2][1:] == (0, None, None, "", "bsd")
    assert rows[3] == (0, 0, None, None, "", "") and rows[4] == (6, 1, 2, 2, "cc-by-nc", "cc-by-nc") and rows[5][1] == 0


def test_quality_separates_held_out_documents(spark):
    texts = {i: prose(i % 400 + (i > 400) * 1000) for i in range(800)} | {1000 + i: f"{WORDS[i]}$ " * 100 for i in range(20)} | {2000: None, 2001: ""}
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)] + [(1000, 0, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality.judged(documents(spark, texts), labels).collect()}
    assert sum(kept[i] for i in range(400, 800)) > 390
    assert not any(kept[i] for i in [*range(1000, 1020), 2000, 2001])


def test_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a<p>b"), (2, None, None)], "page_id long, url string, html string")
    assert [tuple(r) for r in main_text.extract(pages).orderBy("page_id").collect()] == [(1, "u", "a b", 3), (2, None, "", 0)]


def test_repeats_are_found_across_shards_and_tasks(spark, monkeypatch):
    """Made-up texts: every passage of 60 words stands in three documents, dealt over several tasks and many shards."""
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 1_000)
    monkeypatch.setattr(repeated_spans, "SENT_SPANS", 10)
    passage = lambda i: " ".join(f"w{i}x{j}" + "." * (j % 10 == 9) for j in range(60))
    docs = spark.createDataFrame([(100 * copy + i, passage(i)) for copy in range(3) for i in range(20)], "doc_id long, text string").repartition(5)
    cut = repeated_spans.without_repeats(docs, removed="n")
    assert sorted((r.doc_id, r.n, r.text == "") for r in cut.collect()) == [(100 * c + i, 60 * (c > 0), c > 0) for c in range(3) for i in range(20)]
