"""All pipeline stages over small tables with nulls, and over empty ones. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 80) -> str:
    own = random.Random(seed)
    words = [f"{a}{b}o" for a in "bcdfghklmn" for b in ("ar", "el", "im", "on", "ut")]
    return " ".join(own.choice(words) + ("." if i % 9 == 8 else "") for i in range(n))


def run(spark, folder, docs):
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i, _ in docs[:60]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 30)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_stages_take_effect(spark, tmp_path):
    docs = [(i, prose(i)) for i in range(100)]
    docs += [(200, docs[3][1]), (201, f"{prose(201)} {prose(500, 30)} {prose(202)}"), (202, None), (203, ""), (204, "x$ y% z& " * 60)]
    rows = run(spark, tmp_path, docs)
    kept = {r.doc_id for r in rows}
    assert len(kept & set(range(100))) >= 98 and not kept & {200, 201, 202, 203, 204}
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():  # gapless from 0, and no longer than a sequence
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= corpus_pipeline.SEQUENCE_LENGTH


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [(1, None)]) == []
