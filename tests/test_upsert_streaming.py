"""Keyed upserts are idempotent and order-free; streams survive restarts."""

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from citelink.operators import upsert as U
from citelink.sources.tables import CITATIONS_SCHEMA
from citelink.streaming import citations as S

T0 = datetime(2024, 1, 1)


def made_up_citations(spark):
    """Harvests with repeats, a late row, a null cited id and a self-citation."""
    rows = [
        (1, 2, T0 + timedelta(days=5)), (1, 2, T0 + timedelta(days=40)), (1, 2, T0 + timedelta(days=1)),
        (3, 4, T0 + timedelta(days=2)), (3, 4, T0 + timedelta(days=2)), (5, None, T0 + timedelta(days=3)),
        (6, 6, T0 + timedelta(days=3, hours=23)), (7, 8, T0 + timedelta(days=60)), (7, 9, T0 + timedelta(days=60)),
    ]
    return spark.createDataFrame(rows, CITATIONS_SCHEMA)


def batch_min(df):
    return Counter(
        (r.src_id, r.dst_id, r.t)
        for r in df.where(F.col("dst_id").isNotNull()).groupBy("src_id", "dst_id")
        .agg(F.min("harvested_at").alias("t")).collect())


def test_edge_upsert_is_idempotent_and_order_free(spark, tmp_path):
    cites = made_up_citations(spark)
    a = U.KeyedTable(spark, str(tmp_path / "a"), U.EDGE_KEY)
    b = U.KeyedTable(spark, str(tmp_path / "b"), U.EDGE_KEY)
    early = cites.where(F.col("harvested_at") < T0 + timedelta(days=4))
    late = cites.where(F.col("harvested_at") >= T0 + timedelta(days=4))
    assert U.merge_citations(a, "one", early) and U.merge_citations(a, "two", late)
    assert not U.merge_citations(a, "one", early)
    U.merge_citations(b, "two", late)
    U.merge_citations(b, "one", early)
    rows_a = sorted(map(tuple, a.read().collect()))
    assert rows_a == sorted(map(tuple, b.read().collect()))
    whole = sorted(map(tuple, U.edge_rows(cites).collect()))
    assert rows_a == whole


def test_paper_upsert_picks_one_whole_version(spark, tmp_path):
    papers = spark.createDataFrame(
        [(1, 2000, "A", "x", None, "t"), (1, 2000, "a", "x", "J", "t"), (2, None, None, None, None, None)],
        "paper_id BIGINT, pub_year INT, title STRING, authors STRING, journal STRING, abstract STRING")
    t1 = U.KeyedTable(spark, str(tmp_path / "p1"), ["paper_id"])
    t2 = U.KeyedTable(spark, str(tmp_path / "p2"), ["paper_id"])
    U.merge_papers(t1, "x", papers.where("title = 'A' OR paper_id = 2"))
    U.merge_papers(t1, "y", papers.where("title = 'a'"))
    U.merge_papers(t2, "all", papers)
    U.merge_papers(t2, "all-again", papers)
    r1 = sorted(map(tuple, t1.read().collect()))
    assert r1 == sorted(map(tuple, t2.read().collect()))
    assert r1[0] in [tuple(r) for r in papers.collect()]


def test_first_seen_stream_restarts_without_repeats(spark, tmp_path):
    cites = made_up_citations(spark)
    src = tmp_path / "src"
    out = str(tmp_path / "out")
    cites.where(F.col("harvested_at") < T0 + timedelta(days=4)).coalesce(1).write.parquet(str(src / "part1"))
    first = S.first_seen(spark, str(src / "*"), out, max_files_per_trigger=1)
    assert first.count() >= 1
    cites.where(F.col("harvested_at") >= T0 + timedelta(days=4)).coalesce(1).write.parquet(str(src / "part2"))
    final = S.first_seen(spark, str(src / "*"), out, max_files_per_trigger=1)
    got = Counter((r.src_id, r.dst_id, r.first_harvested_at) for r in final.collect())
    assert got == batch_min(cites)


def test_daily_counts_stream(spark, tmp_path):
    cites = made_up_citations(spark)
    src = tmp_path / "src"
    # Arrival order: early harvests, then later ones with one row 4 days
    # late (within the 30-day watermark, as the data promises).
    late = (F.col("src_id") == 1) & (F.col("harvested_at") == F.lit(T0 + timedelta(days=1)))
    cites.where((F.col("harvested_at") < T0 + timedelta(days=4)) & ~late).coalesce(1).write.parquet(str(src / "a"))
    cites.where((F.col("harvested_at") >= T0 + timedelta(days=4)) | late).coalesce(1).write.parquet(str(src / "b"))
    got = {r.day_start: (r.rows, r.edges, r.citing_papers)
           for r in S.daily_counts(spark, str(src / "*"), str(tmp_path / "out"), 1).collect()}
    assert got[T0 + timedelta(days=1)] == (1, 1, 1)
    assert got[T0 + timedelta(days=2)] == (2, 1, 1)
    assert got[T0 + timedelta(days=3)] == (2, 1, 2)
    assert got[T0 + timedelta(days=60)] == (2, 2, 1)
    assert sum(v[0] for v in got.values()) == cites.count()


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    table = U.KeyedTable(spark, str(tmp_path / "t"), U.EDGE_KEY)
    U.merge_citations(table, "one", spark.range(200).selectExpr("id AS src_id", "id AS dst_id", "timestamp_seconds(id) AS harvested_at"))
    before = table._state()[1]
    U.merge_citations(table, "two", made_up_citations(spark).where("src_id = 1"))
    after = table._state()[1]
    assert len(before) > 8 and sum(before[b] != after[b] for b in before) == 1
    assert table.read().count() == 201
    U.merge_citations(table, "none", made_up_citations(spark).limit(0))
    assert table._state()[1] == after and table.batches() == {"one", "two", "none"}


def test_days_are_emitted_once_and_bursts_join(spark, tmp_path):
    """Three arrivals, the last one up to 29 days late; every step is a restart."""
    at = lambda *rows: [(a, b, T0 + timedelta(days=d, hours=h)) for a, b, d, h in rows]
    arrivals = [at((1, 2, 0, 1), (3, 2, 0, 1), (1, 2, 7, 1), (1, 2, 20, 0), (9, None, 20, 0)),
                at((5, 2, 34, 0), (5, 6, 60, 0), (5, 6, 40, 3)),
                at((7, 2, 31, 0), (7, 2, 41, 0), (7, 2, 48, 1), (7, 6, 47, 3), (7, 6, 53, 5))]
    src = tmp_path / "src"
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, CITATIONS_SCHEMA).coalesce(1).write.parquet(str(src / f"part{i}"))
        if i != 1:  # one run takes two arrivals
            counts = S.daily_counts(spark, str(src / "*"), str(tmp_path / "days"), 1).collect()
            bursts = S.citation_bursts(spark, str(src / "*"), str(tmp_path / "bursts"), 1).collect()
    every = [r for rows in arrivals for r in rows]
    days = {}
    for a, b, t in every:
        days.setdefault(t.replace(hour=0), []).append((a, b))
    assert sorted(map(tuple, counts)) == sorted((d, len(r), len({x for x in r if x[1]}), len({x[0] for x in r})) for d, r in days.items())
    closed = spark.read.parquet(str(tmp_path / "days" / "days")).collect()
    assert len({r.day_start for r in closed}) == len(closed) > 0
    want = []
    for paper in (2, 6):
        group = []
        for t, a in sorted((t, a) for a, b, t in every if b == paper) + [(datetime.max, None)]:
            if group and t - group[-1][0] > timedelta(days=7):
                want.append((paper, group[0][0], group[-1][0], len(group), len({x for _, x in group})))
                group = []
            group.append((t, a))
    assert sorted(map(tuple, bursts)) == want and len(want) > 3
