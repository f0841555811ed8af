"""Near-duplicate embeddings by Euclidean p-stable hashing.

Unit vectors are projected on random Gaussian directions and the values
cut into steps of ``STEP``; several steps together name a bucket, and
several tables of buckets give the wanted recall.  Within a bucket all
vectors are compared by exact cosines in double precision, in blocks, so
that a large bucket is spread over many tasks.  Each task reads its buckets
one after the other, many at a time.  Tasks return sums and groups, never
the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm.components import components, smallest_linked
from citelink.llm.frames import small_join, written

STEP = 2.0
#: Expected number of unrelated vectors in a bucket, and vectors that a task compares with as many others.
FILL, BLOCK = 64, 1024
_HASHED = "vec_id long, n long, label string, size int, embedding array<double>, keys array<long>"


def _same_step(distance: float) -> float:
    """The chance that two points at this distance fall into one step."""
    r = STEP / distance
    normal = 0.5 * (1 + math.erf(-r / math.sqrt(2)))
    return 1 - 2 * normal - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def tables_for(rows: int, least: float, recall: float) -> tuple[int, int]:
    """How many steps name a bucket, and how many tables find a pair at the cosine ``least`` with chance ``recall``."""
    near, far = _same_step(math.sqrt(2 - 2 * least)), _same_step(math.sqrt(2))
    steps = max(1, math.ceil(math.log(max(rows / FILL, 1)) / -math.log(far)))
    return steps, math.ceil(math.log(1 - recall) / math.log(1 - near ** steps))


def _columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in names]


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists in a row, and where each list starts and ends."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy())])


def _links(rows: pa.Table, starts: np.ndarray, least: float) -> pa.RecordBatch:
    """``vec_id, links, low`` of all linked vectors in the runs of ``rows`` that begin at ``starts``."""
    ids, n, block, table, low, high = _columns(rows, "vec_id", "n", "block", "table", "low", "high")
    (values, at), (keys, _) = _lists(rows["embedding"]), _lists(rows["keys"])
    keys = keys.reshape(len(ids), -1)
    found = [(ids[:0], n[:0], ids[:0])]
    for a, b in zip(starts, [*starts[1:], len(ids)]):
        x = values[at[a]:at[b]].reshape(b - a, -1)
        if low[a] == high[a]:
            i, j = np.nonzero(np.triu(x @ x.T >= least, 1))
        else:
            one, two = np.flatnonzero(block[a:b] == low[a]), np.flatnonzero(block[a:b] == high[a])
            i, j = np.nonzero(x[one] @ x[two].T >= least)
            i, j = one[i], two[j]
        if not len(i):
            continue
        earlier = keys[a:b, :table[a]]
        new = np.concatenate([(earlier[i[c:c + 100_000]] != earlier[j[c:c + 100_000]]).all(axis=1)
                              for c in range(0, len(i), 100_000)])  # a pair counts in the first table that has it
        links = np.zeros(b - a, dtype=np.int64)
        np.add.at(links, i[new], n[a:b][j[new]])
        np.add.at(links, j[new], n[a:b][i[new]])
        group = smallest_linked(ids[a:b], i, j)
        linked = (links > 0) | (group != ids[a:b])
        found.append((ids[a:b][linked], links[linked], group[linked]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], ["vec_id", "links", "low"])


def near_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.999) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    ``vectors(vec_id, embedding, label)``.  Returns for each row ``vec_id,
    n_links, component_id, kept``: the number of vectors linked directly, the
    smallest ``vec_id`` reachable by links, and whether it is its own.  Rows
    link with nothing if their label, vector or ``vec_id`` is null, or if the
    vector is zero or has a null, infinite or undefined component.  Vectors
    of different lengths never link.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), value.alias("embedding"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
    same = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n"))
    same = written(same.withColumn("size", F.size("embedding")), "distinct-vectors")
    # Buckets hold vectors of one label, so the largest label tells how narrow they must be.
    most = same.groupBy("label", "size").agg(F.count(F.lit(1)).alias("rows")).agg(F.max("rows")).first()[0]
    steps, tables = tables_for(most or 0, least, recall)

    def hashed(frames):
        for frame in frames:
            for size, own in frame.groupby("size"):
                random = np.random.default_rng(int(size))
                directions = random.standard_normal((int(size), tables * steps))
                shift = random.uniform(0, STEP, tables * steps)
                x = np.stack(own["embedding"].to_list()).astype(float)
                x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                cells = np.floor((x @ directions + shift) / STEP).astype(np.int64).reshape(len(x), tables, steps)
                keys = np.zeros((len(x), tables), dtype=np.int64)
                for i in range(steps):
                    keys = keys * 1_000_003 + cells[:, :, i]
                yield pd.DataFrame({"vec_id": own["first"].to_numpy(), "n": own["n"].to_numpy(), "label": own["label"].to_numpy(),
                                    "size": int(size), "embedding": list(x), "keys": list(keys)})

    units = written(same.mapInPandas(hashed, _HASHED), "hashed-vectors")
    bucket = ["label", "size", "table", "key"]
    placed = units.select("*", F.posexplode("keys").alias("table", "key"))
    many = placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    many = written(many.select(*bucket, F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks")), "buckets")
    placed = small_join(placed, many, bucket, "inner").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    run = [*bucket, "low", "high"]

    def compared(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []  # the last bucket may go on in the next batch
        for part in parts:
            rows = pa.Table.from_batches([*rest, part]).combine_chunks()
            if not len(rows):
                continue
            new = np.zeros(len(rows), dtype=bool)
            new[0] = True
            for name in run:
                new[1:] |= pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy()
            starts = np.flatnonzero(new)
            last = int(starts[-1])
            if last:
                yield _links(rows.slice(0, last), starts[:-1], least)
            rest = rows.slice(last).to_batches()
        if rest:
            yield _links(pa.Table.from_batches(rest), np.array([0]), least)

    placed = placed.select(*run, "block", "vec_id", "n", "embedding", "keys").repartition(*run).sortWithinPartitions(*run)
    found = placed.mapInArrow(compared, "vec_id long, links long, low long")
    found = written(found, "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    copies = usable.join(same.select("label", "embedding", "first", "n"), ["label", "embedding"]).select("vec_id", "first", "n")
    copies = written(copies.join(links, "first", "left").select("vec_id", "first", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "vectors")
    edges = found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")).union(copies.select("vec_id", "first"))
    groups = components(edges).withColumnRenamed("id", "vec_id")
    all_rows = vectors.select("vec_id").join(copies.select("vec_id", "n_links"), "vec_id", "left").join(groups, "vec_id", "left")
    group = F.coalesce("component", "vec_id")
    return all_rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"),
                           F.coalesce(group == F.col("vec_id"), F.lit(True)).alias("kept"))
