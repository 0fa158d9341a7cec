"""Nearest neighbours by NN-descent: a graph of near vectors, improved by joins, then searched greedily.

Each vector starts with the nearest ones among a few random groups. In every round the neighbours of
each vector, in both directions, are introduced to each other, and each keeps the nearest it met.
Equal vectors share one node, so a vector that very many rows hold is no hub.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bytefam.llm.text_groups import partition_table, shuffle_parts
from bytefam.session import run_folder

#: Rows compared with each other at once; larger groups are cut into such pieces.
GROUP = 128
#: Bytes of packed vectors that a task takes up at most, on average.
TASK_BYTES = 64 << 20
#: Distances are squared. A node's own row has itself as ``other``, distance -1 and its packed vector.
EDGE = "node long, other long, distance double, fresh boolean, code binary"
MEMBER = "meeting long, node long, worst double, fresh boolean, code binary"

Batches = Iterator[pa.RecordBatch]


def usable_vectors(rows: DataFrame, size: int) -> DataFrame:
    """The rows (vec_id, embedding) with ``size`` finite components that are not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where((F.size("embedding") == size) & ~bad & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())


def pack(vectors: np.ndarray) -> list[bytes]:
    """Each vector in half precision relative to a power of two of its own, which comes first."""
    power = np.frexp(np.abs(vectors).max(1, keepdims=True).astype(np.float64))[1]
    halves = (vectors * np.ldexp(1.0, -power)).astype("f2")
    return [x.tobytes() for x in np.hstack([power.astype("i2"), halves.view("i2")])]


def packed_rows(codes: pa.ChunkedArray) -> np.ndarray:
    """Packed vectors of equal size as a matrix, still packed."""
    return np.frombuffer(b"".join(codes.to_pylist()), "i2").reshape(len(codes), -1)


def unpack(packed: np.ndarray) -> np.ndarray:
    """Double precision, so that squares neither overflow nor vanish beside far larger ones."""
    return packed[:, 1:].view("f2") * np.ldexp(1.0, packed[:, :1])


def edges(node: np.ndarray, other: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    """New edges between nodes whose vectors are known elsewhere."""
    columns = [pa.array(node), pa.array(other), pa.array(distance), pa.array(np.ones(len(node), bool)), pa.nulls(len(node), pa.binary())]
    return pa.record_batch(columns, names=["node", "other", "distance", "fresh", "code"])


def own_rows(nodes: DataFrame, fresh: bool) -> DataFrame:
    """Each node's own row, which carries its vector."""
    return nodes.select("node", F.col("node").alias("other"), F.lit(-1).cast("double").alias("distance"), F.lit(fresh).alias("fresh"), "code")


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new folder and read them back, so that later steps start from there."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def vector_parts(nodes: DataFrame, copies: int) -> int:
    """Partitions for ``copies`` of each vector: as many as their bytes ask for, at any session setting."""
    size = nodes.agg(F.sum(F.octet_length("code"))).first()[0] or 0
    return max(shuffle_parts(nodes), -(-size * copies // TASK_BYTES))


def centre(nodes: DataFrame) -> np.ndarray:
    """The middle of all vectors: for each component the median of the medians of all batches.

    A few vectors with huge components don't move it. One row for each component reaches the driver.
    """

    def medians(batches: Batches) -> Batches:
        for batch in batches:
            if batch.num_rows:
                middle = np.median(unpack(packed_rows(batch["code"])), axis=0)
                yield pa.record_batch({"place": np.arange(len(middle)), "middle": middle})

    found = nodes.select("code").mapInArrow(medians, "place long, middle double")
    return found.groupBy("place").agg(F.percentile_approx("middle", 0.5).alias("middle")).orderBy("place").toPandas()["middle"].to_numpy(float)


def introduce(batches: Batches) -> Batches:
    """Compare the members of each group; emit whom each member would rather have than its worst neighbour."""
    if (table := partition_table(batches)) is None:
        return
    group, member = table["meeting"].to_numpy(), table["node"].to_numpy()
    order = np.lexsort((member, group))
    group, member = group[order], member[order]
    worst, fresh = table["worst"].to_numpy()[order], table["fresh"].to_numpy()[order]
    vectors = packed_rows(table["code"])[order]
    cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
    for a, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        for start in range(a, end, GROUP):
            own = slice(start, min(start + GROUP, end))
            x, who = unpack(vectors[own]), member[own]
            square = (x * x).sum(1)
            apart = np.maximum(square[:, None] + square - 2 * x @ x.T, 0)
            wanted = (apart < worst[own][:, None]) & (fresh[own][:, None] | fresh[own]) & (who[:, None] != who)
            i, j = np.nonzero(wanted)
            if len(i):
                yield edges(who[i], who[j], apart[i, j])


def keep_nearest(count: int):
    """For ``mapInArrow`` on edges partitioned by node: each node's ``count`` nearest rows, its own first."""

    def keep(batches: Batches) -> Batches:
        if (table := partition_table(batches)) is None:
            return
        node, other, distance, fresh = (table[c].to_numpy() for c in ("node", "other", "distance", "fresh"))
        # An edge known before sorts first and stays known.
        order = np.lexsort((fresh, other, node))
        order = order[np.append(True, (node[order][1:] != node[order][:-1]) | (other[order][1:] != other[order][:-1]))]
        order = order[np.lexsort((other[order], distance[order], node[order]))]
        node = node[order]
        rank = np.arange(len(node)) - np.searchsorted(node, node)
        yield from table.take(order[rank < count]).to_batches()

    return keep


def send_vectors(degree: int):
    """For ``mapInArrow`` on edges in both directions: each node's vector, for every node linked with it."""

    def send(batches: Batches) -> Batches:
        if (table := partition_table(batches)) is None:
            return
        node, other, distance, fresh, back = (table[c].to_numpy() for c in ("node", "other", "distance", "fresh", "back"))
        own = np.flatnonzero(node == other)
        own = own[np.argsort(node[own])]
        home = np.searchsorted(node[own], node)
        ahead = (node != other) & ~back
        worst = np.zeros(len(own))
        np.maximum.at(worst, home[ahead], distance[ahead])
        worst[np.bincount(home[ahead], minlength=len(own)) < degree] = np.inf
        link = np.flatnonzero(node != other)
        link = link[np.lexsort((~fresh[link], other[link], node[link]))]
        link = link[np.append(True, (node[link][1:] != node[link][:-1]) | (other[link][1:] != other[link][:-1]))[: len(link)]]
        for start in range(0, len(link), 1 << 16):
            some = link[start : start + (1 << 16)]
            columns = {"meeting": other[some], "node": node[some], "worst": worst[home[some]], "fresh": fresh[some], "code": table["code"].take(own[home[some]])}
            yield from pa.table(columns).to_batches()

    return send


def build_graph(nodes: DataFrame, folder: str, degree: int = 20, tables: int = 6, rounds: int = 12, settled: float = 0.01) -> DataFrame:
    """Edges from each node to ``degree`` near ones, and each node's own row.

    ``nodes`` has node and code (a packed vector). Rounds end when under the share ``settled`` of
    all edges changed. Each round is written below ``folder`` and shuffles three times: links to
    the nodes they lead to, vectors to the nodes linked with theirs, and new edges to their nodes.
    """
    parts, count, middle = vector_parts(nodes, 2 * degree), nodes.count(), centre(nodes)
    bits = max(0, (count // GROUP).bit_length())
    planes = np.random.default_rng(7).standard_normal((len(middle), tables * bits))
    keep = keep_nearest(degree + 1)

    def meet(batches: Batches) -> Batches:
        """Groups of vectors on the same side of several random planes through the centre, once for each table."""
        for batch in batches:
            side = ((unpack(packed_rows(batch["code"])) - middle) @ planes > 0).reshape(batch.num_rows, tables, bits)
            cell = side @ (1 << np.arange(bits)) + (np.arange(tables) << bits)
            worst, fresh = np.full(batch.num_rows, np.inf), np.ones(batch.num_rows, bool)
            for t in range(tables):
                yield pa.record_batch({"meeting": cell[:, t].astype(np.int64), "node": batch["node"], "worst": worst, "fresh": fresh, "code": batch["code"]})

    def improve(known: DataFrame, members: DataFrame, name: str) -> DataFrame:
        found = members.mapInArrow(lambda batches: keep(introduce(batches)), EDGE)
        return stored(known.union(found).repartition(parts, "node").mapInArrow(keep, EDGE), f"{folder}/{name}")

    # Ranges also part the members of one group, so vectors close together never fill a task. They
    # hold several groups each, so that few groups are cut.
    ranges = min(parts, 1 + tables * count // (8 * GROUP))
    groups = nodes.select("node", "code").mapInArrow(meet, MEMBER).repartitionByRange(ranges, "meeting", "node")
    graph = improve(own_rows(nodes, False), groups, "graph-0")
    ahead = F.struct("node", "other", "distance", "fresh", "code", F.lit(False).alias("back"))
    back = F.struct(F.col("other").alias("node"), F.col("node").alias("other"), "distance", "fresh", F.lit(None).cast("binary").alias("code"), F.lit(True).alias("back"))
    for number in range(1, rounds + 1):
        both = graph.select(F.inline(F.when(F.col("node") == F.col("other"), F.array(ahead)).otherwise(F.array(ahead, back))))
        members = both.repartition(parts, "node").mapInArrow(send_vectors(degree), MEMBER)
        graph = improve(graph.withColumn("fresh", F.lit(False)), members.repartition(parts, "meeting"), f"graph-{number}")
        changed, total = graph.agg(F.count_if("fresh"), F.count("*")).first()
        if changed <= settled * total:
            break
    return graph


def measure_new(batches: Batches) -> Batches:
    """Fill in how far the new nodes of each search are from its start, and drop their vectors."""
    if (table := partition_table(batches)) is None:
        return
    node, other, fresh = (table[c].to_numpy() for c in ("node", "other", "fresh"))
    distance, is_own = table["distance"].to_numpy().copy(), node == other
    own = np.flatnonzero(is_own)
    own = own[np.argsort(node[own])]
    new = np.flatnonzero(fresh & ~is_own)
    begin = packed_rows(table["code"].take(own))
    for start in range(0, len(new), 1 << 14):
        some = new[start : start + (1 << 14)]
        apart = unpack(packed_rows(table["code"].take(some))) - unpack(begin[np.searchsorted(node[own], node[some])])
        distance[some] = (apart * apart).sum(1)
    code = pc.if_else(pa.array(is_own), table["code"], pa.scalar(None, pa.binary()))
    yield from pa.table({"node": node, "other": other, "distance": distance, "fresh": fresh, "code": code}).to_batches()


def search_graph(graph: DataFrame, nodes: DataFrame, starts: DataFrame, folder: str, width: int = 320, most_links: int = 40) -> DataFrame:
    """Greedy search from each node of ``starts`` for the nodes nearest to it: node, other.

    Edges are followed both ways; a node hands over its ``most_links`` nearest at most.
    Of the ``width`` nearest nodes found so far, those not yet visited hand over their neighbours,
    until all have been visited. Each step is written below ``folder``.
    """
    beam, step = stored(own_rows(starts.join(nodes, "node"), True), f"{folder}/beam-0"), 0
    # A step reaches several times ``width`` new nodes for each search.
    parts, keep = max(vector_parts(nodes, most_links), vector_parts(beam, 8 * width)), keep_nearest(width + 1)
    ahead = graph.where("node <> other")
    back = ahead.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance", "fresh", "code")
    ways = stored(ahead.union(back).repartition(parts, "node").mapInArrow(keep_nearest(most_links), EDGE).select("node", "other"), f"{folder}/ways")
    links = ways.select(F.col("node").alias("other"), F.col("other").alias("next"))
    vectors = nodes.select(F.col("node").alias("other"), "code")

    while not beam.where("fresh").isEmpty():
        step += 1
        reached = beam.where("fresh").select("node", "other").join(links, "other").where("node <> next").select("node", F.col("next").alias("other"))
        reached = reached.repartition(parts, "other").distinct().join(vectors, "other")
        new = reached.select("node", "other", F.lit(0).cast("double").alias("distance"), F.lit(True).alias("fresh"), "code")
        both = beam.withColumn("fresh", F.lit(False)).union(new).repartition(parts, "node")
        beam = stored(both.mapInArrow(lambda batches: keep(measure_new(batches)), EDGE), f"{folder}/beam-{step}")
    return beam.select("node", "other")


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance in double precision."""
    squares = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x))


def nearest_neighbours(rows: DataFrame, is_query: Column, count: int = 10, degree: int = 20, width: int = 320) -> DataFrame:
    """The ``count`` nearest other rows found for each row with ``is_query``.

    ``rows`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id and score, the
    Euclidean distance of the original vectors; ties go to the smaller vec_id. Null and zero
    vectors, those holding null or non-finite components and those of another than the most common
    size take no part. The graph compares vectors in half precision, each relative to its own
    largest component.
    """
    folder = run_folder(rows.sparkSession, "neighbours")
    sizes = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    rows = usable_vectors(rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query")), common.size if common else 0)

    # Of equal vectors only the count + 1 smallest ids can be among the nearest of anything.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    named = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("node")), f"{folder}/named")
    members = rows.select("vec_id", "embedding").withColumn("place", place).where(F.col("place") <= count + 1).join(named, "embedding").select("node", "vec_id")

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            codes = pack(batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)) if batch.num_rows else []
            yield pa.record_batch([batch["node"], pa.array(codes, pa.binary())], names=["node", "code"])

    nodes = stored(named.select("node", "embedding").mapInArrow(encode, "node long, code binary"), f"{folder}/nodes")
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").join(named, "embedding").select("query_id", "node")
    found = search_graph(build_graph(nodes, folder, degree), nodes, queries.select("node").distinct(), folder, width)
    vectors = named.select("node", "embedding")
    near = found.join(vectors, "node").join(vectors.select(F.col("node").alias("other"), F.col("embedding").alias("far")), "other").select("node", "other", distance(F.col("embedding"), F.col("far")).alias("score"))
    # Only the nearest count + 1 nodes matter, the query's own among them.
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("score", "other"))).where(F.col("place") <= count + 1)
    pairs = near.join(members.withColumnRenamed("node", "other"), "other").join(queries, "node").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)
