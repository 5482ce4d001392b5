"""Hard negatives: rows of another label that are nearly as similar to an anchor as its own positives.

Similarity is the inner product of vectors with whole-number components, so scores are exact.  A search asks for
scores inside a window.  With one more component that gives all rows the same length, a window of scores becomes a
ring of distances around the anchor, and the rows can be searched as points in space.

The index is a tree of split points.  Each row goes to the nearest split point of a node, then on in that part.  For
every pair of parts the node keeps the least and greatest distance from one's split point to the rows of the other.
A part whose range cannot meet the ring from some split point is left out; the rows of all other leaves are compared
one by one.  The tree is fitted on a sample, while ranges and leaves cover every row, so no result is lost.

Rows are dealt to blocks that fit into a task.  Anchors are sent to the blocks that hold leaves they need, and pass by
the block's rows there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.files import read_table
from .storage import stored
from .words import mix

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Size up to which whole components are kept; the products of two vectors then stay exact.
LARGEST = (1 << 21) - 1
POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Rows on which the tree is fitted at most, and their components in all.
SAMPLE_ROWS, SAMPLE_VALUES = 10_000, 2_000_000
#: Parts of a node, and rows that a leaf is meant to hold.
FAN_OUT, LEAF_ROWS = 16, 2048
#: Components of the rows of a block, and anchors that pass one copy of it.
BLOCK_VALUES, GROUP_ANCHORS = 2_000_000, 1_000_000
_ANY = 1 << 52


@dataclass
class Node:
    """Split points with the leaf or node of each part, and distances from point i to the rows of part j."""

    points: np.ndarray
    parts: list[Node | int]
    least: np.ndarray = field(init=False)
    most: np.ndarray = field(init=False)

    def __post_init__(self):
        self.least = np.full((len(self.points),) * 2, np.inf)
        self.most = np.full((len(self.points),) * 2, -np.inf)


@dataclass
class Tree:
    """The nodes in the order of their making, the root first, and the greatest squared length of a row."""

    nodes: list[Node]
    n_leaves: int
    longest: int


def vectors_of(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a binary column as a matrix; shorter vectors are padded with zeros."""
    parts = [np.frombuffer(v, np.int32) for v in column.to_pylist()]
    if all(len(p) == width for p in parts):
        return np.concatenate([*parts, np.zeros(0, np.int32)]).reshape(-1, width).astype(float)
    out = np.zeros((len(parts), width))
    for row, part in zip(out, parts):
        row[:len(part)] = part
    return out


def _distances(points: np.ndarray, rows: np.ndarray, longest: int, on_sphere: bool = True) -> np.ndarray:
    """Distances of rows from split points; ``on_sphere`` gives the rows the component that evens out lengths."""
    def rest(x):
        return np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))

    square = (rows * rows).sum(axis=1)[:, None] + longest - 2 * rows @ points.T
    if on_sphere:
        square = 2 * (longest - rows @ points.T - np.outer(rest(rows), rest(points)))
    return np.sqrt(np.maximum(square, 0))


def fit_tree(sample: np.ndarray, n_rows: int, longest: int, fan_out: int = FAN_OUT, leaf_rows: int = LEAF_ROWS) -> Tree:
    """A tree whose leaves hold about ``leaf_rows`` of ``n_rows`` rows, as far as the sample tells."""
    tree = Tree([], 0, longest)

    def grow(rows: np.ndarray) -> Node | int:
        if len(rows) >= 4 * fan_out and len(rows) / len(sample) * n_rows > leaf_rows:
            chosen = [0]  # split points lie far from each other
            gap = _distances(rows[:1], rows, longest)[:, 0]
            while len(chosen) < fan_out and gap.max() > 0:
                chosen.append(int(gap.argmax()))
                gap = np.minimum(gap, _distances(rows[chosen[-1:]], rows, longest)[:, 0])
            if len(chosen) > 1:
                node = Node(rows[chosen], [])
                tree.nodes.append(node)
                nearest = _distances(node.points, rows, longest).argmin(axis=1)
                node.parts = [grow(rows[nearest == i]) for i in range(len(chosen))]
                return node
        tree.n_leaves += 1
        return tree.n_leaves - 1

    grow(sample)
    return tree


def _deal(tree: Tree, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Number of each node reached, its rows, their distances from its points, and their parts."""
    reached = {id(tree.nodes[0]): np.arange(len(rows))} if tree.nodes else {}
    for number, node in enumerate(tree.nodes):
        at = reached.get(id(node), np.zeros(0, np.int64))
        far = _distances(node.points, rows[at], tree.longest)
        nearest = far.argmin(axis=1) if len(at) else np.zeros(0, np.int64)
        for i, part in enumerate(node.parts):
            if isinstance(part, Node):
                reached[id(part)] = at[nearest == i]
        yield number, at, far, nearest


def leaves_of(tree: Tree, rows: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(rows), np.int64)
    for number, at, _, nearest in _deal(tree, rows):
        numbers = np.array([-1 if isinstance(p, Node) else p for p in tree.nodes[number].parts])
        leaves[at] = numbers[nearest]
    return leaves


def reachable(tree: Tree, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Per anchor and leaf, whether the leaf can hold a row with a score from ``low`` to ``high``."""
    square = (anchors * anchors).sum(axis=1) + tree.longest
    near, far = np.sqrt(np.maximum(square - 2.0 * high, 0)), np.sqrt(np.maximum(square - 2.0 * low, 0))
    open_leaves = np.ones((len(anchors), tree.n_leaves), dtype=bool)
    entered = {id(tree.nodes[0]): low <= high} if tree.nodes else {}
    for node in tree.nodes:
        away = _distances(node.points, anchors, tree.longest, on_sphere=False)
        slack = 1e-6 * (1 + tree.longest ** 0.5 + far)
        for j, part in enumerate(node.parts):
            gap = np.maximum(node.least[:, j] - away, away - node.most[:, j]).max(axis=1)
            reach = (away + node.most[:, j]).min(axis=1)
            here = entered[id(node)] & (gap <= far + slack) & (reach >= near - slack)
            if isinstance(part, Node):
                entered[id(part)] = here
            else:
                open_leaves[:, part] = here
    return open_leaves & (low <= high)[:, None]


def _best(query: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Entries with the ``most`` highest scores of each query, ties by smaller id."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    first = np.searchsorted(query, query, side="left")
    return order[np.arange(len(query)) - first < most]


@dataclass
class Rows:
    """Rows that anchors are compared with; of equal rows, the first few by id are enough for any result."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    leaves: np.ndarray

    @staticmethod
    def of(ids, labels, vectors, leaves, most: int) -> Rows:
        wide = np.column_stack([vectors, labels])
        same = np.unique(wide.view(np.dtype((np.void, wide.itemsize * wide.shape[1]))).reshape(-1), return_inverse=True)[1]
        few = np.sort(_best(same, np.zeros(len(ids)), ids, most))
        few = few[np.argsort(leaves[few], kind="stable")]
        # Single precision is exact, and faster, as long as all products are small.
        small = len(few) and (vectors * vectors).sum(axis=1).max() < 1 << 23
        return Rows(ids[few], labels[few], vectors[few].astype(np.float32 if small else float), leaves[few])


def scan(rows: Rows, ids, labels, vectors, low, high, open_leaves, own_label: bool, most: int):
    """Best ``most`` rows per anchor and window: number of the anchor, of the window, row id and score.

    ``low`` and ``high`` have one column per window.  Rows with the anchor's id take no part; the others need the
    anchor's label if ``own_label``, else another one.
    """
    found = []
    if rows.vectors.dtype == np.float32 and len(vectors) and (vectors * vectors).sum(axis=1).max() < 1 << 23:
        vectors = vectors.astype(np.float32)
    least, greatest = low.min(axis=1), high.max(axis=1)
    borders = np.flatnonzero(np.append(True, rows.leaves[1:] != rows.leaves[:-1])) if len(rows.ids) else []
    for begin, end in zip(borders, [*borders[1:], len(rows.ids)]):
        asking = np.flatnonzero(open_leaves[:, rows.leaves[begin]])
        for a in range(0, len(asking), 1024):
            some = asking[a:a + 1024]
            for b in range(begin, end, 4096):
                part = slice(b, min(end, b + 4096))
                scores = vectors[some] @ rows.vectors[part].T
                q, r = np.nonzero((scores >= least[some, None]) & (scores <= greatest[some, None]))
                score, q, r = scores[q, r].astype(np.int64), some[q], r + b
                fit = ((rows.labels[r] == labels[q]) == own_label) & (rows.ids[r] != ids[q])
                q, r, score = q[fit], r[fit], score[fit]
                for window in range(low.shape[1]):
                    inside = np.flatnonzero((score >= low[q, window]) & (score <= high[q, window]))
                    keep = inside[_best(q[inside], score[inside], rows.ids[r[inside]], most)]
                    found.append((q[keep], np.full(len(keep), window), rows.ids[r[keep]], score[keep]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    q, window, row, score = (np.concatenate(x) for x in zip(*found))
    keep = _best(q * low.shape[1] + window, score, row, most)
    return q[keep], window[keep], row[keep], score[keep]


@dataclass
class Index:
    """The rows, the tree over them, a sample for first bounds, and the blocks that hold each leaf."""

    rows: DataFrame
    width: int
    tree: Tree
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]
    first_block: np.ndarray
    n_blocks: np.ndarray


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id``, ``label``, ``anchor``, whole-number ``vector``, its ``width`` and squared ``length`` of all usable rows.

    ``vectors`` has ``id``, ``label``, ``anchor`` and ``vector``.  Of rows with the same id, the least by label and
    vector stays.
    """
    def convert(batches):
        for batch in batches:
            keep, whole, width, length = [], [], [], []
            for row, vector in enumerate(batch.column("vector")):
                values = vector.values if vector.is_valid else None
                if values is None or values.null_count:
                    continue
                values = np.floor(scale * values.to_numpy(zero_copy_only=False).astype(float))
                if np.isfinite(values).all():
                    values = np.clip(values, -LARGEST, LARGEST)
                    keep.append(row)
                    whole.append(values.astype(np.int32).tobytes())
                    width.append(len(values))
                    length.append(int((values * values).sum()))
            rest = batch.select(["id", "label", "anchor"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(whole, pa.binary()), pa.array(width, pa.int32()), pa.array(length, pa.int64())],
                ["id", "label", "anchor", "vector", "width", "length"])

    usable = vectors.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    rows = usable.select(F.col("id").cast("long"), F.col("label").cast("long"),
                         F.coalesce("anchor", F.lit(False)).alias("anchor"), "vector").mapInArrow(
        convert, "id long, label long, anchor boolean, vector binary, width int, length long")
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor", "width", "length")).alias("row")).select(
        "id", "row.*")


def build_index(vectors: DataFrame, scale: int = SCALE) -> Index | None:
    """Index of all usable rows; None if there are none.  See :func:`whole_vectors` for the columns."""
    rows = stored(whole_vectors(vectors, scale), "vectors")
    n_rows, width, longest = rows.agg(F.count("*"), F.max("width"), F.max("length")).first()
    if not n_rows:
        return None
    width = max(width, 1)
    some = rows.orderBy(F.xxhash64("id"), "id").limit(min(SAMPLE_ROWS, max(100, SAMPLE_VALUES // width))).toArrow()
    sample = (some["id"].to_numpy(), some["label"].to_numpy(), vectors_of(some["vector"], width))
    tree = fit_tree(sample[2], n_rows, longest)

    def ranges(batches):
        bounds, counts = {}, np.zeros(tree.n_leaves, np.int64)
        for batch in batches:
            found = vectors_of(batch.column("vector"), width)
            counts += np.bincount(leaves_of(tree, found), minlength=tree.n_leaves)
            for number, _, far, nearest in _deal(tree, found):
                for part in np.unique(nearest):
                    low, high = bounds.get((number, part), (np.inf, -np.inf))
                    there = far[nearest == part]
                    bounds[number, part] = np.minimum(low, there.min(axis=0)), np.maximum(high, there.max(axis=0))
        flat = [(n, j, i, 0, a, b) for (n, j), (low, high) in bounds.items() for i, (a, b) in enumerate(zip(low, high))]
        flat += [(-1, leaf, 0, int(n), 0.0, 0.0) for leaf, n in enumerate(counts)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*flat)], ["node", "part", "point", "n", "low", "high"])

    # At most a few rows per split point and leaf, whose number the sample bounds.
    found = (rows.select("vector").mapInArrow(ranges, "node long, part long, point long, n long, low double, high double")
             .groupBy("node", "part", "point").agg(F.sum("n").alias("n"), F.min("low").alias("low"),
                                                   F.max("high").alias("high")).toArrow().to_pylist())
    counts = np.zeros(tree.n_leaves, np.int64)
    for r in found:
        if r["node"] < 0:
            counts[r["part"]] = r["n"]
        else:
            node = tree.nodes[r["node"]]
            node.least[r["point"], r["part"]], node.most[r["point"], r["part"]] = r["low"], r["high"]
    block_rows = max(1, BLOCK_VALUES // width)
    # Leaves share a block until it is full; a larger leaf has several of its own.
    first_block, n_blocks, block, room = np.zeros_like(counts), np.maximum(1, -(-counts // block_rows)), 0, block_rows
    for leaf, n in enumerate(counts):
        if n > room:
            block, room = block + 1, block_rows
        first_block[leaf] = block
        if n_blocks[leaf] > 1:
            block, room = block + int(n_blocks[leaf]), block_rows
        else:
            room -= n
    return Index(rows, width, tree, sample, first_block, n_blocks)


def search(index: Index, anchors: DataFrame, own_label: bool, most: int) -> DataFrame:
    """The best ``most`` rows per anchor and window, with ``id``, ``window``, ``found``, ``score`` and ``rank``.

    ``anchors`` has ``id``, ``label``, ``vector`` and the arrays ``low`` and ``high`` with the bounds of each window;
    all anchors have the same number of windows.
    """
    width, tree, sample = index.width, index.tree, index.sample
    first_block, n_blocks = index.first_block, index.n_blocks
    schema = "block long, kind int, id long, label long, vector binary, low array<long>, high array<long>"

    def windows(batch, name):
        return np.array(batch.column(name).to_pylist(), dtype=np.int64).reshape(batch.num_rows, -1)

    def send(batches):
        known = Rows.of(*sample, np.zeros(len(sample[0]), np.int64), most + 1)
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                some = batch.slice(begin, 1024)
                ids, labels = some.column("id").to_numpy(), some.column("label").to_numpy()
                vectors, low, high = vectors_of(some.column("vector"), width), windows(some, "low"), windows(some, "high")
                # What the sample has already is the least that the result can be.
                q, window, _, score = scan(known, ids, labels, vectors, low, high, np.ones((len(ids), 1), bool),
                                           own_label, most)
                full = np.bincount(q * low.shape[1] + window, minlength=low.size).reshape(low.shape) == most
                worst = np.full(low.shape, _ANY)
                np.minimum.at(worst, (q, window), score)
                low = np.where(full, worst, low)
                wanted = np.zeros((len(ids), tree.n_leaves), bool)
                for w in range(low.shape[1]):
                    wanted |= reachable(tree, vectors, low[:, w], high[:, w])
                rows, blocks = [], []
                for leaf in range(tree.n_leaves):
                    there = np.flatnonzero(wanted[:, leaf])
                    for block in range(first_block[leaf], first_block[leaf] + n_blocks[leaf]):
                        rows.append(there)
                        blocks.append(np.full(len(there), block))
                pairs = np.unique(np.column_stack([np.concatenate(blocks), np.concatenate(rows)]), axis=0)
                for at in range(0, len(pairs), 10_000):
                    block, row = pairs[at:at + 10_000].T
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block), pa.array(np.ones(len(row), np.int32)), pa.array(ids[row]), pa.array(labels[row]),
                         some.column("vector").take(pa.array(row)), pa.array(list(low[row]), pa.list_(pa.int64())),
                         pa.array(list(high[row]), pa.list_(pa.int64()))],
                        ["block", "kind", "id", "label", "vector", "low", "high"])

    def place(batches):
        for batch in batches:
            leaves = leaves_of(tree, vectors_of(batch.column("vector"), width))
            block = first_block[leaves] + (mix(batch.column("id").to_numpy()) % n_blocks[leaves].astype(np.uint64)).astype(np.int64)
            nothing = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), pa.array(np.zeros(batch.num_rows, np.int32)), batch.column("id"), batch.column("label"),
                 batch.column("vector"), nothing, nothing], ["block", "kind", "id", "label", "vector", "low", "high"])

    def compare(batches):
        held, key, rows = [], None, None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("block", "part", "kind")])
            borders = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
            for begin, end in zip(borders, [*borders[1:], len(keys)]):
                some, kind = batch.slice(begin, end - begin), keys[begin, 2]
                if key != tuple(keys[begin, :2]):
                    held, key, rows = [], tuple(keys[begin, :2]), None
                ids, labels = some.column("id").to_numpy(), some.column("label").to_numpy()
                vectors = vectors_of(some.column("vector"), width)
                if kind == 0:
                    held.append((ids, labels, vectors))
                    continue
                if rows is None:
                    parts = [np.concatenate(x) for x in zip(*held)] if held else [
                        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, width))]
                    rows, held = Rows.of(*parts, leaves_of(tree, parts[2]), most + 1), []
                low, high = windows(some, "low"), windows(some, "high")
                wanted = np.zeros((len(ids), tree.n_leaves), bool)
                for w in range(low.shape[1]):
                    wanted |= reachable(tree, vectors, low[:, w], high[:, w])
                q, window, row, score = scan(rows, ids, labels, vectors, low, high, wanted, own_label, most)
                yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(window.astype(np.int32)), pa.array(row),
                                                  pa.array(score)], ["id", "window", "found", "score"])

    # So many anchors pass by a block that they need several copies of it.
    groups = anchors.count() // GROUP_ANCHORS + 1
    asked = anchors.mapInArrow(send, schema).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)))
    dealt = index.rows.select("id", "label", "vector").mapInArrow(place, schema).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    partitions = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (dealt.union(asked).repartition(partitions, "block", "part").sortWithinPartitions("block", "part", "kind")
             .mapInArrow(compare, "id long, window int, found long, score long"))
    best = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT,
                        scale: int = SCALE) -> DataFrame:
    """Per anchor and positive the best negatives: their ids, scores and ``rank`` from 1.

    ``vectors`` has ``id``, ``label``, ``vector`` and the mark ``anchor``; other columns are ignored.  Components are
    multiplied by ``scale`` and rounded down.  An anchor's positives are the ``positives`` best rows of its label; their
    negatives are the best of other labels with a score from ``least_percent`` to ``most_percent`` of the positive's.
    Ties go to the smaller id.  Positives without a negative give no row.

    Rows without id, label or vector, or with a NULL or non-finite component, take no part.  Repeated ids count once,
    with the least label and vector.  Shorter vectors are padded with zeros, components are cut off at ``LARGEST``, and
    an empty table has an empty result.
    """
    spark = vectors.sparkSession
    columns = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
               "negative_score long")
    index = build_index(vectors, scale)
    if index is None:
        return spark.createDataFrame([], columns)
    anchors = index.rows.filter("anchor").select("id", "label", "vector")

    def bounds(values: Column) -> list[Column]:
        return [values.alias("low"), values.alias("high")]

    everything = anchors.select("*", F.array(F.lit(-_ANY)).alias("low"), F.array(F.lit(_ANY)).alias("high"))
    nearest = stored(search(index, everything, True, positives), "positives")
    # Unused windows are closed: their lower bound is above the upper one.
    scores = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.try_element_at("scores", i))
    by_rank = nearest.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    low = F.transform("scores", lambda s: F.coalesce(F.ceil(s * least_percent / F.lit(100)), F.lit(1)))
    high = F.transform("scores", lambda s: F.coalesce(F.floor(s * most_percent / F.lit(100)), F.lit(0)))
    asking = anchors.join(by_rank, "id").withColumn("scores", scores).select(
        "id", "label", "vector", low.alias("low"), high.alias("high"))
    best = search(index, asking, False, negatives)
    return nearest.select("id", "rank", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")).join(
        best.select("id", (F.col("window") + 1).alias("rank"), F.col("rank").alias("place"),
                    F.col("found").alias("negative_id"), F.col("score").alias("negative_score")), ["id", "rank"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score",
        "negative_score")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every 50th row of ``embeddings``; a seventh of the labels are moved on by one."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"),
                                           F.col("embedding").alias("vector"), (F.col("vec_id") % 50 == 0).alias("anchor")))
