"""Gradient-boosted trees learned from all rows.

Rows are kept as small bin numbers, in one block per task.  For each level of a tree the
blocks' histograms of gradients are added up, which is all that a split depends on;
rows never move.  A table that fits one block is learned from in a single Spark job,
however many trees there are; threads count parts of it side by side.

Numbers are divided at quantiles of all training rows.  Categories are ordered by their
mean target; missing and unseen ones share a bin of their own.  Missing numbers lie below all others.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_BINS, CATEGORY_BINS = 64, 256
#: A table of more rows is divided into blocks of at most so many rows.  Up to there one task is faster than a Spark job per level.
SMALL_ROWS, BLOCK_ROWS = 3_000_000, 1_000_000
#: After so many trees the blocks' state is derived from the first blocks again, which keeps Spark's lineage short.
LINEAGE_TREES = 40
#: A task that holds all rows counts them in up to so many threads, each with at least about so many rows.
TASK_THREADS, THREAD_ROWS = 4, 200_000
#: Two inputs are counted at once if a node has so many rows, and so many for each pair of their bins.
NODE_ROWS, PAIR_ROWS = 10_000, 2
#: Added to the second derivatives of a leaf, and the least sum of them that a leaf may have.
SHRINKAGE, LEAST_WEIGHT = 1.0, 1.0
#: The edge between missing numbers and all others.
LOWEST = float(np.finfo(float).min)
TARGET, WEIGHT = "#target", "#weight"


@dataclass(frozen=True)
class Boosting:
    """Boosted-tree settings; the defaults are the production model settings."""

    trees: int = 400
    depth: int = 6
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42


@dataclass(frozen=True)
class Bins:
    """How inputs become bin numbers: numbers by edges, categories by name."""

    edges: dict[str, list[float]]
    categories: dict[str, dict[str, int]]

    @property
    def inputs(self) -> list[str]:
        return [*self.edges, *self.categories]

    def starts(self) -> np.ndarray:
        """The first bin of each input when bins are counted through all inputs, as splits do, and the number of all bins."""
        sizes = [len(e) + 1 for e in self.edges.values()] + [max(c.values(), default=0) + 1 for c in self.categories.values()]
        return np.concatenate([[0], np.cumsum(sizes)])

    def codes(self, rows: pd.DataFrame) -> np.ndarray:
        """One line of bin numbers per input."""
        found = [np.searchsorted(edges, rows[name].fillna(-np.inf).to_numpy(float), side="left") for name, edges in self.edges.items()]
        found += [rows[name].map(order).fillna(0).to_numpy(int) for name, order in self.categories.items()]
        return np.array(found).reshape(len(found), len(rows)).astype(np.uint8)


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as lists by node; node i has the children 2i+1 and 2i+2, and a leaf has the split -1."""

    bins: Bins
    depth: int
    base: float
    splits: list[list[int]]
    values: list[list[float]]
    importance: list[float]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> BoostedTrees:
        held = json.loads(text)
        return BoostedTrees(**held | {"bins": Bins(**held["bins"])})

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        codes, starts = self.bins.codes(rows), self.bins.starts()
        total = np.full(len(rows), self.base)
        for split, value in zip(self.splits, self.values):
            total += tree_values(codes, starts, np.array(split), np.array(value), self.depth)
        return total

    def score(self) -> Column:
        """The sum of all trees for each row of a frame with the model's inputs."""
        model = self

        @F.pandas_udf("double")
        def of(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(model.predict(rows))

        return of(F.struct(*_inputs(self.bins)))


def _inputs(bins: Bins) -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in bins.edges] + [F.col(c).cast("string").alias(c) for c in bins.categories]


def owners(starts: np.ndarray) -> np.ndarray:
    """The input that each bin belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def descended(codes: np.ndarray, starts: np.ndarray, split: np.ndarray, place: np.ndarray, level: int, depth: int) -> np.ndarray:
    """The place of each row within a deeper level of a tree; below a leaf rows keep to the left."""
    owner = owners(starts)[split]
    for at in range(level, depth):
        nodes = np.arange(2 ** at - 1, 2 ** (at + 1) - 1)
        inner, right = split[nodes] >= 0, np.zeros(len(place), bool)
        for one in np.unique(owner[nodes[inner]]):
            last = np.where(inner & (owner[nodes] == one), split[nodes] - starts[one], 255).astype(np.uint8)  # no bin lies beyond 255
            right |= codes[one] > (last.take(place) if at else last[0])
        place = place * 2 + right
    return place


def top(rows: int, depth: int) -> np.ndarray:
    """The place of all rows at the root, in numbers that are large enough for the leaves."""
    return np.zeros(rows, np.uint8 if depth <= 8 else np.int64)


def leaf_values(split: np.ndarray, value: np.ndarray, depth: int) -> np.ndarray:
    """The value of each place of a tree's lowest level."""
    found = value[:1]
    for at in range(depth):
        inner, below = split[2 ** at - 1:2 ** (at + 1) - 1] >= 0, value[2 ** (at + 1) - 1:2 ** (at + 2) - 1]
        found = np.where(np.repeat(inner, 2), below, np.repeat(found, 2))
    return found


def tree_values(codes: np.ndarray, starts: np.ndarray, split: np.ndarray, value: np.ndarray, depth: int) -> np.ndarray:
    """What a tree gives for each row."""
    return leaf_values(split, value, depth).take(descended(codes, starts, split, top(codes.shape[1], depth), 0, depth))


def find_bins(rows: DataFrame, numeric: list[str], categorical: list[str]) -> Bins:
    """Bins from quantiles and category means of all rows; only those reach the driver."""
    shares = [i / NUMBER_BINS for i in range(1, NUMBER_BINS)]
    found = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares).alias(c) for c in numeric]).first() if numeric else {}
    edges = {c: [LOWEST, *sorted(set(found[c] or []))] for c in numeric}
    categories = {}
    for c in categorical:
        names = [r[0] for r in rows.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("name"))
                 .agg(F.avg(TARGET).alias("mean")).orderBy("mean", "name").collect()]
        most = max(len(names), CATEGORY_BINS - 1)
        categories[c] = {name: 1 + i * (CATEGORY_BINS - 1) // most for i, name in enumerate(names)}
    return Bins(edges, categories)


@dataclass(frozen=True)
class Block:
    """Some training rows: one line of bin numbers per input, and what the trees so far add up to."""

    number: int
    codes: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    margin: np.ndarray


@dataclass
class Sample:
    """What one tree learns from a block: the rows drawn, the loss's first and second derivatives, and the places reached so far."""

    codes: np.ndarray
    drawn: np.ndarray
    slopes: tuple[np.ndarray, np.ndarray]
    place: np.ndarray
    level: int = 0
    pairs: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def cells(self, inputs: tuple[int, ...], last: int) -> np.ndarray:
        """The bin of each row, or the number of its pair of bins, of which the second input has so many."""
        if len(inputs) == 1:
            return self.codes[inputs[0]]
        if inputs not in self.pairs:
            self.pairs[inputs] = self.codes[inputs[0]] * np.uint16(last) + self.codes[inputs[1]]
        return self.pairs[inputs]

    def descend(self, starts: np.ndarray, split: np.ndarray, level: int) -> np.ndarray:
        self.place, self.level = descended(self.codes, starts, split, self.place, self.level, level), level
        return self.place


@dataclass(frozen=True)
class Level:
    """What is needed to count a level of a tree: its inputs, splits so far and nodes to count."""

    starts: np.ndarray
    chosen: np.ndarray
    split: np.ndarray
    level: int
    lighter: np.ndarray


def advanced(block: Block, trees: list[tuple[np.ndarray, np.ndarray]], starts: np.ndarray, depth: int) -> Block:
    margin = block.margin.copy()
    for split, value in trees:
        margin += tree_values(block.codes, starts, split, value, depth)
    return replace(block, margin=margin)


def finished(block: Block, sample: Sample, split: np.ndarray, value: np.ndarray, starts: np.ndarray, depth: int) -> Block:
    """The block with one more tree, whose sample has come down most of it already."""
    return replace(block, margin=block.margin + leaf_values(split, value, depth).take(sample.descend(starts, split, depth)))


def sampled(block: Block, params: Boosting, logistic: bool, tree: int) -> Sample:
    """Rows that are not drawn have no slope, but go down the tree with the others."""
    drawn = np.random.default_rng([params.seed, tree, block.number]).random(len(block.target)) < params.row_sample
    weight = block.weight * drawn
    if logistic:
        likely = 1 / (1 + np.exp(-np.clip(block.margin, -30, 30)))
        slopes = weight * (likely - block.target), weight * likely * (1 - likely)
    else:
        slopes = weight * (block.margin - block.target), weight
    return Sample(block.codes, drawn, slopes, top(len(drawn), params.depth))


def counted_together(chosen: np.ndarray, sizes: np.ndarray, rows: float) -> Iterator[tuple[int, ...]]:
    """Inputs two by two, those with many bins beside those with few, or alone if a node has few rows for each pair of bins."""
    order = chosen[np.argsort(sizes[chosen], kind="stable")].tolist()
    while order:
        one, others = order.pop(), order[:1]
        if others and rows > max(NODE_ROWS, PAIR_ROWS * sizes[one] * sizes[others[0]]):
            yield one, order.pop(0)
        else:
            yield one,


def histogram(sample: Sample, at: Level) -> np.ndarray:
    """Sums of the loss's first and second derivatives by node and bin.

    Below the root only the lighter of two siblings is counted; the other is the rest of their parent.
    Rows go on from the nodes that they reached when the level above was counted.
    """
    slots, sizes = len(at.lighter), np.diff(at.starts)
    found, rows, base, slopes = np.zeros((2, slots, int(at.starts[-1]))), None, None, sample.slopes
    if at.level:
        place = sample.descend(at.starts, at.split, at.level)
        counted = np.zeros(2 * slots, bool)
        counted[2 * np.arange(slots) + at.lighter] = at.split[slots - 1:2 * slots - 1] >= 0
        rows = np.flatnonzero(counted.take(place) & sample.drawn)
        base, slopes = (place.take(rows) >> 1).astype(np.int64), [slope.take(rows) for slope in slopes]
    for inputs in counted_together(at.chosen, sizes, len(slopes[0]) / slots):
        bins = [int(sizes[one]) for one in inputs]
        cell = sample.cells(inputs, bins[-1])
        cell = cell.astype(np.int64) if rows is None else base * int(np.prod(bins)) + cell.take(rows)
        for total, slope in zip(found, slopes):
            sums = np.bincount(cell, slope, slots * int(np.prod(bins))).reshape(slots, *bins)
            for axis, one in enumerate(inputs):
                total[:, at.starts[one]:at.starts[one + 1]] = sums if len(bins) == 1 else sums.sum(axis=2 - axis)
    return found


def best_splits(sums: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per node: the last bin that goes left, what the split gains, and both derivatives' sums left and right."""
    owner = owners(starts)
    running = np.concatenate([np.zeros((*sums.shape[:2], 1)), np.cumsum(sums, axis=2)], axis=2)
    left = running[:, :, 1:] - running[:, :, starts[owner]]
    first = chosen[0]
    whole = (running[:, :, starts[first + 1]] - running[:, :, starts[first]])[:, :, None]
    right = whole - left
    worth = lambda part: part[0] ** 2 / (np.maximum(part[1], 0) + SHRINKAGE)
    gain = worth(left) + worth(right) - worth(whole)
    gain[(left[1] < LEAST_WEIGHT) | (right[1] < LEAST_WEIGHT) | ~np.isin(owner, chosen)] = 0
    best = gain.argmax(axis=1)
    nodes = np.arange(len(best))
    return best, gain[nodes, best], left[:, nodes, best], right[:, nodes, best]


def grow_tree(tree: int, params: Boosting, starts: np.ndarray,
              count: Callable[[Level], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splits, values and gains by node of one tree; ``count`` gives the histogram of all rows."""
    size, inputs = 2 ** (params.depth + 1) - 1, len(starts) - 1
    split, value, gains = np.full(size, -1), np.zeros(size), np.zeros(size)
    width = max(1, round(params.feature_sample * inputs))
    chosen = np.sort(np.random.default_rng([params.seed, tree]).choice(inputs, width, replace=False))
    at = Level(starts, chosen, split, 0, np.zeros(1, np.int64))
    sums, alive = count(at), np.ones(1, bool)
    for level in range(params.depth):
        best, gain, left, right = best_splits(sums, starts, chosen)
        if level == 0:
            value[0] = -(left + right)[0, 0] / ((left + right)[1, 0] + SHRINKAGE)
        alive = alive & (gain > 1e-9)
        nodes = 2 ** level - 1 + np.flatnonzero(alive)
        split[nodes], gains[nodes] = best[alive], gain[alive]
        for child, part in ((1, left), (2, right)):
            value[2 * nodes + child] = -part[0, alive] / (part[1, alive] + SHRINKAGE)
        if level + 1 == params.depth or not alive.any():
            break
        lighter, every = (right[1] < left[1]).astype(np.int64), np.arange(len(alive))
        part = count(replace(at, level=level + 1, lighter=lighter))
        below = np.empty((2, 2 * len(alive), sums.shape[2]))
        below[:, 2 * every + lighter], below[:, 2 * every + 1 - lighter] = part, sums - part
        sums, alive = below, np.repeat(alive, 2)
    return split, value * params.learning_rate, gains


def _blocks(bins: Bins, base: float):
    """Turns the rows of a task into one block."""

    def block(frames: Iterator[pd.DataFrame]) -> Block:
        parts = [(bins.codes(f), f[TARGET].to_numpy(float), f[WEIGHT].to_numpy(float)) for f in frames]
        none = (np.empty((len(bins.inputs), 0), np.uint8), np.empty(0), np.empty(0))
        codes, target, weight = (np.concatenate(some, axis=-1) for some in zip(none, *parts))
        order = np.lexsort([weight, target, *codes])  # the order of arrival must not matter
        return Block(TaskContext.get().partitionId(), codes[:, order], target[order], weight[order], np.full(len(order), base))

    return block


def divided(block: Block) -> list[Block]:
    """Parts of a block that threads count side by side; how many depends on the rows alone, and so does what is learned."""
    rows = len(block.target)
    parts = min(TASK_THREADS, 1 + rows // THREAD_ROWS)
    cuts = [slice(i * rows // parts, (i + 1) * rows // parts) for i in range(parts)]
    return [Block(block.number + i, np.ascontiguousarray(block.codes[:, cut]), block.target[cut], block.weight[cut], block.margin[cut])
            for i, cut in enumerate(cuts)]


def _learn_small(data: DataFrame, bins: Bins, base: float, params: Boosting, logistic: bool) -> list[tuple]:
    """All trees from a single block, grown where it lies."""
    starts, gather = bins.starts(), _blocks(bins, base)

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = divided(gather(frames))
        with ThreadPoolExecutor(len(parts)) as pool:
            for tree in range(params.trees):
                samples = list(pool.map(lambda part: sampled(part, params, logistic, tree), parts))
                split, value, gains = grow_tree(tree, params, starts, lambda at: sum(pool.map(lambda sample: histogram(sample, at), samples)))
                parts = list(pool.map(lambda part, sample: finished(part, sample, split, value, starts, params.depth), parts, samples))
                yield pd.DataFrame({"tree": [tree], "splits": [split], "values": [value], "gains": [gains]})

    found = data.repartition(1).mapInPandas(learn, "tree int, splits array<int>, values array<double>, gains array<double>").collect()
    return [tuple(map(np.array, r[1:])) for r in sorted(found, key=lambda r: r["tree"])]


def _learn_large(data: DataFrame, bins: Bins, base: float, params: Boosting, logistic: bool, tasks: int) -> list[tuple]:
    """All trees from many blocks; each level of a tree is one Spark job."""
    starts, gather = bins.starts(), _blocks(bins, base)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"block": [pickle.dumps(gather(frames))]})

    keep = StorageLevel.MEMORY_AND_DISK_DESER
    first = data.repartition(tasks).mapInPandas(pack, "block binary").rdd.map(lambda row: pickle.loads(row["block"])).persist(keep)
    state, older, found = first, first, []
    for tree in range(params.trees):
        count = partial(_count, params, logistic, tree)
        found.append(grow_tree(tree, params, starts, lambda at: state.map(partial(count, at)).reduce(np.add)))
        if older is not first:
            older.unpersist()
        afresh = (tree + 1) % LINEAGE_TREES == 0
        trees = [(split, value) for split, value, _ in (found if afresh else found[-1:])]
        older, state = state, (first if afresh else state).map(partial(_advance, trees, starts, params.depth)).persist(keep)
    for held in (older, state, first):
        held.unpersist()
    return found


def _count(params: Boosting, logistic: bool, tree: int, at: Level, block: Block) -> np.ndarray:
    return histogram(sampled(block, params, logistic, tree), at)


def _advance(trees: list[tuple[np.ndarray, np.ndarray]], starts: np.ndarray, depth: int, block: Block) -> Block:
    return advanced(block, trees, starts, depth)


def fit_trees(rows: DataFrame, numeric: list[str], categorical: list[str], target: Column, weight: Column | None = None,
              params: Boosting = Boosting(), logistic: bool = False, tasks: int | None = None) -> BoostedTrees:
    """Boosted trees for a number (squared error) or, if ``logistic``, for the log-odds of a 0/1 target."""
    data = rows.select(*[F.col(c).cast("double").alias(c) for c in numeric], *[F.col(c).cast("string").alias(c) for c in categorical],
                       target.cast("double").alias(TARGET), (F.lit(1.0) if weight is None else weight.cast("double")).alias(WEIGHT))
    count, mean = data.agg(F.count(F.lit(1)), F.sum(F.col(TARGET) * F.col(WEIGHT)) / F.sum(WEIGHT)).first()
    if not count:
        raise ValueError("no rows to learn from")
    share = min(max(mean, 1e-6), 1 - 1e-6)
    base = float(np.log(share / (1 - share))) if logistic else mean
    bins = find_bins(data, numeric, categorical)
    tasks = tasks or (1 if count <= SMALL_ROWS else max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // BLOCK_ROWS)))
    found = (_learn_small(data, bins, base, params, logistic) if tasks == 1
             else _learn_large(data, bins, base, params, logistic, tasks))
    splits, gains = np.concatenate([f[0] for f in found]), np.concatenate([f[2] for f in found])
    inner = splits >= 0
    worth = np.bincount(owners(bins.starts())[splits[inner]], gains[inner], len(bins.inputs))
    importance = worth / worth.sum() if worth.sum() > 0 else np.full(len(worth), 1 / len(worth))
    return BoostedTrees(bins, params.depth, base, [f[0].tolist() for f in found], [f[1].tolist() for f in found], importance.tolist())
