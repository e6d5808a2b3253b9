"""Providers whose mix of procedures is most alike, and what they cost.

A provider's mix is the direction of its payments by procedure code; two mixes are
compared by cosine.  The search works in three steps:

* Equal mixes are searched once.  Each lends at most ``k + 1`` of its providers to
  the lists of others, which is enough for any list of ``k``.
* Spherical k-means divides the mixes into cells.  A mix lies in the cell of its most
  similar centre.
* Every mix visits the cells of its ``visits`` most similar centres and is compared
  with all mixes there.  With no more cells than visits the lists are exact.
* A mix visits its own cell first.  From all others it only brings back what is at
  least as similar as the last entry of the list it has from there.

A cell of any size is compared in bounded blocks of members and visitors.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import safe_divide
from claimlens.operators.joins import sized
from claimlens.sources.storage import Workspace

#: About so many mixes of a cell, and so many visitors, meet in one task.
MEMBERS, VISITORS = 2000, 10_000
#: Mixes per cell that the centres are learned from, and the learning rounds.
LEARN_ROWS, ROUNDS = 100, 6
#: Mixes compared with a cell at once.
CHUNK = 512
COST = "payment_per_beneficiary"
FOUND = f"array<struct<similarity: double, npi: string, {COST}: double>>"


def procedure_mixes(lines: DataFrame) -> DataFrame:
    """Per provider with a positive payment: procedure codes, their weights as a unit vector, and a key of both."""
    sums = (lines.where("hcpcs_code is not null").groupBy("rendering_npi", "hcpcs_code")
            .agg(F.sum("est_total_medicare_payment").alias("paid")).where("paid > 0"))
    mixes = sums.groupBy("rendering_npi").agg(F.sort_array(F.collect_list(F.struct("hcpcs_code", "paid"))).alias("mix"))
    largest = F.array_max("mix.paid")  # scaled first, so that squares stay in range
    length = F.sqrt(F.aggregate("mix.paid", F.lit(0.0), lambda total, paid: total + (paid / largest) * (paid / largest)))
    weights = F.transform("mix.paid", lambda paid: F.round(paid / largest / length, 12))
    return (mixes.select("rendering_npi", F.col("mix.hcpcs_code").alias("codes"), weights.alias("weights"))
            .withColumn("mix_key", F.md5(F.to_json(F.struct("codes", "weights")))))


def as_matrix(rows: pd.DataFrame, codes: pd.Index) -> np.ndarray:
    """Mixes as rows over the given codes; other codes are left out."""
    matrix = np.zeros((len(rows), len(codes)))
    if len(rows):
        column = codes.get_indexer(np.concatenate(rows["codes"].to_list()))
        row = np.repeat(np.arange(len(rows)), rows["codes"].map(len))
        known = column >= 0
        matrix[row[known], column[known]] = np.concatenate(rows["weights"].to_list())[known]
    return matrix


def code_index(rows: pd.DataFrame) -> pd.Index:
    return pd.Index(np.unique(np.concatenate(rows["codes"].to_list()).astype(str))) if len(rows) else pd.Index([], dtype=object)


def _router(centres: pd.DataFrame, visits: int):
    """Adds the cell of each mix and the cells it visits.

    Mixes without a code in common with any centre lie in a cell named by their main
    code, which all mixes with that main code visit too.
    """
    codes = code_index(centres)
    compass = as_matrix(centres, codes).T

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), CHUNK):
                part = frame.iloc[start:start + CHUNK]
                near = as_matrix(part, codes) @ compass
                order = np.argsort(-near, axis=1, kind="stable")[:, :visits]
                main = [zlib.crc32(c[int(np.argmax(w))].encode()) % len(centres) for c, w in zip(part["codes"], part["weights"])]
                home = np.where(near.max(axis=1) > 0, order[:, 0], main)
                yield part.assign(home=home, visited=[sorted({*cells.tolist(), m}) for cells, m in zip(order, main)])

    return route


def routed(mixes: DataFrame, centres: pd.DataFrame, visits: int) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in mixes.dtypes) + ", home int, visited array<int>"
    return mixes.mapInPandas(_router(centres, visits), schema)


def cell_centres(distinct: DataFrame, count: int, cells: int) -> pd.DataFrame:
    """Centres of at most ``cells`` cells, learned from about ``LEARN_ROWS`` mixes for each.

    Only centres reach the driver, and their number grows no faster than the root of ``count``.
    """
    shape = distinct.select("mix_key", "codes", "weights")
    centres = shape.orderBy("mix_key").limit(cells).toPandas()
    if cells < 2:
        return centres
    share = F.pmod(F.xxhash64("mix_key"), F.lit(1 << 30)) < (1 << 30) * LEARN_ROWS * cells / count
    for _ in range(ROUNDS):
        sums = (routed(shape.where(share), centres, 1).select("home", F.inline(F.arrays_zip("codes", "weights")))
                .groupBy("home", "codes").agg(F.sum("weights").alias("weights")))
        centres = (sums.groupBy("home").agg(F.collect_list(F.struct("codes", "weights")).alias("sum"))
                   .select("home", F.col("sum.codes").alias("codes"), F.col("sum.weights").alias("weights")).orderBy("home").toPandas())
        centres["weights"] = [np.asarray(w) / np.linalg.norm(w) for w in centres["weights"]]
    return centres


def searcher(k: int):
    """Compares the visitors of a cell with all its mixes.

    Each gets its ``k + 1`` most similar providers there, without those below its ``least`` similarity.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        is_member = rows["members"].notna()
        members, visitors = rows[is_member], rows[~is_member]
        codes = code_index(members)
        cell = as_matrix(members, codes).T
        people = [[(m["npi"], m[COST]) for m in some] for some in members["members"]]
        found = []
        for start in range(0, len(visitors) if people else 0, CHUNK):
            some = visitors.iloc[start:start + CHUNK]
            near = as_matrix(some, codes) @ cell
            best = np.argpartition(-near, k, axis=1)[:, :k + 1] if near.shape[1] > k + 1 else np.tile(np.arange(near.shape[1]), (len(near), 1))
            for similar, places, least in zip(near, best, some["least"]):
                places = places[np.argsort(-similar[places], kind="stable")]
                alike = [{"similarity": min(float(similar[p]), 1.0), "npi": npi, COST: cost}
                         for p in places if similar[p] > 0 and similar[p] >= least for npi, cost in people[p]]
                found.append(alike[:k + 1])
        keys = visitors["mix_key"] if people else visitors["mix_key"].iloc[:0]
        return pd.DataFrame({"mix_key": keys.to_numpy(), "found": found})

    return search


def _visited(placed: DataFrame, guests: DataFrame, k: int) -> DataFrame:
    """What the ``guests`` (mixes with a ``cell`` and a ``least`` similarity) find in the cells they visit: ``mix_key, found``."""
    homes = placed.select("*", F.col("home").alias("cell"))
    sizes = sized(homes.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).alias("shelves")).join(  # one row per cell
        guests.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / VISITORS).alias("parties")), "cell"))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    one = lambda blocks: F.pmod(F.xxhash64("mix_key"), F.col(blocks))
    shape = ["mix_key", "codes", "weights", "cell"]
    stored = homes.join(sizes, "cell").select(*shape, F.lit(None).cast("double").alias("least"), "members",
                                              one("shelves").alias("shelf"), every("parties").alias("party"))
    visitors = guests.join(sizes, "cell").select(*shape, "least", F.lit(None).cast(dict(placed.dtypes)["members"]).alias("members"),
                                                 every("shelves").alias("shelf"), one("parties").alias("party"))
    return stored.unionByName(visitors).groupBy("cell", "shelf", "party").applyInPandas(searcher(k), f"mix_key string, found {FOUND}")


def _best(found: DataFrame, k: int) -> DataFrame:
    """One list of ``k + 1`` entries per mix from those of all its visits."""
    return found.groupBy("mix_key").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found")), asc=False), 1, k + 1).alias("found"))


def _median(values: Column) -> Column:
    """Median of an array's non-null values; NULL without any."""
    known = F.sort_array(F.filter(values, lambda v: v.isNotNull()))
    count = F.size(known)
    return (F.get(known, F.floor((count - 1) / 2).cast("int")) + F.get(known, F.floor(count / 2).cast("int"))) / 2


def similar_practices(lines: DataFrame, costs: DataFrame, space: Workspace, k: int = 30, visits: int = 32,
                      cell_rows: int = 1000) -> DataFrame:
    """The ``k`` providers most similar to each one by procedure mix, and its cost against their median.

    ``lines`` are the cleaned lines of one year, ``costs`` that year's ``payment_per_beneficiary``
    per ``rendering_npi``.  Cells hold about ``cell_rows`` distinct mixes, or the root of
    their number where that is more.
    """
    providers = space.write(procedure_mixes(lines).join(costs.select("rendering_npi", COST), "rendering_npi", "left"), "mixes")
    first = Window.partitionBy("mix_key").orderBy("rendering_npi")
    lenders = providers.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    distinct = space.write(lenders.groupBy("mix_key").agg(
        F.min_by("codes", "place").alias("codes"), F.min_by("weights", "place").alias("weights"),
        F.sort_array(F.collect_list(F.struct(F.col("rendering_npi").alias("npi"), COST))).alias("members")), "distinct_mixes")

    count = distinct.count()
    cells = math.ceil(count / max(cell_rows, math.isqrt(count))) or 1
    placed = space.write(routed(distinct, cell_centres(distinct, count, cells), visits), "placed_mixes")
    at_home = placed.select("*", F.col("home").alias("cell"), F.lit(0.0).alias("least"))
    near = space.write(_best(_visited(placed, at_home, k), k), "lists_at_home")
    least = near.select("mix_key", F.coalesce(F.get("found.similarity", F.lit(k)), F.lit(0.0)).alias("least"))
    abroad = (placed.join(least, "mix_key").withColumn("cell", F.explode(F.array_remove("visited", F.col("home")))))
    lists = _best(near.unionByName(_visited(placed, abroad, k)), k)

    others = F.slice(F.filter("found", lambda other: other["npi"] != F.col("rendering_npi")), 1, k)
    listed = providers.join(lists, "mix_key").select("rendering_npi", COST, others.alias("others"))
    ratio = safe_divide(F.col(COST), _median(F.col(f"others.{COST}")))
    return listed.select("rendering_npi", COST, ratio.alias("cost_ratio"), F.explode("others").alias("other")).select(
        "rendering_npi", F.col("other.npi").alias("similar_npi"), "other.similarity", COST,
        F.col(f"other.{COST}").alias(f"similar_{COST}"), "cost_ratio")
