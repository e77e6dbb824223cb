"""Rows that developed most alike, compared by their positions among all rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.ordering import pin, tied_positions

#: Rows of one block; a task compares two blocks.
BLOCK_ROWS = 1024


def relative_positions(values: DataFrame, key: str, cell: str) -> DataFrame:
    """Where each row stands in its cell, from 0 (smallest value) to 1: (key, cell, position).

    ``values`` has one row per key and cell, with a ``value``. Half of the
    other rows with an equal value count as smaller. Null values are left
    out, and so are cells with one value only, in which nothing compares.
    """
    # Adding 0.0 turns -0.0 into 0.0, so that the two tie.
    own = pin(values.select(key, cell, (F.col("value") + F.lit(0.0)).alias("value")).where("value is not null"))
    places = tied_positions(own, [cell], "value", F.xxhash64(key)).where("size > 1")
    position = (F.col("first") + F.col("last")) / (2 * (F.col("size") - 1))
    return own.join(places.select(cell, "value", position.alias("position")), [cell, "value"]).select(key, cell, "position")


def _block_peers(rows: pd.DataFrame, others: pd.DataFrame, nearest: int, at_least: int) -> pd.DataFrame:
    """The nearest of ``others`` (peer, places) for each of ``rows`` (name, positions)."""
    columns = ["name", "peer", "distance", "shared"]
    if rows.empty or others.empty:
        return pd.DataFrame({c: [] for c in columns})
    # In the order of their names, which a stable sort keeps among equal distances.
    others = others.sort_values("peer")
    names, peers = rows["name"].to_numpy(), others["peer"].to_numpy()
    total, shared = np.zeros((len(rows), len(others))), np.zeros((len(rows), len(others)), np.int64)
    for own, other in zip(np.stack(rows["positions"]).T, np.stack(others["places"]).T):
        apart = np.abs(own[:, None] - other)
        shared += ~np.isnan(apart)
        total += np.nan_to_num(apart)
    comparable = (shared >= at_least) & (names[:, None] != peers)
    distance = np.where(comparable, np.round(total / np.maximum(shared, 1), 9), np.inf)
    best = distance.argsort(axis=1, kind="stable")[:, :nearest]
    row, place = np.nonzero(np.take_along_axis(comparable, best, axis=1))
    at = best[row, place]
    return pd.DataFrame(dict(zip(columns, (names[row], peers[at], distance[row, at], shared[row, at]))))


def nearest_peers(positions: DataFrame, key: str, cell: str, cells: int, nearest: int = 5, at_least: int = 10) -> DataFrame:
    """The ``nearest`` other rows of each row: (key, rank, peer, distance, shared_cells).

    ``positions`` has one row per key and cell; cells are numbered from 0 to
    ``cells`` - 1. The distance is the mean absolute difference over the cells
    that two rows share, rounded to 9 decimals; ties go to the smaller name.
    Rows that share fewer than ``at_least`` cells (one at least) don't compare.

    Every row meets every other, block by block, so the work grows with the
    square of the number of rows, while no task holds more than two blocks.
    """
    wide = F.array(*(F.coalesce(F.max(F.when(F.col(cell) == i, F.col("position"))), F.lit(math.nan)) for i in range(cells)))
    profiles = pin(positions.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("name")).agg(wide.alias("positions")))
    blocks = max(1, -(-profiles.count() // BLOCK_ROWS))
    block, every = F.pmod(F.xxhash64("name"), F.lit(blocks)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    rows = profiles.withColumn("block", block).withColumn("other", every)
    # Names of their own: two sides with the same columns lose some of them when Spark prunes the plan.
    others = profiles.select(F.col("name").alias("peer"), F.col("positions").alias("places"), block.alias("other")).withColumn("block", every)
    at_least = max(1, at_least)
    found = (
        rows.groupBy("block", "other")
        .cogroup(others.groupBy("block", "other"))
        .applyInPandas(lambda a, b: _block_peers(a, b, nearest, at_least), "name string, peer string, distance double, shared long")
    )
    rank = F.row_number().over(Window.partitionBy("name").orderBy("distance", "peer"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select(
        F.col("name").alias(key), "rank", "peer", "distance", F.col("shared").alias("shared_cells")
    )
