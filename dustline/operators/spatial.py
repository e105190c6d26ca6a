"""Exact neighbourhood searches that avoid all-pairs comparison, even in dense areas.

Space is indexed by a hierarchical grid of cubes whose sides are powers of two, in metres. A *cube* is a struct of
its ``side`` and its minimum corner; a cube of side 0 is a single position. Searches are equi-joins on cubes,
and the bounding box of a cube's positions gives lower and upper bounds on the distance to them.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from dustline.functions.geo import (
    AXES,
    chord_distance,
    chord_limit,
    length,
    chord_to_great_circle_distance,
)
from dustline.operators.components import connected_components
from dustline.operators.groups import top_n_per_group, join_summary
from dustline.session import save, session_settings

# Cubes are subdivided, four ways per axis, until none contains more than this many positions.
MAX_LEAF_POSITIONS = 32
_SUBDIVISION_FACTOR = 4


def nearest_neighbours(df: DataFrame, id_col: str, k: int, radius_m: int) -> DataFrame:
    """Find each row's ``k`` nearest neighbours within a radius, ordered by distance in whole metres and then by id.

    ``df`` must have a unique ``id_col`` and a ``position``. The result has the id, ``neighbour_id``,
    ``neighbour_rank`` and ``distance_m``. Rows at the same position share one search, whose radius is bounded
    by the smallest enclosing cube with enough candidates, so the work per row does not depend on density.
    """
    n_candidates = k + 1
    max_chord = chord_limit(radius_m)
    sides = [2.0**power for power in range(math.ceil(math.log2(max_chord + 1)) + 1)]
    # Ties are broken by id, so only the smallest ids at each position can be selected as neighbours.
    candidates = save(
        top_n_per_group(df, ["position"], [id_col], n_candidates, "place").select(
            id_col, "position", "place"
        )
    )
    indexed = _with_cubes(candidates, [0.0, *sides])

    dense_cubes = (
        indexed.groupBy("cube")
        .agg(count("*").alias("items"), *_bounding_box())
        .filter(col("items") >= n_candidates)
    )
    # Pad the radius by one metre to include every candidate that could tie after rounding.
    search_radii = (
        join_summary(indexed.filter(col("place") == 1), dense_cubes, ["cube"], "left")
        .groupBy("position")
        .agg(least(F.min(_max_distance_to_box()) + 1, lit(max_chord)).alias("reach"))
    )
    side = F.pow(lit(2.0), ceil(log2(greatest("reach", lit(1.0)))))
    neighbours = indexed.select(
        "cube", col(id_col).alias("neighbour_id"), col("position").alias("other")
    )
    distance = chord_distance(col("position"), col("other"))
    pairs = (
        _with_cubes_in_radius(search_radii, col("reach"), side)
        .join(neighbours, "cube")
        .filter(distance < col("reach"))
        .select(
            "position",
            "neighbour_id",
            chord_to_great_circle_distance(distance).alias("distance_m"),
        )
    )
    order_cols = ["distance_m", "neighbour_id"]
    nearest_by_position = top_n_per_group(
        pairs, ["position"], order_cols, n_candidates, "place"
    )
    matches = join_summary(
        df.select(id_col, "position"), nearest_by_position, ["position"]
    )
    is_not_self = col(id_col) != col("neighbour_id")
    ranked = top_n_per_group(
        matches.filter(is_not_self), [id_col], order_cols, k, "neighbour_rank"
    )
    return ranked.select(id_col, "neighbour_id", "neighbour_rank", "distance_m")


class Neighbourhoods:
    """Fixed-radius neighbourhoods of each distinct ``position``, computed separately for each ``by`` group.

    A neighbourhood is represented by its *cover*: the largest cubes fully contained in it, down to single
    positions along its boundary. Covering m neighbours takes about sqrt(m) cubes.
    """

    def __init__(
        self,
        df: DataFrame,
        radius_m: int,
        by: Sequence[str] = (),
        leaf_positions: int = MAX_LEAF_POSITIONS,
    ):
        self.by = list(by)
        self.limit = chord_limit(radius_m)
        self.points = save(df.select(*by, "position").distinct())
        # All positions in a cube of this side are within the radius of each other.
        self.top_side = 2.0 ** math.floor(math.log2(self.limit / math.sqrt(3)))
        self.sides = [*self._sides_needed(leaf_positions), 0.0]

    def with_cubes(self, df: DataFrame) -> DataFrame:
        """Explode to one row per grid level, adding the ``cube`` that contains ``position``."""
        return _with_cubes(df, self.sides)

    def home(self) -> Column:
        """Return the home cube: the top-level cube in a ``position``'s cover that contains the position itself."""
        return _enclosing_cube(self.top_side)

    def cover(self) -> DataFrame:
        """Return (``position``, ``cube``) rows. The position and each of its neighbours are in exactly one cube."""
        return self._descend(self._top_pairs())

    def sums_away_from_home(
        self,
        df: DataFrame,
        time_cols: Sequence[str],
        period: Column,
        **aggregates: Column
    ) -> DataFrame:
        """Compute additive ``aggregates`` per ``position`` and ``time_cols`` over its cover, excluding the home cube.

        Nearby positions have similar covers, so work is partitioned by small spatial tile and ``period``, a
        coarser function of ``time_cols``. Each cube's totals are sent once per tile and each cover once per
        period. The joined rows are aggregated within their partition and never shuffled.
        """
        tile = xxhash64(
            *self.by, _enclosing_cube(self.sides[max(0, len(self.sides) - 3)])
        ).alias("tile")
        cube_keys = [*self.by, "cube"]
        partition_keys = ["tile", "period"]
        covers = save(self.cover().filter(col("cube") != self.home()).select("*", tile))
        cube_totals = (
            self.with_cubes(df)
            .groupBy(*cube_keys, *time_cols)
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )
        totals_by_tile = join_summary(
            cube_totals, covers.select("tile", *cube_keys).distinct(), cube_keys
        ).withColumn("period", period)
        covers_by_period = covers.join(
            df.select(tile, period.alias("period")).distinct(), "tile"
        )
        joined = covers_by_period.repartition(*partition_keys).join(
            totals_by_tile.repartition(*partition_keys).hint("merge"),
            [*partition_keys, *cube_keys],
        )
        sums = joined.groupBy(*partition_keys, *self.by, "position", *time_cols).agg(
            *(F.sum(name).alias(name) for name in aggregates)
        )
        with session_settings(
            df.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        ):
            return save(sums.drop(*partition_keys))

    def with_cluster(self, df: DataFrame) -> DataFrame:
        """Add a ``cluster`` label shared by all positions that are transitively connected as neighbours.

        Positions in a top-level cube are all connected, so connected components are computed over cubes. A pair
        of cubes is subdivided only if the bounding box check is inconclusive.
        """
        home_cube = self.home()
        pairs = (
            self._top_pairs()
            .withColumn("home", home_cube)
            .filter(col("home") < col("cube"))
        )
        edge_keys = [*self.by, "home", "cube"]
        confirmed_edges = pairs.filter("inside").select(*edge_keys).distinct()
        refined_pairs = self._descend(
            join_summary(pairs, confirmed_edges, edge_keys, "left_anti").drop("home")
        )
        edges = confirmed_edges.union(
            refined_pairs.select(
                *self.by, home_cube, _enclosing_cube(self.top_side, "cube")
            )
        )
        roots = connected_components(
            edges.select(self._node(col("home")), self._node(col("cube"))).toDF(
                "a", "b"
            )
        )
        with_roots = join_summary(
            df.withColumn("node", self._node(home_cube)), roots, ["node"], "left"
        )
        return with_roots.withColumn("cluster", coalesce("root", "node")).drop(
            "node", "root"
        )

    def _node(self, cube: Column) -> Column:
        return struct(*self.by, cube.alias("cube"))

    def _sides_needed(self, leaf_positions: int) -> list[float]:
        sides = [self.top_side]
        while sides[-1] > 1:
            sides.append(sides[-1] / _SUBDIVISION_FACTOR)
        cube_counts = _with_cubes(self.points, sides).groupBy(*self.by, "cube").count()
        min_split_side = (
            cube_counts.filter(col("count") > leaf_positions)
            .agg(F.min("cube.side"))
            .first()[0]
        )
        return (
            sides[:1]
            if min_split_side is None
            else sides[: sides.index(min_split_side) + 2]
        )

    def _top_pairs(self) -> DataFrame:
        parent_side = self.top_side * _SUBDIVISION_FACTOR
        probes = _with_cubes_in_radius(self.points, lit(self.limit), lit(parent_side))
        return self._open(probes, parent_side, self.top_side)

    def _descend(self, pairs: DataFrame) -> DataFrame:
        contained_by_level = [pairs.filter("inside")]
        for parent_side, side in zip(self.sides, self.sides[1:]):
            pairs = self._open(pairs.filter(~col("inside")), parent_side, side)
            contained_by_level.append(pairs.filter("inside"))
        return reduce(DataFrame.union, contained_by_level).drop("inside")

    def _open(self, pairs: DataFrame, parent_side: float, side: float) -> DataFrame:
        """Replace each pair's cube with its children that overlap the radius; ``inside`` flags full containment."""
        children = self.points.groupBy(
            *self.by,
            _enclosing_cube(parent_side).alias("cube"),
            _enclosing_cube(side).alias("part")
        ).agg(*_bounding_box())
        return (
            join_summary(pairs, children, [*self.by, "cube"])
            .filter(_min_distance_to_box() < self.limit)
            .select(
                *self.by,
                "position",
                col("part").alias("cube"),
                (_max_distance_to_box() < self.limit).alias("inside")
            )
        )


def _enclosing_cube(side: Column | float, coords_col: str = "position") -> Column:
    """Return the cube of the given side that contains the position or smaller cube in ``coords_col``."""
    side, coords = lit(side), col(coords_col)
    corner = (
        coalesce(floor(try_divide(coords[axis], side)) * side, coords[axis]).alias(axis)
        for axis in AXES
    )
    return struct(side.alias("side"), *corner)


def _with_cubes(df: DataFrame, sides: Sequence[float]) -> DataFrame:
    """Explode to one row per side length, adding the ``cube`` of that size that contains ``position``."""
    return df.withColumn("cube", explode(lit(list(sides)))).withColumn(
        "cube", _enclosing_cube(col("cube"))
    )


def _with_cubes_in_radius(points: DataFrame, radius: Column, side: Column) -> DataFrame:
    """Explode to one row per ``cube`` of the given side that may be within ``radius`` of ``position``."""
    for axis in AXES:
        coord = col("position")[axis]
        min_index = floor((coord - radius) / side)
        max_index = floor((coord + radius) / side)
        points = points.withColumn(axis, explode(sequence(min_index, max_index)))
    cube = struct(
        side.alias("side"), *((col(axis) * side).alias(axis) for axis in AXES)
    )
    return points.withColumn("cube", cube).drop(*AXES)


def _bounding_box() -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        struct(*(agg_func(col("position")[axis]).alias(axis) for axis in AXES)).alias(
            name
        )
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]


def _min_distance_to_box() -> Column:
    position = col("position")
    low = col("low")
    high = col("high")
    return length(
        *(
            greatest(low[axis] - position[axis], position[axis] - high[axis], lit(0.0))
            for axis in AXES
        )
    )


def _max_distance_to_box() -> Column:
    position = col("position")
    low = col("low")
    high = col("high")
    return length(
        *(
            greatest(position[axis] - low[axis], high[axis] - position[axis])
            for axis in AXES
        )
    )
