"""Many-to-many equi-joins that distribute their output evenly across tasks."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, struct

from bidwright.operators.skew import MAX_HOT_KEYS, skew_aware_join
from bidwright.session import get_slice_rows, get_task_count
from bidwright.sources.scratch import stage

_POSITION = ["_row", "_column"]


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Inner-join two staged DataFrames, each unique on ``key`` and its own id column.

    A hot key has a small input but a huge output, which adaptive query execution cannot predict.
    Both sides are therefore salted, splitting the key's pairs into a grid of bounded-size tiles.
    Any other key is a single tile, and its rows are not replicated.

    ``labels`` (``key``, both ids and ``mark``) sets ``mark`` on some pairs; the rest get null.
    Labels are partitioned by tile, so the joined pairs are never shuffled.
    """
    left_tiles, right_tiles, tiled_labels = _assign_tiles(
        left, right, key, left_id, right_id, labels
    )
    if tiled_labels is not None:
        label_keys = [key, left_id, *_POSITION]
        left_tiles = left_tiles.join(
            tiled_labels.groupBy(*label_keys).agg(_collect_marks_map(right_id, "mark")),
            label_keys,
            "left",
        )
    pairs = _repartition_by_tile(left_tiles, key).join(
        _repartition_by_tile(right_tiles, key).hint("merge"), [key, *_POSITION]
    )
    return _with_pair_marks(pairs, right_id).drop(*_POSITION)


def tiled_product(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    labels: DataFrame | None,
    multiply: Callable[[Column, Column], Column],
) -> DataFrame:
    """Join like ``tiled_join``, but replace each pair's ``factor`` columns with their ``product``.

    ``multiply`` takes the arrays of a tile's left and right factors and returns the matrix of
    pairwise products. A large factor is thus shuffled once per tile and never copied per pair.
    """
    tile_keys = [key, *_POSITION]

    def collect_by_tile(df: DataFrame, output_col: str) -> DataFrame:
        entry = struct(
            struct(*df.drop(*tile_keys, "factor").columns).alias("row"), "factor"
        )
        return (
            _repartition_by_tile(df, key)
            .groupBy(*tile_keys)
            .agg(collect_list(entry).alias(output_col))
        )

    left_tiles, right_tiles, tiled_labels = _assign_tiles(
        left, right, key, left_id, right_id, labels
    )
    tiles = collect_by_tile(left_tiles, "lefts").join(
        collect_by_tile(right_tiles, "rights").hint("merge"), tile_keys
    )
    passthrough_cols = [key]
    if tiled_labels is not None:
        tiled_labels = _repartition_by_tile(tiled_labels.dropna(subset=left_id), key)
        labels_by_left_id = tiled_labels.groupBy(*tile_keys, left_id).agg(
            _collect_marks_map(right_id, "mark")
        )
        labels_by_tile = labels_by_left_id.groupBy(*tile_keys).agg(
            _collect_marks_map(left_id, "_marks")
        )
        tiles = tiles.join(labels_by_tile.hint("merge"), tile_keys, "left")
        passthrough_cols = [key, "_marks"]
    products = multiply(col("lefts.factor"), col("rights.factor"))
    left_exploded = (
        tiles.select(*passthrough_cols, col("lefts.row"), col("rights.row"), products)
        .toDF(*passthrough_cols, "lefts", "rights", "products")
        .selectExpr(
            *passthrough_cols,
            "rights",
            "inline_outer(arrays_zip(lefts, products)) AS (one, strip)",
        )
    )
    if tiled_labels is not None:
        left_exploded = left_exploded.withColumn(
            "_marks", expr(f"try_element_at(_marks, one.{left_id})")
        )
    explode_right_expr = "inline_outer(arrays_zip(rights, strip)) AS (other, product)"
    pairs = left_exploded.selectExpr(*passthrough_cols, "one", explode_right_expr)
    return _with_pair_marks(
        pairs.select(*passthrough_cols, "one.*", "other.*", "product"), right_id
    )


def grouped_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    labels: DataFrame | None,
    group_col: str,
    num_partitions: int,
) -> DataFrame:
    """Join like ``tiled_join``, but produce all pairs for a group of left rows in one task.

    The output has ``num_partitions`` partitions keyed by ``group_col``, so per-group operations
    need no further shuffle. Each group must have a bounded number of pairs. It receives each right
    row once, as an id only. Labels must be true or false.
    """
    group_keys = stage(left.select(key, group_col).distinct())
    right_ids = tiled_join(
        group_keys, right.select(key, right_id), key, group_col, right_id
    )
    if labels is not None:
        labelled_ids = labels.groupBy(key, left_id).agg(
            expr(f"collect_list({right_id}) FILTER (WHERE mark) AS _true"),
            expr(f"collect_list({right_id}) FILTER (WHERE NOT mark) AS _false"),
        )
        left = left.join(labelled_ids, [key, left_id], "left")
    left_structs = left.select(
        key, group_col, struct(*left.drop(key, group_col).columns).alias("_left")
    )
    combined = left_structs.unionByName(
        right_ids, allowMissingColumns=True
    ).repartition(num_partitions, group_col)
    grouped = combined.groupBy(key, group_col).agg(
        expr("collect_list(_left) AS _lefts"), expr(f"collect_list({right_id}) AS _ids")
    )
    left_exploded = grouped.selectExpr(key, group_col, "_ids", "inline(_lefts)")
    if labels is not None:
        left_exploded = left_exploded.selectExpr(
            "* EXCEPT (_ids, _true, _false)",
            """stack(3, true, array_intersect(_ids, _true), false, array_intersect(_ids, _false),
                        NULL, nvl(array_except(_ids, _true || _false), _ids)) AS (mark, _ids)""",
        )
    return left_exploded.selectExpr("* EXCEPT (_ids)", f"explode(_ids) AS {right_id}")


def _with_pair_marks(pairs: DataFrame, right_id: str) -> DataFrame:
    if "_marks" not in pairs.columns:
        return pairs
    return pairs.withColumn("mark", expr(f"try_element_at(_marks, {right_id})")).drop(
        "_marks"
    )


def _assign_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    labels: DataFrame | None,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Salt and replicate both sides across their tiles; assign each label to its pair's tile."""
    grid = broadcast(_find_hot_keys(left, right, key))

    def with_tile_position(df: DataFrame, *position_exprs: str) -> DataFrame:
        with_grid_size = skew_aware_join(df, grid, [key]).fillna(
            1, ["_rows", "_columns"]
        )
        return with_grid_size.selectExpr(*df.columns, *position_exprs)

    row_salt = f"pmod(xxhash64({left_id}), _rows) AS _row"
    column_salt = f"pmod(xxhash64({right_id}), _columns) AS _column"
    left_tiles = with_tile_position(
        left, row_salt, "explode(sequence(0L, _columns - 1)) AS _column"
    )
    right_tiles = with_tile_position(
        right, column_salt, "explode(sequence(0L, _rows - 1)) AS _row"
    )
    return (
        left_tiles,
        right_tiles,
        None if labels is None else with_tile_position(labels, row_salt, column_salt),
    )


def _repartition_by_tile(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(get_task_count(df.sparkSession), key, *_POSITION)


def _collect_marks_map(key_col: str, value_col: str) -> Column:
    return expr(
        f"map_from_entries(collect_list(struct({key_col}, {value_col}))) AS _marks"
    )


def _find_hot_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the largest keys that need more than one tile, with their grid dimensions."""
    spark = left.sparkSession
    tile_size = math.isqrt(get_slice_rows(spark))
    combined = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false AS is_left")
    )
    # A key that is huge on one side and absent from the other has no pairs, but is still shuffled.
    sizes = combined.groupBy(key).agg(
        expr(f"greatest(count_if(is_left), 1) / {tile_size} AS height"),
        expr(f"greatest(count_if(NOT is_left), 1) / {tile_size} AS width"),
    )
    num_tiles = expr("ceil(height) * ceil(width)")
    hot_keys = sizes.filter(num_tiles > 1).orderBy(num_tiles.desc()).limit(MAX_HOT_KEYS)
    grid = hot_keys.selectExpr(key, "ceil(height) AS _rows", "ceil(width) AS _columns")
    return spark.createDataFrame(grid.toArrow())
