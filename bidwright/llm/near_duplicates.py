"""Cluster near-duplicate documents without all-pairs comparisons in large groups.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a band of their min-max signatures form an LSH bucket. Each member is
   compared only with the bucket's most central member, and the verified edges define the initial
   connected components. A bucket of near duplicates of any size takes one comparison per member.
3. A bucket that still spans multiple components may contain more edges. In small buckets, members
   of different components are compared directly. Members of large buckets, which usually share only
   boilerplate, are rebucketed by their rarest shingles. This prefix filter (Xiao et al., 2008) is
   exact: it prunes only pairs that cannot reach the threshold.

Every edge is verified against the full shingle sets.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
)

from bidwright.llm.components import connected_components
from bidwright.llm.frames import task_udf, text_or_empty, unused_name
from bidwright.llm.minmax_hashing import MinMaxHasher, Similarity, shingle_hashes
from bidwright.llm.sparse_join import sparse_join
from bidwright.operators.pairing import tiled_join
from bidwright.operators.skew import skew_aware_join
from bidwright.sources.scratch import stage

# Multi-component buckets above this size use the prefix filter. Both paths find the same edges.
SMALL_BUCKET = 8


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each key.

    ``component_id`` is the smallest key in the document's connected component, and only the
    document with that key is ``kept``. Null texts and texts without words have no shingles and
    match nothing. Rows with a null key are excluded. Rows that share a key produce one result,
    with their count in ``n_rows``. If their texts differ, it has the largest shingle count and the
    smallest component ID.

    Texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        col(key).alias("id"), text_or_empty(text).cast("binary").alias("text")
    )
    texts = texts.filter(col("id").isNotNull())
    sketch_udf = task_udf(
        lambda: MinMaxHasher(similarity).sketch,
        "size bigint, digest binary, bands array<bigint>",
    )
    sketches = stage(
        texts.select("id", sketch_udf(col("text")).alias("s")).select("id", "s.*")
    )

    canonical_ids = (
        sketches.filter("size > 0").groupBy("digest").agg(F.min("id").alias("first_id"))
    )
    duplicates = skew_aware_join(
        sketches.select("id", "digest"), canonical_ids, ["digest"], "inner"
    )
    version = struct("id", "digest").alias("version")
    duplicates = stage(
        duplicates.filter("id != first_id").select(version, "first_id").distinct()
    )
    sketches = sketches.select(version, "id", "size", "bands")
    representatives = sparse_join(sketches, "version", duplicates, "left_anti")
    components = _find_components(
        _build_lsh_buckets(representatives), texts, similarity
    )

    df = sparse_join(sketches.drop("bands"), "version", duplicates, "left")
    df = skew_aware_join(
        df.withColumn("node", coalesce("first_id", "id")), components, ["node"]
    )
    component_id = F.min(coalesce("root", "node"))
    return (
        df.groupBy("id")
        .agg(
            F.max("size").alias("n_shingles"),
            component_id.alias("component_id"),
            (component_id == col("id")).alias("kept"),
            count("*").alias("n_rows"),
        )
        .withColumnRenamed("id", key)
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Keep the row with the smallest key in each ``near_duplicate_groups`` group, unchanged.

    Ties on the key are broken by comparing all columns. All rows with a null key are kept.
    """
    groups = near_duplicate_groups(docs, key, text, similarity)
    affected_keys = stage(groups.filter("NOT kept OR n_rows > 1").select(key, "kept"))
    unaffected_docs = sparse_join(docs, key, affected_keys.select(key), "left_anti")
    duplicate_keys = affected_keys.filter("kept").select(key)
    if duplicate_keys.isEmpty():
        return unaffected_docs
    row_struct = struct("*")
    row_col = unused_name("row")
    duplicates = sparse_join(docs, key, duplicate_keys, "inner")
    deduplicated = duplicates.groupBy(key).agg(
        min_by(row_struct, to_json(row_struct)).alias(row_col)
    )
    return unaffected_docs.union(deduplicated.select(f"{row_col}.*"))


def _build_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``n_members``, ``id`` and ``size`` for buckets with multiple members."""
    members = sketches.select("id", "size", explode("bands").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("n_members"))
    return stage(
        sparse_join(
            members, "bucket", stage(bucket_sizes.filter("n_members > 1")), "inner"
        )
    )


def _find_components(
    buckets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute connected components (``node``, ``root``) over all matching pairs within buckets."""
    centrality = stage(
        buckets.groupBy("id").agg(F.sum("n_members").alias("centrality"))
    )
    texts = stage(sparse_join(texts, "id", centrality.select("id"), "inner"))

    members = buckets.join(centrality, "id")
    hubs = members.groupBy("bucket").agg(
        max_by("id", struct("centrality", "id")).alias("hub")
    )
    hub_pairs = (
        skew_aware_join(buckets, hubs, ["bucket"])
        .filter("id != hub")
        .select("id", "hub")
    )
    hub_pairs = stage(hub_pairs.toDF("id", "other_id").distinct())
    components = connected_components(_confirmed(hub_pairs, texts, similarity))

    mixed_buckets = stage(_filter_multi_component_buckets(buckets, components))
    if mixed_buckets.isEmpty():
        return components
    small_buckets = mixed_buckets.filter(col("n_members") <= SMALL_BUCKET).withColumn(
        "room", col("size")
    )
    candidate_ids = mixed_buckets.groupBy("id").agg(
        (F.max("n_members") > SMALL_BUCKET).alias("crowded")
    )
    texts = stage(sparse_join(texts, "id", stage(candidate_ids), "inner"))
    prefix_buckets = _build_prefix_filter_buckets(texts.filter("crowded"), similarity)
    candidates = small_buckets.drop("n_members").unionByName(
        stage(_filter_multi_component_buckets(prefix_buckets, components))
    )
    compared_pairs = hub_pairs.union(hub_pairs.select("other_id", "id"))
    pairs = _find_cross_component_pairs(candidates, similarity).join(
        compared_pairs, hub_pairs.columns, "left_anti"
    )
    new_edges = stage(_confirmed(pairs, texts.drop("crowded"), similarity))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the (``id``, ``other_id``) pairs whose full shingle sets meet the Jaccard threshold."""

    def build_verifier() -> Callable[[bytes, bytes], bool]:
        get_shingles = lru_cache(4)(similarity.shingles)
        return lambda left, right: similarity.are_linked(
            get_shingles(left), get_shingles(right)
        )

    text_pairs = skew_aware_join(pairs, texts, ["id"], "inner")
    text_pairs = skew_aware_join(
        text_pairs, texts.toDF("other_id", "other_text"), ["other_id"], "inner"
    )
    is_match = task_udf(build_verifier, "boolean")(col("text"), col("other_text"))
    return text_pairs.filter(is_match).select("id", "other_id")


def _filter_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep members of multi-component buckets, adding their ``component`` and the ``largest`` one."""
    members = skew_aware_join(members, components.toDF("id", "root"), ["id"])
    members = members.withColumn("component", coalesce("root", "id")).drop("root")
    component_counts = members.groupBy("bucket", "component").count()
    largest = max_by("component", struct("count", "component")).alias("largest")
    mixed_buckets = (
        component_counts.groupBy("bucket")
        .agg(largest, count("*").alias("n"))
        .filter("n > 1")
    )
    return skew_aware_join(members, mixed_buckets.drop("n"), ["bucket"], "inner")


def _build_prefix_filter_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Bucket texts by each shingle that could be the rarest one shared with a near duplicate.

    With each set sorted by ascending frequency, ``room`` is the suffix length starting at the
    current shingle. It is an upper bound on the overlap of two sets that share no rarer shingle.
    """

    def hash_shingles(text: bytes) -> np.ndarray:
        return shingle_hashes(similarity.shingles(text)).view(np.int64)

    shingle_sets = texts.select(
        "id", task_udf(lambda: hash_shingles, "array<bigint>")(col("text")).alias("set")
    )
    shingle_sets = stage(shingle_sets.withColumn("size", F.size("set").cast("bigint")))
    members = shingle_sets.select("id", "size", explode("set").alias("bucket"))
    shared_shingles = members.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "bucket")
    members = skew_aware_join(members, shared_shingles, ["bucket"], "inner")
    members = members.withColumn(
        "room", row_number().over(frequency_window).cast("bigint")
    )
    max_overlap, size = col("room"), col("size")
    members = stage(
        members.filter(100 * max_overlap >= similarity.min_percent * size).drop("count")
    )

    # The smaller set in a matching pair must be able to meet the threshold against an equal-sized set.
    smaller_candidates = members.filter(
        _meets_jaccard_threshold(max_overlap, size, size, similarity)
    )
    min_sizes = smaller_candidates.groupBy("bucket").agg(
        F.min("size").alias("smallest")
    )
    members = skew_aware_join(members, min_sizes, ["bucket"], "inner")
    return members.filter(
        _meets_jaccard_threshold(max_overlap, size, col("smallest"), similarity)
    ).drop("smallest")


def _find_cross_component_pairs(
    members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find same-bucket pairs from different components whose overlap bound meets the threshold.

    One side of the join excludes the bucket's largest component, so pairs within that component are
    never generated. Buckets that are still large are salted into tiles.
    """
    right_exprs = ["id AS other_id", "struct(size, room, component) AS other"]
    left = members.filter("component != largest")
    right = members.selectExpr("bucket", *right_exprs)
    max_overlap = least("room", "other.room")
    return (
        tiled_join(left, right, "bucket", "id", "other_id")
        .filter("component != other.component")
        .filter(
            _meets_jaccard_threshold(
                max_overlap, col("size"), col("other.size"), similarity
            )
        )
        .select(least("id", "other_id"), greatest("id", "other_id"))
        .toDF("id", "other_id")
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, similarity: Similarity
) -> Column:
    return 100 * overlap >= similarity.min_percent * (size + other_size - overlap)
