"""Score lexical patterns and the instances they extract by mutual bootstrapping from seeds.

Patterns and instances form a bipartite graph (Riloff and Jones, 1999; Agichtein and Gravano,
2000). A pattern is scored by the instances it extracts, and an instance by the best accepted
pattern that extracts it. Instances found in one iteration support further patterns in the next.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from bidwright.operators.skew import skew_aware_join
from bidwright.sources.scratch import stage


@dataclass(frozen=True)
class BootstrapSettings:
    """Parameters that control pattern scoring and acceptance.

    A pattern's confidence is the sum of its distinct instances' confidences, divided by their
    count plus the smoothing term ``doubt``; with the defaults it takes five seeds to accept one.
    Extracted instances score ``damping`` times their pattern's confidence, so confidence decays
    with distance from the seeds. ``passes`` is the maximum number of iterations, and thus the
    longest chain of patterns from a seed to an extracted instance.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    damping: float = 0.95
    passes: int = 4


def select_confident_patterns(
    occurrences: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each accepted ``pattern`` with its ``confidence``.

    ``occurrences`` has the columns ``pattern``, ``instance`` and ``is_seed``. Edges are
    deduplicated, so duplicate texts add no weight. Iteration stops early when no new pattern is
    accepted.
    """
    edges = stage(occurrences.select("pattern", "instance", "is_seed").distinct())
    weighted_edges = edges.withColumn("trust", col("is_seed").cast("double"))
    confidence = (F.sum("trust") / (count("*") + settings.doubt)).alias("confidence")
    n_accepted = 0
    for _ in range(settings.passes):
        pattern_scores = weighted_edges.groupBy("pattern").agg(confidence)
        patterns = stage(
            pattern_scores.filter(col("confidence") >= settings.min_confidence)
        )
        n_previous = n_accepted
        n_accepted = patterns.count()
        if n_accepted == n_previous:
            break
        extracted_df = edges.filter(~col("is_seed")).join(patterns, "pattern")
        instance_scores = extracted_df.groupBy("instance").agg(
            F.max("confidence").alias("best")
        )
        weight = when(col("is_seed"), 1.0).otherwise(settings.damping * col("best"))
        weighted_edges = skew_aware_join(
            edges, instance_scores, ["instance"]
        ).withColumn("trust", weight)
    return patterns
