"""Candidate generation: the training and test purchases for each supplier's recommender.

A supplier's codes are the ``reg_code`` values of its training bids. Restricting candidates to
purchases with one of these codes is far cheaper than cross joining suppliers and purchases.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from bidwright.operators.pairing import tiled_join
from bidwright.operators.sampling import assign_stratified_folds
from bidwright.operators.skew import skew_aware_join
from bidwright.sources.scratch import stage

CANDIDATE_KEY = ["supplier", "purchase"]
PURCHASE_FEATURES = ["forsmallbiz", "price", "month"]

# Wildcard code that no real purchase has. For the fallback, every test purchase is copied under it.
ANY_CODE = "*"

# Takes supplier codes, purchases and bid markers, and returns the pairs that share a code.
PairingFunction = Callable[[DataFrame, DataFrame, DataFrame | None], DataFrame]


def pairs_within_codes(
    codes: DataFrame, purchases: DataFrame, marks: DataFrame | None
) -> DataFrame:
    """Pair each supplier with every purchase that has one of its codes."""
    return tiled_join(codes, purchases, "reg_code", "supplier", "purchase", marks)


class CandidateGenerator:
    """Generates candidates from stored or staged training and test bids.

    Both inputs need ``supplier``, ``purchase``, ``reg_code`` and the purchase features. Methods
    that take ``suppliers`` (one row per supplier) filter to those suppliers and copy their columns
    to the result.
    """

    def __init__(self, train: DataFrame, test: DataFrame):
        columns = [*CANDIDATE_KEY, "reg_code", *PURCHASE_FEATURES]
        self.bids = train.selectExpr(*columns, "false AS held_out").union(
            test.selectExpr(*columns, "true AS held_out")
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """One row per purchase, with its features and flags for the splits it appears in."""
        return stage(
            self.bids.groupBy("purchase", "reg_code").agg(
                *(expr(f"first({name}) AS {name}") for name in PURCHASE_FEATURES),
                expr("bool_or(NOT held_out) AS in_train"),
                expr("bool_or(held_out) AS in_test"),
            )
        )

    @cached_property
    def codes(self) -> DataFrame:
        """The distinct ``(supplier, reg_code)`` pairs in the training bids."""
        return stage(
            self.bids.filter("NOT held_out").select("supplier", "reg_code").distinct()
        )

    def train_candidates(
        self,
        suppliers: DataFrame | None = None,
        pair_fn: PairingFunction = pairs_within_codes,
    ) -> DataFrame:
        """Return training purchases in each supplier's codes, except those it has a test bid on.

        ``target`` is 1 if the supplier bid, whether it won or lost.
        """
        purchases = self.purchases.filter("in_train")
        pairs = pair_fn(
            self.codes_of(suppliers), purchases, _marks(self.bids_of(suppliers))
        )
        candidates = pairs.filter("mark IS NOT TRUE").selectExpr(
            "*", "int(mark IS FALSE) AS target"
        )
        return candidates.drop("reg_code", "in_train", "in_test", "mark")

    def test_candidates(
        self,
        suppliers: DataFrame | None = None,
        pair_fn: PairingFunction = pairs_within_codes,
        purchases: DataFrame | None = None,
    ) -> DataFrame:
        """Return test purchases in each supplier's codes, excluding its training candidates.

        A supplier whose codes match no test purchase gets all of them, flagged as ``fallback``.
        ``purchases``, if given, is ``self.purchases`` plus any columns that ``pair_fn`` needs.
        """
        codes = self.codes_of(suppliers)
        purchases = (self.purchases if purchases is None else purchases).filter(
            "in_test"
        )
        test_bids = self.bids_of(suppliers).filter("held_out")
        test_codes = purchases.selectExpr("reg_code", "true AS offered").distinct()
        fallback_suppliers = stage(
            skew_aware_join(codes, test_codes, ["reg_code"])
            .groupBy(*codes.drop("reg_code").columns)
            .agg(expr("count(offered) AS offers"))
            .filter("offers = 0")
            .drop("offers")
        )
        if not fallback_suppliers.isEmpty():
            fallback_bids = skew_aware_join(
                test_bids,
                fallback_suppliers.select("supplier"),
                ["supplier"],
                "left_semi",
            )
            any_code = lit(ANY_CODE)
            codes = codes.unionByName(
                fallback_suppliers.withColumn("reg_code", any_code)
            )
            purchases = purchases.unionByName(
                purchases.withColumn("reg_code", any_code)
            )
            test_bids = test_bids.unionByName(
                fallback_bids.withColumn("reg_code", any_code)
            )
        pairs = pair_fn(codes, purchases, _marks(test_bids)).selectExpr(
            "*", "int(mark IS TRUE) AS target", f"reg_code = '{ANY_CODE}' AS fallback"
        )
        candidates = pairs.filter("fallback OR mark OR NOT in_train")
        return candidates.drop("reg_code", "in_train", "in_test", "mark")

    def sizes(self, suppliers: DataFrame | None = None) -> DataFrame:
        """Count each supplier's candidates from per-code aggregates, without generating them.

        ``n_positives`` of its ``n_train`` training candidates are its own bids. ``reachable`` of
        its ``test_bids`` are among its ``n_test`` test candidates.
        """
        purchase_counts = self.purchases.groupBy("reg_code").agg(
            expr("count_if(in_train) AS trained"),
            expr("count_if(in_test) AS tested"),
            expr("count_if(NOT in_train) AS only_tested"),
        )
        test_purchases = self.purchases.filter("in_test").select("purchase", "in_train")
        bids = self.bids_of(suppliers)
        test_bids = skew_aware_join(
            bids.filter("held_out"), test_purchases, ["purchase"]
        )
        bid_counts = (
            test_bids.unionByName(bids.filter("NOT held_out"), allowMissingColumns=True)
            .groupBy("supplier", "reg_code")
            .agg(
                expr("count_if(NOT held_out) AS own_train"),
                expr("count_if(held_out) AS own_test"),
                expr("count_if(in_train) AS own_shared"),
            )
        )
        code_filter = "FILTER (WHERE own_train > 0)"
        totals = (
            skew_aware_join(bid_counts, purchase_counts, ["reg_code"])
            .groupBy("supplier")
            .agg(
                expr(f"count(*) {code_filter} AS n_codes"),
                expr(f"nvl(sum(trained - own_shared) {code_filter}, 0) AS n_train"),
                expr("sum(own_train) AS n_positives"),
                expr(f"sum(only_tested + own_shared) {code_filter} AS n_test"),
                expr("sum(own_test) AS test_bids"),
                expr(f"sum(own_test) {code_filter} AS reachable"),
                expr(f"sum(tested) {code_filter} > 0 AS matched"),
            )
        )
        test_purchase_count = self.purchases.selectExpr("count_if(in_test)").scalar()
        matched = col("matched")
        return totals.withColumns(
            {
                "n_test": when(matched, col("n_test")).otherwise(test_purchase_count),
                "reachable": expr("IF(matched, reachable, test_bids)"),
            }
        ).drop("matched")

    def coverage(self) -> DataFrame:
        """Return candidate counts and ``coverage``, the upper bound on recommender recall."""
        return self.sizes().selectExpr(
            "* EXCEPT (n_positives)", "try_divide(reachable, test_bids) AS coverage"
        )

    def folded_candidates(
        self,
        suppliers: DataFrame,
        n_folds: int,
        seed: int,
        pair_fn: PairingFunction = pairs_within_codes,
        partition_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return training candidates with a ``fold``, stratified by supplier and target.

        ``suppliers`` must include ``n_train`` and ``n_positives`` from ``sizes``. ``weight`` is a
        balanced class weight that averages 1 per supplier. If ``pair_fn`` partitions by columns
        of ``suppliers``, pass them as ``partition_cols`` to avoid a shuffle.
        """
        strata = suppliers.selectExpr(
            *partition_cols,
            "supplier",
            "stack(2, 0, n_train - n_positives, 1, n_positives) AS (target, count)",
        )
        candidates = self.train_candidates(suppliers, pair_fn)
        strata_cols = [*partition_cols, "supplier", "target"]
        with_folds = assign_stratified_folds(
            candidates, strata_cols, CANDIDATE_KEY, n_folds, seed, strata
        )
        class_size = "IF(target = 1, n_positives, n_train - n_positives)"
        n_classes = "IF(n_positives < n_train, 2, 1)"
        return with_folds.selectExpr(
            "*", f"n_train / ({n_classes} * {class_size}) AS weight"
        )

    def with_main_code(self, suppliers: DataFrame) -> DataFrame:
        """Add ``main_code``, the supplier's code with the most training purchases."""
        purchase_counts = self.purchases.filter("in_train").groupBy("reg_code").count()
        codes = skew_aware_join(self.codes_of(suppliers), purchase_counts, ["reg_code"])
        main_code = expr("max_by(reg_code, struct(count, reg_code)) AS main_code")
        return codes.groupBy(*suppliers.columns).agg(main_code)

    def bids_of(self, suppliers: DataFrame | None) -> DataFrame:
        """Return the training and test bids of the given suppliers, or of all if ``None``."""
        if suppliers is None:
            return self.bids
        return skew_aware_join(
            self.bids, suppliers.select("supplier"), ["supplier"], "left_semi"
        )

    def codes_of(self, suppliers: DataFrame | None) -> DataFrame:
        """Return the codes of the given suppliers, or of all if ``None``."""
        if suppliers is None:
            return self.codes
        return skew_aware_join(self.codes, suppliers, ["supplier"], "inner")


def _marks(bids: DataFrame) -> DataFrame:
    return bids.selectExpr("reg_code", *CANDIDATE_KEY, "held_out AS mark")
