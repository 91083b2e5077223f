"""Feature engineering for bids.

Group-level features (per purchase, supplier, or supplier and customer) are aggregated first and
then joined back. A window function would be more concise, but would put all rows of the largest
supplier or purchase in one task. Inputs are read several times and should be staged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from bidwright.functions.parsing import finite_or_null, parse_date
from bidwright.operators.running import (
    count_preceding,
    with_running_aggregates,
    sum_preceding,
)
from bidwright.operators.skew import skew_aware_join
from bidwright.sources.schemas import Schema
from bidwright.sources.scratch import stage

FEATURE_SCHEMA: Schema = {
    "purchase": "bigint",
    "supplier": "bigint",
    "is_winner": "int",
    "forsmallbiz": "int",
    "price": "double",
    "customer": "bigint",
    "month": "int",
    "reg_code": "string",
    "purchase_size": "bigint",
    "flag_won": "int",
    "n_unique_okpd2": "bigint",
}
SUPPLIER_CUSTOMER_KEY = ["supplier", "customer"]

# Chronological sort key for a supplier's bids: publish date (nulls last), then purchase.
BID_ORDER = "struct(publish_date IS NULL AS undated, publish_date, purchase)"

SKETCH_LOG_SIZE = 14


def with_month_and_code(bids: DataFrame) -> DataFrame:
    """Add ``month`` and ``reg_code``, a composite key of region and product class."""
    return bids.selectExpr(
        "*",
        "month(publish_date) AS month",
        "nvl(string(region_code), 'nan') || '_' || nvl(string(okpd2_code), 'nan') AS reg_code",
    )


def with_purchase_size(bids: DataFrame) -> DataFrame:
    """Add ``purchase_size``, the number of input rows for the same purchase."""
    return skew_aware_join(bids, _compute_purchase_sizes(bids), ["purchase"])


def count_supplier_classes(bids: DataFrame) -> DataFrame:
    """Count each supplier's distinct product classes as ``n_unique_okpd2``."""
    return bids.groupBy("supplier").agg(
        expr("count(DISTINCT okpd2_code) AS n_unique_okpd2")
    )


def pair_history(bids: DataFrame) -> DataFrame:
    """Aggregate the bid history of each supplier and non-null customer.

    ``flag_won`` is 1 if the pair's latest bid was a win other than its first.
    """
    pairs = (
        bids.filter("customer IS NOT NULL")
        .groupBy(*SUPPLIER_CUSTOMER_KEY)
        .agg(
            expr("count(*) AS bids"),
            expr("sum(is_winner) AS wins"),
            expr(f"max(struct({BID_ORDER} AS place, is_winner)) AS last"),
        )
    )
    return pairs.selectExpr(
        *SUPPLIER_CUSTOMER_KEY,
        "bids",
        "wins",
        "last.place.purchase AS last_purchase",
        "int(last.is_winner = 1 AND wins > 1) AS flag_won",
    )


def build_train_features(train: DataFrame, by_purchase: bool = False) -> DataFrame:
    """Build features for the training bids, keeping ``publish_date``.

    ``flag_won`` marks every win after the first with the same customer, so it leaks the target;
    see ``with_point_in_time_features`` for a leakage-free version. With ``by_purchase`` the final
    shuffle is by purchase, so purchase vectors can be joined without another shuffle.
    """
    wins = skew_aware_join(
        train.filter("is_winner = 1"),
        _get_first_wins(train).filter("wins > 1"),
        SUPPLIER_CUSTOMER_KEY,
    )
    repeat_win_expr = "IF(purchase != first_win.purchase, 1, 0) AS flag_won"
    non_wins = train.filter("is_winner IS DISTINCT FROM 1").withColumn(
        "flag_won", lit(0)
    )
    bids = wins.selectExpr(*train.columns, repeat_win_expr).unionByName(non_wins)
    lookups = {
        "purchase": _compute_purchase_sizes(train),
        "supplier": count_supplier_classes(train),
    }
    for join_key in reversed(lookups) if by_purchase else lookups:
        bids = skew_aware_join(bids, lookups[join_key], [join_key])
    return with_month_and_code(bids).selectExpr(*FEATURE_SCHEMA, "publish_date")


@dataclass(frozen=True)
class History:
    """Supplier lookup tables from the training data, used to build features for unseen bids."""

    breadth: DataFrame
    repeat_winners: DataFrame

    @classmethod
    def of(cls, train: DataFrame) -> "History":
        """Build the lookup tables from either cleaned training bids or training features."""
        if "n_unique_okpd2" in train.columns:
            class_counts = train.select("supplier", "n_unique_okpd2").distinct()
        else:
            class_counts = count_supplier_classes(train)
        return cls(
            class_counts,
            pair_history(train)
            .filter("flag_won = 1")
            .select(*SUPPLIER_CUSTOMER_KEY, "flag_won"),
        )

    def staged(self) -> "History":
        """Return a copy with both lookup tables materialized for reuse."""
        return History(stage(self.breadth), stage(self.repeat_winners))

    def attach(self, bids: DataFrame) -> DataFrame:
        """Add ``flag_won`` (0 for unseen pairs) and ``n_unique_okpd2`` (1 for unseen suppliers)."""
        enriched = skew_aware_join(
            skew_aware_join(bids, self.repeat_winners, SUPPLIER_CUSTOMER_KEY),
            self.breadth,
            ["supplier"],
        )
        return enriched.fillna({"flag_won": 0, "n_unique_okpd2": 1})


def build_scoring_features(bids: DataFrame, history: History) -> DataFrame:
    """Add features to test or new bids. No feature depends on the outcomes of these bids."""
    return history.attach(with_purchase_size(with_month_and_code(bids)))


def parse_new_bids(bids: DataFrame) -> DataFrame:
    """Normalize the date and price of bids in the exchange format to match cleaned bids."""
    return bids.withColumns(
        {
            "publish_date": parse_date("min_publish_date"),
            "price": finite_or_null(col("price")),
        }
    ).drop("min_publish_date", "vectorized")


def build_candidate_bid_features(
    pairs: DataFrame, test_bids: DataFrame, history: History
) -> DataFrame:
    """Build features for candidate bids on test purchases.

    ``purchase_size`` counts the supplier exactly once, whether or not it actually bid.
    """
    purchase_cols = [
        "purchase",
        "forsmallbiz",
        "price",
        "customer",
        "month",
        "reg_code",
    ]
    purchases = (
        with_month_and_code(test_bids)
        .groupBy(*purchase_cols)
        .agg(expr("count(*) AS _bids"))
    )
    actual_bids = test_bids.selectExpr("purchase", "supplier", "true AS _placed")
    bids = skew_aware_join(
        skew_aware_join(pairs, purchases, ["purchase"]),
        actual_bids,
        ["purchase", "supplier"],
    )
    size_expr = "_bids + IF(_placed, 0, 1) AS purchase_size"
    return history.attach(bids.selectExpr("* EXCEPT (_bids, _placed)", size_expr))


def with_point_in_time_features(bids: DataFrame) -> DataFrame:
    """Add features computed from each supplier's earlier bids, dropping undated bids.

    ``prior_bids``, ``prior_wins`` and ``prior_classes`` count bids, wins and distinct product
    classes; ``prior_win`` flags an earlier win with the same customer.
    """
    dated_bids = bids.filter("publish_date IS NOT NULL")
    first_in_class = (
        dated_bids.filter("okpd2_code IS NOT NULL")
        .groupBy("supplier", "okpd2_code")
        .agg(expr(f"min({BID_ORDER}).purchase AS debut"))
    )
    flagged = skew_aware_join(
        skew_aware_join(dated_bids, first_in_class, ["supplier", "okpd2_code"]),
        _get_first_wins(dated_bids),
        SUPPLIER_CUSTOMER_KEY,
    )
    flagged = flagged.selectExpr(
        *dated_bids.columns,
        "IF(purchase = debut, 1, 0) AS new_class",
        f"IF(first_win < {BID_ORDER}, 1, 0) AS prior_win",
    )
    aggregates = {
        "prior_bids": count_preceding(),
        "prior_wins": sum_preceding(col("is_winner")),
        "prior_classes": sum_preceding(col("new_class")),
    }
    features = with_running_aggregates(
        stage(flagged), ["supplier"], ["publish_date", "purchase"], aggregates
    )
    return features.drop("new_class")


def category_codes(train: DataFrame) -> DataFrame:
    """Build zero-based category codes for ``supplier`` and ``reg_code``, with bid and win counts."""
    categories = train.selectExpr(
        "is_winner",
        """stack(2, 'supplier', supplier, string(supplier),
                    'reg_code', 0L, reg_code) AS (feature, number, value)""",
    )
    counts = categories.groupBy("feature", "number", "value").agg(
        expr("count(*) AS bids"), expr("sum(is_winner) AS wins")
    )
    encoded = with_running_aggregates(
        stage(counts), ["feature"], ["number", "value"], {"code": count_preceding()}
    )
    return encoded.select("feature", "value", "code", "bids", "wins")


def with_category_codes(bids: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``supplier_code`` and ``reg_code_code`` from ``category_codes``; -1 for unseen values."""
    for feature in ("supplier", "reg_code"):
        lookup = codes.filter(col("feature") == feature).select("value", "code")
        keyed_bids = bids.selectExpr("*", f"string({feature}) AS _value")
        joined = skew_aware_join(keyed_bids, lookup.toDF("_value", "_code"), ["_value"])
        bids = joined.selectExpr(
            "* EXCEPT (_value, _code)", f"nvl(_code, -1) AS {feature}_code"
        )
    return bids


def estimate_supplier_cardinalities(bids: DataFrame) -> DataFrame:
    """Estimate each supplier's distinct classes, regions and customers in one aggregation.

    HyperLogLog sketches store small sets exactly in a few bytes, which suits the many small
    suppliers, and have about 1% error on large sets.
    """
    source_cols = {
        "n_classes": "okpd2_code",
        "n_regions": "region_code",
        "n_customers": "customer",
    }
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_sketch_agg({column}, {SKETCH_LOG_SIZE})) AS {name}"
        )
        for name, column in source_cols.items()
    ]
    return bids.groupBy("supplier").agg(expr("count(*) AS bids"), *estimates)


def expand_vector_column(df: DataFrame, column: str, size: int) -> DataFrame:
    """Replace a vector column with one numeric column per component: ``v0``, ``v1``, etc."""
    components = [f"get({column}, {index}) AS v{index}" for index in range(size)]
    return df.selectExpr(f"* EXCEPT ({column})", *components)


def _compute_purchase_sizes(bids: DataFrame) -> DataFrame:
    return bids.groupBy("purchase").agg(expr("count(*) AS purchase_size"))


def _get_first_wins(bids: DataFrame) -> DataFrame:
    wins = bids.filter("is_winner = 1 AND customer IS NOT NULL")
    return wins.groupBy(*SUPPLIER_CUSTOMER_KEY).agg(
        expr(f"min({BID_ORDER}) AS first_win"), expr("count(*) AS wins")
    )
