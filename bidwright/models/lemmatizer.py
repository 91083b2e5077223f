"""A trained lemmatiser that also handles out-of-vocabulary words.

As in the TnT tagger (Brants, 2000), an unknown word's suffix gives its candidate part-of-speech
(POS) tags, and its neighbours' tags disambiguate them. The suffix also determines the lemmatisation
rule. Suffix rules are learned from the dictionary, and tag transitions from the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, posexplode_outer, when

from bidwright.operators.ranking import first_per_group
from bidwright.operators.skew import skew_aware_join
from bidwright.plans.text import (
    CONTENT_POS_TAGS,
    collect_ordered_lemmas,
    tokenize_purchase_text,
)
from bidwright.sources.scratch import stage

MAX_SUFFIX_LENGTH = 4

# Minimum number of dictionary words that must share a suffix for it to be used.
MIN_SUPPORT = 20

_SUFFIX_LENGTHS_SQL = (
    f"explode(sequence(1, least({MAX_SUFFIX_LENGTH}, length(surface)))) AS letters"
)


@dataclass(frozen=True)
class Lemmatizer:
    """A fitted model of suffix rules and POS tag transitions.

    ``endings`` maps each suffix to its ``guesses``: the probability and most common lemmatisation
    rule for each POS tag. ``transitions`` holds the ``lift`` of each tag bigram, the ratio of its
    observed frequency to the frequency expected by chance.
    """

    endings: DataFrame
    transitions: DataFrame

    @classmethod
    def fit(cls, tokens: DataFrame, word_forms: DataFrame) -> "Lemmatizer":
        """Fit the model on the dictionary and the output of ``tag_known_words``."""
        return cls(
            stage(_learn_suffix_rules(word_forms)), stage(_learn_transitions(tokens))
        )

    def guess(self, tokens: DataFrame) -> DataFrame:
        """Predict ``pos`` and ``lemma`` for each unknown alphabetic token with a known suffix."""
        unknown = tokens.filter(r"pos IS NULL AND surface RLIKE r'\A\p{L}+\z'").drop(
            "pos", "lemma"
        )
        suffixes = (
            unknown.select("surface")
            .distinct()
            .selectExpr("surface", _SUFFIX_LENGTHS_SQL)
        )
        suffixes = suffixes.selectExpr("*", "right(surface, letters) AS ending")
        matches = (
            skew_aware_join(suffixes, self.endings, ["ending"], "inner")
            .groupBy("surface")
            .agg(expr("max_by(guesses, letters) AS guesses"))
        )
        candidates = skew_aware_join(unknown, matches, ["surface"], "inner").selectExpr(
            "*", "inline(guesses)"
        )
        left_transitions = self.transitions.toDF("before", "pos", "left_lift")
        right_transitions = self.transitions.toDF("pos", "after", "right_lift")
        candidates = skew_aware_join(candidates, left_transitions, ["before", "pos"])
        candidates = skew_aware_join(candidates, right_transitions, ["pos", "after"])
        score = expr("chance * nvl(left_lift, 1) * nvl(right_lift, 1)")
        base = "left(surface, greatest(length(surface) - cut, 1)) || added"
        return first_per_group(
            candidates, ["purchase", "place"], [score.desc(), "pos"]
        ).selectExpr(
            "purchase",
            "place",
            "surface",
            "pos",
            f"IF(capital, initcap({base}), {base}) AS lemma",
        )


def tag_known_words(purchases: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Return each token with its position (``place``), dictionary entry and adjacent POS tags.

    A purchase without tokens is preserved as one row with null token columns.
    """
    tokens = purchases.select(
        "purchase", posexplode_outer(tokenize_purchase_text()).alias("place", "surface")
    )
    window = Window.partitionBy("purchase").orderBy("place")
    return tokens.join(word_forms, "surface", "left").withColumns(
        {"before": lag("pos").over(window), "after": lead("pos").over(window)}
    )


def lemmatize_in_context(purchases: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Return each purchase's content lemmas in text order, including out-of-vocabulary words."""
    tokens = stage(tag_known_words(purchases, word_forms))
    predictions = Lemmatizer.fit(tokens, word_forms).guess(tokens)
    tagged = tokens.select(*predictions.columns).union(predictions)
    content_lemma = when(col("pos").isin(*CONTENT_POS_TAGS), col("lemma"))
    return collect_ordered_lemmas(tagged.withColumn("lemma", content_lemma), "purchase")


def _learn_suffix_rules(word_forms: DataFrame) -> DataFrame:
    lengths = "sequence(1, length(surface))"
    common_prefix_len = (
        f"size(filter({lengths}, n -> left(surface, n) = left(base, n))) AS shared"
    )
    rules = (
        word_forms.filter("surface != ''")
        .selectExpr("*", "lower(lemma) AS base")
        .selectExpr("*", common_prefix_len)
        .selectExpr(
            "surface",
            "pos",
            "length(surface) - shared AS cut",
            "substring(base, shared + 1) AS added",
            "lemma != base AS capital",
        )
    )
    rule_counts = (
        rules.selectExpr("*", _SUFFIX_LENGTHS_SQL)
        .filter("letters >= cut")
        .groupBy(
            expr("right(surface, letters) AS ending"), "pos", "cut", "added", "capital"
        )
        .count()
    )
    tag_stats = rule_counts.groupBy("ending", "pos").agg(
        expr("sum(count) AS support"),
        expr("max(struct(count, cut, added, capital)) AS rule"),
    )
    suffix_stats = tag_stats.groupBy("ending").agg(
        expr("sum(support) AS total"),
        expr("collect_list(struct(pos, support, rule)) AS classes"),
    )
    return suffix_stats.filter(f"total >= {MIN_SUPPORT}").selectExpr(
        "ending",
        """transform(classes, c -> struct(c.pos AS pos, c.support / total AS chance,
                     c.rule.cut AS cut, c.rule.added AS added, c.rule.capital AS capital))
           AS guesses""",
    )


def _learn_transitions(tokens: DataFrame) -> DataFrame:
    bigrams = stage(
        tokens.dropna(subset=["before", "pos"]).groupBy("before", "pos").count()
    )
    total = bigrams.selectExpr("sum(count)").scalar()
    prev_total, pos_total = (
        F.sum("count").over(Window.partitionBy(c)) for c in ("before", "pos")
    )
    lift = (col("count") + 1) / (prev_total / total * pos_total + 1)
    return bigrams.select("before", "pos", lift.alias("lift"))
