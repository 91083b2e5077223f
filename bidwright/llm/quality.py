"""Score text quality using weak supervision.

Each rule is a labeling function that checks one signal and votes good, votes bad or abstains.
``label_model`` estimates each rule's accuracy from the corpus, and documents are filtered on their
posterior probability of being good rather than on any single heuristic. This retains text that
only lacks periods or has long words, which a filter requiring every rule to pass would drop.
"""

import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from bidwright.llm.frames import (
    safe_divide,
    task_udf,
    text_or_empty,
    unused_name,
    with_fields,
)
from bidwright.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from bidwright.sources.scratch import stage

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in eight-word windows that the text holds more than once",
    "n_lines": "lines with a word",
    "n_finished_lines": "lines that end like a sentence",
    "n_plain_words": "words of nothing but letters and ordinary punctuation",
    "n_letters": "ASCII letters and all code points beyond ASCII",
    "n_capitals": "the letters A to Z",
    "n_exclamations": "exclamation marks",
    "n_stutters": "words that equal the word before",
    "n_top_word": "occurrences of the most frequent word",
}

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
_NON_ASCII_AS_LETTERS = bytes(range(0x80)) + b"a" * 0x80
_PUNCTUATION = b".,;:?'\"()-"
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.?"”»。')


@dataclass(frozen=True)
class Rule:
    """A labeling function on the ratio of two signals: good within one range, bad outside a wider one."""

    name: str
    part: str
    whole: str
    tolerated: tuple[float, float]
    good: tuple[float, float] | None = None

    def vote(self, signals: Column) -> Column:
        """Return the vote, abstaining between the ranges and on texts too short for reliable ratios."""
        ratio = safe_divide(signals[self.part], signals[self.whole])
        return (
            when(signals["n_words"] < MIN_WORDS, ABSTAIN)
            .when(~ratio.between(*self.tolerated), BAD)
            .when(ratio.between(*self.good) if self.good else lit(False), GOOD)
            .otherwise(ABSTAIN)
        )


# Rules that detect a single defect never vote good, since its absence says little about other defects.
DEFAULT_RULES = (
    Rule("symbols", "n_symbols", "n_words", tolerated=(0, 0.1)),
    Rule("shouting", "n_capitals", "n_letters", tolerated=(0, 0.3)),
    Rule("exclamations", "n_exclamations", "n_words", tolerated=(0, 0.2)),
    Rule("stuttering", "n_stutters", "n_words", tolerated=(0, 0.15)),
    Rule("repeated_passages", "n_repeat_words", "n_words", tolerated=(0, 0.2)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", tolerated=(0, 0.3)),
    Rule("one_word_dominates", "n_top_word", "n_words", tolerated=(0, 0.25)),
    Rule("word_length", "word_chars", "n_words", tolerated=(3, 10)),
    Rule("sentences", "n_finished_lines", "n_lines", tolerated=(0.1, 1)),
    Rule("letters", "n_letters", "word_chars", tolerated=(0.8, 1), good=(0.9, 1)),
    Rule(
        "plain_words", "n_plain_words", "n_words", tolerated=(0.65, 1), good=(0.85, 1)
    ),
)


def measure(text: bytes) -> tuple[int, ...]:
    """Compute the quality signals for one UTF-8 text, in ``SIGNALS`` order."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    return (
        len(words),
        len(text) - count_bytes(string.whitespace.encode() + _CONTINUATION_BYTES),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_ngrams(words),
        len(lines),
        sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
        sum(
            map(
                bytes.isalpha,
                text.translate(_NON_ASCII_AS_LETTERS, _PUNCTUATION).split(),
            )
        ),
        count_bytes(_LETTER_BYTES),
        count_bytes(string.ascii_uppercase.encode()),
        text.count(b"!"),
        sum(map(operator.eq, words, words[1:])),
        max(Counter(words).values(), default=0),
    )


def quality_signals(text: str = "text") -> Column:
    """Return a struct of ``SIGNALS`` for a text column. All fields are 0 for null or empty text."""
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    return task_udf(lambda: measure, schema)(text_or_empty(text).cast("binary"))


def score_quality(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``key``, the ``SIGNALS``, ``quality``, ``base_failed`` and ``kept`` for each input row.

    ``quality`` is the posterior probability of being good. ``base_failed`` flags texts that are
    always rejected: those under 20 words (including null and empty texts) and those with over 30%
    of their words in repeated n-grams. Duplicate rows and rows with null keys are scored like any
    other row. The text is read once and never shuffled.

    Texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    signals_col = unused_name("signals")
    signals_df = stage(docs.select(key, quality_signals(text).alias(signals_col)))
    model = fit_quality_model(signals_df, col(signals_col), rules)
    prediction = _classify_quality(col(signals_col), model, rules, min_probability)
    return with_fields(with_fields(signals_df, col(signals_col)), prediction).drop(
        signals_col
    )


def filter_by_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the input rows that ``score_quality`` marks as ``kept``, unchanged.

    Signals are computed twice, once to fit and once to filter, to avoid shuffling the corpus for a join.
    """
    signals_col = unused_name("signals")
    signals_df = docs.withColumn(signals_col, quality_signals(text))
    model = fit_quality_model(signals_df, col(signals_col), rules)
    return signals_df.filter(
        _classify_quality(col(signals_col), model, rules, min_probability)["kept"]
    ).drop(signals_col)


def fit_quality_model(
    df: DataFrame, signals: Column, rules: Sequence[Rule] = DEFAULT_RULES
) -> LabelModel:
    """Learn the rules' accuracies from the ``quality_signals`` of all rows."""
    return fit_label_model(df, _apply_rules(signals, rules))


def _apply_rules(signals: Column, rules: Sequence[Rule]) -> dict[str, Column]:
    return {rule.name: rule.vote(signals) for rule in rules}


def _classify_quality(
    signals: Column, model: LabelModel, rules: Sequence[Rule], min_probability: float
) -> Column:
    n_words = signals["n_words"]
    n_repeated = signals["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    quality = model.posterior(_apply_rules(signals, rules))
    should_keep = ~base_failed & (quality >= min_probability)
    return struct(
        quality.alias("quality"),
        base_failed.alias("base_failed"),
        should_keep.alias("kept"),
    )


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    n_repeated = 0
    end = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            n_repeated += start + REPEAT_WINDOW - max(start, end)
            end = start + REPEAT_WINDOW
    return n_repeated
