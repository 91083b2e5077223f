"""Score toxicity at the clause level, accounting for target, intent, negation and reported speech.

A lexicon lists potential attack words and their severity, and ``toxic_grammar`` weights each by
its context. "You are an idiot" scores high; "you are not an idiot" and "she called him an idiot"
do not. ``learn_lexicon`` learns corpus-specific insults, in any language, from labeled rows.
"""

import math
import re
from collections.abc import Callable, Mapping

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bidwright.llm.frames import task_udf, text_or_empty, with_fields
from bidwright.llm.toxic_grammar import (
    FUNCTION_WORDS,
    INSULT,
    VIOLENCE,
    WORD,
    GrammarWeights,
    build_grammar,
)
from bidwright.sources.scratch import scratch_scope, stage

# Maps a word, or a stem followed by "*", to its word class and severity. An attack of severity s
# that is not downweighted by its context scores 1 - exp(-s).
Lexicon = Mapping[str, tuple[str, float]]

SEVERE, MILD = 2.0, 0.7
STEM_LENGTHS = range(4, 9)
# A learned entry is severe if at least this fraction of texts containing it are toxic, else mild.
SEVERE_PRECISION = 0.95

# Abusive words. The mild ones also have harmless senses, and score high only with a target.
_SEED_WORDS = {
    (
        INSULT,
        SEVERE,
    ): """idiot idiots moron morons imbecile imbeciles cretin scum scumbag bastard
        asshole bitch dumbass arschloch dummkopf trottel connard salaud crétin imbécile idiota
        imbécil gilipollas""",
    (
        INSULT,
        MILD,
    ): """stupid dumb pathetic worthless useless disgusting ugly loser losers trash
        garbage clown fool jerk freak pig dumm blöd stupide débile estúpido tonto""",
    (VIOLENCE, MILD): """kill murder stab shoot strangle hurt beat punch burn destroy
        töten umbringen tuer frapper matar golpear""",
}
SEED_LEXICON = {
    word: entry for entry, text in _SEED_WORDS.items() for word in text.split()
}

# A clause ends at sentence punctuation or a newline, except inside a short quotation.
_CLAUSE = re.compile(r'(?:[^.!?;\n"“„«]++|["“„«](?:[^"“”»\n]{0,400}+["“”»])?+)++')
_TOKEN = re.compile(r"""[^\W\d_]++(?:'(?:t|s|re|ll)\b)?|["“”„«»]""")


def score_toxicity(
    docs: DataFrame,
    text_col: str = "text",
    lexicon: Lexicon = SEED_LEXICON,
    weights: GrammarWeights = GrammarWeights(),
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``clauses`` (the start, end and weight of each matched clause).

    The score is ``1 - exp(-total weight)``, or 0 for null or empty text. Offsets are in code
    points, and ``end`` is exclusive. Rows are scored independently with no shuffle, so duplicate
    rows get identical results and only ``text_col`` affects the output.

    Text is never truncated, empty input returns no rows, and existing columns with the same name
    as an output column are overwritten.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(dict(lexicon))
    schema = "score double, clauses array<struct<start: int, end: int, weight: double>>"
    score_udf = task_udf(
        lambda: build_clause_scorer(broadcast_lexicon.value, weights), schema
    )
    return with_fields(docs, score_udf(text_or_empty(text_col)))


def build_clause_scorer(
    lexicon: Lexicon, weights: GrammarWeights
) -> Callable[[str], tuple]:
    """Build a function that returns a text's toxicity score and matched clauses."""
    grammar = build_grammar(weights)
    function_word_entries = {
        word: (word_class, 1.0)
        for word_class, text in FUNCTION_WORDS.items()
        for word in text.split()
    }
    entries = dict(lexicon) | function_word_entries
    automaton = ahocorasick.Automaton()
    for entry in lexicon:
        automaton.add_word(entry.rstrip("*"), True)
    automaton.make_automaton()

    def has_lexicon_match(clause_lower: str) -> bool:
        return bool(lexicon) and any(automaton.iter(clause_lower))

    def classify(word: str) -> tuple[str, float]:
        stem_entries = (entries.get(f"{word[:length]}*") for length in STEM_LENGTHS)
        return entries.get(word) or next(filter(None, stem_entries), (WORD, 1.0))

    def score(text: str) -> tuple[float, list]:
        matched_clauses = []
        for clause in _CLAUSE.finditer(text):
            clause_lower = clause[0].lower()
            if has_lexicon_match(clause_lower):
                weight = grammar.weigh(
                    map(classify, _TOKEN.findall(clause_lower.replace("’", "'")))
                )
                if weight:
                    matched_clauses.append((*clause.span(), weight))
        return (
            1 - math.exp(-sum(weight for *_, weight in matched_clauses)),
            matched_clauses,
        )

    return score


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 200_000,
    min_precision: float = 0.7,
    entries_per_text: int = 3,
) -> Lexicon:
    """Return the seed lexicon extended with words and stems that predict the toxic label (1).

    An entry qualifies if at least ``min_precision`` of the texts containing it are toxic, and the
    association is significant after correcting for vocabulary size. Each toxic text contributes
    only its top ``entries_per_text`` words by log-likelihood ratio, so a heavily duplicated text
    does not add its entire vocabulary as insults.

    At most ``max_examples`` labeled keys are sampled by hash, which bounds the size of both the
    broadcast and the lexicon. Null keys and labels are ignored, and a key with multiple labels
    takes the maximum. Returns the seed lexicon unless both label classes are present.
    """
    valid_labels_df = labels.select(
        col(key_col).alias("key"), (col(label_col) == 1).alias("toxic")
    ).dropna()
    train_labels_df = valid_labels_df.groupBy("key").agg(F.max("toxic").alias("toxic"))
    words = array_distinct(
        regexp_extract_all(lower(text_or_empty(text_col)), lit(r"\p{L}+"), 0)
    )

    def explode_labeled_words(labels_df: DataFrame) -> DataFrame:
        joined_df = docs.select(col(key_col).alias("key"), text_col).join(
            broadcast(labels_df), "key"
        )
        return joined_df.select("key", "toxic", explode(words).alias("word"))

    with scratch_scope(docs.sparkSession):
        train_labels_df = stage(
            train_labels_df.orderBy(xxhash64("key"), "key").limit(max_examples)
        )
        count_exprs = count_if("toxic").alias("n_toxic"), count("*").alias("n")
        vocabulary_df = stage(
            explode_labeled_words(train_labels_df).groupBy("word").agg(*count_exprs)
        )
        candidates_df = stage(_best_entry_per_word(vocabulary_df, min_precision))
        toxic_matches_df = explode_labeled_words(train_labels_df.filter("toxic")).join(
            candidates_df, "word"
        )
        ranked_entries = sort_array(collect_list("best"), asc=False)
        top_entries_df = toxic_matches_df.groupBy("key").agg(
            F.slice(ranked_entries, 1, entries_per_text).alias("top")
        )
        learned_entries = (
            top_entries_df.select(inline("top")).select("entry", "precision").distinct()
        )
        learned_entries = learned_entries.collect()

    lexicon = dict(SEED_LEXICON)
    for entry, precision in learned_entries:
        severity = SEVERE if precision >= SEVERE_PRECISION else MILD
        matching_seed_words = [
            w for w in SEED_LEXICON if entry.endswith("*") and w.startswith(entry[:-1])
        ]
        for word in (entry, *matching_seed_words):
            word_class, prev_severity = lexicon.get(word, (INSULT, 0.0))
            lexicon[word] = (word_class, max(prev_severity, severity))
    return lexicon


def _best_entry_per_word(vocabulary_df: DataFrame, min_precision: float) -> DataFrame:
    """Return each word's top qualifying entry (itself or a stem) by log-likelihood ratio.

    Words with no qualifying entry are omitted.
    """
    n_words, n_toxic, n = vocabulary_df.agg(
        count("*"), F.sum("n_toxic"), F.sum("n")
    ).first()
    base_rate = ((n_toxic or 0) + 1) / ((n or 0) + 2)
    word = col("word")
    stems = [
        when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))
        for length in STEM_LENGTHS
    ]
    word_entries_df = vocabulary_df.withColumn(
        "entry", explode(array_compact(array(word, *stems)))
    )
    entry_counts_df = word_entries_df.groupBy("entry").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n")
    )

    precision = col("n_toxic") / col("n")
    log_likelihood_ratio = col("n") * (
        _log_likelihood_term(precision, base_rate)
        + _log_likelihood_term(1 - precision, 1 - base_rate)
    )
    is_significant = (precision > base_rate) & (
        log_likelihood_ratio > math.log(n_words + 2)
    )
    # Break ties in favor of the most specific entry: the whole word, then the longest stem.
    ranking_key = struct(
        log_likelihood_ratio.alias("support"),
        (~col("entry").endswith("*")).alias("is_whole"),
        F.length("entry").alias("length"),
        "entry",
        precision.alias("precision"),
    )
    qualified_df = entry_counts_df.filter(is_significant & (precision >= min_precision))
    toxic_word_entries_df = word_entries_df.filter("n_toxic > 0").select(
        "word", "entry"
    )
    return (
        toxic_word_entries_df.join(qualified_df, "entry")
        .groupBy("word")
        .agg(F.max(ranking_key).alias("best"))
    )


def _log_likelihood_term(observed: Column, expected: float) -> Column:
    return coalesce(observed * log(observed / expected), lit(0.0))
