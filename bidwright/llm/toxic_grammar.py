"""A grammar of abusive clauses, composed from five weighted transducers over word classes.

The insult and threat transducers nondeterministically mark a word in the clause as the attack;
every accepting path marks exactly one. The target, negation and reported-speech transducers then
weight the marked word by its context. A clause's score is the sum over all paths, which equals the
sum of its context-weighted attacks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from bidwright.llm.transducers import Arc, Transducer

WORD, FILLER, QUOTE = "word", "filler", "quote"
INSULT = "insult"
VIOLENCE = "violence"
ATTACK = "attack"
INTENT = "intent"
TARGET = "target"
NEGATOR = "negator"
REPORTER = "reporter"
ALPHABET = (
    WORD,
    FILLER,
    QUOTE,
    INSULT,
    VIOLENCE,
    ATTACK,
    INTENT,
    TARGET,
    NEGATOR,
    REPORTER,
)

# Closed-class words in English, German, French and Spanish. Fillers do not count toward cue scope.
FUNCTION_WORDS = {
    FILLER: """a an the is are am was were be to so such very really just total complete
        ein eine bist seid sind un une es êtes eres una""",
    INTENT: """will i'll we'll gonna going shall should deserve deserves must
        werde werden vais allons voy vamos""",
    TARGET: """you you're your yours yourself yourselves u he she him her he's she's they them
        they're du dich dir euch tu toi vous tú usted ustedes""",
    NEGATOR: """not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't
        ain't nicht kein keine nie niemals pas jamais nunca""",
    REPORTER: """said says called calls wrote writes claimed claims reported quoted alleged shouted
        told sagte nannte schrieb dit traité dijo llamó""",
    QUOTE: '" “ ” „ « »',
}


@dataclass(frozen=True)
class GrammarWeights:
    """Context multipliers that downweight an attack, and the cue scope in words (``reach``)."""

    without_intent: float = 0.3
    without_target: float = 0.4
    negated: float = 0.1
    reported: float = 0.15
    reach: int = 2


def build_grammar(weights: GrammarWeights = GrammarWeights()) -> Transducer:
    """Compose the five transducers into one."""
    transducers = (
        build_insult_transducer(),
        build_threat_transducer(weights),
        build_target_transducer(weights),
        build_negation_transducer(weights),
        build_reported_speech_transducer(weights),
    )
    return reduce(Transducer.compose, transducers)


def build_insult_transducer() -> Transducer:
    """Build a transducer that marks at most one insult as the attack."""

    def transition(is_marked: bool, symbol: str) -> Iterator[Arc]:
        yield Arc(symbol, is_marked)
        if symbol == INSULT and not is_marked:
            yield Arc(ATTACK, True)

    return Transducer.explore(ALPHABET, False, transition)


def build_threat_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that marks a violent word as the attack unless an insult is marked.

    The attack gets full weight only within the scope of a preceding intent word.
    """

    def transition(state: int | str, symbol: str) -> Iterator[Arc]:
        if state == "marked":
            if symbol != ATTACK:
                yield Arc(symbol, state)
        elif symbol == ATTACK:
            yield Arc(symbol, "marked")
        else:
            yield Arc(
                symbol,
                weights.reach if symbol == INTENT else _decrement_scope(state, symbol),
            )
            if symbol == VIOLENCE:
                yield Arc(ATTACK, "marked", 1.0 if state else weights.without_intent)

    return Transducer.explore(
        ALPHABET, 0, transition, lambda state: float(state == "marked")
    )


def build_target_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that downweights an attack with no target in scope on either side."""

    def transition(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
        phase, scope = state
        expected_symbol = ATTACK if phase == "before" else TARGET
        if phase == "aimed" or (symbol == expected_symbol and scope):
            yield Arc(symbol, ("aimed", 0))
        elif phase == "before" and symbol in (ATTACK, TARGET):
            yield Arc(symbol, ("after" if symbol == ATTACK else phase, weights.reach))
        else:
            yield Arc(symbol, (phase, _decrement_scope(scope, symbol)))

    def final_weight(state: tuple[str, int]) -> float:
        return 1.0 if state[0] == "aimed" else weights.without_target

    return Transducer.explore(ALPHABET, ("before", 0), transition, final_weight)


def build_negation_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that downweights attacks in a negator's scope; double negation cancels."""

    def transition(scope: int, symbol: str) -> Iterator[Arc]:
        if symbol == NEGATOR:
            yield Arc(symbol, 0 if scope else weights.reach)
        else:
            weight = weights.negated if scope and symbol == ATTACK else 1.0
            yield Arc(symbol, _decrement_scope(scope, symbol), weight)

    return Transducer.explore(ALPHABET, 0, transition)


def build_reported_speech_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that downweights an attack that is quoted or follows a reporting verb."""

    def transition(speech_mode: str, symbol: str) -> Iterator[Arc]:
        if symbol == QUOTE:
            yield Arc(symbol, "own" if speech_mode == "quoted" else "quoted")
        elif symbol == REPORTER and speech_mode == "own":
            yield Arc(symbol, "reported")
        else:
            weight = (
                weights.reported if speech_mode != "own" and symbol == ATTACK else 1.0
            )
            yield Arc(symbol, speech_mode, weight)

    return Transducer.explore(ALPHABET, "own", transition)


def _decrement_scope(scope: int, symbol: str) -> int:
    return scope if symbol in (FILLER, QUOTE) else max(scope - 1, 0)
