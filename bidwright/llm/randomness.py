"""Statistical tests of whether a token is a uniformly random string in its encoding.

Each test returns a p-value under the null hypothesis that the token is random, so a small value
indicates a non-random token. Tail probabilities use the Wilson-Hilferty and Zelen-Severo
approximations, which require only Spark's built-in math functions.
"""

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    exp,
    greatest,
    length,
    lit,
    log,
    octet_length,
    position,
    regexp_count,
    replace,
    sequence,
    size,
    split,
    sqrt,
    transform,
    when,
)

from bidwright.llm.frames import let, safe_divide

# Ordered from smallest to largest alphabet; the first matching pattern gives a token's encoding.
ENCODINGS = {
    "hex": (digits + "abcdef", "^[0-9a-f]+$"),
    "upper_hex": (digits + "ABCDEF", "^[0-9A-F]+$"),
    "base32": (ascii_uppercase + "234567", "^[A-Z2-7]+$"),
    "base36": (digits + ascii_lowercase, "^[0-9a-z]+$"),
    "upper_base36": (digits + ascii_uppercase, "^[0-9A-Z]+$"),
    "base62": (digits + ascii_uppercase + ascii_lowercase, "^[0-9A-Za-z]+$"),
    "base64": (ascii_uppercase + ascii_lowercase + digits + "+/", "^[0-9A-Za-z+/]+$"),
    "base64url": (
        ascii_uppercase + ascii_lowercase + digits + "-_",
        "^[0-9A-Za-z_-]+$",
    ),
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest encoding in ``ENCODINGS`` matching the token, or null."""
    return coalesce(
        *(when(token.rlike(regex), name) for name, (_, regex) in ENCODINGS.items())
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine the two uniformity tests, runs test and correlation test using Fisher's method."""
    alphabet_expr = coalesce(
        *(when(encoding == name, a) for name, (a, _) in ENCODINGS.items())
    )

    def combined_statistic(alphabet: Column) -> Column:
        def sum_neg_log_p_values(values: Column) -> Column:
            alphabet_size = length(alphabet).cast("double")
            p_values = (
                symbol_uniformity(token, alphabet),
                class_uniformity(token, alphabet),
                runs(values, alphabet_size),
                serial_correlation(values, alphabet_size),
            )
            return -sum(log(greatest(p_value, lit(1e-300))) for p_value in p_values)

        return let(symbol_values(token, alphabet), sum_neg_log_p_values)

    return let(
        let(alphabet_expr, combined_statistic),
        lambda x: exp(-x) * (1 + x + x**2 / 2 + x**3 / 6),
    )


def symbol_values(token: Column, alphabet: Column) -> Column:
    """Map each character of the token to its zero-based index in the alphabet."""
    return transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1)


def symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for a uniform distribution over the alphabet's symbols."""
    n = length(token)
    alphabet_size = length(alphabet)

    def squared_count(symbol: Column) -> Column:
        return (octet_length(token) - octet_length(replace(token, symbol))) ** 2

    return chi_squared_tail(
        _sum_over_values(split(alphabet, ""), squared_count) * alphabet_size / n - n,
        alphabet_size - 1,
    )


def class_uniformity(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared uniformity p-value with symbols pooled by character class.

    Pooling into digits, uppercase, lowercase and punctuation makes the test usable on short tokens.
    """
    statistic, degrees_of_freedom = lit(0.0), lit(-1)
    for char_class in map(lit, _CHARACTER_CLASSES):
        expected = regexp_count(alphabet, char_class) / length(alphabet) * length(token)
        squared_deviation = (regexp_count(token, char_class) - expected) ** 2
        statistic += coalesce(safe_divide(squared_deviation, expected), lit(0.0))
        degrees_of_freedom += (expected > 0).cast("int")
    return let(degrees_of_freedom, lambda dof: chi_squared_tail(statistic, dof))


def runs(values: Column, alphabet_size: Column) -> Column:
    """Return the runs test p-value; random values switch alphabet halves on 50% of steps."""
    n_pairs = size(values) - 1
    n_transitions = _sum_over_adjacent_pairs(
        values,
        lambda a, b: ((a < alphabet_size / 2) != (b < alphabet_size / 2)).cast("int"),
    )
    return 2 * normal_tail(F.abs(n_transitions - n_pairs / 2) / sqrt(n_pairs / 4))


def serial_correlation(values: Column, alphabet_size: Column) -> Column:
    """Return the two-sided p-value for zero lag-1 autocorrelation."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    product_sum = _sum_over_adjacent_pairs(values, lambda a, b: (a - mean) * (b - mean))
    return 2 * normal_tail(F.abs(product_sum) / variance / sqrt(size(values) - 1))


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper-tail probability with ``dof`` degrees of freedom."""
    variance = 2 / (9 * dof)
    return normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def normal_tail(z: Column) -> Column:
    """Approximate the upper-tail probability of the standard normal distribution."""

    def survival_function(z_score: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z_score))
        density = exp(-(z_score**2) / 2) / math.sqrt(2 * math.pi)
        upper_tail = density * t * (0.4361836 + t * (-0.1201676 + t * 0.9372980))
        return F.abs((z_score < 0).cast("double") - upper_tail)

    return let(z, survival_function)


def _sum_over_values(values: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def _sum_over_adjacent_pairs(
    values: Column, term: Callable[[Column, Column], Column]
) -> Column:
    indices = sequence(lit(1), size(values) - 1)
    return _sum_over_values(indices, lambda i: term(values[i - 1], values[i]))
