"""Statistical randomness tests for tokens, implemented entirely as column expressions.

A token's encoding is the smallest alphabet containing all its characters. The null hypothesis is
that its symbols are independent and uniform over that alphabet. Words, identifiers, paths and
counters violate this and fail at least one test.
"""

import math
import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
# Common encodings of keys, smallest alphabet first.
ALPHABETS = {
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "base32": "234567" + _UPPER,
    "lower_base32": "234567" + _LOWER,
    "base36": _DIGITS + _LOWER,
    "upper_base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": "+/" + _DIGITS + _UPPER + _LOWER,
    "base64url": "-_" + _DIGITS + _UPPER + _LOWER,
}
TESTS = ("p_symbols", "p_classes", "p_runs", "p_serial")

_STEPS_PER_DECADE = 20
_SMALLEST_P = 1e-15


def with_p_values(tokens: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding``, per-test p-values and their Sidak-corrected minimum ``p``.

    The tests are chi-squared uniformity of symbols and of character classes (digits, uppercase and
    other; more powerful on short tokens), runs above and below the alphabet's midpoint, and lag-1
    serial correlation. Tokens with no known encoding are dropped.
    """
    patterns = {
        name: rf"\A[{re.escape(chars)}]{{2,}}\z" for name, chars in ALPHABETS.items()
    }
    encoding = F.coalesce(
        *[F.when(F.col("token").rlike(regex), name) for name, regex in patterns.items()]
    )
    alphabet_map = F.create_map(
        *[F.lit(text) for entry in ALPHABETS.items() for text in entry]
    )
    symbols = F.transform(
        F.split("token", ""), lambda c: F.position(c, F.col("alphabet")) - 1
    )
    z_scores = (
        _symbol_uniformity_score(),
        _class_uniformity_score(),
        _runs_test_score(),
        _serial_correlation_score(),
    )
    return (
        tokens.withColumn("encoding", encoding)
        .filter(F.col("encoding").isNotNull())
        .withColumn("alphabet", alphabet_map[F.col("encoding")])
        .withColumns(
            {"symbols": symbols, "n": F.length("token") / 1, "k": F.length("alphabet")}
        )
        .withColumns(dict(zip(TESTS, z_scores)))
        .withColumns({name: _normal_upper_tail(F.col(name)) for name in TESTS[:2]})
        .withColumns({name: 2 * _normal_upper_tail(F.abs(name)) for name in TESTS[2:]})
        .withColumn("p", 1 - F.pow(1 - F.least(*TESTS), len(TESTS)))
        .select(*tokens.columns, "encoding", *TESTS, "p")
    )


def filter_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Keep the tokens for which the Benjamini-Hochberg procedure does not reject randomness.

    The expected fraction of rejected tokens that are random is at most ``false_discovery_rate``.
    Test power grows with length, so the procedure runs on distinct tokens stratified by encoding
    and log2 length. It ranks a histogram of rounded-up p-values, limited to about 300 rows per
    stratum. ``tokens`` is the output of ``with_p_values`` and is read twice.
    """
    stratum_cols = ["encoding", "length_band"]
    p_value_bin = F.ceil(
        F.log10(F.greatest("p", F.lit(_SMALLEST_P))) * _STEPS_PER_DECADE
    )
    binned = tokens.withColumns(
        {"length_band": F.floor(F.log2(F.length("token"))), "step": p_value_bin}
    )
    window = Window.partitionBy(*stratum_cols)
    rank_fraction = F.sum("tokens").over(window.orderBy("step")) / F.sum("tokens").over(
        window
    )
    is_significant = (
        F.pow(10.0, F.col("step") / _STEPS_PER_DECADE)
        <= false_discovery_rate * rank_fraction
    )
    cutoffs = (
        binned.groupBy(*stratum_cols, "step")
        .agg(F.count_distinct(F.xxhash64("token")).alias("tokens"))
        .withColumn("significant", is_significant)
        .groupBy(*stratum_cols)
        .agg(F.max(F.when(F.col("significant"), F.col("step"))).alias("cutoff"))
    )
    return (
        binned.join(F.broadcast(cutoffs), stratum_cols)
        .filter(F.col("cutoff").isNull() | (F.col("step") > F.col("cutoff")))
        .select(tokens.columns)
    )


def _symbol_uniformity_score() -> Column:
    def add_squared_count(acc: Column, char: Column) -> Column:
        return acc + F.pow(F.col("n") - F.length(F.replace(F.col("token"), char)), 2)

    sum_of_squares = F.aggregate(F.split("alphabet", ""), F.lit(0.0), add_squared_count)
    return _normal_score(
        sum_of_squares * F.col("k") / F.col("n") - F.col("n"), F.col("k") - 1
    )


def _class_uniformity_score() -> Column:
    chi_squared, num_classes = F.lit(0.0), F.lit(0)
    for exclude_pattern in ("[^0-9]", "[^A-Z]", "[0-9A-Z]"):
        observed, class_size = (
            F.length(F.regexp_replace(col, exclude_pattern, ""))
            for col in ("token", "alphabet")
        )
        expected = F.col("n") * class_size / F.col("k")
        chi_squared += F.zeroifnull(
            F.try_divide(F.pow(observed - expected, 2), expected)
        )
        num_classes += F.sign(class_size)
    return _normal_score(chi_squared, num_classes - 1)


def _runs_test_score() -> Column:
    """Return the runs test z-score, assuming independent midpoint crossings with probability 0.5."""
    return _lag_product_score(lambda symbol: F.sign(symbol - (F.col("k") - 1) / 2))


def _serial_correlation_score() -> Column:
    stddev = F.sqrt((F.col("k") * F.col("k") - 1) / 12)
    return _lag_product_score(lambda symbol: (symbol - (F.col("k") - 1) / 2) / stddev)


def _lag_product_score(standardise: Callable[[Column], Column]) -> Column:
    """Return the z-score of the sum of lag-1 products of the standardised symbols."""
    values = F.transform("symbols", standardise)
    num_pairs = F.size("symbols") - 1
    products = F.zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda a, b: a * b
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) / F.sqrt(num_pairs)


def _normal_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty transform."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _normal_upper_tail(z_score: Column) -> Column:
    """Approximate the normal upper tail to within 0.3% (Borjesson and Sundberg, 1979)."""
    density = F.exp(-z_score * z_score / 2) / math.sqrt(2 * math.pi)
    tail = density / (
        0.661 * F.abs(z_score) + 0.339 * F.sqrt(z_score * z_score + 5.510)
    )
    return F.when(z_score >= 0, tail).otherwise(1 - tail)
