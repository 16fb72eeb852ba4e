"""Test whether tokens could have been drawn at random from the alphabet of their encoding."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    cbrt,
    col,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    least,
    length,
    lit,
    log10,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from pixelweir.llm.expressions import let, total

# Common alphabets for encoding keys, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
}
_CHARACTER_CLASSES = [digits, ascii_uppercase, ascii_lowercase, "+/"]

# P-values are rounded up into log-scale buckets (levels), so a corpus aggregates to a small table.
_LEVELS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet that contains every character of the token.

    Single-case alphabets apply only to tokens that mix digits and letters. Otherwise plain words
    and numbers would be tested against an alphabet that makes them look more random.
    """
    encoding = when(token.rlike(r"\A(?:[0-9]+|[A-Za-z]+)\z"), "base62")
    for name, alphabet in ALPHABETS.items():
        encoding = encoding.when(token.rlike(rf"\A[{alphabet}]+\z"), name)
    return encoding.otherwise("base64")


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the p-value for the null hypothesis that the token is random in the given encoding.

    Combines four tests with the Bonferroni correction, which is valid under arbitrary dependence:
    chi-squared uniformity over symbols and over character classes, a runs test on character
    classes, and the serial correlation of adjacent symbols.
    """
    profiles = create_map(
        *(
            part
            for name, symbols in ALPHABETS.items()
            for part in (lit(name), _alphabet_profile(symbols))
        )
    )
    tests = (
        _symbol_uniformity_test,
        _class_uniformity_test,
        _class_runs_test,
        _serial_correlation_test,
    )

    def combine_tests(text: Column, profile: Column) -> Column:
        return least(lit(1.0), *(len(tests) * test(text, profile) for test in tests))

    normalised = translate(token, "-_", "+/")
    return let(
        normalised,
        lambda text: let(
            profiles[encoding], lambda profile: combine_tests(text, profile)
        ),
    )


def level(p_value: Column) -> Column:
    """Bucket a p-value on a log scale, where a higher level means a smaller p-value."""
    return floor(
        -_LEVELS_PER_DECADE * log10(greatest(p_value, lit(_MIN_P_VALUE)))
    ).cast("int")


def compute_rejection_levels(
    test_results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the lowest ``level`` that the Benjamini-Hochberg procedure rejects in each ``stratum``.

    Every row is counted, but only the aggregated counts per stratum and level are sorted. Strata
    with no rejections are omitted.
    """
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("level")))
    critical_value = false_discovery_rate * rank / F.sum("count").over(stratum_window)
    counts = (
        test_results.groupBy("stratum", "level")
        .count()
        .withColumn("allowed", critical_value)
    )
    significant = counts.filter(
        F.pow(10, -col("level") / _LEVELS_PER_DECADE) <= col("allowed")
    )
    return significant.groupBy("stratum").agg(F.min("level").alias("level"))


def _alphabet_profile(alphabet: str) -> Column:
    class_probs = [
        len(set(chars) & set(alphabet)) / len(alphabet) for chars in _CHARACTER_CLASSES
    ]
    return struct(lit(alphabet).alias("alphabet"), lit(class_probs).alias("shares"))


def _symbol_uniformity_test(token: Column, profile: Column) -> Column:
    n = length(token)
    n_symbols = length(profile["alphabet"])
    squared_counts = transform(
        split(profile["alphabet"], ""),
        lambda symbol: F.pow(n - length(replace(token, symbol)), 2),
    )
    return _chi_squared_tail(
        total(squared_counts, "double") * n_symbols / n - n, n_symbols - 1
    )


def _class_uniformity_test(token: Column, profile: Column) -> Column:
    n = length(token)
    counts = array(
        *(regexp_count(token, lit(f"[{chars}]")) for chars in _CHARACTER_CLASSES)
    )
    terms = zip_with(
        counts,
        profile["shares"],
        lambda count, prob: try_divide(F.pow(count, 2), n * prob),
    )
    return let(
        array_compact(terms),
        lambda valid_terms: _chi_squared_tail(
            total(valid_terms, "double") - n, size(valid_terms) - 1
        ),
    )


def _class_runs_test(token: Column, profile: Column) -> Column:
    n_pairs = length(token) - 1
    n_transitions = (
        regexp_count(
            token, lit("|".join(f"[{chars}]+" for chars in _CHARACTER_CLASSES))
        )
        - 1
    )
    p_same_pair = total(
        transform(profile["shares"], lambda prob: F.pow(prob, 2)), "double"
    )
    p_same_triple = total(
        transform(profile["shares"], lambda prob: F.pow(prob, 3)), "double"
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + (
        p_same_triple - p_same_pair**2
    ) * 2 * (n_pairs - 1)
    return 2 * _normal_tail(
        (F.abs(n_transitions - n_pairs * (1 - p_same_pair)) - 0.5) / sqrt(variance)
    )


def _serial_correlation_test(token: Column, profile: Column) -> Column:
    n_pairs = length(token) - 1
    n_symbols = length(profile["alphabet"])
    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, profile["alphabet"]) - (n_symbols + 1) / 2,
    )
    products = let(
        centred,
        lambda values: zip_with(
            F.slice(values, 1, n_pairs),
            F.slice(values, 2, n_pairs),
            lambda left, right: left * right,
        ),
    )
    variance = (n_symbols * n_symbols - 1) / 12
    return 2 * _normal_tail(
        F.abs(total(products, "double")) / (variance * sqrt(n_pairs))
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty (1931) cube-root transform."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) to within 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def approximate_tail(x: Column) -> Column:
        density = exp(-x * x / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        return when(x >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, approximate_tail)
