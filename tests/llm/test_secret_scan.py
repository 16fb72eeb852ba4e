"""All keys, tokens and passwords in this module are fake test data and grant no access."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from pixelweir.llm import randomness
from pixelweir.tables import create_small_table
from tests.llm.samples import found

ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]

NON_SECRETS = [
    "internationalisations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "org/wiki/List_of_longest_place_names",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "12345678901234567890123",
    "-" * 40,
]


def reference_spans(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text or "")
        if len(match.group(group)) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in spans]


@pytest.mark.parametrize(
    ("token", "encoding"),
    [
        pytest.param("a1a11a1aa111a11a1a11a1a11aa1111a", "hex", id="few symbols"),
        pytest.param("7290481365" * 4 + "cfaebd" * 4, "hex", id="few runs"),
        pytest.param("0123456789ABCDEF" * 2, "upper_hex", id="correlated neighbours"),
    ],
)
def test_detects_non_random_tokens(spark, token, encoding):
    encoding_col = randomness.detect_encoding(lit(token))
    row = (
        spark.range(1)
        .select(encoding_col, randomness.randomness_p_value(lit(token), encoding_col))
        .first()
    )
    assert row[0] == encoding and row[1] < 0.001


def test_rejection_levels_match_benjamini_hochberg(spark):
    rng = random.Random(1)
    strata = {
        "mixed": [rng.random() ** rng.choice([1, 12]) for _ in range(300)],
        "uniform": [(n + 0.5) / 50 for n in range(50)],
    }
    p_values_df = create_small_table(
        spark,
        [(name, p) for name in strata for p in strata[name]],
        "stratum string, p double",
    ).withColumn("level", randomness.level(col("p")))
    levels = sorted(
        row.level for row in p_values_df.filter("stratum = 'mixed'").collect()
    )[::-1]
    significant = [
        level
        for rank, level in enumerate(levels, 1)
        if 10 ** (-level / 20) <= 0.05 * rank / 300
    ]
    assert found(randomness.compute_rejection_levels(p_values_df, 0.05)) == [
        ("mixed", min(significant))
    ]
