"""Credential detection with known patterns and randomness tests, using only Spark expressions.

Each long token is assigned the smallest matching encoding and tested against the null hypothesis
that it is a uniformly random key. Words, names and paths are rejected; the remaining tokens are
reported. The tests gain power with length, so the Benjamini-Hochberg procedure sets a separate
corpus-wide threshold for each encoding and power-of-two length bucket. The scan shuffles only a
histogram of p-values.
"""

import math
import operator
import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    explode,
    floor,
    greatest,
    inline,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from jobweave.llm.expressions import (
    let,
    named_struct,
    replace_spans,
    exclusive_scan,
    span,
    sanitize_text,
)

FALSE_DISCOVERY_RATE = 0.01
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
_TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# (name, pattern, alphabet) per encoding, smallest first. Single-case encodings require both letters
# and digits, so a plain word or number is tested against a larger alphabet that it cannot cover.
_HAS_DIGIT_AND_LETTER = "(?=.*[0-9])(?=.*[A-Za-z])"
_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase
_ENCODINGS = (
    ("hex", _HAS_DIGIT_AND_LETTER + "[0-9a-f]+", string.digits + "abcdef"),
    ("upper hex", _HAS_DIGIT_AND_LETTER + "[0-9A-F]+", string.digits + "ABCDEF"),
    ("base32", _HAS_DIGIT_AND_LETTER + "[2-7A-Z]+", "234567" + string.ascii_uppercase),
    (
        "base36",
        _HAS_DIGIT_AND_LETTER + "[0-9a-z]+",
        string.digits + string.ascii_lowercase,
    ),
    (
        "upper base36",
        _HAS_DIGIT_AND_LETTER + "[0-9A-Z]+",
        string.digits + string.ascii_uppercase,
    ),
    ("base62", "[0-9A-Za-z]+", _ALPHANUMERIC),
    ("base64", ".+", _ALPHANUMERIC + "+/"),
)
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[^0-9A-Z]")

# P-values are rounded up to 2 ** (-level / 4), which bounds the size of their histogram.
_LEVELS_PER_BIT = 4
_MAX_LEVEL = 240


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Add a `secrets` column of spans (`kind`, `start`, `end`, `value_start`).

    Spans are sorted by start, then by the order of their kind in KINDS:

    - assign: a keyword such as "password" and its assigned value of six or more characters,
      which begins at `value_start`;
    - access: an access key id of 20 or more characters;
    - hex: 24 or more lowercase hexadecimal digits;
    - random: a token of 20 or more characters that passes the randomness tests. The expected
      fraction of rejected tokens that are truly random is at most `false_discovery_rate`.

    Spans of the same kind never overlap; spans of different kinds may. Offsets are zero-based,
    end-exclusive and in code points. Null or empty text has no spans, and results for long text
    are not truncated. All rows are preserved, including duplicates. Only an existing `secrets`
    column is overwritten. `docs` is read twice.
    """
    text = sanitize_text(text_column)
    thresholds = compute_rejection_thresholds(docs, text_column, false_discovery_rate)
    return docs.withColumn(
        "secrets", let(text, lambda t: _find_secret_spans(t, thresholds))
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    replacement: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Redact the values detected by `find_secrets`, leaving other text and nulls unchanged."""
    thresholds = compute_rejection_thresholds(docs, text_column, false_discovery_rate)

    def redact(text: Column) -> Column:
        spans = transform(
            _find_secret_spans(text, thresholds),
            lambda s: span(s["value_start"], s["end"]),
        )
        return replace_spans(text, spans, replacement)

    is_not_null = col(text_column).isNotNull()
    return docs.withColumn(
        text_column, when(is_not_null, let(sanitize_text(text_column), redact))
    )


def compute_rejection_thresholds(
    docs: DataFrame, text_column: str, fdr: float
) -> dict[str, int]:
    """Return the minimum level at which Benjamini-Hochberg rejects randomness in each stratum."""
    tokens = docs.select(
        explode(_extract_matches(sanitize_text(text_column), _TOKEN)).alias("token")
    )
    histogram = tokens.select(inline(array(assess_randomness(col("token")))))
    histogram = histogram.groupBy("stratum", "level").count()
    window = Window.partitionBy("stratum")
    rank = F.sum("count").over(window.orderBy(desc("level")))
    p_value = F.pow(2.0, -col("level") / _LEVELS_PER_BIT)
    tested = histogram.withColumn(
        "met", p_value <= fdr * rank / F.sum("count").over(window)
    )
    return dict(tested.filter("met").groupBy("stratum").agg(F.min("level")).collect())


def assess_randomness(token: Column) -> Column:
    """Return a token's `stratum` (encoding and length bucket) and combined p-value `level`."""

    def assess(encoding: Column) -> Column:
        p_values = randomness_p_values(
            translate(token, "-_", "+/"), encoding["alphabet"]
        )
        # The Bonferroni correction is valid under any dependence between the tests.
        combined = let(p_values, lambda p: least(array_min(p) * size(p), lit(1.0)))
        bits = -log2(greatest(combined, lit(2.0 ** (-_MAX_LEVEL / _LEVELS_PER_BIT))))
        return struct(
            concat_ws("/", encoding["name"], floor(log2(length(token)))).alias(
                "stratum"
            ),
            floor(bits * _LEVELS_PER_BIT).alias("level"),
        )

    matching_encodings = (
        when(
            token.rlike(f"^{pattern}$"),
            named_struct(name=lit(name), alphabet=lit(alphabet)),
        )
        for name, pattern, alphabet in _ENCODINGS
    )
    return let(coalesce(*matching_encodings), assess)


def randomness_p_values(token: Column, alphabet: Column) -> Column:
    """Return p-values for symbol and character class uniformity, runs and serial correlation."""
    alphabet_size = length(alphabet).cast("double")

    def run_tests(text: Column) -> Column:
        centred = transform(
            split(text, ""), lambda c: instr(alphabet, c) - (alphabet_size + 1) / 2
        )
        uniformity = array(
            _symbol_uniformity_p_value(text, alphabet),
            _class_uniformity_p_value(text, alphabet),
        )
        products = let(centred, _neighbour_products)
        independence = let(
            products,
            lambda p: array(
                _runs_p_value(p), _serial_correlation_p_value(p, alphabet_size)
            ),
        )
        return concat(uniformity, independence)

    return let(token, run_tests)


def _find_secret_spans(text: Column, thresholds: Mapping[str, int]) -> Column:
    threshold_map = create_map(
        *(lit(item) for entry in sorted(thresholds.items()) for item in entry)
    )
    threshold_map = threshold_map.cast("map<string, long>")

    def is_random(match: Column) -> Column:
        is_below_threshold = let(
            assess_randomness(match["value"]),
            lambda result: result["level"]
            < try_element_at(threshold_map, result["stratum"]),
        )
        return coalesce(is_below_threshold, lit(True))

    assignments = _find_match_spans(text, "assign", _ASSIGNMENT, value_group=2)
    matches = concat(
        F.filter(
            assignments,
            lambda match: length(match["value"]) >= _MIN_ASSIGNED_VALUE_LENGTH,
        ),
        _find_match_spans(text, "access", _ACCESS_KEY),
        _find_match_spans(text, "hex", _HEX),
        F.filter(_find_match_spans(text, "random", _TOKEN), is_random),
    )
    return transform(
        sort_array(matches),
        lambda match: named_struct(
            kind=lit(list(KINDS))[match["kind"]],
            start=match["start"],
            end=match["end"],
            value_start=match["end"] - length(match["value"]),
        ),
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, value_group: int = 0
) -> Column:
    """Return all regex matches, with offsets computed from cumulative match and gap lengths."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = let(
            strides,
            lambda s: zip_with(exclusive_scan(s, operator.add), s, lambda a, b: a + b),
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: named_struct(
                start=end - length(match),
                kind=lit(KINDS.index(kind)),
                end=end,
                value=(
                    regexp_extract(match, pattern, value_group)
                    if value_group
                    else match
                ),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(_extract_matches(text, pattern), add_offsets)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    expected = length(token) / length(alphabet)

    def add_symbol_term(acc: Column, symbol: Column) -> Column:
        observed = length(token) - length(replace(token, symbol))
        return acc + (observed - expected) ** 2 / expected

    statistic = aggregate(split(alphabet, ""), lit(0.0), add_symbol_term)
    return _chi_squared_tail(statistic, length(alphabet) - 1)


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for counts pooled by character class.

    Pooling retains power when most symbols have an expected count below one.
    """
    terms, class_indicators = [], []
    for pattern in map(lit, _CHARACTER_CLASSES):
        expected = regexp_count(alphabet, pattern) / length(alphabet) * length(token)
        residual = regexp_count(token, pattern) - expected
        terms.append(coalesce(try_divide(residual**2, expected), lit(0.0)))
        class_indicators.append((expected > 0).cast("int"))
    statistic = reduce(operator.add, terms)
    return let(
        reduce(operator.add, class_indicators) - 1,
        lambda dof: _chi_squared_tail(statistic, dof),
    )


def _neighbour_products(values: Column) -> Column:
    num_pairs = size(values) - 1
    return zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda a, b: a * b
    )


def _runs_p_value(products: Column) -> Column:
    """Return the runs test p-value for symbols in the lower and upper halves of the alphabet.

    Under the null hypothesis, each step ends a run with probability 0.5.
    """
    sign_changes = size(F.filter(products, lambda product: product < 0))
    return 2 * _normal_tail_probability(
        F.abs(2 * sign_changes - size(products)) / sqrt(size(products))
    )


def _serial_correlation_p_value(products: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size**2 - 1) / 12
    total = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return 2 * _normal_tail_probability(F.abs(total) / variance / sqrt(size(products)))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail using the Wilson-Hilferty cube-root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail_probability(
        (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)
    )


def _normal_tail_probability(z_score: Column) -> Column:
    """Approximate the normal upper tail (Borjesson-Sundberg), to within 0.3% for any z-score."""

    def approximate_tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_probability = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    return let(z_score, approximate_tail)
