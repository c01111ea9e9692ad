"""Credential detection and redaction using only built-in Spark functions.

Three regexes match well-known formats. Any other long token is treated as a secret if the
randomness tests cannot distinguish it from a random string.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.llm.documents import texts
from watchlake.llm.randomness import filter_random_tokens, with_p_values
from watchlake.llm.spans import redact
from watchlake.sources.scratch import materialize

_ASSIGNMENT_PREFIX = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
# In order: an assignment to a credential-like name, an access key id, a long hex string, and any
# token long enough to test for randomness.
PATTERNS = {
    "assign": _ASSIGNMENT_PREFIX + r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}={0,2}",
}
KINDS = tuple(PATTERNS)
PATTERN_KINDS = KINDS[:-1]

_MIN_VALUE_LENGTH = 6


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.02) -> DataFrame:
    """Return the spans of all secrets; for assignments, ``secret_start`` is the value's offset.

    Only matches of different kinds can overlap. A ``random`` token must use at least two character
    classes (digits, uppercase, lowercase), pass the randomness tests and not be contained in
    another span. Null or empty text produces no spans.
    """
    matches = materialize(_matches(texts(docs)))
    has_mixed_classes = (
        sum(
            F.col("token").rlike(regex).cast("int")
            for regex in ("[0-9]", "[A-Z]", "[a-z]")
        )
        >= 2
    )
    candidates = matches.filter(
        (F.col("kind") == "random") & ~F.col("covered") & has_mixed_classes
    )
    random_tokens = filter_random_tokens(
        materialize(with_p_values(candidates)), false_discovery_rate
    )
    span_cols = ["doc_id", "kind", "start", "end", "secret_start"]
    return (
        matches.filter(F.col("kind") != "random")
        .select(span_cols)
        .union(random_tokens.select(span_cols))
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace each secret with ``placeholder``, redacting only the value of an assignment."""
    spans = find_secrets(docs).withColumn("start", F.col("secret_start"))
    return redact(docs, spans, placeholder)


def _matches(docs: DataFrame) -> DataFrame:
    """Return all matches, with offsets computed as a running sum of match and gap lengths.

    Only matches are shuffled. ``version`` distinguishes different texts that share a ``doc_id``.
    """
    exploded = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.posexplode(F.concat(*map(_extract_matches, KINDS))).alias("number", "one"),
    )
    doc_window = Window.partitionBy("doc_id", "version")
    match_length = F.length("match")
    kind_window = Window.partitionBy("doc_id", "version", "kind").orderBy("number")
    is_assignment = F.col("kind") == "assign"
    is_random = F.col("kind") == "random"
    prefix_length = F.when(
        is_assignment, F.length(F.regexp_extract("match", _ASSIGNMENT_PREFIX, 0))
    ).otherwise(0)
    max_pattern_end = F.max(F.when(~is_random, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    return (
        exploded.select("doc_id", "version", "number", "one.*")
        .repartition("doc_id")
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + match_length).over(kind_window).cast("int")
        )
        .withColumns(
            {
                "start": F.col("end") - match_length,
                "secret_start": F.col("end") - match_length + prefix_length,
            }
        )
        .filter(
            ~is_assignment | (F.col("end") - F.col("secret_start") >= _MIN_VALUE_LENGTH)
        )
        .withColumn("covered", F.zeroifnull(max_pattern_end) >= F.col("end"))
        .withColumn("token", F.when(is_random, F.rtrim("match", F.lit("="))))
        .drop("version", "number", "match", "gap")
    )


def _extract_matches(kind: str) -> Column:
    """Extract all matches of ``kind`` from ``text``, each with the length of the preceding gap."""
    pattern = F.lit(PATTERNS[kind])
    pairs = F.zip_with(
        F.regexp_extract_all("text", pattern, 0),
        F.split("text", pattern),
        lambda match, gap: F.struct(
            F.lit(kind).alias("kind"), match.alias("match"), F.length(gap).alias("gap")
        ),
    )
    matches = F.filter(pairs, lambda pair: pair["match"].isNotNull())
    return F.when(F.rlike("text", pattern), matches).otherwise(F.array())
