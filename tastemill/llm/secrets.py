"""Credential detection in text using only DataFrame functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are recognisable on their
own and are always reported. Weak matches, such as a username, host or random-looking string, are harmless in isolation.
They are reported only if an interval join finds a complementary match nearby in the same scope: a secret for an
identifier or endpoint, and either of those for a secret. A password whose prefix alone is covered by a strong match
needs no complementary match, since masking would otherwise leave the rest exposed.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.rows import left_join_lookup, null_safe_key, let
from tastemill.sources.storage import checkpoint

DEFAULT_MAX_DISTANCE = 200


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose only capture group holds the value and ends the match. Values under `min_length` are dropped."""

    kind: str
    role: str
    pattern: str
    weak: bool = True
    min_length: int = 1


def _build_assignment_regex(key_regex: str, value_regex: str) -> str:
    return f"(?i:{key_regex}){_ASSIGNMENT}({value_regex})"


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{2,5})?"
_BASE64 = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*?{char_class})" for char_class in ("[0-9]", "[A-Z]", "[a-z]")
)
_SECRET_WORD = "pass(?:word|wd|phrase)|secret"
# Optional key name suffix: allows secret_access_key, secretKey and password2, but not secretary.
_NAME_SUFFIX = rf"(?:(?=[0-9_.-]|(?-i:(?<=[a-z])[A-Z]))(?:(?!{_SECRET_WORD})[\w.-])*+)?"
_SECRET_NAME = rf"(?:{_SECRET_WORD}){_NAME_SUFFIX}|token|(?:api|private)_?key|(?<![a-z])(?:pass|pwd|pin)"
_QUOTED = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'"
)
_PASSWORD = SecretPattern(
    "password",
    "secret",
    _build_assignment_regex(_SECRET_NAME, rf"""{_QUOTED}|[^\s"',;\[][^\s"',;]*+"""),
)

# Patterns for credential parts. Findings with the same start offset are listed in this order.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        _build_assignment_regex(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        False,
        6,
    ),
    SecretPattern("access", "identifier", "(AKIA[A-Z0-9]{16,})", False),
    SecretPattern("hex", "secret", "([0-9a-f]{24,})", False),
    _PASSWORD,
    SecretPattern(
        "opaque",
        "secret",
        f"(?<!{_BASE64})(?={_BASE64}{{32}}){_MIXED_CHARS_LOOKAHEAD}({_BASE64}{{32,}}+={{0,2}})",
    ),
    SecretPattern("url_password", "secret", r"://[^\s/:@]++:([^\s/@\[]++)(?=@)"),
    SecretPattern(
        "user",
        "identifier",
        _build_assignment_regex(
            "user(?:_?name|_?id)?|login|(?:client|account|key|app)_?id", r"[\w.@-]+"
        ),
    ),
    SecretPattern("url_user", "identifier", r"://([^\s/:@\[]++)(?=(?::[^\s/@]++)?@)"),
    SecretPattern(
        "host",
        "endpoint",
        _build_assignment_regex(
            "host(?:_?name)?|server|endpoint", f"(?>{_HOST})(?!://)"
        ),
    ),
    SecretPattern("url_host", "endpoint", rf"://(?:[^\s/@]++@)?({_HOST})"),
)
STRONG_KINDS = tuple(rule.kind for rule in SECRET_PATTERNS if not rule.weak)

# A scope ends at a blank line, a config section header or a document separator.
_SCOPE_END = SecretPattern(
    "scope_end", "none", r"(\n)(?=[\x20\t]*(?:\[[^\]\n]++\]|---)?[\x20\t\r]*\n)"
)
_FINDINGS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint,value_start:bigint,linked_to:array<string>>>"


def _document_key() -> Column:
    return null_safe_key("doc_id", F.xxhash64("text"))


def _contains_pattern(rule: SecretPattern) -> Column:
    text = F.col("text")
    if _ASSIGNMENT not in rule.pattern:
        return text.rlike(rule.pattern)
    # Checking for an assignment operator first is far cheaper than trying several key names at every position.
    return (text.contains(":") | text.contains("=")) & text.rlike(rule.pattern)


def _extract_matches(order: int, rule: SecretPattern) -> Column:
    """Return the rule's metadata and, per match, the lengths of the preceding gap, the full match and the value."""
    matches = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("whole"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 1).alias("value"),
    )
    fields = "gap", "whole", "value"
    lengths = F.transform(
        matches,
        lambda match: F.struct(*(F.length(match[name]).alias(name) for name in fields)),
    )
    metadata = {
        "order": order,
        "kind": rule.kind,
        "role": rule.role,
        "weak": rule.weak,
        "min_length": rule.min_length,
    }
    literals = (F.lit(value).alias(name) for name, value in metadata.items())
    return F.struct(
        *literals, F.when(_contains_pattern(rule), lengths).alias("matches")
    )


def _candidates(docs: DataFrame) -> DataFrame:
    """Return candidate matches with their offsets and scopes, skipping documents that cannot have findings."""
    may_have_findings = reduce(
        lambda a, b: a | b,
        (
            _contains_pattern(rule)
            for rule in SECRET_PATTERNS
            if rule.role == "secret" or not rule.weak
        ),
    )
    matches = (
        docs.filter(may_have_findings)
        .select(
            _document_key(),
            F.inline(
                F.array(
                    *(
                        _extract_matches(*indexed_rule)
                        for indexed_rule in enumerate((*SECRET_PATTERNS, _SCOPE_END))
                    )
                )
            ),
        )
        .select("*", F.posexplode("matches").alias("number", "match"))
        .select(
            "key", "order", "kind", "role", "weak", "min_length", "number", "match.*"
        )
        # Deduplicate map-side first, so that no single task receives every copy of a heavily duplicated row.
        .distinct()
        .repartition("key")
    )
    document_window = Window.partitionBy("key").orderBy("start", "order")
    extends_strong_match = (F.col("kind") == _PASSWORD.kind) & (
        F.col("start") < F.col("covered_to")
    )
    return (
        matches.withColumn(
            "end",
            F.sum(F.col("gap") + F.col("whole")).over(
                Window.partitionBy("key", "order").orderBy("number")
            ),
        )
        .filter(F.col("value") >= F.col("min_length"))
        .withColumn("value_start", F.col("end") - F.col("value"))
        .withColumn(
            "start",
            F.when(F.col("weak"), F.col("value_start")).otherwise(
                F.col("end") - F.col("whole")
            ),
        )
        .withColumn(
            "scope", F.count_if(F.col("kind") == _SCOPE_END.kind).over(document_window)
        )
        .withColumn(
            "covered_to",
            F.max(F.when(~F.col("weak"), F.col("end")).otherwise(0)).over(
                document_window
            ),
        )
        .filter(
            (F.col("kind") != _SCOPE_END.kind)
            & (~F.col("weak") | (F.col("end") > F.col("covered_to")))
        )
        .withColumn("weak", F.col("weak") & ~extends_strong_match)
        .select(
            "key",
            "scope",
            "order",
            "kind",
            "role",
            "weak",
            "start",
            "value_start",
            "end",
        )
    )


def _find_secrets(docs: DataFrame, reach: int) -> DataFrame:
    """Return all strong matches, plus weak matches that have a complementary match within `reach` characters.

    The interval join is implemented as an equi-join on offset bins. Matches of the same kind do not overlap, so the
    number of matches per bin is bounded regardless of how many the document contains.
    """
    candidates = checkpoint(_candidates(docs))

    def explode_bins(margin: int) -> Column:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(lower / (reach + 1)), F.floor(upper / (reach + 1)))
        )

    own = candidates.withColumn("stretch", explode_bins(reach)).alias("own")
    other = candidates.withColumn("stretch", explode_bins(0)).alias("other")
    distance = F.greatest(
        F.col("other.start") - F.col("own.end"), F.col("own.start") - F.col("other.end")
    )
    join_conditions = [
        *(
            F.col(f"own.{name}") == F.col(f"other.{name}")
            for name in ("key", "scope", "stretch")
        ),
        (F.col("own.role") == "secret") != (F.col("other.role") == "secret"),
        distance.between(0, reach),
    ]
    return (
        own.join(other.hint("merge"), join_conditions, "left")
        .groupBy(*(f"own.{name}" for name in candidates.columns))
        .agg(F.sort_array(F.collect_set("other.kind")).alias("linked_to"))
        .filter(~F.col("weak") | (F.size("linked_to") > 0))
    )


def with_secrets(docs: DataFrame, reach: int = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """Add a `secrets` array of findings (`kind`, `start`, `end`, `value_start`, `linked_to`), sorted by `start`.

    Offsets are zero-based code point indices and `end` is exclusive. `linked_to` lists the kinds of the complementary
    matches. Each row is scanned in full and independently, even if its id is null or duplicated. Null or empty text has
    no findings, and empty input yields no rows. An existing `secrets` column is replaced; other columns are preserved.
    """
    finding = F.struct("kind", "start", "end", "value_start", "linked_to").alias(
        "finding"
    )
    sorted_findings = F.sort_array(F.collect_list(F.struct("start", "order", finding)))[
        "finding"
    ]
    joined = left_join_lookup(
        docs,
        _document_key(),
        _find_secrets(docs, reach).groupBy("key").agg(sorted_findings.alias("secrets")),
    )
    return joined.withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(_FINDINGS_SCHEMA))
    )


def mask_secrets(text: Column, secrets: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each finding's value in `text` with `mask`. Overlapping or adjacent values share one mask."""
    # With starts and ends sorted separately, the text between the nth end and the next start is outside all findings.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(secrets["end"]), F.lit(0).cast("bigint")).alias(
            "first"
        ),
        F.array_append(
            F.sort_array(secrets["value_start"]), F.length(text).cast("bigint") + 1
        ).alias("last"),
    )
    gaps = F.filter(gaps, lambda gap, i: (i == 0) | (gap["last"] > gap["first"]))

    def extract_gaps(characters: Column) -> Column:
        return F.transform(
            gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap["first"] + 1, gap["last"] - gap["first"]), ""
            ),
        )

    return F.when(
        F.size(secrets) > 0, F.array_join(let(F.split(text, ""), extract_gaps), mask)
    ).otherwise(text)
