"""Detect file licenses by TF-IDF cosine similarity to templates, falling back to the nearest ancestor directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from tastemill.llm.rows import left_join_lookup, null_safe_key, let
from tastemill.operators.joins import lookup_join, materialize
from tastemill.sources.storage import checkpoint
from tastemill.sources.tables import literal_table

# A license notice is expected to contain at least one of these word stems.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    "released under",
    "public domain",
)

# License file names, such as LICENSE, MIT-LICENSE, LICENSE-2.0.txt, LICENCE.BSD and COPYING.LESSER.
_FAMILY = r"(?:apache|bsd|[al]?gpl|isc|mit|mpl|lesser|lib)(?:v?[0-9])?"
_LICENSE_FILE = (
    rf"(?i)(?:^|/)(?:{_FAMILY}[-_])?(?:(?:un)?licen[sc]e|copying[0-9]?)(?:\.{_FAMILY})?"
    r"(?:[-_][^/.]*+(?:\.[0-9][^/.]*+)*+)?(?:\.(?:txt|md|rst))?\z"
)
_COMMENT_LINE = r"[ \t]*(?:#|//|/?\*|--|;)[^\n]*(?:\n|\z)"
_COMMENT_PREFIX = r"(?m)^[ \t]*[#/*;-]+"
_SENTENCE_END = r"(?<=[.!?])\s++(?![0-9])"

# The holder's name ends at punctuation or the start of a notice. Text directly followed by "license" is not a name.
_GRANT_VERBS = r"licensed|released|distributed|published|available|provided"
_NOTICE_START = rf"\b(?:{_GRANT_VERBS}|licen[sc]ed?|under|all rights|permission|redistribution|this)\b|\x20-"
_COPYRIGHT_HOLDER = (
    r"copyright[ \t]*+(?:\(c\)|©|[0-9])[0-9, \t-]*+"
    rf"(?:(?:(?!{_NOTICE_START})[^\n.,;(])*+(?!licen[sc]e\b))?"
)
_VERSION = r"(?i)(?:\b(?:version\s++|v\.?\s*+)|(?<![\w.])(?=[0-9]\.[0-9]))([0-9]++(?:\.[1-9][0-9]*+)?)"
# Phrases that identify a passage as a license notice, regardless of the license.
_ANY_NOTICE = (
    r"(?im)\blicen[sc]ed\s++under\b|^[ \t#/*;@-]*+licen[sc]e:[ \t]*+\S"
    rf"|\b(?:(?:{_GRANT_VERBS})\s++under|under\s++the\s++terms|subject\s++to\s++the|governed\s++by)"
    rf"(?:\s++[^\s.]++){{0,7}}?\s++(?:licen[sc]e|{_FAMILY}|cc[ -]by)\b"
)
_SPDX_NAME = r"\(*+[A-Za-z0-9](?:[.:-]?+[A-Za-z0-9]++)*+\+?\)*+"
_SPDX_TAG = rf"(?i)SPDX-License-Identifier:[ \t]*+({_SPDX_NAME}(?:[ \t]++(?:AND|OR|WITH)[ \t]++{_SPDX_NAME})*+)"


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return let(
        F.lower(text),
        lambda lowered: F.exists(
            F.lit(list(keywords)), lambda kw: lowered.contains(kw)
        ),
    )


def _extract_terms(text: Column) -> Column:
    """Tokenize text into normalized words and version numbers, excluding the copyright holder's name."""
    cleaned = F.regexp_replace(
        F.lower(text), rf"{_COPYRIGHT_HOLDER}|(?<=[0-9])\.0\b", " "
    )
    return F.regexp_extract_all(
        F.replace(cleaned, F.lit("licenc"), F.lit("licens")),
        F.lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"),
        0,
    )


def _extract_candidate_passages(
    text: Column, is_license_file: Column, keywords: Sequence[str]
) -> Column:
    """Extract the lines, sentences, paragraphs, comment blocks and whole license files that contain a keyword."""
    uncommented = F.regexp_replace(text, _COMMENT_PREFIX, "")
    passages = F.concat(
        F.split(text, "\n"),
        F.split(uncommented, _SENTENCE_END),
        F.split(uncommented, r"\n[ \t\r]*\n"),
        F.regexp_extract_all(text, F.lit(f"(?m)^(?:{_COMMENT_LINE})++"), 0),
        F.array(F.when(is_license_file, text)),
    )
    return F.when(
        _contains_keyword(text, keywords),
        F.array_distinct(F.filter(passages, lambda p: _contains_keyword(p, keywords))),
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute log-scaled `tf` per text and term, along with the first `version` in the text (empty if none)."""
    versioned = texts.withColumn("version", F.regexp_extract("text", _VERSION, 1))
    terms = versioned.select(
        *keys, "version", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    return terms.groupBy(*keys, "version", "term").agg(
        (1 + F.ln(F.count("*"))).alias("tf")
    )


def _template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of `term`, `idf` across licenses and `postings` with L2-normalized template weights."""
    template_rows = [
        (name, text)
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    texts = literal_table(
        spark,
        "template int, license string, text string",
        [(n, *row) for n, row in enumerate(template_rows)],
    ).coalesce(1)
    posting = F.struct(
        "template", "license", F.col("version").alias("wanted_version"), "weight"
    )
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    return (
        _term_frequencies(texts, "template", "license")
        .withColumn("idf", _idf(doc_freq, len(templates)))
        .withColumn(
            "weight",
            weight
            / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "idf")
        .agg(F.collect_list(posting).alias("postings"))
    )


def _idf(doc_freq: Column, num_licenses: int) -> Column:
    return 1 + F.ln((1 + num_licenses) / (1 + doc_freq))


def score_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> DataFrame:
    """Compute the cosine `similarity` of distinct (`passage`, `text`) rows to each `license` they share a term with.

    Out-of-vocabulary terms get the maximum IDF, so unrelated text around a notice lowers its similarity. If a template
    specifies a version and the passage's version is different or missing, the score is attributed to UNKNOWN.
    """
    vectors = _template_vectors(passages.sparkSession, templates)
    tf_idf = F.col("tf") * F.coalesce("idf", _idf(F.lit(0), len(templates)))
    version_matches = F.col("wanted_version").isin("", F.col("version"))
    return (
        lookup_join(_term_frequencies(passages, "passage"), vectors, ["term"], "left")
        .withColumn(
            "value",
            tf_idf / F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("passage"))),
        )
        .select("passage", "version", "value", F.inline("postings"))
        .withColumn(
            "license", F.when(version_matches, F.col("license")).otherwise(UNKNOWN)
        )
        .groupBy("passage", "license", "template")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("cosine"))
        .groupBy("passage", "license")
        .agg(F.round(F.max("cosine"), 9).alias("similarity"))
    )


def _best(*order_by: Column) -> Column:
    """Aggregate to the best match.

    Matches are ranked by `order_by`, then license type (known, UNKNOWN, ALL_RIGHTS_RESERVED), then descending
    similarity. Ties are broken by license name and path.
    """
    type_rank = F.array_position(
        F.lit([UNKNOWN, ALL_RIGHTS_RESERVED]), F.col("license")
    ).alias("kind")
    match = F.struct("license", "similarity", "stated_in").alias("match")
    return F.min(
        F.struct(*order_by, type_rank, (-F.col("similarity")).alias("distance"), match)
    )["match"]


def _resolve_declared_license(best_match: Column, is_license_file: Column) -> Column:
    """Resolve the license declared in a file's `passages`.

    `best_match` is the best template match that meets the similarity threshold, or null. SPDX tags are used verbatim,
    because identifiers differ in too few terms for cosine similarity to distinguish them.
    """

    def build_match(name: Column, similarity: float) -> Column:
        return F.struct(name.alias("license"), F.lit(similarity).alias("similarity"))

    tags_by_passage = F.transform(
        "passages", lambda text: F.regexp_extract_all(text, F.lit(_SPDX_TAG))
    )
    tags = F.array_distinct(F.flatten(tags_by_passage))
    operands = F.transform(
        tags,
        lambda tag: F.when(tag.contains(" "), F.format_string("(%s)", tag)).otherwise(
            tag
        ),
    )
    has_notice = F.exists(
        "passages",
        lambda text: text.rlike(_ANY_NOTICE) | (is_license_file & best_match.isNull()),
    )
    return (
        F.when(F.size(tags) == 1, build_match(tags[0], 1.0))
        .when(F.size(tags) > 1, build_match(F.array_join(operands, " AND "), 1.0))
        .when(
            has_notice
            & (best_match.isNull() | (best_match["license"] == ALL_RIGHTS_RESERVED)),
            build_match(F.lit(UNKNOWN), 0.0),
        )
        .otherwise(best_match.dropFields("stated_in"))
        .withField("stated_in", F.col("path"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.75,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Return one row per (`doc_id`, `repository`, `path`, `text`) input row, with license columns replacing `text`.

    `license` and `similarity` come from the best-matching notice anywhere in the file. A file without a notice takes
    them from the license file in its nearest enclosing directory within the repository, and is flagged `inherited`.
    `stated_in` is the path of the file containing the notice. All four are null if no license applies. A null text
    declares no license, a null path inherits none, and null repositories are grouped as a single repository. IDs may
    be null or duplicated, and other columns are ignored.

    SPDX expressions are returned verbatim. A notice that matches no template, including a version mismatch, yields
    UNKNOWN, which is inherited like any other license. Similarity ties are broken by license name, then by path.
    Empty input returns no rows.
    """
    is_license_file = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    folder = F.array_remove(
        F.array_remove(
            F.split(F.regexp_replace("path", r"(?:^|/)[^/]*\z", ""), "/"), ""
        ),
        ".",
    )
    file_passages = checkpoint(
        files.select(
            "doc_id",
            "repository",
            "path",
            folder.alias("folder"),
            _extract_candidate_passages(F.col("text"), is_license_file, keywords).alias(
                "passages"
            ),
        ).withColumn("content", F.xxhash64("passages"))
    )
    # Millions of files share the same notices, so deduplicate passages before scoring.
    notices = file_passages.select(
        "content", F.explode("passages").alias("text")
    ).withColumn("passage", F.md5("text"))
    scores = score_templates(
        notices.select("passage", "text").dropDuplicates(["passage"]), templates
    )
    matches = lookup_join(
        notices.select("content", "passage").distinct(),
        scores.filter(F.col("similarity") >= min_similarity),
        ["passage"],
    )
    best_matches = (
        matches.withColumn("stated_in", F.lit(""))
        .groupBy(F.col("content").alias("key"))
        .agg(_best().alias("own"))
    )
    declared = left_join_lookup(
        file_passages, F.col("content"), best_matches, hot_keys=True
    )
    declared = declared.withColumn(
        "own", _resolve_declared_license(F.col("own"), is_license_file)
    ).drop("passages")

    license_files = declared.filter(is_license_file & F.col("own").isNotNull()).select(
        null_safe_key("repository", "folder"), "own.*"
    )
    ancestors = (
        file_passages.select("repository", "folder")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.array_size("folder"))))
        .select("*", null_safe_key("repository", F.slice("folder", 1, F.col("depth"))))
    )
    ancestor_licenses = lookup_join(
        ancestors, license_files.groupBy("key").agg(_best().alias("match")), ["key"]
    ).select("*", "match.*")
    nearest = materialize(
        ancestor_licenses.groupBy(null_safe_key("repository", "folder")).agg(
            _best(-F.col("depth")).alias("nearest")
        )
    )
    resolved = left_join_lookup(
        declared, null_safe_key("repository", "folder"), nearest, hot_keys=True
    )
    resolved = resolved.withColumn("match", F.coalesce("own", "nearest"))
    inherited = F.when(F.col("match").isNotNull(), F.isnull("own")).alias("inherited")
    return resolved.select("doc_id", "repository", "path", "match.*", inherited)
