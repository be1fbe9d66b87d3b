"""Document quality filtering using only DataFrame functions: text statistics, fixed thresholds and learned rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.decision_list import DecisionList
from tastemill.llm.rows import WORD_PATTERN, let, split_words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "mean_word_length",
    "symbol_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "dup_line_share",
    "repeat_share",
    "words_per_line",
)
FEATURE_COLUMNS = ("n_words", *RATIO_COLUMNS)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of word windows that occur more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def equals_at(entry: Column, index: Column) -> Column:
            return entry["words"] == F.get(ordered, index)["words"]

        return F.filter(
            ordered, lambda entry, i: equals_at(entry, i - 1) | equals_at(entry, i + 1)
        )["start"]

    indexed = F.transform(
        windows,
        lambda words, start: F.struct(words.alias("words"), start.alias("start")),
    )
    return F.sort_array(let(F.sort_array(indexed), find_duplicate_starts))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at `starts`, which must be in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda total, count: total + count)


def _count_repeated_words(words: Column) -> Column:
    def count_repeats(windows: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_duplicates, let(_repeated_window_starts(windows), _count_covered_words)
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )
    return F.when(F.size(words) > WINDOW_WORDS, let(windows, count_repeats)).otherwise(
        0
    )


def _counts(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    marks = parts["marks"]
    char_classes = {
        "n_symbols": "#*$%&|<>",
        "n_capitals": r"\p{Lu}",
        "n_digits": r"\p{N}",
        "n_punctuation": r"\p{P}",
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        **{
            name: F.length(F.regexp_replace(marks, f"[^{chars}]+", ""))
            for name, chars in char_classes.items()
        },
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _with_ratios(counts: Column) -> Column:
    operands = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "punctuation_share": ("n_punctuation", "word_chars"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    ratios = {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in operands.items()
    }
    return F.struct(
        *(counts[name].alias(name) for name in COUNT_COLUMNS),
        *(ratios[name].alias(name) for name in RATIO_COLUMNS),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace `COUNT_COLUMNS` and `RATIO_COLUMNS`, computed over each document's full text.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the characters
    `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words
    covered by a repeated word 8-gram. Rows are processed independently, and null text yields all zeros.
    """
    text = F.coalesce("text", F.lit(""))
    parts = F.struct(
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, r"[a-z\x20]+", "").alias("marks"),
    )
    # Use a generator to compute the statistics once. With a projection, filter pushdown would duplicate the expression.
    statistics = F.inline(
        F.transform(F.transform(F.array(parts), _counts), _with_ratios)
    )
    return docs.drop(*COUNT_COLUMNS, *RATIO_COLUMNS).select("*", statistics)


def fails_base_rules() -> Column:
    """Return whether a document is too short or too repetitive, regardless of the learned rules."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_rules(statistics: DataFrame, **fit_kwargs) -> DecisionList:
    """Fit rules to reject low-quality documents that pass the base rules, using a `quality` label of 0, 1 or null."""
    return DecisionList.fit(
        statistics.filter(~fails_base_rules()),
        FEATURE_COLUMNS,
        F.col("quality") == 0,
        **fit_kwargs,
    )


def with_verdict(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add or replace `base_failed`, `rule` (the first learned rule that rejects the row, or null) and `kept`."""
    evaluated = statistics.withColumns(
        {"base_failed": fails_base_rules(), "rule": rules.first_match()}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))
