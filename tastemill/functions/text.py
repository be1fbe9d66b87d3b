"""Column expressions for titles and ingredient text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.numbers import plain_decimal

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A term is a sequence of two or more letters, numbers or underscores, in any Unicode script.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def display_title(title: Column, width: int = 40) -> Column:
    """Truncate a title for a fixed-width report, appending an ellipsis if it exceeds `width`."""
    return F.when(
        F.length(title) > width, F.concat(F.left(title, F.lit(width)), F.lit("..."))
    ).otherwise(title)


def clean_ingredients(text: Column, strip_punctuation: bool = False) -> Column:
    """Lowercase the text. Optionally strip punctuation other than commas, making 'sun-dried' a single term."""
    lowercased = F.lower(text)
    if strip_punctuation:
        return F.regexp_replace(lowercased, r"[^\p{L}\p{N}_\p{IsWhite_Space},]", "")
    return lowercased


def terms(text: Column) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(clean_ingredients(text), F.lit(TERM_PATTERN), 0)


def combined_text() -> Column:
    """Concatenate a recipe's seven fields into one string, each with its own prefix. Null fields are skipped."""
    fields = {
        "title_": F.col("title"),
        "rating_": plain_decimal(F.col("rating_avg")),
        "reviews_": F.col("rating_val").cast("string"),
        "time_": F.col("total_time").cast("string"),
        "cat_": F.col("category"),
        "cuisine_": F.col("cuisine"),
        "ingr_": F.replace("ingredients", F.lit(","), F.lit(" ")),
    }
    return F.concat_ws(
        " ", *(F.concat(F.lit(prefix), value) for prefix, value in fields.items())
    )


def url_host(url: Column) -> Column:
    """Extract the lowercased authority of a URL, or '' if it has no scheme. Never fails on a malformed URL."""
    return F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))
