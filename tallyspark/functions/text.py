"""Missing-value tokens, white space and client-name forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a CSV reader treats as a missing value. Matching is exact:
# letter case and surrounding spaces matter, so " NA" and "na" are values.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan",
    "-NaN", "-nan", "#N/A", "#NA", "<NA>",
)

# Any run of Unicode white space: space, tab, no-break space, line breaks.
_WS_RUN = r"(?U)\s+"


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


_MISSING_SQL = f"array({_sql_list(MISSING_TOKENS)})"


def null_if_missing(col: Column | str) -> Column:
    """NULL for a missing-value token, the text unchanged otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.array_contains(F.expr(_MISSING_SQL), c), F.lit(None).cast("string")).otherwise(c)


def trim_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` misses NBSP)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def collapse_whitespace(col: Column) -> Column:
    """Turn each white-space run into one space and trim the ends."""
    return F.regexp_replace(F.regexp_replace(col, _WS_RUN, " "), r"^ | $", "")


def match_name(col: Column) -> Column:
    """Upper-case matching form of a name (full Unicode: 'ß' becomes 'SS')."""
    return F.upper(collapse_whitespace(col))


def _title_word(word: Column) -> Column:
    """Title-case one word: a letter that starts it or follows a non-letter is
    upper case, every other letter lower case ("o'neil" -> "O'Neil").

    ``initcap`` only restarts after spaces, so the word is first split after
    every non-letter and each piece is capitalised on its own.
    """
    pieces = F.split(word, r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def display_name(col: Column) -> Column:
    """Display form of a name: short upper-case words (acronyms such as 'CO',
    'LLC') stay, every other word is title-cased."""
    words = F.split(collapse_whitespace(col), " ")

    def fix(w: Column) -> Column:
        keep = (F.length(w) <= 3) & (w == F.upper(w)) & (w != F.lower(w))
        return F.when(keep, w).otherwise(_title_word(w))

    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(words, fix), " "))
