"""Text clean-up expressions used by Bronze and Silver.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that ingestion treats as missing: the feed's own placeholders
# ('', '-', 'N/A', 'null', 'NULL', 'None', 'NaN') together with the default
# missing-value markers of common CSV readers.  Matching is exact, before any
# trimming, so ' N/A ' is kept (and later stripped to 'N/A').
NULL_TOKENS: tuple[str, ...] = (
    "",
    "-",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "null",
    "NULL",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters Python's str.strip() removes: ASCII tab to carriage return,
# the four information separators, space, NEL, no-break space, ogham space
# mark, the en quad to hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
PYTHON_WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A markup tag: '<', then anything up to the next '>' (newlines included).
MARKUP_PATTERN = "<[^>]*>"

# Boundary before every character that follows a non-alphanumeric one; each
# piece then starts a new word for title casing.
_WORD_START_SPLIT = r"(?<=[^\p{L}\p{Nd}])"


# Longest null token in bytes; longer cells skip the token lookup.
_MAX_TOKEN_BYTES = max(len(t.encode("utf-8")) for t in NULL_TOKENS)


def null_if_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the cell equals one of ``tokens`` exactly, else the cell.

    The byte length (constant time) is tested first, so long cells such as
    advert descriptions are never hashed for the lookup."""
    longest = _MAX_TOKEN_BYTES if tokens is NULL_TOKENS else max(len(t.encode("utf-8")) for t in tokens)
    return F.when((F.octet_length(c) > F.lit(longest)) | ~c.isin(*tokens), c)


def strip_whitespace(c: Column, chars: str = PYTHON_WHITESPACE) -> Column:
    """Strip leading and trailing Unicode whitespace.  A blank cell becomes ''."""
    return F.btrim(c, F.lit(chars))


def strip_markup(c: Column) -> Column:
    """Delete every span from '<' to the next '>'.

    No space is inserted, entities are not decoded and script bodies stay,
    so '<p>a</p><p>b</p>' gives 'ab'.  A '<' without a later '>' stays.
    Cells without '<' skip the regular expression.
    """
    return F.when(c.contains("<"), F.regexp_replace(c, MARKUP_PATTERN, "")).otherwise(c)


def title_case_words(c: Column) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest ('o'hara-vale' -> "O'Hara-Vale", '3rd ave' -> '3rd Ave').

    Spark's ``initcap`` only splits on spaces, which would give "O'hara-vale",
    so the text is cut at each word start and the pieces are re-joined.
    """
    pieces = F.split(c, _WORD_START_SPLIT, -1)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(cased, "")
