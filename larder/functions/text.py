"""Column expressions for the text rules shared by many jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII capitals and digits; cleaning maps the capitals to small letters and
# deletes the digits (translate drops characters that have no replacement).
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_DIGITS = "0123456789"

# The characters Python's str.isspace() accepts, which str.strip() removes:
# tab, line feed, vertical tab, form feed, carriage return, the file, group,
# record and unit separators, space, next line, no-break space, ogham space
# mark, en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  nan, inf, 1/2, 1d and 1_000 fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A base-10 integer with an optional sign.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included
    (a character-set trim, no regular expression)."""
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def single_spaced(c: str | Column) -> Column:
    """Outer white space removed, and each inner run of it made one space."""
    return strip_space(F.regexp_replace(as_col(c), f"[{WHITE_SPACE}]+", " "))


def is_blank(c: str | Column) -> Column:
    return strip_space(c) == F.lit("")


def clean_name(c: str | Column) -> Column:
    """Clean a name for lookup: delete ASCII digits, lower-case ASCII capitals
    only (so 'É' is kept), keep punctuation and inner spaces, strip outer white
    space.  Idempotent."""
    return strip_space(F.translate(as_col(c), ASCII_UPPER + ASCII_DIGITS, ASCII_LOWER))


def is_plain_number(c: str | Column) -> Column:
    return F.coalesce(as_col(c).rlike(PLAIN_NUMBER), F.lit(False))


def parse_piece(c: str | Column) -> Column:
    """Parse 'AMOUNT MEASURE NAME...' split on single spaces, no trimming.

    Returns struct(amount double, measure string, ingredient string,
    valid boolean).  A piece is valid with at least two tokens and a plain
    number first; invalid pieces carry NULL fields."""
    tokens = F.split(as_col(c), " ", -1)
    n = F.size(tokens)
    first = F.get(tokens, 0)
    valid = (n >= 2) & is_plain_number(first)
    return F.struct(
        F.when(valid, first.cast("double")).alias("amount"),
        F.when(valid, F.get(tokens, 1)).alias("measure"),
        F.when(valid, F.array_join(F.slice(tokens, 3, F.greatest(n - 2, F.lit(0))), " ")).alias(
            "ingredient"
        ),
        valid.alias("valid"),
    )


def first_token(c: str | Column) -> Column:
    """Text before the first single space (the whole text when there is none)."""
    return F.substring_index(as_col(c), " ", 1)


def after_first_space(c: str | Column) -> Column:
    """Text after the first single space, or '' when there is none."""
    col = as_col(c)
    at = F.instr(col, " ")
    return F.when(at > 0, col.substr(at + 1, F.length(col))).otherwise(F.lit(""))
