"""String helpers for reports. Null parts are treated as empty, and empty results become null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, initcap, lit, nullif, regexp_replace

from tallyhall.functions.columns import ColumnOrName

_WORD_BREAK = r"([^\p{L}\p{N}])"
_WORD_BREAK_EXCEPT_ACCENTS = r"([^\p{L}\p{N}\p{M}])"


def join_text(*parts: ColumnOrName, separator: str = "") -> Column:
    """Concatenate parts, keeping the separators around nulls. Return null for an empty result."""
    joined = concat_ws(separator, *(concat_ws("", part) for part in parts))
    return nullif(joined, lit(""))


def title_case(text: ColumnOrName, accents_join: bool = False) -> Column:
    """Capitalise every run of letters and digits, as in ``Ana-María O'Neil``.

    ``initcap`` only starts a word after a space, so a space is lent to every other word break
    for the length of the call. With ``accents_join``, an accent typed as a character of its own
    belongs to its word.
    """
    delimiter_pattern = _WORD_BREAK_EXCEPT_ACCENTS if accents_join else _WORD_BREAK
    padded = regexp_replace(text, delimiter_pattern, "$1 ")
    return regexp_replace(initcap(padded), delimiter_pattern + " ", "$1")


def given_name_first() -> Column:
    """Format a full name as ``first_name surname1 surname2``."""
    return join_text("first_name", "surname1", "surname2", separator=" ")


def surnames_first() -> Column:
    """Format a full name as ``surname1 surname2, first_name``."""
    return join_text("surname1", lit(" "), "surname2", lit(", "), "first_name")
