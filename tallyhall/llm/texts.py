"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    xxhash64,
)

from tallyhall.functions.columns import ColumnOrName, as_column

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. A null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host after the first ``://``, or an empty string if there is none."""
    return lower_ascii(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate the expression at each reference, and once per element
    inside a higher-order array function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def document_key(*content_cols: ColumnOrName) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    # Match the type read back from Parquet; otherwise a join would add a cast and an extra shuffle.
    return struct("doc_id", xxhash64(*content_cols)).cast(
        "struct<doc_id: long, version: long>"
    )


def unpack_row_with_text(docs: DataFrame, text: Column) -> list[Column]:
    """Unpack the ``row`` struct into the columns of ``docs``, replacing ``text``.

    ``n_chars``, if present, is recomputed from the new text. Operators carry the input row as a
    single struct so that its column names cannot collide with their own.
    """
    columns = {name: col("row")[name] for name in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = length(text).cast(docs.schema["n_chars"].dataType)
    return [value.alias(name) for name, value in columns.items()]
