"""Format numbers, dates and identifiers for reports, and parse formatted numbers."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    format_number,
    lit,
    lpad,
    regexp_replace,
    translate,
    when,
)

from tallyhall.functions.columns import ColumnOrName, as_column
from tallyhall.functions.text import join_text


@dataclass(frozen=True)
class NumberStyle:
    """Locale-specific number symbols. The group and decimal separators are single characters."""

    currency: str = "$"
    group: str = "."
    decimal: str = ","


PESO_STYLE = NumberStyle()


def format_grouped(
    value: ColumnOrName, decimals: int = 0, style: NumberStyle = PESO_STYLE
) -> Column:
    """Format a number of any size with thousands separators, such as ``1.234,50`` or ``-0,50``."""
    # Round first because format_number rounds half to even.
    formatted = format_number(F.round(value, decimals), decimals)
    return translate(formatted, ",.", style.group + style.decimal)


def format_fixed_width(
    value: ColumnOrName,
    digits: int = 9,
    decimals: int = 0,
    style: NumberStyle = PESO_STYLE,
    symbol: str = "",
) -> Column:
    """Format a number with at most ``digits`` integer digits, such as ``1.234,50`` or ``,50``.

    Values that overflow the field are rendered as one ``#`` per digit. Nulls are preserved.
    """
    rounded = F.round(value, decimals)
    magnitude = format_grouped(F.abs(rounded), decimals, style)
    if decimals:
        magnitude = regexp_replace(magnitude, "^0", "")
    prefix = when(rounded < 0, "-" + symbol).otherwise(symbol)
    return when(F.abs(rounded) >= 10**digits, "#" * digits).otherwise(
        concat(prefix, magnitude)
    )


def format_money(
    amount: ColumnOrName, digits: int = 9, style: NumberStyle = PESO_STYLE
) -> Column:
    """Format an amount in whole currency units, such as ``$1.234.567`` or ``-$5``."""
    return format_fixed_width(amount, digits, style=style, symbol=style.currency)


def format_percent(pct: ColumnOrName) -> Column:
    """Format a percentage without redundant zeros, such as ``40%`` or ``.5%``. Null gives ``%``."""
    decimal_str = as_column(pct).cast("decimal(38,2)").cast("string")
    trimmed = regexp_replace(decimal_str, r"\.00$|0$", "")
    return concat_ws("", regexp_replace(trimmed, r"^(-?)0\.", "$1."), lit("%"))


def format_date(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as ``dd/MM/yyyy``."""
    return date_format(as_column(timestamp).cast("date"), "dd/MM/yyyy")


def format_tax_id(number: ColumnOrName, check_digit: ColumnOrName) -> Column:
    """Format a tax ID of up to eight digits with its check digit, such as ``9.876.543-K``."""
    return join_text(format_fixed_width(number, digits=8), check_digit, separator="-")


def format_phone(number: ColumnOrName) -> Column:
    """Format a phone number, zero-padded or truncated to nine digits, such as ``08-765-4321``."""
    digits = lpad(as_column(number).cast("string"), 9, "0")
    dash = lit("-")
    return concat(
        digits.substr(1, 2), dash, digits.substr(3, 3), dash, digits.substr(6, 4)
    )


def parse_number(
    text: ColumnOrName,
    data_type: str,
    decimals: int = 0,
    style: NumberStyle = PESO_STYLE,
) -> Column:
    """Parse a number with optional thousands separators. Invalid or overflowing text gives null."""
    group_sep = re.escape(style.group)
    decimal_sep = re.escape(style.decimal)
    fraction_pattern = rf"({decimal_sep}\d{{1,{decimals}}})?" if decimals else ""
    is_valid = as_column(text).rlike(
        rf"\A-?(\d+|\d{{1,3}}({group_sep}\d{{3}})+){fraction_pattern}\z"
    )
    normalized = translate(text, style.decimal + style.group, ".")
    return when(is_valid, normalized.try_cast(data_type))
