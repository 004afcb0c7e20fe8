"""DuckDB SQL equivalents of the shared expressions, used to compute expected results in tests.

DuckDB divides decimals as doubles, so all rounded quotients use integer arithmetic.
"""


def cents(amount: str) -> str:
    """Return SQL that converts a two-place decimal to integer hundredths."""
    return f"CAST(CAST({amount} AS DECIMAL(34,2)) * 100 AS HUGEINT)"


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Return SQL that divides an integer by a positive integer, rounding half away from zero."""
    return (
        f"CAST(sign({numerator}) * ((2 * abs({numerator}) + ({denominator}))"
        f" // nullif(2 * ({denominator}), 0)) AS BIGINT)"
    )


def mean_pesos(amount: str) -> str:
    """Return a SQL aggregate for the mean amount in whole pesos."""
    return rounded_quotient(cents(f"sum({amount})"), f"100 * count({amount})")


def format_thousands(value: str) -> str:
    """Return SQL that formats an integer with dots as thousands separators."""
    return f"replace(format('{{:,}}', CAST({value} AS BIGINT)), ',', '.')"


def format_money(amount: str) -> str:
    """Return SQL that formats an amount as whole pesos."""
    return (
        f"CASE WHEN abs(round({amount})) > 999999999 THEN '#########'"
        f" ELSE replace('$' || {format_thousands(f'round({amount})')}, '$-', '-$') END"
    )


def format_hundredths(hundredths: str) -> str:
    """Return SQL that formats integer hundredths as a number with two decimal places."""
    integer_part = f"abs({hundredths}) // 100"
    return (
        f"CASE WHEN {integer_part} > 999999999 THEN '#########'"
        f" ELSE if({hundredths} < 0, '-', '') || if({integer_part} = 0, '', {format_thousands(integer_part)})"
        f" || printf(',%02d', CAST(abs({hundredths}) % 100 AS INTEGER)) END"
    )


def percent(pct: str) -> str:
    """Return SQL that formats a percentage without leading or trailing zeros."""
    digits = (
        f"rtrim(trim(CAST(CAST(abs({pct}) AS DECIMAL(30,2)) AS VARCHAR), '0'), '.')"
    )
    return f"concat(if({pct} < 0, '-', ''), if({pct} = 0, '0', {digits}), '%')"


def tax_id(number: str, check_digit: str) -> str:
    """Return SQL that formats a tax ID with its check digit."""
    return f"concat(if(abs({number}) > 99999999, '########', {format_thousands(number)}), '-', {check_digit})"


def format_phone(number: str) -> str:
    """Return SQL that formats a phone number."""
    digits = f"lpad(CAST({number} AS VARCHAR), 9, '0')"
    return rf"regexp_replace({digits}, '(..)(...)(....)', '\1-\2-\3')"


def title(text: str, in_words: str = r"\p{L}\p{N}") -> str:
    """Return SQL that title-cases text. ``in_words`` is the regex class of word characters."""
    tokens = f"regexp_extract_all({text}, '[{in_words}]+|[^{in_words}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def micros_between(start: str, end: str) -> str:
    """Return SQL for the elapsed time in microseconds."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def days_between(start: str, end: str) -> str:
    """Return SQL for the elapsed time in fractional days."""
    return f"({micros_between(start, end)} / 86400000000)"


def month(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its month."""
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def code_lookup(list_name: str) -> str:
    """Return a subquery for one code list, with columns ``<list_name>_id`` and ``<list_name>``."""
    return f"(SELECT code AS {list_name}_id, label AS {list_name} FROM code_labels WHERE list_name = '{list_name}')"
