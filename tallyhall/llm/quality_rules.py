"""Filter out low-quality documents with a cascade of rules, the most cost-effective first.

A document is rejected if any rule rejects it, so rule order never changes the result. It only
determines how early evaluation short-circuits on a rejected document. All rules are column
expressions, so filtering needs no shuffle.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhall.llm.texts import WORD_PATTERN, let, null_to_empty, split_words
from tallyhall.sources.scratch import cached

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_NGRAM_SIZE = 3
SYMBOL_PATTERN = "[#*$%&|<>]"

_POSITION_BITS = 32
_MIN_COST_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over a non-null text column."""

    name: str
    rejects: Callable[[Column], Column]


def count_characters(text: Column, character_class: str) -> Column:
    """Count the characters in ``text`` that match a regex character class."""
    return regexp_count(text, lit(character_class))


def count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting numbers is much cheaper than sorting strings, so candidates are found by hash, and only
    those are compared as text. ``tokens`` should be bound with ``let``.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - REPEAT_NGRAM_SIZE + 1, lit(0))
    )
    hashed = transform(
        start_tokens,
        lambda _, start: shiftleft(xxhash64(*ngram_at(start)), _POSITION_BITS) + start,
    )
    candidate_starts = transform(
        _filter_duplicate_keys(hashed, lambda entry: shiftright(entry, _POSITION_BITS)),
        lambda entry: entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int"),
    )
    candidate_ngrams = transform(
        candidate_starts,
        lambda start: struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("at")
        ),
    )
    repeated_positions = transform(
        _filter_duplicate_keys(candidate_ngrams, lambda entry: entry["text"]),
        lambda entry: array(
            *(entry["at"] + offset for offset in range(REPEAT_NGRAM_SIZE))
        ),
    )
    return size(array_distinct(flatten(repeated_positions)))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = null_to_empty(text)

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": count_characters(text, SYMBOL_PATTERN),
            "n_dup_lines": let(
                _non_blank_lines(text),
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": count_repeated_words(tokens),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), build_metrics)


def is_too_short(n_words: Column) -> Column:
    """Check whether a text has too few words to be worth training on."""
    return n_words < MIN_WORDS


def is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    """Check whether a text consists mostly of repeated n-grams."""
    return 100 * n_repeat_words.cast("long") > MAX_REPEATED_PERCENT * n_words.cast(
        "long"
    )


def _has_repeated_phrases(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: is_repetitive(count_repeated_words(words), size(words)),
    )


def _has_repeated_lines(text: Column) -> Column:
    def n_chars(lines: Column) -> Column:
        return length(array_join(lines, ""))

    return let(
        _non_blank_lines(text),
        lambda lines: n_chars(array_distinct(lines)) < n_chars(lines) / 2,
    )


def _make_char_ratio_check(
    character_class: str, max_ratio: float
) -> Callable[[Column], Column]:
    return lambda text: count_characters(text, character_class) > max_ratio * length(
        text
    )


SIZE_RULES = (
    Rule("too_short", lambda text: is_too_short(size(split_words(text)))),
    Rule("repeated_phrases", _has_repeated_phrases),
)
STYLE_RULES = (
    Rule("repeated_lines", _has_repeated_lines),
    Rule("symbols", _make_char_ratio_check(SYMBOL_PATTERN, 0.03)),
    Rule("capitals", _make_char_ratio_check(r"\p{Lu}", 0.4)),
    Rule("exclamations", _make_char_ratio_check("!", 0.05)),
    Rule("digits", _make_char_ratio_check("[0-9]", 0.4)),
)
ALL_RULES = SIZE_RULES + STYLE_RULES


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = ALL_RULES, sample_size: int = 1000
) -> DataFrame:
    """Return the rows whose ``text`` passes every rule, preserving all columns.

    A null text is treated as empty, which is too short. Rows are evaluated independently, so
    duplicate rows are all kept or all dropped. Empty input gives an empty result.
    """
    ordered_rules = order_rules(docs, rules, sample_size)
    return docs.filter(first_failed_rule(col("text"), ordered_rules).isNull())


def first_failed_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are skipped."""
    failures = (when(rule.rejects(null_to_empty(text)), rule.name) for rule in rules)
    return coalesce(*failures, lit(None).cast("string"))


def order_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 1000
) -> list[Rule]:
    """Time the rules on about ``sample_size`` documents, and order them by rejections per second.

    The sample uses a single partition so that scheduling overhead does not dominate the timings.
    """
    if len(rules) < 2:
        return list(rules)
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    texts = (
        docs.select(null_to_empty("text").alias("text"))
        .sample(fraction, seed=0)
        .repartition(1)
    )
    predicates = [rule.rejects(col("text")) for rule in rules]
    with cached(texts) as sample:
        outcome_counts = sample.groupBy(array(*predicates)).count().collect()
        overhead = _time_predicate(sample, col("text") == "")
        costs = [
            max(_time_predicate(sample, p) - overhead, _MIN_COST_SECONDS)
            for p in predicates
        ]
    order = greedy_order(
        {tuple(outcome): count for outcome, count in outcome_counts}, costs
    )
    return [rules[index] for index in order]


def greedy_order(
    outcome_counts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Order rules by rejections per unit cost, given counts for each combination of rule outcomes.

    A rule is credited only for documents that passed all earlier rules, so redundant rules move to
    the end. Rules that reject no additional documents are ordered by cost.
    """
    order, remaining = [], list(range(len(costs)))
    while remaining:
        passed = {
            key: n
            for key, n in outcome_counts.items()
            if not any(key[rule] for rule in order)
        }
        gains = [
            sum(n for key, n in passed.items() if key[rule])
            for rule in range(len(costs))
        ]
        best = max(
            remaining, key=lambda rule: (gains[rule] / costs[rule], -costs[rule])
        )
        order.append(best)
        remaining.remove(best)
    return order


def _time_predicate(sample: DataFrame, predicate: Column) -> float:
    start_time = time.perf_counter()
    sample.filter(predicate).count()
    return time.perf_counter() - start_time


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = get(sorted_entries, index - 1)
            after = get(sorted_entries, index + 1)
            return key(entry).eqNullSafe(key(before)) | key(entry).eqNullSafe(
                key(after)
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_duplicates)
