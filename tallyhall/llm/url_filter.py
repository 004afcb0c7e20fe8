"""Allow or block URLs using explicit rules, falling back to a gradient-boosted tree classifier.

The classifier uses only lexical features and label statistics for each URL suffix. Feature
extraction and scoring run in the JVM, and only the URLs of a page table are read.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    split,
    struct,
    when,
    xxhash64,
)

from tallyhall.llm.texts import let, null_to_empty, url_host, url_path
from tallyhall.operators.lookups import lookup
from tallyhall.sources.scratch import cached, materialize

# Keywords that indicate a spam, gambling or adult host.
SPAM_HOST_WORDS = (
    "ads adult bet bets betting casino escort gambling payday pills poker porn spam viagra warez"
).split()

# Suffix kind -> (source column, extraction regex).
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:^|\.)([^.]*)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*\.[^.]*)\z"),
    "extension": ("path", r"\.([A-Za-z0-9]{1,8})\z"),
}


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree classifier and the suffix statistics it was trained with.

    If the training data has fewer than two classes, ``trees`` is None and every URL is scored
    with the overall fraction of blocked labels.
    """

    trees: GBTClassificationModel | None
    suffix_counts: DataFrame
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_per_label: int = 10_000,
        n_trees: int = 12,
        max_depth: int = 4,
    ) -> "UrlModel":
        """Train on ``url`` and the boolean label ``blocked``, ignoring rows with a null label.

        Suffix statistics use all labelled URLs. The classifier is trained on a hash-based sample
        of at most ``max_per_label`` rows per class, weighted to restore the class proportions.
        """
        urls_df = _with_url_parts(
            labelled_df.select("url", "blocked").dropna(subset="blocked").distinct()
        )
        urls_df = materialize(urls_df)
        label_counts = dict(urls_df.groupBy("blocked").count().collect())
        blocked_share = label_counts.get(True, 0) / max(sum(label_counts.values()), 1)
        base_model = cls(None, materialize(_count_suffixes(urls_df)), blocked_share)
        if len(label_counts) < 2:
            return base_model

        def sample_class(label: bool) -> DataFrame:
            bucket = pmod(xxhash64("url", "blocked"), lit(label_counts[label]))
            sampled_df = urls_df.filter(
                (col("blocked") == label) & (bucket < max_per_label)
            )
            weight = lit(max(label_counts[label] / max_per_label, 1.0))
            return (
                sampled_df.orderBy(bucket, "url")
                .limit(max_per_label)
                .withColumn("weight", weight)
            )

        features_df = base_model._with_features(
            sample_class(False).union(sample_class(True))
        )
        # Sort the sample in a single partition so that training is deterministic.
        sorted_df = features_df.repartition(1).sortWithinPartitions("url", "blocked")
        label = col("blocked").cast("int").alias("label")
        classifier = GBTClassifier(
            weightCol="weight",
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            seed=0,
        )
        with cached(sorted_df.select("features", "weight", label)) as train_df:
            return replace(base_model, trees=classifier.fit(train_df))

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add ``block_score``, from 0 to 1, to rows with ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls_df.withColumn("block_score", lit(self.blocked_share))
        scored_df = self.trees.transform(self._with_features(urls_df))
        return scored_df.select(
            *urls_df.columns, vector_to_array("probability")[1].alias("block_score")
        )

    def _with_features(self, urls_df: DataFrame) -> DataFrame:
        """Add the feature vector, using out-of-fold suffix statistics to avoid target leakage."""
        keyed_df = urls_df.withColumns({**_extract_suffixes(), "half": 1 - _fold_id()})
        joined_df, features = keyed_df, _lexical_features()
        for kind in _SUFFIX_PATTERNS:
            counts_df = self.suffix_counts.filter(col("kind") == kind).select(
                col("suffix").alias(kind),
                "half",
                struct("seen", "blocked").alias(f"{kind}_n"),
            )
            joined_df = lookup(
                joined_df, counts_df, [kind, "half"], "left", skew_from=keyed_df
            )
            seen, blocked = (
                coalesce(f"{kind}_n.{field}", lit(0)) for field in ("seen", "blocked")
            )
            features += [
                floor(log2(seen + 1)),
                (blocked + self.blocked_share) / (seen + 1),
            ]
        feature_array = array(*(feature.cast("double") for feature in features))
        return joined_df.withColumn("features", array_to_vector(feature_array))


def label_by_host_words(
    urls_df: DataFrame, keywords: Sequence[str] = SPAM_HOST_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: ``blocked`` if a host token is a keyword.

    The keywords are not model features, so the classifier generalises to hosts without them.
    """
    host_tokens = split(url_host("url"), "[^a-z]+")
    return urls_df.select(
        "url", arrays_overlap(host_tokens, lit(list(keywords))).alias("blocked")
    )


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, returning page_id, host, path, rule, verdict and block_score.

    The longest matching rule takes precedence, with ties going to the first one listed.

    A null URL, or one without ``://``, has an empty host and path and is classified by the model.
    Every input row produces an output row, even with a null or duplicate id. Other columns are
    ignored, and empty input produces empty output.
    """
    matched_df = _with_url_parts(pages_df.select("page_id", "url")).withColumn(
        "fit", _longest_matching_rule(rules)
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return model.score(matched_df).select(
        "page_id", "host", "path", "fit.rule", verdict, "block_score"
    )


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string's characters in bits, or 0 for an empty string."""
    length = F.length(text)

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / length
        return acc - let(probability, lambda p: p * log2(p))

    characters = array_remove(array_distinct(split(text, "")), "")
    return aggregate(characters, lit(0.0), add_entropy_term)


def _with_url_parts(urls_df: DataFrame) -> DataFrame:
    return urls_df.withColumns(
        {"url": null_to_empty("url"), "host": url_host("url"), "path": url_path("url")}
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _lexical_features() -> list[Column]:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(F.length(text), lit(1))

    return [
        *map(F.length, (url, host, path, query)),
        count_matches(path, "[^/]+"),
        count_matches(host, "[^.]+"),
        count_matches(host, "-"),
        count_matches(query, "[^&;]+"),
        count_matches(url, "%[0-9A-Fa-f]{2}"),
        *map(digit_ratio, (url, host)),
        *map(entropy, (url, host)),
    ]


def _extract_suffixes() -> dict[str, Column]:
    return {
        kind: lower(regexp_extract(source_col, pattern, 1))
        for kind, (source_col, pattern) in _SUFFIX_PATTERNS.items()
    }


def _fold_id() -> Column:
    return pmod(xxhash64("url"), lit(2))


def _count_suffixes(labelled_df: DataFrame) -> DataFrame:
    """Count the total and blocked URLs per suffix in each of the two folds."""
    return (
        labelled_df.withColumns({**_extract_suffixes(), "half": _fold_id()})
        .unpivot(["half", "blocked"], list(_SUFFIX_PATTERNS), "kind", "suffix")
        .groupBy("kind", "suffix", "half")
        .agg(count("*").alias("seen"), count_if("blocked").alias("blocked"))
    )
