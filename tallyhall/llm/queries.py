"""Queries that run the corpus operators on full tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyhall.llm import quality_rules
from tallyhall.llm.html_extraction import extract_main_text
from tallyhall.llm.jaccard_join import jaccard_components
from tallyhall.llm.line_dedup import remove_repeated_lines
from tallyhall.llm.mixing import Mixture, assign_cyclic_weights, mix_sources
from tallyhall.llm.packing import pack_documents
from tallyhall.llm.secret_scan import LEARNED_KIND, PATTERNS, scan_secrets
from tallyhall.llm.token_files import read_documents, write_token_files
from tallyhall.llm.tokens import ID_TYPE, Encoder
from tallyhall.llm.top_k import quantize, top_k_search
from tallyhall.llm.url_filter import UrlModel, UrlRule, filter_urls, label_by_host_words
from tallyhall.sources import files
from tallyhall.sources.extracts import table_path
from tallyhall.sources.scratch import get_checkpoint_dir

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def build_default_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Build an encoder with the production vocabulary and EOS token id."""
    return Encoder.from_folder(TOKENIZER_FILE, EOS_TOKEN_ID, tokenizer_dir)


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build the production mixture, with a budget of the corpus size and at most three epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.0, max_epochs=3
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the location of each document piece in the packed sequences, with a checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, build_default_encoder(tokenizer_dir), SEQUENCE_LENGTH)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, by rule or a tree model trained on spam hosts."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, URL_RULES, UrlModel.fit(label_by_host_words(pages)))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without duplicate runs of lines, and the count of characters removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", length("text").alias("before"))
    )
    removed_chars = coalesce(col("before") - length("text"), lit(0)).cast("long")
    return cleaned.select("doc_id", "text", removed_chars.alias("removed_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    temp_dir = files.make_temporary_folder(
        spark, files.join(get_checkpoint_dir(spark), "token-files")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, temp_dir, build_default_encoder(tokenizer_dir), SEQUENCE_LENGTH
    )
    return read_documents(spark, temp_dir).select(
        "doc_id",
        "start",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of the matches and all secret spans."""

    def count_matches(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != LEARNED_KIND)
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules.

    Metrics are reported for every document, so the rules based on them add no cost. Those rules
    run first, and the remaining rules are evaluated only on documents that pass them.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    ordered_rules = quality_rules.order_rules(docs, quality_rules.STYLE_RULES)
    text = col("text")
    n_words = col("measures.n_words")
    is_repetitive = quality_rules.is_repetitive(col("measures.n_repeat_words"), n_words)
    base_failed = quality_rules.is_too_short(n_words) | is_repetitive
    passes_rules = (
        ~base_failed & quality_rules.first_failed_rule(text, ordered_rules).isNull()
    )
    metrics = docs.select(
        "doc_id", text, quality_rules.compute_text_metrics(text).alias("measures")
    )
    return metrics.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=3, percent=90
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target in the production mixture."""
    return build_default_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).usage()
