"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra columns of any name. Texts are never
truncated, and empty input yields empty output. Run as a script to write the packed segments.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhall.llm.jaccard_join import keep_one_per_component
from tallyhall.llm.line_dedup import remove_repeated_lines
from tallyhall.llm.packing import pack_documents
from tallyhall.llm.quality_rules import filter_by_quality
from tallyhall.llm.queries import (
    SEQUENCE_LENGTH,
    read_corpus_table,
    build_default_encoder,
    build_default_mixture,
)
from tallyhall.session import build_session
from tallyhall.sources.scratch import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Each row is evaluated independently.
    """
    return filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line spans and drop documents left empty as a result.

    Null and empty texts pass through, null IDs sort first, and identical rows get the same result.
    """
    return remove_repeated_lines(docs, drop_emptied=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Documents match at 80% Jaccard similarity over five-word shingles. Rows with no words or a
    null ID never match and are kept. Identical rows are deduplicated.
    """
    return keep_one_per_component(docs, width=5, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows.

    Null is treated as a separate source. Rows with no words are dropped, and duplicate rows are
    counted individually.
    """
    return build_default_mixture(docs).texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per segment with its token IDs.

    Null or empty text encodes to just the EOS token. Rows with null or duplicate IDs are all packed.
    """
    return pack_documents(docs, build_default_encoder(), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
