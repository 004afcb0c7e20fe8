"""Remove duplicate runs of lines across a corpus using a suffix array.

Documents are encoded as sequences of line ids. Suffixes that begin with the same lines are adjacent
in the suffix array, and form a longest common prefix (LCP) interval of at least that depth. The
earliest member of an interval is the first occurrence, and all others are duplicates.

Lines are trimmed before comparison. A blank line counts as part of the preceding line, so it
neither breaks a run nor forms one. Occurrences are ordered by ``doc_id``, then by line position
within the document.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    greatest,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhall.llm.suffix_array import SuffixArray, build_suffix_array
from tallyhall.llm.texts import WHITE_SPACE, unpack_row_with_text, document_key, let
from tallyhall.operators.lookups import lookup
from tallyhall.operators.ordered import OrderedRows
from tallyhall.sources.scratch import materialize

_LINE_SPLIT_PATTERN = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"
_WORD_SEPARATOR_PATTERN = r"[\x20\x09-\x0D]"
_FINGERPRINT_COLUMNS = ["high_hash", "low_hash"]


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    drop_emptied: bool = False,
    seed_length: int = 16,
    min_documents: int = 5,
) -> DataFrame:
    """Return ``docs`` with duplicate runs of lines removed from each text.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters. A shorter
    run qualifies if it has multiple words and appears in at least ``min_documents`` documents. This
    removes boilerplate but keeps single words and rare repeats, which recur by chance. The first
    occurrence of every line is kept, and a text without duplicates is returned unchanged. With
    ``drop_emptied``, documents that lose all their lines are dropped.

    Null and empty texts pass through. Null ids sort first. Rows with the same id and text are
    treated as one document and get the same result; rows with the same id but different texts are
    separate documents in a deterministic order. Other columns are preserved, and ``n_chars`` is
    updated to match the text. Empty input gives an empty result.
    """
    runs = find_duplicate_runs(docs, min_lines, min_chars, seed_length, min_documents)
    spans = runs.groupBy("document").agg(
        collect_list(struct("position", "end")).alias("spans")
    )
    keyed = docs.select(
        document_key("text").alias("document"), struct("*").alias("row")
    )
    to_remove = transform(
        "spans", lambda run: sequence(run["position"], run["end"] - 1)
    )

    def rebuild_text(lines: Column) -> Column:
        to_keep = array_except(sequence(lit(0), size(lines) - 1), flatten(to_remove))
        return array_join(transform(to_keep, lambda position: lines[position]), "\n")

    is_unchanged = col("spans").isNull()
    original = col("row.text")
    text = when(is_unchanged, original).otherwise(
        let(_split_lines(original), rebuild_text)
    )
    cleaned = lookup(keyed, spans, "document", "left").withColumn("cleaned", text)
    if drop_emptied:
        cleaned = cleaned.filter(
            is_unchanged | (_trim_whitespace(col("cleaned")) != "")
        )
    return cleaned.select(*unpack_row_with_text(docs, col("cleaned")))


def find_duplicate_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    seed_length: int = 16,
    min_documents: int = 5,
) -> DataFrame:
    """Return runs that also occur earlier, as ``document``, ``position`` and exclusive ``end``.

    No run is contained in another. Together they cover exactly the lines of all qualifying runs.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    lines = materialize(_find_repeated_lines(docs, min_lines, min_chars))
    suffix_array = build_suffix_array(lines, seed_length)
    matches = _find_earlier_matches(suffix_array, min_lines).select(
        "place.*", "matched"
    )
    qualifying_length = when(F.max("matched") >= F.max("needed"), F.max("matched"))
    longest_runs = (
        matches.unionByName(
            lines.select("document", "position", "needed"), allowMissingColumns=True
        )
        .unionByName(
            _find_frequent_short_runs(lines, min_documents), allowMissingColumns=True
        )
        .groupBy("document", "position")
        .agg(greatest(qualifying_length, F.max("common")).alias("length"))
        .filter("length IS NOT NULL")
        .select("document", "position", (col("position") + col("length")).alias("end"))
    )
    prev_end = F.max("end").over(
        _document_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        longest_runs.withColumn("reach", prev_end)
        .filter("end > coalesce(reach, 0)")
        .drop("reach")
    )


def _find_repeated_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each repeated line with its id and the minimum length of a run starting there.

    ``short_runs`` holds the line ids of each multi-word run that starts there but is too short to
    qualify. A unique line ends every run anyway, so it is excluded from the suffix array.
    """
    line = _trim_whitespace(col("line"))
    exploded = docs.select(document_key("text").alias("document"), "text").select(
        "document", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    hashes = (xxhash64(lit(name), line).alias(name) for name in _FINGERPRINT_COLUMNS)
    n_chars = length(line).alias("chars")
    is_phrase = line.rlike(_WORD_SEPARATOR_PATTERN).alias("is_phrase")
    hashed = materialize(
        exploded.select("document", "position", n_chars, is_phrase, *hashes)
    )
    repeated = (
        hashed.filter("chars > 0")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .count()
        .filter("count > 1")
    )
    ids = materialize(
        repeated.drop("count").withColumn("symbol", monotonically_increasing_id())
    )
    qualifying_lengths = (
        when(
            F.sum("chars").over(_document_window().rowsBetween(0, count - 1))
            >= min_chars,
            count,
        )
        for count in range(1, min_lines)
    )
    min_run_length = coalesce(*qualifying_lengths, lit(min_lines)).alias("needed")
    with_ids = (
        lookup(hashed, ids, _FINGERPRINT_COLUMNS).drop(*_FINGERPRINT_COLUMNS).distinct()
    )
    runs = array(*(_short_run_ids(count, min_chars) for count in range(1, min_lines)))
    short_runs = runs.cast("array<array<long>>").alias("short_runs")
    return with_ids.select("document", "position", "symbol", min_run_length, short_runs)


def _short_run_ids(n_lines: int, min_chars: int) -> Column:
    """Return the ids of the ``n_lines`` lines starting at the current row.

    The result is null if the run reaches ``min_chars``, is a single word or is not contiguous.
    """
    run_window = _document_window().rowsBetween(0, n_lines - 1)
    is_short = F.sum("chars").over(run_window) < min_chars
    is_contiguous = (
        lead("position", n_lines - 1).over(_document_window()) - col("position")
        < n_lines
    )
    is_multiword = col("is_phrase") | lit(n_lines > 1)
    ids = array(
        *(lead("symbol", offset).over(_document_window()) for offset in range(n_lines))
    )
    return when(is_short & is_contiguous & is_multiword, ids)


def _find_frequent_short_runs(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return duplicates of short runs found in many documents, with their length as ``common``."""
    location = struct("document", "position").alias("place")
    runs = lines.select(location, explode("short_runs").alias("run")).filter(
        "run IS NOT NULL"
    )
    first_occurrences = materialize(
        runs.groupBy("run")
        .agg(
            F.min("place").alias("original"),
            count_distinct("place.document").alias("holders"),
        )
        .filter(col("holders") >= min_documents)
    )
    duplicates = lookup(runs, first_occurrences, "run").filter("place > original")
    return duplicates.select("place.*", size("run").alias("common"))


def _find_earlier_matches(suffix_array: SuffixArray, min_lines: int) -> DataFrame:
    """Return suffix locations, each with the length in lines of a match with an earlier suffix.

    Identical suffixes match in full, and adjacent suffixes match for their LCP, which yields whole
    runs. An earlier match may also be non-adjacent in the array. LCP intervals find those for up
    to ``min_lines`` lines, which is sufficient because overlapping matches of that length cover
    any longer run.
    """
    first_occurrences = suffix_array.entries.select(
        "name", col("place").alias("original")
    )
    identical = lookup(suffix_array.suffixes, first_occurrences, "name").filter(
        "place > original"
    )
    adjacent = suffix_array.entries.filter("lcp > 0").select(
        greatest("place", "previous"), "lcp"
    )
    return (
        identical.select("place", col("length").alias("matched"))
        .union(adjacent)
        .union(_find_lcp_interval_duplicates(suffix_array.entries, min_lines))
    )


def _find_lcp_interval_duplicates(entries: DataFrame, max_depth: int) -> DataFrame:
    """Return all but the earliest member of each LCP interval, with the interval's depth in lines.

    An interval of depth ``d`` starts wherever the LCP drops below ``d``. It may span many
    partitions, so its start index is propagated with a distributed running maximum.
    """
    depths = range(1, max_depth + 1)
    start_aggs = {
        f"opener_{d}": (F.max, when(col("lcp") < d, col("index"))) for d in depths
    }
    sorted_entries = OrderedRows.sort(
        entries.select("index", "place", "length", "lcp"), "index"
    )
    members = materialize(
        sorted_entries.with_running(**start_aggs)
        .result()
        .select(
            "place", "length", posexplode(array(*start_aggs)).alias("below", "opener")
        )
        .filter("below < length")
        .select("place", (col("below") + 1).alias("depth"), "opener")
    )
    keys = ["depth", "opener"]
    first_occurrences = members.groupBy(*keys).agg(F.min("place").alias("original"))
    return (
        lookup(members, first_occurrences, keys)
        .filter("place > original")
        .select("place", "depth")
    )


def _split_lines(text: Column) -> Column:
    return split(text, _LINE_SPLIT_PATTERN)


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _document_window() -> WindowSpec:
    return Window.partitionBy("document").orderBy("position")
