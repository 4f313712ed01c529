"""Quality filtering based on per-document signals and per-host boilerplate detection.

Menus, banners and licence lines repeat across a host's documents. Each line is normalised and hashed, and lines
whose per-host document frequency exceeds the thresholds are removed. Documents with too little remaining text
are rejected. This module uses only built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from farelake.llm.frames import (
    WORD_PATTERN,
    join_summary,
    let,
    deduplicate_by_key,
    store,
    store_summary,
    text_or_empty,
    word_count,
)
from farelake.operators.joins import broadcast_if_small

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5
_NEAR_DUPLICATE_THRESHOLD = 0.75


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``max_line_documents`` of a host's documents, regardless of host
    size. Set ``max_line_share`` to also require that it appears in more than that fraction of them. Exact
    duplicates count as one document, as do a line's canonical document and its near duplicates, so mirrored text
    is not mistaken for boilerplate; choosing among copies is left to deduplication. A document must have at least
    ``min_words`` words before and after removal, retain at least ``min_kept_percent`` of its words, and have at
    most ``max_repeat_percent`` of its words in repeated five-word windows.
    """

    max_line_documents: int = 4
    max_line_share: float = 0.0
    min_words: int = 10
    min_kept_percent: int = 25
    max_repeat_percent: int = 20


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _map_word_windows(
    words: Column, func: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply ``func(start, window_words)`` to each sliding five-word window. Requires at least five words."""
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    return transform(
        starts,
        lambda start: func(
            start, [words[start + offset] for offset in range(_WINDOW_WORDS)]
        ),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows, skipping the sort when all window hashes are distinct."""
    hashes = _map_word_windows(words, lambda _, window: xxhash64(*window))
    windows = _map_word_windows(
        words,
        lambda start, window: struct(
            concat_ws(" ", *window).alias("words"), start.alias("start")
        ),
    )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(_WINDOW_WORDS), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return (
        when(size(words) <= _WINDOW_WORDS, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(
            let(let(sort_array(windows), find_repeated_starts), count_covered_words)
        )
    )


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and five counts over its full ``text``, all zero for null or empty text.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (symbols typical of spam and
    markup), ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words``.
    """
    text = text_or_empty()

    def build_signals(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicates(
                F.filter(_split_lines(text), lambda line: line.rlike(WORD_PATTERN))
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return docs.select(
        "doc_id",
        inline(
            transform(
                array(regexp_extract_all(text, lit(WORD_PATTERN), 0)), build_signals
            )
        ),
    )


def _normalise_line(line: Column) -> Column:
    """Lowercase a line, remove whitespace and replace numbers with 0 so that varying dates and counters match."""
    return regexp_replace(regexp_replace(lower(line), r"\s+", ""), r"\d+", "0")


def _with_canonical_document(shared_lines: DataFrame) -> DataFrame:
    """Add each line's canonical document as ``original``.

    Among the documents containing the line, this is the one whose words in ``shared_lines`` outnumber its other
    words by the largest margin. Ties are broken by the lowest ``doc_id``.
    """
    doc_scores = shared_lines.groupBy("doc_id").agg(
        (F.max("n_words") - 2 * F.sum("words")).alias("own_excess")
    )
    originals = (
        shared_lines.join(doc_scores, "doc_id")
        .groupBy("host", "line")
        .agg(
            F.min(struct("own_excess", "doc_id", "n_words", "content")).alias(
                "original"
            )
        )
    )
    return shared_lines.join(
        broadcast_if_small(store_summary(originals, "originals")), ["host", "line"]
    )


def _find_near_duplicates(docs: DataFrame, shared_lines: DataFrame) -> DataFrame:
    """Return ``doc_id, original_id`` pairs that are at least 75% similar in word count and five-word windows."""
    lengths = col("n_words"), col("original.n_words")
    has_similar_length = least(*lengths) >= greatest(
        lit(_WINDOW_WORDS), _NEAR_DUPLICATE_THRESHOLD * greatest(*lengths)
    )
    pairs = shared_lines.filter(has_similar_length).select(
        "doc_id", col("original.doc_id").alias("original_id")
    )
    pairs = store_summary(pairs.distinct(), "pairs")

    def hash_windows(text_col: str) -> Column:
        words = regexp_extract_all(text_col, lit(WORD_PATTERN), 0)
        return array_distinct(
            let(
                words,
                lambda arr: _map_word_windows(arr, lambda _, window: xxhash64(*window)),
            )
        )

    def is_similar(hash_sets: Column) -> Column:
        overlap = size(array_intersect(hash_sets[0], hash_sets[1]))
        return (
            1 + _NEAR_DUPLICATE_THRESHOLD
        ) * overlap >= _NEAR_DUPLICATE_THRESHOLD * (
            size(hash_sets[0]) + size(hash_sets[1])
        )

    originals = docs.select(
        col("doc_id").alias("original_id"), col("text").alias("original_text")
    )
    originals = store(
        originals.join(broadcast_if_small(pairs), "original_id", "left_semi"),
        "original-texts",
    )
    comparisons = (
        docs.join(broadcast_if_small(pairs), "doc_id")
        .join(broadcast_if_small(originals), "original_id")
        .withColumn(
            "is_copy",
            let(array(hash_windows("text"), hash_windows("original_text")), is_similar),
        )
    )
    return (
        store(comparisons.select("doc_id", "original_id", "is_copy"), "near-copies")
        .filter("is_copy")
        .drop("is_copy")
    )


def find_boilerplate_lines(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for each ``doc_id`` with lines too frequent in its ``host``.

    Line numbers are zero-based. Blank lines are never removed, and documents with a null host are grouped together.
    """
    hashed_docs = docs.select(
        "doc_id", "host", xxhash64("text").alias("content"), "text"
    )
    lines = store(
        hashed_docs.select(
            "*", posexplode(_split_lines(col("text"))).alias("line_no", "line")
        )
        .filter(col("line").rlike(WORD_PATTERN))
        .withColumns(
            {
                "host": xxhash64(isnull("host"), "host"),
                "line": xxhash64(_normalise_line(col("line"))),
                "words": word_count(col("line")),
            }
        )
        .drop("text"),
        "lines",
    )
    host_doc_counts = lines.groupBy("host").agg(
        count_distinct("content").alias("documents")
    )

    def find_frequent_lines(occurrences: DataFrame, extra_doc_count: int) -> DataFrame:
        doc_count = (count_distinct("content") + extra_doc_count).alias("holders")
        frequent = (
            occurrences.groupBy("host", "line")
            .agg(doc_count)
            .filter(col("holders") > limits.max_line_documents)
        )
        if limits.max_line_share:
            frequent = join_summary(frequent, host_doc_counts, "host")
            frequent = frequent.filter(
                col("holders") > limits.max_line_share * col("documents")
            )
        keys = store_summary(frequent.select("host", "line"), "frequent-lines")
        return lines.join(broadcast_if_small(keys), ["host", "line"], "left_semi")

    word_counts = lines.groupBy("doc_id").agg(F.sum("words").alias("n_words"))
    shared_lines = _with_canonical_document(
        store(find_frequent_lines(lines, 0).join(word_counts, "doc_id"), "shared-lines")
    )
    non_canonical = shared_lines.filter("content != original.content").withColumn(
        "original_id", col("original.doc_id")
    )
    non_duplicates = non_canonical.join(
        broadcast_if_small(_find_near_duplicates(docs, non_canonical)),
        ["doc_id", "original_id"],
        "left_anti",
    )
    return (
        find_frequent_lines(non_duplicates, 1)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("line_no")).alias("removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def assess_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Combine ``compute_quality_signals`` and ``find_boilerplate_lines``, and add quality flags to each document.

    ``base_failed`` marks text that is too short or repetitive before cleaning, ``depleted`` marks text with too
    little left after boilerplate removal, and ``kept`` marks text that passes both checks. Null or empty text
    fails. The input is deduplicated on ``doc_id`` with ``deduplicate_by_key``, and only ``doc_id``, ``text`` and
    the ``host_col`` column are read.
    """
    docs = deduplicate_by_key(
        docs.select("doc_id", "text", col(host_col).alias("host"))
    )
    n_words = col("n_words")
    n_removed = col("n_removed_words")
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    too_few_remaining = (n_words - n_removed < limits.min_words) | (
        100 * (n_words - n_removed) < limits.min_kept_percent * n_words
    )
    return (
        compute_quality_signals(docs)
        .join(find_boilerplate_lines(docs, limits), "doc_id", "left")
        .withColumn("removed_lines", coalesce("removed_lines", array()))
        .fillna({"n_removed_words": 0})
        .withColumn("base_failed", (n_words < limits.min_words) | too_repetitive)
        .withColumn("depleted", (n_removed > 0) & too_few_remaining)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with boilerplate lines removed and all columns preserved."""
    accepted = store(
        assess_quality(docs, host_col, limits)
        .filter("kept")
        .select("doc_id", "removed_lines"),
        "verdicts",
    )

    def remove_boilerplate(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return concat_ws("\n", transform(kept_indices, lambda i: lines[i]))

    text = col("doc.text")
    cleaned_text = when(
        size("removed_lines") > 0, let(_split_lines(text), remove_boilerplate)
    ).otherwise(text)
    return (
        deduplicate_by_key(docs)
        .select("doc_id", struct("*").alias("doc"))
        .join(broadcast_if_small(accepted), "doc_id")
        .select(inline(array(col("doc").withField("text", cleaned_text))))
    )
