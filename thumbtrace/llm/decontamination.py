"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken 2003).

In every span of `window` words, the k-gram with the minimum hash is selected as a fingerprint. Texts that share such a
span select the same k-gram, so a join on fingerprints has no false negatives. Each candidate match is then extended
word by word in both directions, which makes the result exact. Only built-in Spark expressions are used.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Null and empty texts have no words.
Documents with a null `doc_id` and items with a null `item_id` are dropped. Documents are deduplicated by ID, keeping
the greatest text; items that share an ID count as one item with several texts. An empty benchmark matches nothing.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from thumbtrace.llm.frames import Checkpoints, evaluate_once, deduplicate_by_id
from thumbtrace.llm.id_filter import exact_anti_join, approx_semi_join
from thumbtrace.operators.joins import skew_safe_join, with_key_exists

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# A mark packs a fingerprint (high bits) with its word position (low 30 bits, enough for the longest possible text).
_POSITION_MASK = (1 << 30) - 1


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Return the merged document spans that match windows of a benchmark item: `doc_id`, `item_id`, `start`, `end`.

    A window is `window` consecutive words of an item, or the entire item if it is shorter. `start` and `end` are
    zero-based word offsets, and `end` is exclusive.
    """
    window_spec = Window.partitionBy("doc_id", "item_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    _, matches = _find_matches(_deduplicate_documents(documents), benchmark, window)
    matches = matches.withColumn("item_id", explode("item_ids"))
    numbered_matches = matches.withColumn(
        "opens", col("start") > prev_max_end
    ).withColumn("number", count_if("opens").over(window_spec))
    passages = numbered_matches.groupBy("doc_id", "item_id", "number")
    return passages.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "number"
    )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Return `n_words`, `n_hit` (words in a matching window), the matched `item_ids` and `contaminated` per `doc_id`.

    A document is contaminated if it has a match and its matches cover at least `percent` percent of its words.
    """
    return _compute_contamination(
        _deduplicate_documents(documents), benchmark, window, percent
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the documents that `measure_contamination` flags as contaminated, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    report = _compute_contamination(
        documents.select("doc_id", "text"), benchmark, window, percent
    )
    contaminated_ids = Checkpoints(documents.sparkSession).keep(
        report.filter("contaminated").select("doc_id")
    )
    return exact_anti_join(documents, contaminated_ids, "doc_id")


def _deduplicate_documents(documents: DataFrame) -> DataFrame:
    return deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, percent: int
) -> DataFrame:
    word_counts, matches = _find_matches(documents, benchmark, window)
    match_stats = matches.groupBy("doc_id").agg(
        _count_covered_words(collect_set(struct("start", "end"))).alias("n_hit"),
        array_sort(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    n_hit = coalesce("n_hit", lit(0))
    return word_counts.join(match_stats, "doc_id", "left").withColumns(
        {
            "n_hit": n_hit,
            "item_ids": coalesce("item_ids", array()),
            "contaminated": (n_hit > 0) & (100 * n_hit >= percent * col("n_words")),
        }
    )


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    initial = struct(lit(0).cast("long").alias("words"), lit(0).alias("end"))
    return aggregate(array_sort(spans), initial, merge_span)["words"]


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `n_words` and its matching spans (`start`, `end`, `item_ids`), which may overlap.

    All documents are winnowed once; only candidates are tokenized again to extend their matches. The benchmark
    fingerprints are checkpointed first so Spark knows their size and can broadcast them if they are small enough.
    """
    checkpoints = Checkpoints(documents.sparkSession)
    benchmark_index, thresholds = _benchmark_fingerprints(benchmark, window)
    benchmark_index = checkpoints.keep(benchmark_index)

    def fingerprint_document(words: Column) -> Column:
        marks = concat(*(_winnow(words, threshold) for threshold in thresholds))
        return struct(size(words).cast("long").alias("n_words"), marks.alias("marks"))

    marks = documents.select(
        "doc_id", inline(transform(array(_words()), fingerprint_document))
    )
    marks = marks.select(
        "doc_id", "n_words", posexplode_outer("marks").alias("number", "mark")
    )
    marks = marks.withColumn("fingerprint", col("mark").bitwiseAND(~_POSITION_MASK))
    marks = with_key_exists(
        marks, benchmark_index.select("fingerprint").distinct(), "hit"
    ).filter("hit OR coalesce(number, 0) = 0")
    matched_marks = collect_list(when(col("hit"), col("mark")))
    doc_summaries = checkpoints.keep(
        marks.groupBy("doc_id", "n_words").agg(matched_marks.alias("marks"))
    )

    candidate_marks = doc_summaries.filter("size(marks) > 0")
    candidates = approx_semi_join(documents, candidate_marks, "doc_id").join(
        candidate_marks, "doc_id"
    )
    matches = candidates.select(
        "doc_id",
        inline(
            evaluate_once(
                _words(), lambda words: _fingerprints_with_context(words, window)
            )
        ),
    )
    start = col("place") - _common_prefix_length("before", "item_before")
    end = col("place") + _common_prefix_length("after", "item_after")
    matches = skew_safe_join(
        matches, benchmark_index, "fingerprint", how="inner"
    ).withColumns({"start": start, "end": end})
    matches = matches.filter(col("end") - col("start") >= col("needed"))
    return doc_summaries.drop("marks"), matches.select(
        "doc_id", "start", "end", "item_ids"
    )


def _benchmark_fingerprints(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return the fingerprints with their context and minimum match length (`needed`), and the guarantee thresholds.

    Short items need a lower guarantee threshold. Rounding down to a power of two limits the number of thresholds.
    """
    items = benchmark.filter("item_id IS NOT NULL").select(
        "item_id", explode(array(_words())).alias("words")
    )
    items = items.withColumn("needed", least(size("words"), lit(window))).filter(
        "needed > 0"
    )
    threshold = expr(
        f"if(needed = {window}, needed, shiftleft(1, length(bin(needed)) - 1))"
    )
    thresholds = sorted(items.agg(collect_set(threshold)).first()[0]) or [window]
    marks = coalesce(
        *(
            when(threshold == value, _winnow(col("words"), value))
            for value in thresholds
        )
    )
    fingerprints = items.withColumn("marks", marks).select(
        "item_id", "needed", inline(_fingerprints_with_context(col("words"), window))
    )
    fingerprints = fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    grouped = fingerprints.groupBy("fingerprint", "needed", "item_before", "item_after")
    return grouped.agg(collect_set("item_id").alias("item_ids")), thresholds


def _words() -> Column:
    """One translation and a split at spaces take half the time of a regular expression."""
    replacements = (
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(
        split(translate(coalesce("text", lit("")), *replacements), " "), ""
    )


def _winnow(words: Column, threshold: int) -> Column:
    """Select marks so that every span of `threshold` words contains at least one. Ties go to the leftmost."""
    ngram_size = (threshold + 1) // 2
    hashes = _sliding_reduce(
        transform(words, lambda word: xxhash64(word)), ngram_size, xxhash64
    )
    marks = transform(
        hashes,
        lambda value, position: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position),
    )
    window_minima = array_distinct(
        _sliding_reduce(marks, threshold - ngram_size + 1, least)
    )
    return when(size(words) >= threshold, window_minima).otherwise(array())


def _fingerprints_with_context(words: Column, window: int) -> Column:
    """Unpack each of `marks` into its `fingerprint`, position (`place`) and surrounding words.

    `before` holds the preceding words, nearest first, and `after` holds the words from that position onward.
    """

    def unpack_mark(mark: Column) -> Column:
        position = mark.bitwiseAND(_POSITION_MASK).cast("int")
        offsets = sequence(lit(0), lit(window - 1))
        return struct(
            mark.bitwiseAND(~_POSITION_MASK).alias("fingerprint"),
            position.alias("place"),
            transform(offsets, lambda offset: get(words, position - offset - 1)).alias(
                "before"
            ),
            transform(offsets, lambda offset: get(words, position + offset)).alias(
                "after"
            ),
        )

    return transform("marks", unpack_mark)


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` values by recursively combining two half-windows, which may overlap.

    Slicing at every position would be simpler, but inside a lambda each slice copies the whole array.
    """
    if width == 1:
        return values
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        count = size(halves) - shift
        return zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, shift + 1, count),
            lambda a, b: combine(a, b),
        )

    return evaluate_once(
        _sliding_reduce(values, width - shift, combine), combine_halves
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the common prefix length of two word arrays. Nulls are out-of-bounds padding and never match."""
    is_equal = zip_with(left_col, right_col, lambda a, b: (a == b).eqNullSafe(True))
    return array_position(array_append(is_equal, False), False).cast("int") - 1
