"""Extract recurring complaint themes from negative feedback and break them down by model.

Each theme starts from a seed: a short n-gram that is much more frequent in negative feedback than in positive. Each
negative clause is assigned to whichever of its seeds covers the most words across all complaints, so clauses are grouped
even when the rest of their wording differs. The theme is the longest span around the seed that all of those clauses
share, in the users' own spelling. The number of themes does not have to be specified in advance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    md5,
    regexp_replace,
    reverse,
    size,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from thumbtrace.functions.words import (
    comment_text,
    word_ngrams,
    words_with_separators,
    words,
)
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.reduction import max_per_key
from thumbtrace.operators.traces import get_model_calls
from thumbtrace.sources.scratch import Scratch

# Fallback theme for complaints with no recurring phrase.
NO_THEME = "(other)"

_CLAUSE_DELIMITER = r"[.;!?\n…。！？；]+"
_SEED_LENGTHS = range(3, 7)


def assign_themes(
    feedback: DataFrame,
    scratch: Scratch,
    min_ratio: float = 2.0,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return each `clause` of negative feedback with its `theme`, or null if it has none.

    A seed must be at least `min_ratio` times as frequent in negative clauses as in positive ones, by a margin of
    `min_z_score` standard deviations. It becomes a theme only if its assigned complaints alone would meet that margin.
    Otherwise they are merged into a theme whose seed contains theirs, if one exists.
    """
    clauses, totals = scratch.keep_measured(
        _extract_clauses(feedback),
        negative=count_if("negative"),
        positive=count_if(~col("negative")),
    )
    mentions = _count_seed_mentions(clauses)
    # The expected count assumes a phrase is as frequent in negative clauses as in positive ones.
    observed = col("negative")
    expected = col("positive") * (totals["negative"] / max(totals["positive"], 1))
    significant_seeds = (
        mentions.groupBy("seed")
        .agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive"))
        .filter(
            (observed >= min_ratio * expected)
            & (observed - expected >= min_z_score * sqrt(observed + expected))
        )
        .select(
            "seed",
            ((observed - expected) * size(split("seed", " "))).alias("words_explained"),
        )
    )
    candidates = skew_safe_join(
        mentions.filter("negative > 0"), significant_seeds, "seed", how="inner"
    )
    best_seeds = max_per_key(candidates, ["clause_id"], ["words_explained", "seed"])
    seeded_clauses = scratch.keep(
        skew_safe_join(clauses.filter("negative"), best_seeds, "clause_id")
    )

    themes = (
        _expand_seeds(seeded_clauses)
        .filter(col("complaints") >= min_z_score**2)
        .withColumn("words", split("seed", " "))
    )
    subphrases = themes.withColumn("part", explode(_candidate_seeds())).withColumn(
        "is_whole", expr("part = seed")
    )
    theme_lookup = max_per_key(
        subphrases, ["part"], ["is_whole", "complaints", "theme"]
    ).selectExpr("part AS seed", "theme")
    return skew_safe_join(seeded_clauses, theme_lookup, "seed").select(
        "feedback_id", "link_target_trace_id", "clause", "theme"
    )


def themes_by_model(
    feedback: DataFrame, traces: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count `complaints` per theme, model and prompt version, with the theme's most frequent clause as `example`.

    `lift` exceeds 1 when the theme makes up a larger share of that model's complaints than of all complaints.
    Complaints with no matching call have a null model.
    """
    clauses = scratch.keep(assign_themes(feedback, scratch))
    clause_counts = (
        clauses.filter("theme IS NOT NULL").groupBy("theme", "clause").count()
    )
    examples = max_per_key(clause_counts, ["theme"], ["count", "clause"]).selectExpr(
        "theme", "clause AS example"
    )

    counts, totals = scratch.keep_measured(
        _complaints_per_model(clauses, traces), everybody=F.sum("complaints")
    )
    model_totals = counts.groupBy("call").agg(F.sum("complaints").alias("of_model"))
    theme_totals = (
        counts.groupBy("theme")
        .agg(F.sum("complaints").alias("of_theme"))
        .join(examples, "theme", "left")
    )
    share_of_theme = col("complaints") / col("of_theme")
    baseline_share = col("of_model") / (totals["everybody"] or 1)
    return skew_safe_join(
        skew_safe_join(counts, model_totals, "call"), theme_totals, "theme"
    ).select(
        "theme",
        "example",
        "call.*",
        "complaints",
        share_of_theme.alias("share_of_theme"),
        (share_of_theme / baseline_share).alias("lift"),
    )


def _is_negative() -> Column:
    """Flag negative feedback by thumbs rating, falling back to a clearly low or high first score, otherwise null."""
    score = col("feedback_score_1")
    return coalesce(
        ~col("feedback_boolean"),
        when(score.between(1, 2), True).when(score.between(4, 5), False),
    )


def _extract_clauses(feedback: DataFrame) -> DataFrame:
    rated = feedback.withColumn("negative", _is_negative()).filter(
        "negative IS NOT NULL"
    )
    # Deduplicate clauses per row so that repetition within one comment does not count as recurrence.
    distinct_clauses = array_distinct(
        transform(split(comment_text(), _CLAUSE_DELIMITER), lambda clause: trim(clause))
    )
    return (
        rated.select(
            "feedback_id",
            "link_target_trace_id",
            "negative",
            explode(distinct_clauses).alias("clause"),
        )
        .filter("clause != ''")
        .withColumn("clause_id", md5("clause"))
    )


def _candidate_seeds() -> Column:
    return array_distinct(
        concat(*(word_ngrams("words", length) for length in _SEED_LENGTHS))
    )


def _count_seed_mentions(clauses: DataFrame) -> DataFrame:
    """Return every candidate `seed` of each distinct clause, with the clause's negative and positive counts."""
    return (
        clauses.groupBy("clause_id", "clause")
        .agg(
            count_if("negative").alias("negative"),
            count_if(~col("negative")).alias("positive"),
        )
        .withColumn("words", words("clause"))
        .select(
            "clause_id",
            "negative",
            "positive",
            explode(_candidate_seeds()).alias("seed"),
        )
        .filter("seed != ''")
    )


def _expand_seeds(seeded_clauses: DataFrame) -> DataFrame:
    """Expand each `seed` into its `theme` and count its `complaints`."""

    def find_common_prefix(tokens: Column) -> Column:
        # The common prefix of the lexicographic min and max is shared by every array in the group.
        min_tokens = F.min(tokens)
        max_tokens = F.max(tokens)
        matches = zip_with(
            min_tokens, max_tokens, lambda left, right: left.eqNullSafe(right)
        )
        return F.slice(
            min_tokens,
            1,
            array_position(array_append(matches, False), False).cast("int") - 1,
        )

    start = col("start")
    length = size(split("seed", " "))
    left_context = reverse(
        find_common_prefix(reverse(F.slice("spelled", 1, start - 1)))
    )
    right_context = find_common_prefix(
        F.slice("spelled", start + length, size("spelled"))
    )
    common_span = array_join(
        concat(left_context, F.min(F.slice("spelled", start, length)), right_context),
        "",
    )
    return (
        seeded_clauses.filter("seed IS NOT NULL")
        .withColumns(
            {
                "words": words("clause"),
                "spelled": words_with_separators(concat(lit(" "), "clause")),
            }
        )
        .withColumn(
            "start",
            array_position(word_ngrams("words", length), col("seed")).cast("int"),
        )
        .groupBy("seed")
        .agg(
            count_distinct("feedback_id").alias("complaints"),
            regexp_replace(common_span, r"^[\s\p{P}]+", "").alias("theme"),
        )
    )


def _complaints_per_model(clauses: DataFrame, traces: DataFrame) -> DataFrame:
    """Count complaints per theme and `call`, a struct of model and prompt version.

    Each feedback row counts once per theme, or under `NO_THEME` if it has none.
    """
    trace_clauses = clauses.withColumnRenamed("link_target_trace_id", "trace_id")
    complaints = (
        trace_clauses.groupBy("feedback_id", "trace_id")
        .agg(collect_set("theme").alias("themes"))
        .select("trace_id", explode_outer("themes").alias("theme"))
        .fillna({"theme": NO_THEME})
    )
    return (
        skew_safe_join(complaints, get_model_calls(traces), "trace_id")
        .groupBy("theme", struct("model", "prompt_version").alias("call"))
        .agg(count("*").alias("complaints"))
    )
