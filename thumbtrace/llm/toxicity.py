"""Detect toxic passages as maximal scoring segments.

Each word maps to several tokens: the word itself and its prefixes of three to seven characters, which match unseen
variants of an insult. A token's score is its log-odds of occurring in a toxic document, under a Dirichlet prior pooled
from both classes (Monroe, Colaresi and Quinn 2008). A word's score is the mean of its token scores. Non-toxic words
score slightly below zero.

A linear scan (Ruzzo and Tompa 1999) finds all segments whose sum cannot be increased by extending or trimming them. In
clean text the maximum sum follows a Gumbel distribution (Karlin and Altschul 1990), which gives each segment a p-value
adjusted for text length. A short toxic passage is therefore not diluted by a long document around it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, isnotnull, isnull

from thumbtrace.llm.arrays import (
    Batches,
    lengths_to_bounds,
    run_start_mask,
    chunk_batches,
    to_list_array,
    to_matrix,
    parent_indices,
    rows_of,
    to_struct_array,
    chunked_text_udf,
)
from thumbtrace.llm.frames import Checkpoints, with_struct_fields
from thumbtrace.llm.similarity_sketch import ShingleSets, band_keys
from thumbtrace.llm.training import PlattScaler, sample_labelled_documents
from thumbtrace.llm.words import DROP_PUNCTUATION, TokenizedTexts

_STEM_LENGTHS = range(3, 8)
# Calibration uses out-of-fold lexicons. Counts are stored in one cell per (fold, label) pair.
_FOLDS = 4
_CELLS = 2 * _FOLDS
# Weight of the Dirichlet prior, as a fraction of the total token count.
_PRIOR_SHARE = 0.01
# Minimum log-odds for a token to enter the lexicon. Below it, topic and language would outweigh toxicity.
_MIN_LOG_ODDS = 2.0
_SIGNIFICANCE = 0.01

_COUNTS_SCHEMA = "token string, cell int, documents long, uses long"
_SCORES_SCHEMA = "score double, passages array<struct<start: long, end: long, score: double, p_value: double>>"


@dataclass(frozen=True)
class Segments:
    """A chunk's segments in order, as parallel arrays of text index, first and last word index, and score."""

    texts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Toxic `tokens` and their log-odds. The extra last entry of `log_odds` is the default for all other tokens."""

    tokens: pa.Array
    log_odds: np.ndarray

    def segments(self, words: TokenizedTexts) -> Segments:
        """Return all maximal segments of each text."""
        token_variants, codes = _extract_tokens(words)
        token_indices = (
            pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
            for tokens in token_variants
        )
        scores = np.mean([self.log_odds[indices] for indices in token_indices], axis=0)[
            codes
        ]
        segment_rows = [
            (
                text_idx,
                words.bounds[text_idx] + first,
                words.bounds[text_idx] + last,
                score,
            )
            for text_idx in np.flatnonzero(
                np.diff(lengths_to_bounds(scores > 0)[words.bounds])
            )
            for first, last, score in maximal_segments(
                scores[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            )
        ]
        columns = np.array(segment_rows).reshape(-1, 4).T
        return Segments(*columns[:3].astype(np.int64), columns[3])


@dataclass(frozen=True)
class GumbelParams:
    """Null distribution: clean text has `rate * exp(-decay * s)` expected segments per word scoring at least `s`."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, clean_scores: np.ndarray, n_clean_words: int) -> GumbelParams:
        """Fit by maximum likelihood, adding a pseudo-observation of score 1 because exact log-odds decay at rate 1."""
        n_segments = len(clean_scores) + 1
        return cls(
            rate=n_segments / (n_clean_words + 1),
            decay=n_segments / (math.fsum(clean_scores) + 1),
        )

    def surprise(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the surprisal (negative log p-value) of each segment score in a clean text of the given length."""
        log_expected = np.log(self.rate * word_counts) - self.decay * scores
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by `train_toxicity`. Its size is bounded by the lexicon size."""

    lexicon: Lexicon
    extremes: GumbelParams
    calibration: PlattScaler

    def find_toxic_passages(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.split(texts, DROP_PUNCTUATION)
        segments = self.lexicon.segments(words)
        surprisal = self.extremes.surprise(
            segments.scores, words.counts[segments.texts]
        )
        significant = np.flatnonzero(surprisal >= -math.log(_SIGNIFICANCE))
        text_indices = segments.texts[significant]
        continuation_offsets = np.flatnonzero(words.data >> 6 == 0b10)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_char_offsets(words.byte_bounds[text_indices])
        passages = to_struct_array(
            start=to_char_offsets(words.starts[segments.firsts[significant]])
            - text_starts,
            end=to_char_offsets(words.ends[segments.lasts[significant]]) - text_starts,
            score=segments.scores[significant],
            p_value=np.exp(-surprisal[significant]),
        )
        return to_struct_array(
            score=self.calibration(
                _aggregate_surprisal(surprisal, segments.texts, len(texts))
            ),
            passages=to_list_array(
                passages, np.searchsorted(text_indices, np.arange(len(texts) + 1))
            ),
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_tokens: int = 100_000,
) -> ToxicityModel:
    """Train a model with at most `max_tokens` lexicon entries on at most `max_documents` documents labelled 0 or 1.

    Unless both classes are present, the lexicon is empty and every text gets the same score: close to the only
    observed label, or close to 0 if there are no examples.
    """
    with Checkpoints(documents.sparkSession) as checkpoints:
        examples = _drop_near_duplicates(
            sample_labelled_documents(documents, labels, max_documents), checkpoints
        )
        examples = examples.withColumn(
            "cell", expr(f"int(pmod(xxhash64(doc_id), {_FOLDS})) * 2 + label")
        )
        counts = _TokenCounts.gather(examples, max_tokens, checkpoints)
        lexicons = [counts.lexicon(np.arange(_FOLDS) != fold) for fold in range(_FOLDS)]
        out_of_fold = (
            _score_out_of_fold_segments(examples, lexicons)
            .toArrow()
            .sort_by("doc_id")
            .combine_chunks()
        )

    targets = out_of_fold["label"].to_numpy()
    n_words = out_of_fold["n_words"].to_numpy()
    text_indices = pc.list_parent_indices(out_of_fold["scores"]).to_numpy()
    scores = pc.list_flatten(out_of_fold["scores"]).to_numpy()
    gumbel = GumbelParams.fit(
        scores[targets[text_indices] == 0], n_words[targets == 0].sum()
    )
    raw_scores = _aggregate_surprisal(
        gumbel.surprise(scores, n_words[text_indices]), text_indices, len(targets)
    )
    calibration = (
        PlattScaler.fit(raw_scores, targets)
        if len(targets)
        else PlattScaler(slope=0.0, intercept=-5.0)
    )
    return ToxicityModel(counts.lexicon(np.ones(_FOLDS, bool)), gumbel, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and its significant `passages` with character offsets.

    Runs in a single pass with no shuffle. Null and empty texts have no passages and score the same as any text without
    toxic words. Rows are scored independently, including duplicates. Other columns are preserved unless they share a
    name with an output column. Empty input returns an empty result.
    """
    return with_struct_fields(
        documents, chunked_text_udf(model.find_toxic_passages, _SCORES_SCHEMA)("text")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose `score_toxicity` score is below `threshold`, preserving all columns."""
    return documents.filter(
        chunked_text_udf(model.find_toxic_passages, _SCORES_SCHEMA)("text")["score"]
        < threshold
    )


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (first index, last index, sum) for every maximal segment in linear time. Ties favour shorter segments.

    The stack stores each segment with the prefix sums before and after it. A new segment follows back pointers to the
    nearest segment with a lower starting sum, and merges with it if the new segment also has a higher ending sum.
    """
    prefix_sums = np.concatenate(([0], np.cumsum(scores)))
    positive_idx = np.flatnonzero(scores > 0)
    stack: list[tuple[float, float, int, int, int]] = []
    for last, start_sum, end_sum in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        first, back_pointer = last, len(stack) - 1
        while back_pointer >= 0:
            prev_start_sum, prev_end_sum, prev_first, _, prev_back_pointer = stack[
                back_pointer
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                start_sum, first = prev_start_sum, prev_first
                del stack[back_pointer:]
            back_pointer = prev_back_pointer
        stack.append((start_sum, end_sum, first, last, back_pointer))
    return [
        (first, last, end_sum - start_sum)
        for start_sum, end_sum, first, last, _ in stack
    ]


def _aggregate_surprisal(
    surprisal: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return log1p of each text's total surprisal over significant segments, or of its maximum if there are none."""
    max_surprisal = np.zeros(n_texts)
    np.maximum.at(max_surprisal, text_indices, surprisal)
    total_surprisal = np.bincount(
        text_indices, surprisal * (surprisal >= -math.log(_SIGNIFICANCE)), n_texts
    )
    return np.log1p(np.maximum(max_surprisal, total_surprisal))


def _extract_tokens(words: TokenizedTexts) -> tuple[list[pa.Array], np.ndarray]:
    """Return the token variants (full word and prefixes) of the distinct words, and each word's dictionary index."""
    vocabulary, codes = words.dictionary()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary.cast(pa.string())), r"[\pP\pZ\p{Cf}]", ""
    )
    return [
        normalised,
        *(
            pc.utf8_replace_slice(normalised, size, 2**31 - 1, f"*{size}")
            for size in _STEM_LENGTHS
        ),
    ], codes


def _drop_near_duplicates(examples: DataFrame, checkpoints: Checkpoints) -> DataFrame:
    """Deduplicate by LSH band and label, so a frequently copied toxic text does not mark all its words as toxic."""
    n_bands, band_width = 4, 2

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        return rows_of(
            band_keys(
                ShingleSets.of(texts, shingle_words=3).sketches(n_bands * band_width),
                band_width,
            )
        )

    examples = checkpoints.keep(
        examples.withColumn(
            "keys", chunked_text_udf(compute_band_keys, "array<long>")("text")
        )
    )
    deduplicated = examples.select("doc_id", "label", "keys")
    for band in range(n_bands):
        row_number = F.row_number().over(
            Window.partitionBy(col("keys")[band], "label").orderBy("doc_id")
        )
        deduplicated = deduplicated.withColumn("place", row_number).filter("place = 1")
    return examples.join(
        broadcast(checkpoints.keep(deduplicated.select("doc_id"))), "doc_id"
    ).drop("keys")


@dataclass(frozen=True)
class _TokenCounts:
    """Document frequencies (`documents`) and term frequencies (`uses`) of candidate tokens, plus totals, per cell."""

    tokens: pa.Array
    documents: np.ndarray
    uses: np.ndarray
    all_documents: np.ndarray
    all_uses: np.ndarray

    @classmethod
    def gather(
        cls, examples: DataFrame, max_tokens: int, checkpoints: Checkpoints
    ) -> _TokenCounts:
        """Count all tokens and collect those overrepresented in toxic documents, by descending toxic document count."""
        partial_counts = examples.select("cell", "text").mapInArrow(
            _count_tokens, _COUNTS_SCHEMA
        )
        cell_sums = (
            array(
                *(expr(f"sum(if(cell = {cell}, {name}, 0))") for cell in range(_CELLS))
            ).alias(name)
            for name in ("documents", "uses")
        )
        n_clean, n_toxic = (
            sum(col("documents")[cell] for cell in range(label, _CELLS, 2))
            for label in (0, 1)
        )
        counts = checkpoints.keep(
            partial_counts.groupBy("token")
            .agg(*cell_sums)
            .filter(isnull("token") | (n_toxic > 1))
        )

        def collect_counts(df: DataFrame) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            table = df.toArrow()
            doc_freqs, term_freqs = (
                to_matrix(table[name], _CELLS).reshape(-1, _FOLDS, 2)
                for name in ("documents", "uses")
            )
            return table["token"].combine_chunks(), doc_freqs, term_freqs

        total_docs, total_terms = (
            cells.sum(axis=0)
            for cells in collect_counts(counts.filter("token IS NULL"))[1:]
        )
        total_clean, total_toxic = total_docs.sum(axis=0).tolist()
        candidates = counts.filter(
            isnotnull("token") & (n_toxic * total_clean > 4 * n_clean * total_toxic)
        )
        return cls(
            *collect_counts(
                candidates.orderBy(n_toxic.desc(), "token").limit(max_tokens)
            ),
            total_docs,
            total_terms,
        )

    def lexicon(self, fold_mask: np.ndarray) -> Lexicon:
        """Build a lexicon of tokens with high log-odds and a significant association with toxicity in these folds."""
        doc_freqs = self.documents[:, fold_mask].sum(axis=1)
        total_docs = self.all_documents[fold_mask].sum(axis=0)
        term_freqs = self.uses[:, fold_mask].sum(axis=1)
        total_terms = self.all_uses[fold_mask].sum(axis=0)

        def log_odds(counts: np.ndarray) -> np.ndarray:
            smoothed = counts + _PRIOR_SHARE * (counts.sum(axis=-1, keepdims=True) + 1)
            return np.log(
                smoothed / (total_terms + _PRIOR_SHARE * (total_terms.sum() + 1))
            ) @ (-1, 1)

        # Log-likelihood ratio of per-label rates against a pooled rate. More documents contain more tokens that could
        # pass by chance, so the threshold grows with the document count.
        log_ratio = _binomial_log_likelihood(doc_freqs, total_docs).sum(
            axis=1
        ) - _binomial_log_likelihood(doc_freqs.sum(axis=1), total_docs.sum())
        selected = (log_ratio >= math.log(total_docs.sum() + 1) + 1) & (
            log_odds(term_freqs) >= _MIN_LOG_ODDS
        )
        default_log_odds = min(
            log_odds(total_terms - term_freqs[selected].sum(axis=0)), -1e-6
        )
        return Lexicon(
            self.tokens.filter(selected),
            np.append(log_odds(term_freqs[selected]), default_log_odds),
        )


def _binomial_log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the binomial log-likelihood at the observed success rate."""
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(trials, 1))
        for count in (successes, trials - successes)
    )


def _split_by_fold_and_label(batches: Batches) -> Batches:
    """Yield chunks whose rows all have the same fold and label."""
    for batch in batches:
        yield from chunk_batches(
            batch.filter(pc.equal(batch["cell"], cell)) for cell in range(_CELLS)
        )


def _count_tokens(batches: Batches) -> Batches:
    """Yield document and term frequencies for each chunk. The row with a null token holds the chunk totals."""
    for chunk in _split_by_fold_and_label(batches):
        words = TokenizedTexts.split(chunk["text"], DROP_PUNCTUATION)
        cell = chunk["cell"][0]
        token_variants, codes = _extract_tokens(words)
        counts = [
            (pa.nulls(1, pa.string()), [len(chunk)], [len(token_variants) * len(codes)])
        ]
        for variant in map(pc.dictionary_encode, token_variants):
            tokens = variant.indices.to_numpy().astype(np.int64)[codes]
            pairs = np.sort(tokens * len(chunk) + parent_indices(words.bounds))
            counts.append(
                (
                    variant.dictionary,
                    np.bincount(pairs[run_start_mask(pairs)] // len(chunk)),
                    np.bincount(tokens),
                )
            )
        for tokens, doc_freqs, term_freqs in counts:
            cells = pa.repeat(cell, len(tokens))
            yield pa.record_batch(
                {
                    "token": tokens,
                    "cell": cells,
                    "documents": doc_freqs,
                    "uses": term_freqs,
                }
            )


def _score_out_of_fold_segments(
    examples: DataFrame, lexicons: list[Lexicon]
) -> DataFrame:
    """Compute each example's segment `scores` using the lexicon trained with its fold held out."""

    def score_batches(batches: Batches) -> Batches:
        for chunk in _split_by_fold_and_label(batches):
            words = TokenizedTexts.split(chunk["text"], DROP_PUNCTUATION)
            segments = lexicons[chunk["cell"][0].as_py() // 2].segments(words)
            scores = to_list_array(
                segments.scores,
                np.searchsorted(segments.texts, np.arange(len(chunk) + 1)),
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "label": chunk["label"],
                    "n_words": words.counts,
                    "scores": scores,
                }
            )

    examples = examples.withColumn("doc_id", col("doc_id").cast("long"))
    return examples.mapInArrow(
        score_batches, "doc_id long, label int, n_words long, scores array<double>"
    )
