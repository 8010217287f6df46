"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (VarDial 2016). A word is a lowercased run of letters. A word found in any
language profile is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known n-grams. A text is assigned the language with the highest mean word score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from rollbook.llm.arrays import Words, hash_char_ngrams, segment_sums, hash_texts
from rollbook.llm.documents import sanitize_text
from rollbook.llm.execution import (
    MEGABYTE,
    Columns,
    derive_columns,
    filter_texts,
    map_partitions,
    materialize,
)
from rollbook.operators.joins import materialize_lookup

UNDETERMINED = "und"

# Features are whole words (order 0) and character n-grams of these orders.
_WORD_ORDER = 0
_NGRAM_ORDERS = (5, 4, 3, 2, 1)
# Words in a text are not independent evidence, so cap the effective word count used for confidence.
_EVIDENCE_WORDS = 10
# Maximum size of the broadcast feature-by-language table, at four bytes per cell.
_MAX_MODEL_CELLS = 2**27


def _split_tokens_and_words(texts: pa.Array) -> tuple[Words, Words]:
    """Tokenize the texts on whitespace, then split the distinct tokens into words."""
    tokens = Words.of(texts)
    return tokens, Words.of(
        pc.replace_substring_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+", " ")
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Feature hashes and a feature-by-language matrix of log frequencies for each order."""

    languages: list[str]
    features: dict[int, pd.Index]
    log_frequencies: dict[int, np.ndarray]

    def _lookup(self, order: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = self.features[order].get_indexer(hashes.view(np.int64))
        scores = np.zeros((len(indices), len(self.languages)))
        scores[indices >= 0] = self.log_frequencies[order][indices[indices >= 0]]
        return scores, indices >= 0

    def word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language scores and whether any feature matched. Unmatched words score zero."""
        scores, is_known = self._lookup(_WORD_ORDER, hash_texts(words))
        for order in _NGRAM_ORDERS:
            unmatched = np.flatnonzero(~is_known)
            ((hashes, offsets),) = hash_char_ngrams(words.take(unmatched), [order])
            totals, hits = (
                segment_sums(values, offsets) for values in self._lookup(order, hashes)
            )
            scores[unmatched], is_known[unmatched] = (
                totals / np.maximum(hits, 1)[:, None],
                hits > 0,
            )
        return scores, is_known

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language, the confidence, and the fraction of words that matched a feature."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), *np.zeros((2, len(texts)))
        tokens, words = _split_tokens_and_words(texts)
        scores, is_known = self.word_scores(words.distinct)
        totals = np.column_stack(
            [
                tokens.totals(words.totals(lang_scores))
                for lang_scores in np.ascontiguousarray(scores.T)
            ]
        )
        word_counts = tokens.totals(words.lengths)
        known_share = tokens.totals(words.totals(is_known)) / np.maximum(word_counts, 1)
        logits = totals / np.maximum(word_counts / _EVIDENCE_WORDS, 1)[:, None]
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(logits.argmax(axis=1))
        return (
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, confidence, 0.0),
            known_share,
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["lang"].unique():
            tokens, words = _split_tokens_and_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            yield pa.repeat(
                language, len(words.distinct)
            ), words.distinct, words.counts(tokens.counts())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], language))
            word_features = hash_texts(lang_batch["word"]), np.arange(
                lang_batch.num_rows + 1
            )
            features = [
                word_features,
                *hash_char_ngrams(lang_batch["word"], _NGRAM_ORDERS),
            ]
            for order, (hashes, offsets) in zip(
                (_WORD_ORDER, *_NGRAM_ORDERS), features, strict=True
            ):
                codes, distinct = pd.factorize(hashes.view(np.int64))
                counts = np.bincount(
                    codes, np.repeat(lang_batch["n"].to_numpy(), np.diff(offsets))
                ).astype(np.int64)
                yield pa.repeat(language, len(distinct)), np.full(
                    len(distinct), order
                ), distinct, counts


def fit_language_profiles(
    documents: DataFrame, min_share: float = 5e-6
) -> LanguageProfiles:
    """Fit language profiles from word and n-gram counts over all documents with a non-null ``lang``.

    A feature is retained if its relative frequency within its language and order is at least ``min_share``.
    This caps a profile at ``1 / min_share`` features per order, regardless of corpus size. A feature
    missing from a language is scored at one tenth the frequency of the rarest feature of that order.
    """
    labelled = documents.where(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    total_count = F.sum("n").alias("n")
    word_counts = map_partitions(
        labelled, _count_words, "lang string, word string, n long", 8 * MEGABYTE
    )
    word_counts = word_counts.groupBy("lang", "word").agg(total_count)
    feature_counts = map_partitions(
        word_counts, _count_features, "lang string, order long, feature long, n long"
    )
    feature_counts = materialize(
        feature_counts.groupBy("lang", "order", "feature").agg(total_count)
    )
    totals = materialize_lookup(
        feature_counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    )
    shares = feature_counts.join(totals, ["lang", "order"]).withColumn(
        "share", col("n") / col("total")
    )
    frequent_features = shares.where(col("share") >= min_share).select(
        "lang", "order", "feature", "share"
    )

    row_count, language_count = frequent_features.agg(
        count("*"), count_distinct("lang")
    ).first()
    if row_count * language_count > _MAX_MODEL_CELLS:
        raise ValueError(
            f"{row_count} features of {language_count} languages are too many to broadcast; raise min_share"
        )
    return _build_profiles(frequent_features.toArrow())


def _build_profiles(frequent_features: pa.Table) -> LanguageProfiles:
    languages = sorted(frequent_features["lang"].unique().to_pylist())
    features, log_frequencies = {}, {}
    for order in (_WORD_ORDER, *_NGRAM_ORDERS):
        order_features = frequent_features.filter(
            pc.equal(frequent_features["order"], order)
        )
        row_indices, distinct = pd.factorize(order_features["feature"].to_numpy())
        shares = order_features["share"].to_numpy()
        frequencies = np.full(
            (len(distinct), len(languages)), shares.min(initial=1.0) / 10, np.float32
        )
        frequencies[
            row_indices,
            pc.index_in(
                order_features["lang"], pa.array(languages, pa.string())
            ).to_numpy(),
        ] = shares
        features[order], log_frequencies[order] = pd.Index(distinct), np.log(
            frequencies
        )
    return LanguageProfiles(languages, features, log_frequencies)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred``, ``score`` and ``known_share`` for every row.

    ``score`` is the confidence, from 0 to 1, among the trained languages. ``known_share`` is the fraction
    of words that match any feature in the profiles; it is low for text in an unseen script.

    Predictions use the full text and no other column. A text that is null or has no letters gets ``und``
    with score 0, as does every text if the profiles are empty. Ties are broken alphabetically by
    language. Duplicate rows get the same result, output columns replace ``keep`` columns of the same
    name, and empty input gives empty output.
    """
    profiles_bc = documents.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double, known_share double"
    return derive_columns(
        documents,
        keep,
        [sanitize_text()],
        lambda texts: profiles_bc.value.predict(texts),
        schema,
    )


def filter_by_language_confidence(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    min_known_share: float = 0.5,
) -> DataFrame:
    """Return the rows whose ``identify_languages`` results meet both thresholds, preserving all columns.

    If the profiles are empty, texts cannot be scored, so every text that contains a letter is kept.
    """
    if not profiles.languages:
        return documents.where(sanitize_text().rlike(r"\pL"))
    profiles_bc = documents.sparkSession.sparkContext.broadcast(profiles)

    def meets_thresholds(texts: pa.Array) -> np.ndarray:
        _, score, known_share = profiles_bc.value.predict(texts)
        return (score.to_numpy() >= min_score) & (known_share >= min_known_share)

    return filter_texts(documents, meets_thresholds)
