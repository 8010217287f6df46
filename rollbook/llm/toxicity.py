"""Toxicity scores from a recurrent network that reads every overlapping window of a document.

Each word enters as two learned vectors: one for the word itself, and the element-wise maximum of
those of its character n-grams, which carries over to inflected and unseen words. A document is as
toxic as its worst window, so a short outburst is not diluted by a long text. Labels are per document,
so training corrects just that window.

The network is fitted on a bounded sample and broadcast. Scoring needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, octet_length, xxhash64

from rollbook.llm.arrays import (
    Words,
    hash_char_ngrams,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    hash_texts,
)
from rollbook.llm.documents import (
    DOCUMENT_KEY,
    doc_id,
    document_key_columns,
    sanitize_text,
)
from rollbook.llm.execution import (
    MEGABYTE,
    derive_columns,
    filter_texts,
    materialize,
    release_freed_memory,
)
from rollbook.llm.recurrent import Adam, ForwardPass, init_weights, sigmoid

RaggedArray = tuple[np.ndarray, np.ndarray]

# Shorter n-grams, such as the ending of "worthless", occur in too many harmless words.
_NGRAM_ORDER = 5
_MAX_TERM_LENGTH = 24
_WINDOW_BATCH_SIZE = 384


@dataclass(frozen=True)
class ToxicitySettings:
    """The bounds of the training sample, the shape of the network, and the length of training.

    The sample holds at most ``sample_documents`` whole documents and ``sample_bytes`` of text for
    each of the two labels. Words and n-grams need ``min_documents`` of them to get a vector.
    """

    sample_documents: int = 2500
    sample_bytes: int = 8 * MEGABYTE
    min_documents: int = 2
    window_words: int = 32
    stride_words: int = 24
    vector_size: int = 8
    hidden_size: int = 8
    batch_clean: int = 20
    batch_toxic: int = 10
    steps: int = 240
    network_rate: float = 0.03
    vector_rate: float = 0.3
    vector_noise: float = 0.15
    word_dropout: float = 0.3
    uncounted_share: float = 0.3
    seed: int = 0


def _extract_terms(texts: pa.Array) -> Words:
    """The words in lower case, without the punctuation around them. An overlong one is read as several."""
    words = Words.of(texts)
    bare = pc.utf8_trim(pc.utf8_lower(words.distinct), ".,;:!?\"'()[]«»“”‘’¿¡*#$%&")
    is_long = pc.greater(pc.utf8_length(bare), _MAX_TERM_LENGTH)
    cut = pc.replace_substring_regex(
        bare.filter(is_long), f".{{{_MAX_TERM_LENGTH}}}", r"\0 "
    )
    terms = Words.of(pc.replace_with_mask(bare, is_long, cut))
    ids, offsets = _take_ragged((terms.ids, terms.offsets), words.ids)
    return Words(terms.distinct, ids, offsets[words.offsets])


def _hash_features(terms: pa.Array) -> list[RaggedArray]:
    """Two ragged arrays of hashes: each term itself, and its character n-grams."""
    return [
        (hash_texts(terms), np.arange(len(terms) + 1)),
        *hash_char_ngrams(terms, [_NGRAM_ORDER]),
    ]


def _take_ragged(items: RaggedArray, chosen: np.ndarray) -> RaggedArray:
    values, offsets = items
    lengths = offsets[chosen + 1] - offsets[chosen]
    return values[concat_ranges(offsets[chosen], lengths)], lengths_to_offsets(lengths)


class _Embedding:
    """A vector for each known feature. A term gets the maximum of zero and its features' vectors.

    The first component starts as the log-count ratio of Wang and Manning (ACL 2012). That points the
    attention at the telling words from the first step, which a label per document alone would not.
    """

    def __init__(
        self,
        features: RaggedArray,
        texts: RaggedArray,
        toxic: np.ndarray,
        settings: ToxicitySettings,
        random,
    ):
        codes, hashes = pd.factorize(features[0])
        found = np.zeros((2, len(hashes)))
        for ids, label in zip(np.split(texts[0], texts[1][1:-1]), toxic, strict=False):
            found[label, _take_ragged((codes, features[1]), ids)[0]] += 1
        expected = found[0] * (found[1].sum() + 1) / (found[0].sum() + 1)
        known = found.sum(axis=0) >= settings.min_documents
        self.index = pd.Index(hashes[known])
        self.vectors = random.uniform(
            0, 0.02, (known.sum(), settings.vector_size)
        ).astype(np.float32)
        # Positive only for a feature that toxic documents hold over twice as often as expected.
        self.vectors[:, 0] = np.log((found[1] + 2) / (2 * expected + 2))[known]

    def rows(self, features: RaggedArray) -> RaggedArray:
        """The known features of each term, as rows of ``vectors``."""
        rows = self.index.get_indexer(features[0])
        return rows[rows >= 0], lengths_to_offsets(rows >= 0)[features[1]]

    def pooled(self, term_rows: RaggedArray) -> np.ndarray:
        rows, offsets = term_rows
        pooled = np.zeros((len(offsets) - 1, self.vectors.shape[1]), np.float32)
        filled = np.diff(offsets) > 0
        pooled[filled] = np.maximum.reduceat(
            self.vectors.take(rows, axis=0), offsets[:-1][filled]
        ).clip(0)
        return pooled

    def descend(self, term_rows: RaggedArray, steps: np.ndarray) -> None:
        """Take each term's step off the components that gave its maximum."""
        rows = term_rows[0]
        term = offsets_to_parent_indices(term_rows[1])
        np.subtract.at(
            self.vectors,
            rows,
            steps[term] * (self.vectors[rows] == self.pooled(term_rows)[term]),
        )


class ToxicityModel:
    """The network, fitted to texts with labels of 0 and 1. Given just one label or none, it always gives that or 0.

    Training sees the labels in fixed shares. ``odds`` then restores how common toxic documents really are.
    """

    def __init__(
        self,
        texts: pa.Array,
        toxic: np.ndarray,
        odds: float,
        settings: ToxicitySettings,
    ):
        if not 0 < settings.stride_words <= settings.window_words:
            raise ValueError(
                "stride_words must be from 1 to window_words, so that every word is read"
            )
        self.settings = settings
        self.constant = None if 0 < toxic.sum() < len(toxic) else float(toxic.any())
        random = np.random.default_rng(settings.seed)
        terms = _extract_terms(texts)
        features = _hash_features(terms.distinct)
        # Counted clean text looks cleaner than any new text will, so some is kept back for the network to meet.
        counted = np.flatnonzero(
            (toxic == 1) | (random.random(len(toxic)) >= settings.uncounted_share)
        )
        counted_terms = _take_ragged((terms.ids, terms.offsets), counted)
        self.embeddings = [
            _Embedding(kind, counted_terms, toxic[counted], settings, random)
            for kind in features
        ]
        self.weights = init_weights(
            2 * settings.vector_size, settings.hidden_size, random
        )
        if self.constant is None:
            self._fit(terms, self._rows(features), toxic, random)
            self.weights["output_bias"] += np.log(
                odds * settings.batch_clean / settings.batch_toxic
            )

    def _rows(self, features: list[RaggedArray]) -> list[RaggedArray]:
        return [
            embedding.rows(kind)
            for embedding, kind in zip(self.embeddings, features, strict=True)
        ]

    def _term_vectors(self, rows: list[RaggedArray]) -> np.ndarray:
        """A row for each term, and a last one of zeros for padding."""
        parts = [
            embedding.pooled(kind)
            for embedding, kind in zip(self.embeddings, rows, strict=True)
        ]
        return np.pad(np.hstack(parts), [(0, 1), (0, 0)])

    def _windows(self, ids: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """One or more windows per text, as rows of term ids that are padded with -1."""
        width = self.settings.window_words
        stride = self.settings.stride_words
        counts = 1 + (np.maximum(np.diff(offsets) - width, 0) + stride - 1) // stride
        positions = (
            np.repeat(offsets[:-1], counts) + stride * concat_ranges(0, counts)
        )[:, None] + np.arange(width)
        positions[positions >= np.repeat(offsets[1:], counts)[:, None]] = -1
        return np.append(ids, np.int32(-1))[positions], lengths_to_offsets(counts)

    def _read(self, vectors: np.ndarray, windows: np.ndarray) -> ForwardPass:
        return ForwardPass(
            self.weights,
            np.ascontiguousarray(vectors.take(windows.T, axis=0).mT),
            windows.T >= 0,
        )

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
        return np.concatenate(
            [
                self._read(vectors, windows[at : at + _WINDOW_BATCH_SIZE]).logits
                for at in starts
            ]
        )

    def _fit(
        self,
        terms: Words,
        rows: list[RaggedArray],
        toxic: np.ndarray,
        random: np.random.Generator,
    ) -> None:
        optimiser = Adam(self.weights)
        settings = self.settings
        classes = [np.flatnonzero(toxic == label) for label in (0, 1)]
        for step in range(settings.steps):
            drawn = np.concatenate(
                list(
                    map(
                        random.choice,
                        classes,
                        [settings.batch_clean, settings.batch_toxic],
                    )
                )
            )
            batch, draws = np.unique(drawn, return_counts=True)
            ids, offsets = _take_ragged((terms.ids, terms.offsets), batch)
            ids, used = pd.factorize(ids)
            vectors = self._term_vectors([_take_ragged(kind, used) for kind in rows])
            # Hiding some words' own vectors makes their characters suffice, as they must for unseen words.
            vectors[
                random.random(len(vectors)) < settings.word_dropout,
                : settings.vector_size,
            ] = 0
            vectors += settings.vector_noise * random.standard_normal(
                vectors.shape, np.float32
            )
            windows, bounds = self._windows(ids, offsets)
            worst = windows[
                np.lexsort(
                    (self._logits(vectors, windows), offsets_to_parent_indices(bounds))
                )[bounds[1:] - 1]
            ]

            reading = self._read(vectors, worst)
            errors = (
                (sigmoid(reading.logits) - toxic[batch]) * draws / len(drawn)
            ).astype(np.float32)
            by_weight, by_input = reading.gradients(errors)
            pace = min(1.0, 2 * (1 - step / settings.steps))
            optimiser.step(by_weight, settings.network_rate * pace)
            present = worst.T >= 0
            moves = np.hsplit(settings.vector_rate * pace * by_input.mT[present], 2)
            for embedding, kind, move in zip(self.embeddings, rows, moves, strict=True):
                embedding.descend(_take_ragged(kind, used[worst.T[present]]), move)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability that its worst window is toxic; 0 if it has no words."""
        terms = _extract_terms(texts)
        if self.constant is not None:
            return self.constant * (terms.lengths > 0)
        vectors = self._term_vectors(self._rows(_hash_features(terms.distinct)))
        windows, bounds = self._windows(terms.ids, terms.offsets)
        worst = np.maximum.reduceat(self._logits(vectors, windows), bounds[:-1])
        return sigmoid(worst.astype(float)) * (terms.lengths > 0)


def _sample_training_data(
    documents: DataFrame, labelled: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """``text, toxic``. Documents are drawn by a hash of their identity, and only the texts drawn are moved."""
    drawn = []
    for label in (0, 1):
        members = labelled.where(
            (col("toxic") == label) & (col("size") <= settings.sample_bytes)
        )
        order = [xxhash64(lit(settings.seed), *DOCUMENT_KEY), *DOCUMENT_KEY]
        room = settings.sample_bytes
        for row in members.orderBy(*order).take(settings.sample_documents):
            if row.size <= room:
                drawn.append(row.asDict())
                room -= row.size
    wanted = pa.Table.from_pylist(
        drawn, pa.schema(dict.fromkeys([*DOCUMENT_KEY, "toxic"], "int64"))
    )
    wanted = broadcast(documents.sparkSession.createDataFrame(wanted))
    texts = (
        documents.select(*document_key_columns(), sanitize_text().alias("text"))
        .join(wanted, DOCUMENT_KEY)
        .distinct()
    )
    return texts.toArrow().sort_by([(name, "ascending") for name in DOCUMENT_KEY])


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the network to a sample of the documents that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    Null ids and labels teach nothing, and a document with both labels counts as toxic. The same input
    gives the same model, however it is partitioned.
    """
    label = col("toxic").cast("int")
    verdicts = (
        labels.where(label.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max(label).alias("toxic"))
    )
    sizes = documents.select(
        doc_id(), *document_key_columns(), octet_length(sanitize_text()).alias("size")
    )
    labelled = materialize(sizes.distinct().join(verdicts, "doc_id").drop("doc_id"))
    clean, toxic = labelled.agg(
        *(count_if(col("toxic") == value) for value in (0, 1))
    ).first()
    sample = _sample_training_data(documents, labelled, settings)
    odds = (toxic + 1) / (clean + 1)
    model = ToxicityModel(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), odds, settings
    )
    # Fitting needs far more memory than the model, and the jobs that follow share this process.
    del sample
    release_freed_memory()
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The columns ``keep`` and ``score``, from 0 to 1, for every row.

    Only the text is read, and every window of it however long it is. Null and empty texts, and
    others without a word, score 0. Repeated rows are each scored, a kept column named ``score`` is
    replaced, and no rows give no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return derive_columns(
        documents,
        keep,
        [sanitize_text()],
        lambda texts: [shared.value.scores(texts)],
        "score double",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return filter_texts(documents, lambda texts: shared.value.scores(texts) < threshold)
