"""Language-model scores for documents: the subword lattice likelihood and a word-count baseline.

Both scores are sums over words, so they are computed once per distinct word in the corpus. The score
table grows with the corpus and stays distributed. A bounded number of the most frequent words are
broadcast, which also removes the hot keys that would skew a join. All other words use a shuffle join.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from rollbook.llm.arrays import Words, to_list_array, lengths_to_offsets
from rollbook.llm.documents import doc_id, sanitize_text
from rollbook.llm.execution import (
    MEGABYTE,
    Columns,
    map_batches,
    map_partitions,
    materialize,
)
from rollbook.llm.lattice import END_MARKER, PieceTrie
from rollbook.llm.vocabulary import Vocabulary

_SUM_COLUMNS = ["n_known", "base_score", "score", "vocabulary_score"]
_LATTICE_BATCH_BYTES = MEGABYTE // 8
_MAX_BROADCAST_WORD_LENGTH = 200


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into ASCII-lowercased words and append the end marker."""
    words = Words.of(pc.ascii_lower(texts))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_MARKER], words.distinct.type)]
    )
    ids = np.insert(words.ids, words.offsets[1:], len(words.distinct))
    return Words(distinct, ids, lengths_to_offsets(words.lengths + 1))


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each token (``word``) across all texts (``seen``) and across texts not held out (``trained``)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens = _tokenize(batch["text"])
        return (
            tokens.distinct,
            tokens.counts(),
            tokens.counts(~batch["held_out"].to_numpy(zero_copy_only=False)),
        )

    partial_counts = map_batches(
        texts, count_batch, "word string, seen long, trained long", 8 * MEGABYTE
    )
    return partial_counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def _run_em_step(
    token_counts: DataFrame,
    trie_bc: Broadcast,
    log_probs: np.ndarray,
    prior_count: float,
) -> np.ndarray:
    """Run one expectation-maximization (EM) step over all training words, without changing the set of pieces."""

    def compute_expected_counts(batches):
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            piece_counts += trie_bc.value.lattice(batch["word"]).expected_uses(
                log_probs, batch["trained"].to_numpy()
            )
        yield np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]

    partial_counts = map_partitions(
        token_counts.filter("trained > 0"),
        compute_expected_counts,
        "piece long, uses double",
        _LATTICE_BATCH_BYTES,
    )
    expected_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    piece_counts = prior_count * np.exp(trie_bc.value.log_probabilities)
    piece_counts[expected_counts["piece"].to_numpy()] += expected_counts[
        "uses"
    ].to_numpy()
    return np.log(piece_counts / piece_counts.sum())


def _score_words(
    token_counts: DataFrame,
    trie_bc: Broadcast,
    log_probs: np.ndarray,
    denominator: float,
) -> DataFrame:
    """Return each ``word`` with its per-occurrence contribution to each of ``_SUM_COLUMNS``."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        lattice = trie_bc.value.lattice(batch["word"])
        marginals = [
            lattice.log_marginals(log_weights)
            for log_weights in (log_probs, trie_bc.value.log_probabilities)
        ]
        train_counts = batch["trained"].to_numpy()
        baseline = np.log10((train_counts + 0.5) / denominator)
        return (
            batch["word"],
            (train_counts > 0).astype(float),
            baseline,
            *(marginal / math.log(10) for marginal in marginals),
        )

    schema = ", ".join(["word string", *(f"{name} double" for name in _SUM_COLUMNS)])
    return map_batches(token_counts, score_batch, schema, _LATTICE_BATCH_BYTES)


def _sum_frequent_token_scores(
    texts: DataFrame, frequent_scores: pa.Table
) -> DataFrame:
    """Sum each text's frequent-token scores with a broadcast lookup, and list its remaining tokens in ``rare``."""
    # Append a row of zeros for words missing from the lookup table.
    values = np.column_stack(
        [np.append(frequent_scores[name].to_numpy(), 0.0) for name in _SUM_COLUMNS]
    )
    lookup_bc = texts.sparkSession.sparkContext.broadcast(
        (frequent_scores["word"].combine_chunks(), values)
    )

    def sum_batch(batch: pa.RecordBatch) -> Columns:
        words, word_scores = lookup_bc.value
        tokens = _tokenize(batch["text"])
        indices = pc.index_in(tokens.distinct, words).fill_null(-1).to_numpy()
        is_rare = (indices < 0)[tokens.ids]
        rare_tokens = to_list_array(
            tokens.distinct.take(tokens.ids[is_rare]),
            lengths_to_offsets(is_rare)[tokens.offsets],
        )
        return (
            batch["doc_id"],
            batch["held_out"],
            tokens.lengths,
            rare_tokens,
            *tokens.totals(word_scores[indices]).T,
        )

    fields = ["doc_id long, held_out boolean, n_tokens long, rare array<string>"]
    return map_batches(
        texts,
        sum_batch,
        ", ".join([*fields, *(f"{name} double" for name in _SUM_COLUMNS)]),
    )


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    em_steps: int = 2,
    prior_count: float = 1000.0,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Compute every document's log10 probability under models trained on the documents not ``held_out``.

    Tokens are the ASCII-lowercased words plus one end marker. The output for each input row has:

    - ``doc_id``, ``held_out``, ``n_tokens``, and ``n_known``, the number of its tokens seen in training.
    - ``train_tokens``: the total number of training tokens.
    - ``base_score``: the likelihood under whole-word counts with additive smoothing of 0.5.
    - ``score``: the marginal over all segmentations into vocabulary pieces. Piece probabilities are fitted
      in ``em_steps`` EM steps, using the vocabulary's scores as a prior with ``prior_count`` total pseudocounts.
    - ``vocabulary_score``: the same marginal under the vocabulary's scores alone.

    A null text is treated as empty and has only the end marker; a null ``held_out`` is treated as false.
    Texts are never truncated. Duplicate rows and rows without an ID are each counted and scored. Other
    columns are ignored, and empty input gives empty output.
    """
    texts = documents.select(
        doc_id(),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitize_text().alias("text"),
    )
    token_counts = materialize(_count_tokens(texts))

    # Bucket words by log2 frequency, so at most 63 rows are collected to the driver.
    bucket = floor(log2("seen"))
    aggregates = [
        count("*").alias("words"),
        F.sum("trained").alias("n"),
        count_if(col("trained") > 0).alias("v"),
    ]
    histogram = token_counts.groupBy(bucket.alias("band")).agg(*aggregates).collect()
    train_tokens = sum(row.n for row in histogram)
    denominator = train_tokens + 0.5 * (sum(row.v for row in histogram) + 1)
    min_bucket = next(
        cutoff
        for cutoff in range(65)
        if sum(row.words for row in histogram if row.band >= cutoff) <= broadcast_words
    )
    is_frequent = (bucket >= min_bucket) & (
        octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )

    trie_bc = documents.sparkSession.sparkContext.broadcast(PieceTrie(vocabulary))
    log_probs = trie_bc.value.log_probabilities
    for _ in range(em_steps):
        log_probs = _run_em_step(token_counts, trie_bc, log_probs, prior_count)

    frequent_scores = _score_words(
        token_counts.filter(is_frequent), trie_bc, log_probs, denominator
    ).toArrow()
    frequent_sums = materialize(
        _sum_frequent_token_scores(texts, frequent_scores).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_sums = (
        frequent_sums.select("row", explode("rare").alias("word"))
        .join(
            _score_words(
                token_counts.filter(~is_frequent), trie_bc, log_probs, denominator
            ),
            "word",
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0.0)) for name in _SUM_COLUMNS
    }
    return frequent_sums.join(rare_sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        totals.pop("n_known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        *(total.alias(name) for name, total in totals.items()),
    )
