"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, and each document as a mixture in which
every segment of a few words has a single language. Languages are added to a document's mixture greedily, with
proportions estimated by expectation-maximisation (EM), while the log-likelihood gain exceeds a penalty (based on Lui,
Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014). A uniform
background distribution accounts for segments in scripts not seen in training.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from sensorlake.llm.frames import deduplicate_by_id, prefer_small_batches
from sensorlake.llm.tasks import (
    sizes_to_offsets,
    expand_run_indices,
    ship_package_to_executors,
    iter_text_blocks,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PENALTY = 10.0

_NGRAM_ORDERS = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEGMENT_WORDS = 5
_PASSAGE_CHARS = 2**18
_BLOCK_BYTES = 4 * _PASSAGE_CHARS
_EM_ITERATIONS = 20
_MAX_LOG_LIKELIHOOD_RATIO = 50.0
_UNIFORM_SMOOTHING_WEIGHT = 0.05
_PLANES_WITH_LETTERS = 4


@dataclass(frozen=True)
class LanguageModel:
    """Sorted `languages` and their n-gram bucket log-probabilities. Uses half a megabyte per language."""

    languages: tuple[str, ...]
    log_chances: np.ndarray


def train_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model by counting the n-grams of each full `text` per `lang` label.

    Rows with a null text or label, no letters, or the label "und" are ignored. Rows are not deduplicated.
    Raises ValueError for more than `max_languages` labels, since the model is broadcast to every executor.
    """
    ship_package_to_executors(docs.sparkSession)
    labelled_df = docs.select(col("lang").cast("string"), "text").filter(
        col("lang") != UNDETERMINED
    )
    labels = sorted(
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise ValueError(
            f"the documents have more than {max_languages} language labels"
        )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(labels), _NUM_BUCKETS), np.int64)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            for label in block["lang"].unique().to_pylist():
                for _, passages in _iter_passage_batches(
                    block["text"].filter(pc.equal(block["lang"], label)).to_pylist()
                ):
                    for buckets in _extract_ngram_features(passages)[0]:
                        counts[labels.index(label)] += np.bincount(
                            buckets, minlength=_NUM_BUCKETS
                        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "seen": counts.ravel()[cells]})

    sparse_counts = labelled_df.filter("text IS NOT NULL").mapInArrow(
        count_ngrams, "cell long, seen long"
    )
    sparse_counts = (
        sparse_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.zeros((len(labels), _NUM_BUCKETS), np.float32)
    counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts["seen"].to_numpy()
    has_ngrams = counts.any(axis=1)
    frequencies = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    log_probs = np.log(
        (1 - _UNIFORM_SMOOTHING_WEIGHT) * frequencies
        + _UNIFORM_SMOOTHING_WEIGHT / _NUM_BUCKETS
    )
    return LanguageModel(
        tuple(label for label, is_trained in zip(labels, has_ngrams) if is_trained),
        log_probs,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Return each document's `doc_id`, `lang_pred`, `score` (0 to 1), `languages` and their `proportions`.

    Predictions use the full `text` and nothing else. `lang_pred` is the trained language with the largest proportion,
    with ties broken by likelihood, then by name. `score` is the expected fraction of segments in that language, and
    is low for mixed, unknown and very short ambiguous texts. `languages` is sorted by descending proportion, with
    "und" for unknown scripts. Each additional language must raise the log-likelihood by more than `penalty` plus half
    the log of the segment count.

    Text that is null or has no letters is labelled "und" with score 0, as is all text if the model is empty. Rows are
    deduplicated by `doc_id`, null ids are dropped, and other columns are ignored. Empty input returns no rows.
    """
    ship_package_to_executors(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _predict_batch(block, broadcast_model.value, penalty)
            for block in iter_text_blocks(batches, _BLOCK_BYTES)
        )

    schema = "doc_id long, lang_pred string, score double, languages array<string>, proportions array<double>"
    return (
        deduplicate_by_id(docs, "doc_id")
        .select(*_id_and_text_columns())
        .mapInArrow(predict, schema)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows that `identify_languages` assigns to one of `languages` with a score of at least `min_score`.

    `languages` defaults to all languages in the model. Each row is classified in the task that reads it, so no join
    is needed. Persist the result if it is reused. Sets a small Arrow batch byte limit unless the session has one.
    """
    prefer_small_batches(docs.sparkSession)
    ship_package_to_executors(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    allowed_languages = pa.array(
        list(model.languages if languages is None else languages), pa.string()
    )

    @arrow_udf("boolean")
    def passes_language_filter(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch({"doc_id": ids, "text": texts}) for ids, texts in columns
        )
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            preds = _predict_batch(block, broadcast_model.value, PENALTY)
            yield pc.and_(
                pc.is_in(preds["lang_pred"], allowed_languages),
                pc.greater_equal(preds["score"], min_score),
            )

    return deduplicate_by_id(docs, "doc_id").filter(
        passes_language_filter(*_id_and_text_columns())
    )


def _id_and_text_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")


def _predict_batch(
    block: pa.RecordBatch, model: LanguageModel, penalty: float
) -> pa.RecordBatch:
    labels = pa.array([*model.languages, UNDETERMINED])
    pred_indices = np.full(block.num_rows, len(model.languages))
    scores = np.zeros(block.num_rows)
    proportions = np.zeros((block.num_rows, len(labels)))
    log_liks, sizes = _score_segments(block["text"].to_pylist(), model)
    if len(log_liks) and model.languages:
        nonempty = np.flatnonzero(sizes)
        sizes = sizes[sizes > 0]
        proportions[nonempty] = estimates = estimate_mixture_proportions(
            log_liks, sizes, penalty
        )
        pred_indices[nonempty] = np.lexsort(
            (-_sum_by_group(log_liks, sizes)[:, :-1], -estimates[:, :-1])
        )[:, 0]
        # Smooth with a one-segment pseudocount spread over all languages to avoid overconfidence on short texts.
        smoothed = (estimates * sizes[:, None] + 1 / len(labels)) / (sizes[:, None] + 1)
        scores[nonempty] = _run_em_step(np.exp(log_liks), sizes, smoothed)[
            np.arange(len(sizes)), pred_indices[nonempty]
        ]
    order = np.argsort(-proportions, axis=1, kind="stable")
    proportions = np.take_along_axis(proportions, order, axis=1)
    offsets = sizes_to_offsets((proportions > 0).sum(axis=1)).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "lang_pred": labels.take(pred_indices),
            "score": scores.clip(0, 1),
            "languages": pa.ListArray.from_arrays(
                offsets, labels.take(order[proportions > 0])
            ),
            "proportions": pa.ListArray.from_arrays(
                offsets, proportions[proportions > 0]
            ),
        }
    )


def estimate_mixture_proportions(
    log_liks: np.ndarray, sizes: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate mixture proportions by document and language. Unselected languages have proportion 0.

    `log_liks` holds log-likelihoods by segment and language, and `sizes` the number of segments per document.
    """
    starts = sizes_to_offsets(sizes)[:-1]
    one_hot = np.eye(log_liks.shape[1])
    proportions = one_hot[_sum_by_group(log_liks, sizes).argmax(axis=1)]
    active = np.arange(len(sizes))
    for num_selected in range(1, len(one_hot)):
        counts = sizes[active]
        active_log_liks = log_liks[expand_run_indices(starts[active], counts)]
        likelihoods = np.exp(active_log_liks)
        baseline = _log_likelihoods(likelihoods, counts, proportions[active])
        potential_gain = np.where(
            proportions[active] > 0,
            -1,
            _sum_by_group(np.maximum(active_log_liks - baseline[:, None], 0), counts),
        )
        candidate = (
            num_selected * proportions[active] + one_hot[potential_gain.argmax(axis=1)]
        ) / (num_selected + 1)
        for _ in range(_EM_ITERATIONS):
            candidate = _run_em_step(likelihoods, counts, candidate)
        accepted = (
            _sum_by_group(
                _log_likelihoods(likelihoods, counts, candidate) - baseline, counts
            )
            > penalty + np.log(counts) / 2
        )
        active = active[accepted]
        proportions[active] = candidate[accepted]
        if not accepted.any():
            break
    return proportions


def _run_em_step(
    likelihoods: np.ndarray, sizes: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    """Run one EM step and return each language's mean posterior over each document's segments."""
    joint = likelihoods * np.repeat(proportions, sizes, axis=0)
    return (
        _sum_by_group(joint / np.einsum("ij->i", joint)[:, None], sizes)
        / sizes[:, None]
    )


def _log_likelihoods(
    likelihoods: np.ndarray, sizes: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    return np.log(
        np.einsum("ij,ij->i", likelihoods, np.repeat(proportions, sizes, axis=0))
    )


def _sum_by_group(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, sizes_to_offsets(sizes)[:-1])


def _score_segments(
    texts: list[str], model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods by segment and language, relative to the segment maximum, and segment counts per text."""
    batch_scores = [np.empty((0, len(model.languages) + 1))]
    sizes = np.zeros(len(texts), np.int64)
    for text_indices, passages in _iter_passage_batches(texts):
        buckets, offsets, segment_counts = _extract_ngram_features(passages)
        np.add.at(sizes, text_indices, segment_counts)
        sums = [
            np.add.reduceat(sum(map(log_probs.take, buckets)), offsets[:-1])
            for log_probs in model.log_chances
        ]
        # Each character appears in an n-gram of every order, so normalize to count it only once.
        batch_scores.append(
            np.column_stack(
                [*sums, -np.log(_NUM_BUCKETS) * _NGRAM_ORDERS * np.diff(offsets)]
            )
            / _NGRAM_ORDERS
        )
    log_liks = np.concatenate(batch_scores)
    return (
        np.maximum(
            log_liks - log_liks.max(axis=1, keepdims=True), -_MAX_LOG_LIKELIHOOD_RATIO
        ),
        sizes,
    )


def _iter_passage_batches(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Split texts into passages and yield size-bounded (text indices, passages) batches. Skip texts without letters."""
    text_indices, passages, batch_chars = [], [], 0
    for text_index, text in enumerate(texts):
        for start in (
            range(0, len(text), _PASSAGE_CHARS) if any(map(str.isalpha, text)) else ()
        ):
            text_indices.append(text_index)
            passages.append(text[start : start + _PASSAGE_CHARS])
            batch_chars += len(passages[-1])
            if batch_chars >= _PASSAGE_CHARS:
                yield text_indices, passages
                text_indices, passages, batch_chars = [], [], 0
    if passages:
        yield text_indices, passages


def _extract_ngram_features(
    passages: list[str],
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash the n-grams ending at each letter and word end. Return the bucket arrays (one per n-gram order), the
    segment offsets into those arrays, and the segment count per passage."""
    padding = " " * _NGRAM_ORDERS
    code_points = np.frombuffer(
        (padding + padding.join(passages) + padding).encode("utf-32-le"), "<u4"
    )
    letters = _build_letter_lookup().take(code_points, mode="clip")
    in_word = letters > 0
    ngram_ends = np.flatnonzero(in_word[1:] | in_word[:-1]) + 1
    buckets = []
    hashes = np.zeros(len(letters), np.uint32)
    for lag in range(_NGRAM_ORDERS):
        hashes[lag:] += letters[: len(letters) - lag] + np.uint32(1)
        hashes *= _HASH_MULTIPLIER
        buckets.append(
            (hashes[ngram_ends] >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp)
        )

    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    first_words = np.searchsorted(
        word_starts,
        sizes_to_offsets([len(padding) + len(passage) for passage in passages]),
    )
    segment_counts = -(-np.diff(first_words) // _SEGMENT_WORDS)
    segment_starts = np.repeat(
        first_words[:-1], segment_counts
    ) + _SEGMENT_WORDS * expand_run_indices(
        np.zeros_like(segment_counts), segment_counts
    )
    return (
        buckets,
        np.append(
            np.searchsorted(ngram_ends, word_starts[segment_starts]), len(ngram_ends)
        ),
        segment_counts,
    )


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point lookup table that maps letters and combining marks to lowercase, and all others to 0."""
    characters = map(chr, range(_PLANES_WITH_LETTERS << 16))
    return np.array(
        [
            ord(char.lower()[0]) * (unicodedata.category(char)[0] in "LM")
            for char in characters
        ],
        np.uint32,
    )
