"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF).

Tokens are lowercased runs of letters and digits. Their features are the word and its prefixes, so
that an insult is recognised in inflections that were never labelled.

The CRF is trained on labelled spans. When only document labels are available, :func:`label_spans`
derives the spans from cues: features that distinguish toxic documents from clean ones.

A document's score is a logistic function of three aggregates of its token marginals: the maximum,
the mass of the remaining tokens, and the log of the mass per token. Their weights are learned from
the labels, which show whether a single hit makes a document toxic or also occurs in clean ones.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, log, size, when, xxhash64
from pyspark.sql.types import ArrayType

from candlemill.frames import materialize
from candlemill.llm import arrays, words
from candlemill.llm.arrays import HashIndex, SpanHasher, Spans
from candlemill.llm.chain_crf import ChainCrf, Sequences, fit_crf, compute_marginals
from candlemill.llm.corpus import (
    BINARY,
    BOOLEAN,
    SPANS_TYPE,
    Columns,
    stratified_sample,
    map_batches,
    map_texts,
    text_bytes,
    derive_text_column,
)
from candlemill.schemas import DOUBLE, LONG, schema_of
from candlemill.storage import scratch_folder

THRESHOLD = 0.5

_PREFIX_LENGTHS = (4, 5, 6)
_FEATURES_PER_TOKEN = 1 + len(_PREFIX_LENGTHS)
_EXCERPT_TOKENS = 8
_COUNT_BATCH_BYTES = 2 << 20

# Minimum toxic-to-clean frequency ratio and minimum document frequency for a cue.
_MIN_RATIO, _MIN_DOCUMENTS = 25, 3
# A cue is redundant if a stronger cue occurs in at least this fraction of its documents.
_COOCCURRENCE_THRESHOLD = 0.9

# The prior scores a document by its most toxic token. The weights are for the intercept and the
# three aggregates, which saturate at two additional hits and at one hit per 40 tokens.
_PRIOR_WEIGHTS = (-5.0, 10.0, 0.0, 0.0)
_MANY_MORE_HITS = 2
_DENSE_TOKENS = 40
_LEAST_DENSITY = 1e-3

_EVIDENCE_SCHEMA = schema_of(label=BOOLEAN, evidence=ArrayType(DOUBLE))
_COUNTS_SCHEMA = schema_of(feature=LONG, toxic=LONG, clean=LONG)
_MATCHED_CUES_SCHEMA = schema_of(found=ArrayType(LONG))
_LABELLED_SCHEMA = schema_of(text=BINARY, spans=SPANS_TYPE)
_FEATURES_SCHEMA = schema_of(feature=LONG)
_EXCERPTS_SCHEMA = schema_of(excerpt=BINARY, repeats=LONG)
_SCORES_SCHEMA = schema_of(doc_id=LONG, score=DOUBLE, spans=SPANS_TYPE)


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary of sorted feature hashes, the CRF, and the document scoring weights."""

    features: np.ndarray
    crf: ChainCrf
    evidence_weights: tuple[float, ...] = _PRIOR_WEIGHTS


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_size: int = 30_000
) -> ToxicityModel:
    """Train on up to ``sample_size`` labelled documents, with each class capped at half of that.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are ignored. If no
    feature distinguishes the toxic documents, the model classifies nothing as toxic.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    with scratch_folder(documents.sparkSession) as folder:
        sample = materialize(
            stratified_sample(documents, labels, sample_size), f"{folder}/sample"
        )
        model = fit_span_tagger(materialize(label_spans(sample), f"{folder}/spans"))
        return _calibrate_model(model, sample) if len(model.features) else model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and toxic ``spans`` per row, using only its text.

    A text without tokens gets the lowest score, and a long clean text scores barely higher. Spans
    are runs of tokens with a marginal of at least 0.5, as end-exclusive code point offsets.
    """
    return map_texts(documents, _Tagger(model), _SCORES_SCHEMA)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below ``threshold``."""
    tagger = _Tagger(model)
    return documents.filter(
        derive_text_column(lambda texts: tagger(texts)["score"], DOUBLE) < threshold
    )


def label_spans(sample: DataFrame, max_cues: int = 2048) -> DataFrame:
    """Convert a bounded sample of binary ``text`` and boolean ``label`` to ``text`` and ``spans``.

    Spans cover the tokens in toxic documents that match one of the ``max_cues`` strongest cues.
    """
    cues = HashIndex(_drop_cooccurring_cues(sample, _select_cues(sample, max_cues)))

    def label_batch(batch: pa.RecordBatch) -> Columns:
        tokens = _Tokens.of(batch["text"])
        in_span = np.zeros(len(tokens.features), bool)
        in_span[tokens.sequences(cues).tokens] = True
        in_span &= batch["label"].to_numpy(zero_copy_only=False)[
            arrays.segment_ids(tokens.words.bounds)
        ]
        return {"text": batch["text"], "spans": tokens.spans(in_span)}

    return map_batches(sample, label_batch, _LABELLED_SCHEMA)


def fit_span_tagger(
    labelled: DataFrame, max_features: int = 50_000, max_excerpts: int = 50_000
) -> ToxicityModel:
    """Train the CRF on rows of ``text`` and toxic ``spans``, given as code point offsets.

    The vocabulary is the ``max_features`` most frequent features inside spans. Tasks split the texts
    into short excerpts. Most are identical once encoded, so they are deduplicated and counted. The
    CRF is fitted to the ``max_excerpts`` most frequent ones.
    """
    labelled = labelled.select(text_bytes().alias("text"), "spans")

    def extract_span_features(batch: pa.RecordBatch) -> Columns:
        tokens = _Tokens.of(batch["text"])
        return {"feature": tokens.features[tokens.within(batch["spans"])].ravel()}

    span_features = map_batches(
        labelled.filter(size("spans") > 0), extract_span_features, _FEATURES_SCHEMA
    )
    feature_counts = (
        span_features.groupBy("feature").count().orderBy(desc("count"), "feature")
    )
    features = np.sort(
        feature_counts.limit(max_features).toArrow()["feature"].to_numpy()
    )
    vocabulary = HashIndex(features)

    def count_excerpts(batch: pa.RecordBatch) -> Columns:
        tokens = _Tokens.of(batch["text"])
        counts = tokens.excerpts(
            vocabulary, tokens.within(batch["spans"])
        ).value_counts()
        return {"excerpt": counts.field("values"), "repeats": counts.field("counts")}

    excerpts = (
        map_batches(labelled, count_excerpts, _EXCERPTS_SCHEMA)
        .groupBy("excerpt")
        .agg(F.sum("repeats").alias("repeats"))
        .orderBy(desc("repeats"), xxhash64("excerpt"))
        .limit(max_excerpts)
        .toArrow()
    )
    encoded = arrays.from_binary_array(excerpts["excerpt"].combine_chunks()).units.view(
        np.int32
    )
    tags, feature_ids = np.hsplit(encoded.reshape(-1, 1 + _FEATURES_PER_TOKEN), [1])
    bounds = np.arange(len(excerpts) + 1) * _EXCERPT_TOKENS
    sequences = Sequences(
        np.nonzero(feature_ids >= 0)[0], feature_ids[feature_ids >= 0], bounds
    )
    crf = fit_crf(
        sequences, tags[:, 0] > 0, excerpts["repeats"].to_numpy(), len(features)
    )
    return ToxicityModel(features, crf)


class _Tokens(NamedTuple):
    """The tokens of a batch, with one row of feature hashes per token."""

    text_bounds: np.ndarray
    words: Spans
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray) -> "_Tokens":
        characters, tokens = words.tokenize_normalized(texts)
        hasher, (starts, ends, _) = SpanHasher(characters.units), tokens
        prefixes = (
            hasher(starts, np.minimum(starts + n, ends)) + n for n in _PREFIX_LENGTHS
        )
        features = np.column_stack([hasher(starts, ends), *prefixes])
        return cls(characters.bounds, tokens, features.view(np.int64))

    def sequences(self, vocabulary: HashIndex) -> Sequences:
        flat_indices, feature_ids = vocabulary.matches(self.features.ravel())
        return Sequences(
            flat_indices // _FEATURES_PER_TOKEN, feature_ids, self.words.bounds
        )

    def spans(self, in_span: np.ndarray) -> pa.ListArray:
        """Convert a token mask to spans, as offsets into each text."""
        starts, ends, bounds = arrays.find_runs(in_span, self.words.bounds)
        spans = Spans(self.words.starts[starts], self.words.ends[ends - 1], bounds)
        return arrays.to_span_lists(spans, self.text_bounds)

    def within(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the tokens that start inside a span of their text."""
        return arrays.spans_to_mask(spans, self.text_bounds)[self.words.starts]

    def excerpts(self, vocabulary: HashIndex, in_span: np.ndarray) -> pa.BinaryArray:
        """Encode texts as fixed-length excerpts of token tags and feature ids, -1 where absent."""
        lengths = np.diff(self.words.bounds)
        bounds = arrays.lengths_to_bounds(lengths + -lengths % _EXCERPT_TOKENS)
        positions = arrays.expand_ranges(bounds[:-1], lengths)
        table = np.full((bounds[-1], 1 + _FEATURES_PER_TOKEN), -1, np.int32)
        table[positions[in_span], 0] = 1
        flat_indices, feature_ids = vocabulary.matches(self.features.ravel())
        table[
            positions[flat_indices // _FEATURES_PER_TOKEN],
            1 + flat_indices % _FEATURES_PER_TOKEN,
        ] = feature_ids
        byte_offsets = (
            np.arange(0, len(table) + 1, _EXCERPT_TOKENS)
            * table.itemsize
            * table.shape[1]
        )
        return arrays.to_binary_array(
            arrays.RaggedArray(table.ravel().view(np.uint8), byte_offsets)
        )


class _Tagger:
    """Scores batches of texts inside a task."""

    def __init__(self, model: ToxicityModel):
        self._known = HashIndex(model.features)
        self._model = model

    def __call__(self, texts: pa.BinaryArray) -> Columns:
        tokens = _Tokens.of(texts)
        marginals, _ = compute_marginals(self._model.crf, tokens.sequences(self._known))
        rows = arrays.segment_ids(tokens.words.bounds)
        max_marginal = np.zeros(len(texts))
        np.maximum.at(max_marginal, rows, marginals)
        # Squaring keeps the small marginals of many non-toxic tokens from accumulating.
        mass = np.bincount(rows, marginals**2, len(texts))
        lengths = np.diff(tokens.words.bounds)
        extra_mass = np.minimum(mass - max_marginal**2, _MANY_MORE_HITS)
        density = np.clip(
            _DENSE_TOKENS * mass / np.maximum(lengths, 1), _LEAST_DENSITY, 1
        )
        evidence = np.column_stack(
            [
                np.ones(len(texts)),
                max_marginal,
                extra_mass,
                max_marginal * np.log(density),
            ]
        )
        return {
            "evidence": list(evidence),
            "score": _logistic((evidence * self._model.evidence_weights).sum(axis=1)),
            "spans": tokens.spans(marginals >= THRESHOLD),
        }


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate_model(
    model: ToxicityModel, sample: DataFrame, penalty: float = 0.3
) -> ToxicityModel:
    """Fit the evidence weights by logistic regression, L2-regularized towards their prior."""
    tagger = _Tagger(model)

    def compute_evidence(batch: pa.RecordBatch) -> Columns:
        return {"label": batch["label"], **tagger(batch["text"])}

    rows = map_batches(sample, compute_evidence, _EVIDENCE_SCHEMA).toArrow()
    evidence = np.vstack(rows["evidence"].to_numpy())
    labels = rows["label"].to_numpy()
    weights = np.array(_PRIOR_WEIGHTS)
    for _ in range(60):
        probs = _logistic(evidence @ weights)
        gradient = (labels - probs) @ evidence - penalty * (weights - _PRIOR_WEIGHTS)
        hessian = (evidence.T * probs * (1 - probs)) @ evidence + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(np.abs(step).max(), 1)
    return replace(model, evidence_weights=tuple(weights.round(6).tolist()))


def _count_features(batch: pa.RecordBatch) -> Columns:
    """Count features by label, counting each distinct word once per document."""
    tokens = _Tokens.of(batch["text"])
    rows = arrays.segment_ids(tokens.words.bounds)
    order = np.argsort(tokens.features[:, 0] + rows)
    distinct = order[arrays.changes(tokens.features[order, 0], rows[order])]
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)[rows[distinct]]
    encoded = pa.array(tokens.features[distinct].ravel()).dictionary_encode()
    bins = 2 * encoded.indices.to_numpy() + np.repeat(is_toxic, _FEATURES_PER_TOKEN)
    counts = np.bincount(bins, minlength=2 * len(encoded.dictionary))
    return {"feature": encoded.dictionary, "clean": counts[::2], "toxic": counts[1::2]}


def _select_cues(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the features that are far more frequent in toxic documents, most significant first.

    To correct for multiple testing, a feature's G statistic must reach the maximum expected by chance.
    """
    toxic, clean = col("toxic"), col("clean")
    sums = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    with scratch_folder(sample.sparkSession) as folder:
        counts = map_batches(
            sample, _count_features, _COUNTS_SCHEMA, _COUNT_BATCH_BYTES
        )
        counts = materialize(counts.groupBy("feature").agg(*sums), f"{folder}/counts")
        is_tested = toxic + clean >= _MIN_DOCUMENTS
        total_toxic, total_clean, n_tested = counts.agg(
            *sums, count_if(is_tested)
        ).first()
        if not (total_toxic and total_clean and n_tested):
            return np.empty(0, np.int64)

        def g_test_term(count: Column, total: int) -> Column:
            expected = (toxic + clean) * (total / (total_toxic + total_clean))
            return when(count > 0, 2 * count * log(count / expected)).otherwise(0)

        g_stat = g_test_term(toxic, total_toxic) + g_test_term(clean, total_clean)
        meets_ratio = toxic / total_toxic >= _MIN_RATIO * clean / total_clean
        cues = counts.filter(meets_ratio & (g_stat >= 2 * math.log(n_tested))).orderBy(
            g_stat.desc(), "feature"
        )
        return cues.limit(limit).toArrow()["feature"].to_numpy()


def _drop_cooccurring_cues(sample: DataFrame, cues: np.ndarray) -> np.ndarray:
    """Drop cues found in too few documents, or mostly with a stronger cue, as in duplicated text."""
    hash_order = np.argsort(cues)
    index = HashIndex(cues[hash_order])

    def find_document_cues(batch: pa.RecordBatch) -> Columns:
        tokens, cue_ids, bounds = _Tokens.of(batch["text"]).sequences(index)
        rows, cue_ids = np.divmod(
            np.unique(arrays.segment_ids_at(bounds, tokens) << 32 | cue_ids), 1 << 32
        )
        return {
            "found": np.split(
                hash_order[cue_ids], np.flatnonzero(arrays.changes(rows))[1:]
            )
        }

    document_cues = map_batches(
        sample.filter("label"), find_document_cues, _MATCHED_CUES_SCHEMA
    ).toArrow()["found"]
    cooccurrence = np.zeros((len(cues), len(cues)), np.int32)
    for cue_ids in document_cues.to_numpy():
        cooccurrence[np.ix_(cue_ids, cue_ids)] += 1
    doc_counts = cooccurrence.diagonal()
    max_overlap = np.tril(cooccurrence, -1).max(axis=1, initial=0)
    is_informative = (doc_counts >= _MIN_DOCUMENTS) & (
        max_overlap < _COOCCURRENCE_THRESHOLD * doc_counts
    )
    return np.sort(cues[is_informative])
