"""PII detection using regex patterns and a character-level BiLSTM-CRF.

The patterns match standard formats exactly. The tagger also scans the full text and adds what the
patterns miss: obfuscated addresses, phone numbers without a country code and shorter card numbers.

Each text is split into overlapping windows that are decoded independently. Each character takes its
tag from the window in which it has context on both sides. Spans are then extracted from the full
tag sequence, so spans that cross a window boundary are not split.
"""

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import ArrayType

from candlemill.llm import arrays, bilstm_crf
from candlemill.llm.arrays import RaggedArray
from candlemill.llm.bilstm_crf import Network
from candlemill.llm.corpus import (
    BOOLEAN,
    Columns,
    stratified_sample,
    map_batches,
    map_texts,
    text_bytes,
)
from candlemill.llm.pii_patterns import (
    KINDS,
    Span,
    extract_digits,
    is_ip,
    passes_luhn,
    pattern_spans,
)
from candlemill.schemas import LONG, TEXT, schema_of

# The vocabulary is ASCII plus one out-of-vocabulary symbol. Texts are padded with line feeds.
_OTHER, _PADDING = 128, ord("\n")
_CORE, _MARGIN, _WINDOWS_AT_ONCE = 320, 32, 1024
_CONTEXT = 48
_TRAINING_WINDOW = 72
_TRAINING_BATCH = 48

# Data augmentation formats that replace labelled spans during training; # is a random digit.
# The non-PII templates provide negative examples.
_AT_SIGNS = (" [at] ", "[at]", " (at) ", "(at)")
_DOTS = (".", ".", " [dot] ", "[dot]", " (dot) ", "[.]")
_PHONE_TEMPLATES = (
    "(###) ###-####",
    "###-###-####",
    "+## ## #### ####",
    "+###########",
)
_CARD_TEMPLATES = ("#### #### #### ####", "####-####-####-####", "#### ###### #####")
_NON_PII_TEMPLATES = (
    "####-##-##",
    "##/##/####",
    "##:##",
    "#,###.##",
    "#.##.#",
    "(####)",
    "#####",
)

_LOOSE_EMAIL_PATTERN = re.compile(r"\w.*(@|\bat\b).*\w.*(\.|\bdot\b).*\w")
_LOOSE_NUMBER_PATTERN = re.compile(r"[+(]?[0-9][ ().0-9-]*[0-9]")
_LOOSE_CARD_PATTERN = re.compile(r"[1-9](?:[ -]?[0-9]){12,18}")
_MAX_SPAN_LENGTH = 254

_LABELS_TYPE = ArrayType(schema_of(kind=TEXT, start=LONG, end=LONG))
_LABELLED_SCHEMA = schema_of(text=TEXT, spans=_LABELS_TYPE)
_SPANS_TYPE = ArrayType(schema_of(kind=TEXT, start=LONG, end=LONG, by_pattern=BOOLEAN))
_DETECTIONS_SCHEMA = schema_of(doc_id=LONG, spans=_SPANS_TYPE)
_REDACTED_SCHEMA = schema_of(doc_id=LONG, text=TEXT)

Excerpt = tuple[str, list[Span]]


def find_pii(documents: DataFrame, tagger: Network | None) -> DataFrame:
    """Detect PII in each row independently; return ``doc_id`` and ``spans`` by kind and start.

    A span has ``kind``, ``start`` and ``end`` in code points, and ``by_pattern``. All pattern
    matches are included. The optional tagger adds spans that do not overlap a pattern match and
    are plausible for their kind. A null or empty text has no spans.
    """

    def detect(texts: pa.BinaryArray) -> Columns:
        return {"spans": _find_all_spans(arrays.decode_utf8(texts), tagger)}

    return map_texts(documents, detect, _DETECTIONS_SCHEMA)


def redact_pii(documents: DataFrame, tagger: Network | None) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each PII span replaced by a tag such as ``<email>``."""

    def redact(texts: pa.BinaryArray) -> Columns:
        strings = arrays.decode_utf8(texts)
        return {
            "text": list(map(_redact_text, strings, _find_all_spans(strings, tagger)))
        }

    return map_texts(documents, redact, _REDACTED_SCHEMA)


def label_by_patterns(documents: DataFrame, sample_size: int = 20_000) -> DataFrame:
    """Return ``text`` and pattern-matched ``spans`` for up to ``sample_size`` training documents."""

    def label_batch(batch: pa.RecordBatch) -> Columns:
        strings = arrays.decode_utf8(batch["text"])
        return {"text": strings, "spans": list(map(pattern_spans, strings))}

    single_stratum = documents.select("doc_id", lit(0).alias("label"))
    return map_batches(
        stratified_sample(documents, single_stratum, sample_size),
        label_batch,
        _LABELLED_SCHEMA,
    )


def fit_pii_tagger(
    labelled: DataFrame, max_excerpts: int = 20_000, steps: int = 400, hidden: int = 12
) -> Network | None:
    """Train a tagger on ``text`` and ``spans`` rows, or return None if there are no spans.

    Executors extract short excerpts around spans, around numbers and from plain text. Training
    uses at most ``max_excerpts`` of them and runs for ``steps`` batches with data augmentation.
    """
    texts = labelled.select(text_bytes().alias("text"), col("spans").cast(_LABELS_TYPE))
    excerpts_df = map_batches(texts, _extract_excerpts, _LABELLED_SCHEMA)
    sampled_rows = (
        excerpts_df.orderBy(xxhash64("text", "spans"))
        .limit(max_excerpts)
        .toArrow()
        .to_pylist()
    )
    excerpts = [
        (row["text"], [Span(**span) for span in row["spans"]]) for row in sampled_rows
    ]
    if not any(spans for _, spans in excerpts):
        return None
    network = Network.random(_OTHER + 1, len(KINDS), width=8, hidden=hidden)
    # Share initial embeddings within a character class so rare characters need no examples.
    for char_class in (
        string.digits,
        string.ascii_lowercase + chr(_OTHER),
        string.ascii_uppercase,
    ):
        network.embedding[:, list(map(ord, char_class))] = network.embedding[
            :, [ord(char_class[0])]
        ]
    return bilstm_crf.train(
        network,
        _generate_training_batches(excerpts),
        np.linspace(0.04, 0.002, steps).tolist(),
    )


def _encode_characters(strings: list[str]) -> RaggedArray:
    code_points, bounds = arrays.to_code_points(strings)
    return RaggedArray(np.minimum(code_points, _OTHER).astype(np.uint8), bounds)


def _predict_spans(strings: list[str], tagger: Network) -> Iterator[tuple[int, Span]]:
    """Yield the row index and span of each tagger prediction."""
    symbols, bounds = _encode_characters(strings)
    lengths = np.diff(bounds)
    window_counts = -(-lengths // _CORE)
    if not window_counts.any():
        return
    # Pad each text to a multiple of _CORE with margins on both sides so no window spans two texts.
    padded_bounds = arrays.lengths_to_bounds(window_counts * _CORE + _MARGIN)
    padded = np.full(padded_bounds[-1] + _MARGIN, _PADDING, np.uint8)
    text_starts = padded_bounds[:-1] + _MARGIN
    padded[arrays.covered(len(padded), text_starts, text_starts + lengths)] = symbols
    window_starts = np.repeat(
        padded_bounds[:-1], window_counts
    ) + _CORE * arrays.expand_ranges(0 * window_counts, window_counts)
    windows = sliding_window_view(padded, _CORE + 2 * _MARGIN)
    batches = np.array_split(window_starts, -(-len(window_starts) // _WINDOWS_AT_ONCE))
    decoded = [
        bilstm_crf.best_tags(tagger, windows[batch].T.copy()) for batch in batches
    ]
    tags = np.hstack(decoded)[_MARGIN:-_MARGIN].T.ravel()

    core_bounds = arrays.lengths_to_bounds(window_counts * _CORE)
    positions = np.flatnonzero(tags)
    rows = arrays.segment_ids_at(core_bounds, positions)
    is_text = positions - core_bounds[rows] < lengths[rows]
    rows, tags, positions = (
        rows[is_text],
        tags[positions[is_text]],
        (positions - core_bounds[rows])[is_text],
    )
    # If two windows disagree on the kind of a shared span, use the first window's prediction.
    is_start = arrays.changes(rows, positions - np.arange(len(positions))) | (
        tags % 2 == 1
    )
    span_columns = (
        rows[is_start],
        (tags[is_start] - 1) // 2,
        positions[is_start],
        positions[np.roll(is_start, -1)] + 1,
    )
    for row, kind, start, end in zip(*(column.tolist() for column in span_columns)):
        yield row, Span(KINDS[kind], start, end)


def _find_all_spans(strings: list[str], tagger: Network | None) -> list[list[tuple]]:
    pattern_matches = list(map(pattern_spans, strings))
    detections = [[(*span, True) for span in spans] for spans in pattern_matches]
    match_masks = {
        row: arrays.covered(
            len(strings[row]), *np.array([span[1:] for span in spans]).T
        )
        for row, spans in enumerate(pattern_matches)
        if spans
    }
    for row, (kind, start, end) in _predict_spans(strings, tagger) if tagger else ():
        kind = _resolve_kind(kind, strings[row][start:end])
        is_new = row not in match_masks or not match_masks[row][start:end].any()
        if is_new and _is_plausible(strings[row], kind, start, end):
            detections[row].append((kind, start, end, False))
    return [
        sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
        for spans in detections
    ]


def _resolve_kind(kind: str, span_text: str) -> str:
    """Reclassify a long phone number as a card by its Luhn checksum, which the tagger cannot check."""
    is_card = (
        kind == "phone"
        and _LOOSE_CARD_PATTERN.fullmatch(span_text)
        and passes_luhn(span_text)
    )
    return "card" if is_card else kind


def _is_plausible(text: str, kind: str, start: int, end: int) -> bool:
    """Return whether a span is plausible for its kind and is not part of a longer word or key."""
    span_text = text[start:end]
    adjacent_chars = text[start - 1 : start] + text[end : end + 1]
    if len(span_text) > _MAX_SPAN_LENGTH or any(
        char.isascii() and char.isalnum() for char in adjacent_chars
    ):
        return False
    if kind == "email":
        return bool(_LOOSE_EMAIL_PATTERN.fullmatch(span_text))
    if kind == "ip":
        return is_ip(span_text)
    n_digits = (
        len(extract_digits(span_text))
        if _LOOSE_NUMBER_PATTERN.fullmatch(span_text)
        else 0
    )
    return (
        13 <= n_digits <= 19 and passes_luhn(span_text)
        if kind == "card"
        else 9 <= n_digits <= 15
    )


def _redact_text(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _extract_excerpts(batch: pa.RecordBatch) -> Columns:
    texts, labels = [], []
    for text, raw_spans in zip(
        arrays.decode_utf8(batch["text"]), batch["spans"].to_pylist()
    ):
        spans = [Span(**span) for span in raw_spans or ()]
        starts, ends = np.array([span[1:] for span in spans], np.int64).reshape(-1, 2).T
        centres = [*(span[1:] for span in spans), (len(text) // 2,) * 2]
        if number_match := re.search("[0-9]+", text):
            centres.append((number_match.start(),) * 2)
        for start, end in centres:
            excerpt_start, excerpt_end = max(start - _CONTEXT, 0), end + _CONTEXT
            overlapping = (
                spans[i]
                for i in np.flatnonzero((starts < excerpt_end) & (ends > excerpt_start))
            )
            texts.append(text[excerpt_start:excerpt_end])
            labels.append(
                [
                    (kind, a - excerpt_start, b - excerpt_start)
                    for kind, a, b in overlapping
                ]
            )
    return {"text": texts, "spans": labels}


def _generate_training_batches(
    excerpts: list[Excerpt],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely: two thirds PII excerpts, the rest other numbers or plain text."""
    rng = random.Random(0)
    positives = [excerpt for excerpt in excerpts if excerpt[1]]
    negatives = [excerpt for excerpt in excerpts if not excerpt[1]] or positives
    numeric_negatives = [
        excerpt for excerpt in negatives if extract_digits(excerpt[0])
    ] or negatives
    pools = [*[positives] * 4, numeric_negatives, negatives] * (_TRAINING_BATCH // 6)
    while True:
        texts, tags = zip(
            *(_sample_training_window(*rng.choice(pool), rng) for pool in pools)
        )
        yield _encode_characters(list(texts)).units.reshape(len(pools), -1).T, np.array(
            tags
        ).T


def _sample_training_window(
    text: str, spans: list[Span], rng: random.Random
) -> tuple[str, list[int]]:
    """Randomly augment an excerpt's spans and sample a window with per-character tags."""
    augmented, tags, cursor = "", [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if max(start, 0) < cursor:
            continue
        prefix = text[cursor : max(start, 0)]
        span_text = text[max(start, 0) : end]
        inside_tag = 2 * KINDS.index(kind) + 2
        if start >= 0 and end <= len(text):
            random_value = rng.random()
            if random_value < 0.15:
                span_text = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
                inside_tag = 0
            elif random_value < 0.6:
                span_text = _augment_span(kind, span_text, rng)
        begin = inside_tag - 1 if inside_tag and start >= 0 else inside_tag
        tags += [0] * len(prefix) + [begin, *[inside_tag] * len(span_text)][
            : len(span_text)
        ]
        augmented = augmented + prefix + span_text
        cursor = end
    padding = chr(_PADDING) * 4
    augmented = (padding + augmented + text[cursor:] + padding).ljust(
        _TRAINING_WINDOW, chr(_PADDING)
    )
    tags = [0] * len(padding) + tags + [0] * len(augmented)
    begin = rng.randrange(len(augmented) - _TRAINING_WINDOW + 1)
    return (
        augmented[begin : begin + _TRAINING_WINDOW],
        tags[begin : begin + _TRAINING_WINDOW],
    )


def _augment_span(kind: str, span_text: str, rng: random.Random) -> str:
    if kind == "email":
        mailbox, _, domain = span_text.rpartition("@")
        mailbox = rng.choice(
            [mailbox, mailbox.rstrip(string.digits + "._-") or mailbox]
        )
        parts = domain.split(".")[-rng.randint(2, 3) :]
        return mailbox + rng.choice(_AT_SIGNS) + rng.choice(_DOTS).join(parts)
    if kind == "ip":
        return rng.choice(_DOTS).join(str(rng.randrange(256)) for _ in range(4))
    return _fill_template(
        rng.choice(_CARD_TEMPLATES if kind == "card" else _PHONE_TEMPLATES), rng
    )


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in template
    )
