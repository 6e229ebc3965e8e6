"""Detect personal data (PII) by format, then by bootstrapping from the contexts of known matches.

The spans from `macroloom.llm.identifiers` are the seeds. Any other word containing a digit or an @
is a candidate. The words around a mention form its context patterns, such as ``write to _``.
Patterns and instances form a bipartite graph and are scored alternately, as in Snowball (Agichtein
and Gravano, 2000): a pattern is trusted if it matches several known identifiers and few ordinary
words, and a candidate becomes known if trusted patterns match it. Instances found in one pass can
support new patterns in the next.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.functions.sql import comma_join, literal, named_columns
from macroloom.llm.arrays import (
    to_numpy_columns,
    offsets_to_row_indices,
    splitmix64_mix,
)
from macroloom.llm.frames import (
    DOCUMENT_KEY,
    pack_row,
    flat_map_batches,
    unpack_row,
    checkpoint_to_parquet,
    sanitize_text,
)
from macroloom.llm.identifiers import IDENTIFIER_KINDS, Span, find_identifier_spans
from macroloom.llm.words import Words
from macroloom.operators.skew import salted_join

DISCOVERED_KIND = "identifier"

# The offsets of a pattern's words, relative to the mention.
_CONTEXT_TEMPLATES = ((-1,), (-2, -1), (-1, 1), (1, 2))
_CONTEXT_RADIUS = 2
_WINDOW_OFFSETS = tuple(range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1))
_TRIGGER_CHARS = "[0-9@]"
_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_TRIGGER_SUFFIX_PATTERN = re.compile(rf"{_TRIGGER_CHARS}[^ \t-\r]*")
_LEADING_PUNCTUATION = string.punctuation.replace("@", "").replace("+", "")
# Tasks use a 4 MB bitmap filter to choose which contexts to count. It has no false negatives.
_FILTER_WORDS = 1 << 19
# Sampling one in this many windows is enough to prune most patterns. The rest get a full count.
_SCREENING_STRIDE = 64

_MENTIONS_SCHEMA = pa.schema(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "instance": pa.string(),
        "wordings": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapSettings:
    """A pattern needs ``min_support`` distinct known instances and ``min_confidence`` to be trusted.

    Confidence is the fraction of a pattern's matches that are known instances. An ordinary word
    counts as one negative for each distinct five-word window centred on it, and a candidate that
    is not yet known counts as a negative with weight ``unknown_weight``.
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.2
    min_candidate_length: int = 5


@dataclass(frozen=True)
class Extraction:
    """All ``mentions``, the trusted ``patterns``, and the known ``instances`` with their scores."""

    mentions: DataFrame
    patterns: DataFrame
    instances: DataFrame


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add a ``spans`` column (``kind``, ``start``, ``end``), replacing any existing one.

    Span offsets are in code points, and spans are sorted by start, then by kind. All rule-based
    spans are included, and any other mention of a known instance has kind ``identifier``. Null or
    empty text has no spans. Null and duplicate ids are safe: each row gets its own text's spans.
    """
    extraction = bootstrap_patterns(docs, settings)
    rule_based = extraction.mentions.filter("kind IS NOT NULL")
    discovered = salted_join(
        extraction.mentions.filter("kind IS NULL").withColumn(
            "kind", F.lit(DISCOVERED_KIND)
        ),
        extraction.instances.select("instance"),
        ["instance"],
        "key",
    )
    kind_rank = f"array_position(array({comma_join(map(literal, [*IDENTIFIER_KINDS, DISCOVERED_KIND]))}), kind)"
    sorted_spans = f"array_sort(collect_set(struct(start, {kind_rank}, end, kind)))"
    spans = (
        rule_based.unionByName(discovered)
        .groupBy("key")
        .agg(
            *named_columns(
                spans=f"transform({sorted_spans}, s -> struct(s.kind, s.start, s.end))"
            )
        )
    )
    joined = docs.select(F.expr(DOCUMENT_KEY).alias("key"), pack_row(docs)).join(
        spans, "key", "left"
    )
    return unpack_row(
        joined.selectExpr("row", "coalesce(spans, array()) AS spans"), docs, ["spans"]
    )


def redact_spans(text: str = "text", spans: str = "spans") -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share one."""

    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    # Null out texts without spans so they aren't serialized to the Python worker.
    text_to_redact = F.when(F.size(spans) > 0, F.make_valid_utf8(text))
    return F.coalesce(F.arrow_udf(redact, "string")(text_to_redact, spans), text)


def bootstrap_patterns(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> Extraction:
    """Alternately score patterns and instances until a pass adds none or the pass limit is reached.

    An instance counts once per pattern, and an ordinary word once per distinct context window, so
    duplicate documents or passages neither raise nor lower a pattern's confidence.
    """
    mentions = checkpoint_to_parquet(_extract_mentions(docs, settings), "mentions")
    graph = checkpoint_to_parquet(
        _build_pattern_graph(docs, mentions, settings), "pattern-graph"
    )
    seeds = (
        mentions.filter("kind IS NOT NULL")
        .selectExpr("instance", "1D AS score")
        .distinct()
    )
    instances = seeds = checkpoint_to_parquet(seeds, "seeds")
    patterns = _select_trusted_patterns(graph, instances, settings)
    for _ in range(settings.passes):
        trusted_edges = salted_join(
            graph, patterns.select("pattern", "confidence"), ["pattern"], "instance"
        )
        scores = trusted_edges.selectExpr(
            "instance", "confidence AS score"
        ).unionByName(seeds)
        max_scores = scores.groupBy("instance").agg(*named_columns(score="max(score)"))
        prev_count = instances.count()
        instances = checkpoint_to_parquet(max_scores, "instances")
        patterns = _select_trusted_patterns(graph, instances, settings)
        if instances.count() == prev_count:
            break
    return Extraction(mentions, patterns, instances)


def _extract_mentions(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    candidate_docs = docs.filter(F.col("text").rlike(_TRIGGER_CHARS))
    return flat_map_batches(
        candidate_docs.select(F.expr(DOCUMENT_KEY).alias("key"), sanitize_text()),
        "text",
        partial(_find_mentions, min_length=settings.min_candidate_length),
        "start int, end int, kind string, instance string, wordings array<string>,"
        " patterns array<long>, key struct<id: long, hash: long>",
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return instance-pattern edges with pattern totals, pruning patterns that can't be trusted."""
    edges = (
        mentions.selectExpr("instance", "inline(arrays_zip(patterns, wordings))")
        .toDF("instance", "pattern", "wording")
        .distinct()
    )
    totals = edges.groupBy("pattern").agg(*named_columns(n_instances="count(*)"))
    totals = checkpoint_to_parquet(
        totals.filter(f"n_instances >= {settings.min_support}"), "patterns"
    )
    # Sampled windows give a lower bound on negatives, so pruning never drops a viable pattern.
    is_viable = (
        f"n_instances / (n_instances + n_ordinary + 1) >= {settings.min_confidence}"
    )
    for stride in (_SCREENING_STRIDE, 1):
        totals = checkpoint_to_parquet(
            _with_negative_counts(totals, docs, stride).filter(is_viable), "patterns"
        )
    return salted_join(edges, totals, ["pattern"], "instance")


def _with_negative_counts(totals: DataFrame, docs: DataFrame, stride: int) -> DataFrame:
    """Set ``n_ordinary`` to each pattern's number of distinct negative windows.

    Only windows whose hash is a multiple of ``stride`` are counted.
    """
    if totals.isEmpty():
        return totals.withColumn("n_ordinary", F.lit(0).cast("long"))
    bitmap_words = (
        totals.groupBy(F.expr(f"pmod(shiftright(pattern, 6), {_FILTER_WORDS}) AS word"))
        .agg(*named_columns(bits="bit_or(shiftleft(1L, CAST(pattern & 63 AS int)))"))
        .toArrow()
    )
    pattern_bitmap = np.zeros(_FILTER_WORDS, np.int64)
    np.put(pattern_bitmap, *to_numpy_columns(bitmap_words, "word", "bits"))
    find_negatives = partial(
        _find_negative_windows, wanted=pattern_bitmap, stride=stride
    )
    negative_counts = (
        flat_map_batches(
            docs.select(sanitize_text()),
            "text",
            find_negatives,
            "pattern long, window long",
        )
        .distinct()
        .groupBy("pattern")
        .agg(*named_columns(n_ordinary="count(*)"))
    )
    return (
        totals.drop("n_ordinary")
        .join(negative_counts, "pattern", "left")
        .fillna(0, "n_ordinary")
    )


def _select_trusted_patterns(
    graph: DataFrame, instances: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds.

    One negative pseudo-count keeps a pattern with few matches from reaching full confidence.
    """
    negatives = (
        f"{settings.unknown_weight} * (n_instances - sum(score)) + n_ordinary + 1"
    )
    return (
        salted_join(graph, instances, ["instance"], "pattern")
        .groupBy("pattern", "wording", "n_instances", "n_ordinary")
        .agg(
            *named_columns(
                support="count(*)",
                confidence=f"sum(score) / (sum(score) + {negatives})",
            )
        )
        .filter(
            f"support >= {settings.min_support} AND confidence >= {settings.min_confidence}"
        )
    )


def _find_mentions(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    words = Words.of(batch["text"], lower=True)
    rows, word_ranges = [], []
    for index, text in enumerate(batch["text"].to_pylist()):
        matches = list(_WORD_PATTERN.finditer(text))
        for span, first, last in _find_spans_with_word_ranges(
            text, matches, min_length
        ):
            rows.append(
                (
                    *span,
                    text[span.start : span.end],
                    _format_patterns(matches, first, last),
                )
            )
            word_ranges.append((index, first, last))
    doc_index, first, last = np.array(word_ranges, np.int64).reshape(-1, 3).T
    doc_starts = words.offsets[doc_index]
    padded_hashes, positions = _padded_word_hashes(words)
    patterns = np.stack(
        list(
            _hash_patterns(
                padded_hashes,
                positions[doc_starts + first],
                positions[doc_starts + last],
            )
        ),
        axis=1,
    )
    return (
        pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_MENTIONS_SCHEMA)))
        .append_column("patterns", pa.array(patterns.tolist(), pa.list_(pa.int64())))
        .append_column("key", batch["key"].take(doc_index))
    )


def _find_spans_with_word_ranges(
    text: str, words: list[re.Match], min_length: int
) -> Iterator[tuple[Span, int, int]]:
    """Yield rule-based spans, then candidates in other words, with first and last word indices."""

    def word_index_at(position: int) -> int:
        return bisect_right(words, position, key=re.Match.start) - 1

    covered_words = set()
    for span in find_identifier_spans(text):
        first = word_index_at(span.start)
        last = word_index_at(span.end - 1)
        covered_words.update(range(first, last + 1))
        yield span, first, last
    for trigger in _TRIGGER_SUFFIX_PATTERN.finditer(text):
        index = word_index_at(trigger.start())
        word = words[index]
        start = word.end() - len(word[0].lstrip(_LEADING_PUNCTUATION))
        end = word.start() + len(word[0].rstrip(string.punctuation))
        if (
            index not in covered_words
            and end - start >= min_length
            and trigger.start() < end
        ):
            yield Span(start, end, None), index, index


def _format_patterns(words: list[re.Match], first: int, last: int) -> list[str]:
    """Return a mention's patterns in human-readable form, with ``_`` in place of the mention."""

    def context_word(offset: int) -> str:
        index = (first if offset < 0 else last) + offset
        return (
            words[index][0].encode().lower().decode()
            if 0 <= index < len(words)
            else "|"
        )

    return [
        " ".join(
            context_word(offset) if offset else "_" for offset in sorted([*template, 0])
        )
        for template in _CONTEXT_TEMPLATES
    ]


def _padded_word_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts in one padded array, and each word's position in it."""
    # Zero padding between texts keeps a pattern from crossing a document boundary.
    positions = np.arange(words.offsets[-1]) + _CONTEXT_RADIUS * (
        offsets_to_row_indices(words.offsets) + 1
    )
    padded_hashes = np.zeros(
        len(positions) + _CONTEXT_RADIUS * len(words.offsets), np.uint64
    )
    padded_hashes[positions] = words.hashes()
    return padded_hashes, positions


def _hash_patterns(
    padded_hashes: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    templates: tuple = _CONTEXT_TEMPLATES,
) -> Iterator[np.ndarray]:
    """For each template, yield the context hashes of the word ranges from ``first`` to ``last``."""
    for template_id, template in enumerate(templates, start=1):
        hashes = np.uint64(template_id)
        for offset in template:
            hashes = splitmix64_mix(
                hashes + padded_hashes[(first if offset < 0 else last) + offset]
            )
        yield hashes.view(np.int64)


def _find_negative_windows(
    batch: pa.RecordBatch, wanted: np.ndarray, stride: int
) -> pa.RecordBatch:
    """Return the distinct windows where a pattern in the ``wanted`` bitmap matches an ordinary word.

    An ordinary word contains neither a digit nor an @.
    """
    words = Words.of(batch["text"], lower=True)
    word_bytes, word_offsets = words.spelled
    trigger_positions = np.flatnonzero(
        (word_bytes - np.uint8(ord("0")) < 10) | (word_bytes == ord("@"))
    )
    is_ordinary = np.ones(words.spelled.n_rows, bool)
    is_ordinary[np.searchsorted(word_offsets, trigger_positions, "right") - 1] = False
    padded_hashes, positions = _padded_word_hashes(words)
    ordinary_positions = positions[is_ordinary]
    (windows,) = _hash_patterns(
        padded_hashes, ordinary_positions, ordinary_positions, (_WINDOW_OFFSETS,)
    )
    is_sampled = windows % stride == 0
    ordinary_positions = ordinary_positions[is_sampled]
    windows = windows[is_sampled]
    matches = []
    for hashes in _hash_patterns(padded_hashes, ordinary_positions, ordinary_positions):
        hits = np.flatnonzero(
            wanted[hashes >> 6 & (_FILTER_WORDS - 1)] >> (hashes & 63) & 1
        )
        unique_windows, first_indices = np.unique(windows[hits], return_index=True)
        matches.append((hashes[hits[first_indices]], unique_windows))
    return pa.record_batch(list(np.hstack(matches)), ["pattern", "window"])


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
