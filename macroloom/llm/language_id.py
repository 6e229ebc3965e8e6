"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Spherical k-means fits
a few centroids per language to cover its scripts and registers. A text is assigned the language of
the centroid with the highest cosine similarity, and is rejected if it is much farther from that
centroid than training texts of the same language and similar length are.
"""

import unicodedata
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.sql import named_columns
from macroloom.llm.arrays import (
    Ragged,
    to_numpy_columns,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from macroloom.llm.frames import (
    flat_map_batches,
    map_column_batches,
    sanitize_text,
    with_struct_fields,
)
from macroloom.operators.ordering import top_n_per_group

UNDETERMINED = "und"

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_WORD_SEPARATOR = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Texts are compared within their length band, floor(log2(letter count)).
_N_BANDS = 32

_VECTOR_SCHEMA = "lang string, place int, features array<int>, weights array<float>"
_RESULT_SCHEMA = "lang_pred string, score double, rejected boolean"
_RESULT_COLUMNS = ["lang_pred", "score", "rejected"]


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters for the language classifier.

    Centroids are fitted on at most ``sample_per_language`` distinct texts per language. Document
    frequencies and rejection thresholds use all training texts. A text is rejected if its cosine
    similarity is below ``rejection_ratio`` times the expected value. ``max_languages`` bounds the
    model size, at 256 kB per centroid; more distinct labels raise an error.
    """

    longest_ngram: int = 3
    centroids_per_language: int = 4
    clustering_passes: int = 6
    sample_per_language: int = 1000
    rejection_ratio: float = 0.25
    max_languages: int = 256


class _NgramCounts(NamedTuple):
    """The distinct features, term frequencies and letter count of each text."""

    features: Ragged
    counts: np.ndarray
    n_letters: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``language_of`` maps ``centroids`` columns to ``languages`` indices."""

    longest_ngram: int
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    language_of: np.ndarray
    max_distance: np.ndarray

    def classify(self, texts: pa.Array) -> pa.Array:
        language, band, similarity = self.nearest(texts)
        is_known = language >= 0
        rejected = band < 0
        rejected[is_known] = (1 - similarity > self.max_distance[language, band])[
            is_known
        ]
        labels = pa.array([UNDETERMINED, *self.languages]).take(language + 1)
        return pa.StructArray.from_arrays(
            [labels, similarity, rejected], _RESULT_COLUMNS
        )

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language index, length band and similarity (-1, -1, 0 if unknown)."""
        ngram_counts = _count_ngrams(texts, self.longest_ngram)
        band = np.frexp(ngram_counts.n_letters)[1] - 1
        if not self.languages:
            return np.full(len(texts), -1, np.int32), band, np.zeros(len(texts))
        similarities = _cosine_similarities(
            ngram_counts.features,
            _compute_tfidf_weights(ngram_counts, self.idf),
            self.centroids,
        )
        language = np.where(
            band >= 0, self.language_of[similarities.argmax(axis=1)], -1
        )
        return (
            language,
            band,
            np.where(band >= 0, similarities.max(axis=1).clip(0, 1), 0),
        )


def fit_language_classifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with no label or no letters."""
    labelled_df = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string").alias("lang"), sanitize_text()
    )
    sample_df = _sample_per_language(labelled_df, settings)
    idf = _compute_idf(labelled_df, settings)
    centroid_rows = (
        flat_map_batches(
            sample_df,
            "text",
            partial(_vectorize, idf=idf, settings=settings),
            _VECTOR_SCHEMA,
        )
        .groupBy("lang")
        .applyInArrow(
            lambda vectors: _fit_centroids(vectors, settings),
            "lang string, centroids binary",
        )
        .collect()
    )
    centroids = {
        lang: np.frombuffer(values, np.float32).reshape(_N_FEATURES, -1)
        for lang, values in sorted(centroid_rows)
    }
    centroid_counts = [matrix.shape[1] for matrix in centroids.values()]
    model = LanguageModel(
        longest_ngram=settings.longest_ngram,
        languages=list(centroids),
        idf=idf,
        centroids=np.hstack(
            [np.zeros((_N_FEATURES, 0), np.float32), *centroids.values()]
        ),
        language_of=offsets_to_row_indices(lengths_to_offsets(centroid_counts)).astype(
            np.int32
        ),
        max_distance=np.ones((len(centroids) + 1, _N_BANDS)),
    )
    return replace(
        model, max_distance=_compute_rejection_thresholds(labelled_df, model, settings)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the columns ``lang_pred``, ``score`` (cosine similarity) and ``rejected``.

    Each row is classified independently, using only its full ``text``. A rejected text still gets
    its nearest language, and ties go to the first label. A null text or one with no letters is
    labelled ``und``, scores 0 and is rejected. A model with no languages labels all other texts
    ``und`` too, but does not reject them.
    """
    return with_struct_fields(
        docs,
        map_column_batches(sanitize_text(), model.classify, _RESULT_SCHEMA),
        _RESULT_COLUMNS,
    )


def _sample_per_language(
    labelled_df: DataFrame, settings: LanguageSettings
) -> DataFrame:
    """Sample each language deterministically by taking the distinct texts with the lowest hashes."""
    hashed_df = labelled_df.selectExpr("*", "pmod(xxhash64(text), 1e15) / 1e15 AS draw")
    text_counts = hashed_df.groupBy("lang").agg(
        *named_columns(n_texts="approx_count_distinct(draw)")
    )
    text_counts = text_counts.limit(settings.max_languages + 1).toArrow()
    if len(text_counts) > settings.max_languages:
        raise ValueError(f"lang has over {settings.max_languages} different values")
    candidates_df = (
        hashed_df.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(text_counts)), "lang"
        )
        .filter(f"draw * n_texts < {1.5 * settings.sample_per_language + 30}")
        .select("lang", "draw", "text")
        .distinct()
    )
    return top_n_per_group(
        candidates_df, ["lang"], "draw", settings.sample_per_language, "place"
    )


def _compute_idf(labelled_df: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute smoothed IDF, collecting one row per feature. An extra feature counts the texts."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngram_counts = _count_ngrams(batch["text"], settings.longest_ngram)
        doc_freqs = np.bincount(ngram_counts.features.values, minlength=_N_FEATURES + 1)
        doc_freqs[-1] = np.count_nonzero(ngram_counts.n_letters)
        seen_features = np.flatnonzero(doc_freqs)
        return pa.record_batch(
            {"feature": seen_features, "n_texts": doc_freqs[seen_features]}
        )

    partial_counts_df = flat_map_batches(
        labelled_df, "text", count_doc_frequencies, "feature long, n_texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(*named_columns(n_texts="sum(n_texts)"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        *to_numpy_columns(totals, "feature", "n_texts"), _N_FEATURES + 1
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _compute_rejection_thresholds(
    labelled_df: DataFrame, model: LanguageModel, settings: LanguageSettings
) -> np.ndarray:
    """Return the cosine distance above which a text is rejected, per language and length band."""

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            list(model.nearest(batch["text"])), ["language", "band", "cosine"]
        )

    band_means = (
        flat_map_batches(
            labelled_df, "text", score_batch, "language int, band int, cosine double"
        )
        .groupBy("language", "band")
        .agg(*named_columns(cosine="avg(cosine)"))
        .toArrow()
        .sort_by("band")
    )
    language, band, similarity = to_numpy_columns(
        band_means, "language", "band", "cosine"
    )
    thresholds = model.max_distance.copy()
    for index in np.unique(language[language >= 0]):
        # Below the shortest training text, the expected similarity is interpolated towards 0.
        mask = language == index
        expected = np.interp(
            np.arange(_N_BANDS), [-1, *band[mask]], [0, *similarity[mask]]
        )
        thresholds[index] = 1 - settings.rejection_ratio * expected
    return thresholds


def _vectorize(
    batch: pa.RecordBatch, idf: np.ndarray, settings: LanguageSettings
) -> pa.RecordBatch:
    ngram_counts = _count_ngrams(batch["text"], settings.longest_ngram)
    vectors = {
        "lang": batch["lang"],
        "place": batch["place"],
        "features": ngram_counts.features.to_lists(),
        "weights": Ragged(
            _compute_tfidf_weights(ngram_counts, idf), ngram_counts.features.offsets
        ).to_lists(),
    }
    return pa.record_batch(vectors).filter(ngram_counts.n_letters > 0)


def _fit_centroids(vectors: pa.Table, settings: LanguageSettings) -> pa.Table:
    """Run spherical k-means on one language's sample, with random-partition initialization."""
    vectors = vectors.sort_by("place")
    feature_lists, weights = (
        vectors[name].combine_chunks() for name in ("features", "weights")
    )
    features = Ragged(
        feature_lists.flatten().to_numpy(),
        lengths_to_offsets(feature_lists.value_lengths().to_numpy()),
    )
    weights = weights.flatten().to_numpy()
    assignments = np.arange(len(vectors)) % settings.centroids_per_language
    for _ in range(settings.clustering_passes):
        active_clusters, assignments = np.unique(assignments, return_inverse=True)
        flat_indices = features.values * len(active_clusters) + np.repeat(
            assignments, features.lengths
        )
        sums = np.bincount(
            flat_indices, weights, _N_FEATURES * len(active_clusters)
        ).reshape(_N_FEATURES, -1)
        centroids = (sums / np.linalg.norm(sums, axis=0)).astype(np.float32)
        assignments = _cosine_similarities(features, weights, centroids).argmax(axis=1)
    return pa.table({"lang": vectors["lang"][:1], "centroids": [centroids.tobytes()]})


def _count_ngrams(texts: pa.Array, longest_ngram: int) -> _NgramCounts:
    """Count hashed character n-grams, lowercasing and collapsing non-word runs to one separator."""
    padded = [f" {text} " for text in texts.to_numpy(zero_copy_only=False)]
    text_offsets = lengths_to_offsets(list(map(len, padded)))
    code_points, is_letter = _normalize_code_points(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    n_letters = np.add.reduceat(is_letter, text_offsets[:-1], dtype=np.int32)
    keep_mask = (code_points != _WORD_SEPARATOR) | (
        np.roll(code_points, 1) != _WORD_SEPARATOR
    )
    keep_mask[text_offsets[:-1]] = True
    base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    code_points = code_points[keep_mask]
    text_keys = np.repeat(base_keys[:-1], np.diff(text_offsets))[keep_mask]
    hashes = code_points * _HASH_MULTIPLIER
    keys = [
        (text_keys | hashes >> (32 - _FEATURE_BITS))[code_points != _WORD_SEPARATOR]
    ]
    for shift in range(1, longest_ngram):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[shift:]
        ) * _HASH_MULTIPLIER
        keys.append(
            (text_keys[shift:] | hashes >> (32 - _FEATURE_BITS))[
                text_keys[shift:] == text_keys[:-shift]
            ]
        )
    sorted_keys = np.concatenate(keys)
    sorted_keys.sort()
    runs = run_offsets(sorted_keys)
    unique_keys = sorted_keys[runs[:-1]]
    offsets = np.searchsorted(unique_keys, base_keys)
    features = (unique_keys & (_N_FEATURES - 1)).view(np.int32)
    return _NgramCounts(Ragged(features, offsets), np.diff(runs), n_letters)


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase letters and marks and map the rest to separators. Also return a letter mask."""
    code_points = code_points.astype(np.intp)
    counts = np.bincount(code_points)
    normalized = np.full(len(counts), _WORD_SEPARATOR, np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            normalized[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return normalized[code_points], is_letter[code_points]


def _compute_tfidf_weights(ngram_counts: _NgramCounts, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalized TF-IDF weights with square-root term frequencies.

    The square root damps common n-grams and preserves a vector's direction when its text is doubled.
    """
    features = ngram_counts.features
    weights = np.sqrt(ngram_counts.counts, dtype=np.float32) * idf[features.values]
    norms = np.sqrt(Ragged(weights**2, features.offsets).sums(), dtype=np.float32)
    return weights / np.repeat(norms, features.lengths)


def _cosine_similarities(
    features: Ragged, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    similarities = [
        weights[start:end] @ centroids.take(features.values[start:end], axis=0)
        for start, end in pairwise(features.offsets.tolist())
    ]
    return np.array(similarities, np.float64)
