"""Brute-force, single-machine reference implementations of the corpus operators."""

import math
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest


def split_words(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def kept_words(docs, window=20):
    """Return the words left per document ID after removing repeats of earlier word windows."""
    seen, words_by_id = set(), {}
    for doc_id, text in sorted(docs):
        words, duplicate_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        words_by_id[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return words_by_id


def simhash(text, width=4):
    words = split_words(text, lower=True)
    starts = range(max(1, len(words) - width + 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(ids, adjacency):
    """Return the minimum ID in each node's component, given a boolean ``adjacency`` matrix."""
    labels = np.array(ids)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        new_labels = np.minimum(new_labels, labels)
        if np.array_equal(new_labels, labels):
            return labels.tolist()
        labels = new_labels


def hamming_groups(ids, fingerprints, max_distance=4):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return connected_components(
        ids, np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    )


def find_formal_spans(text):
    """Return regex-matched PII as ``(kind, start, end)``, by start and then detector order."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def unigram_scores(training_texts, texts):
    """Return the token count, known-token count and log10 probability of each text."""

    def tokenize(text):
        return [*split_words(text, lower=True), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        )
        for tokens in map(tokenize, texts)
    ]


def top_k_by_inner_product(ids, vectors, query_ids, k=20):
    """Map each query ID to its top ``k`` vector IDs by inner product, excluding itself."""
    ids = np.array(ids)
    vectors = np.array(vectors, np.float64)
    top_k = {}
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        ranked = ids[np.lexsort([ids, -scores])]
        top_k[query_id] = ranked[ranked != query_id][:k].tolist()
    return top_k


def cosine_adjacency_matrix(vectors, labels, min_cosine=0.93):
    vectors = np.array(vectors, np.float64)
    labels = np.array(labels)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= min_cosine) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency
