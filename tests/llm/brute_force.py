"""Brute-force reference implementations for inputs that fit in memory."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def repeated_window_masks(sequences, window_size):
    """Return a mask per sequence marking the elements covered by a window that occurs more than once in the input."""
    windows = [
        [sequence[i : i + window_size] for i in range(len(sequence) - window_size + 1)]
        for sequence in sequences
    ]
    counts = Counter(
        window for sequence_windows in windows for window in sequence_windows
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for mask, sequence_windows in zip(masks, windows):
        for start, window in enumerate(sequence_windows):
            if counts[window] > 1:
                mask[start : start + window_size] = [True] * window_size
    return masks


def mask_to_spans(mask):
    runs = [
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def split_words(text):
    return tuple((text or "").encode().split())


def build_shingles(text, shingle_size=5):
    words = tuple(word.lower() for word in split_words(text))
    return (
        {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def jaccard_edges(sets, threshold):
    min_similarity = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 0 < max(len(a), len(b)) <= 2 * min(len(a), len(b))
        and (intersection_size := len(a & b))
        and intersection_size >= min_similarity * (len(a) + len(b) - intersection_size)
    ]


def cosine_edges(vectors, threshold):
    def is_valid(vector):
        return (
            bool(vector)
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    return [
        (i, j)
        for (i, a), (j, b) in combinations(
            [pair for pair in enumerate(vectors) if is_valid(pair[1])], 2
        )
        if len(a) == len(b)
        and _dot(a, b) / math.sqrt(_dot(a, a) * _dot(b, b)) >= threshold
    ]


def _dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while any(labels[i] != labels[j] for i, j in edges):
        for i, j in edges:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels
