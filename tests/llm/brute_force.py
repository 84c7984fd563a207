"""Brute-force reference implementations of the operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tests.llm.corpora import split

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def remove_duplicate_spans(texts: list[str | None], n: int) -> list[list[str]]:
    documents = [split(text) for text in texts]
    ngram_counts = Counter(
        ngram for words in documents for ngram in word_ngrams(words, n)
    )
    deduped = []
    for words in documents:
        starts = [
            i
            for i, ngram in enumerate(word_ngrams(words, n))
            if ngram_counts[ngram] > 1
        ]
        duplicate_positions = {i for start in starts for i in range(start, start + n)}
        deduped.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduped


def find_near_duplicate_clusters(
    texts: list[str | None], threshold: float = 0.8
) -> list[int]:
    """Label each text with the lowest index in its connected component of near duplicates."""
    bags = [
        Counter(words and word_ngrams(words, min(5, len(words))))
        for words in map(split, texts)
    ]
    inverted_index = defaultdict(list)
    for doc_index, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_index)
    labels = list(range(len(texts)))
    groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        intersection = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if (
            intersection / (bags[a].total() + bags[b].total() - intersection)
            >= threshold
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def quality_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    num_repeated = len(words) - len(remove_duplicate_spans([text], 8)[0])
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(char) for char in match if char.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            luhn = sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def nearest(
    vectors: dict[int, np.ndarray], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = np.array(sorted(vectors.keys() - {query_id}))
    candidates = np.array([vectors[vec_id] for vec_id in ids], float)
    query = np.array(vectors[query_id], float)
    scores = (candidates * query).sum(axis=1) / (
        np.linalg.norm(candidates, axis=1) * np.linalg.norm(query)
    )
    return [(ids[i], scores[i]) for i in np.argsort(-scores, kind="stable")[:k]]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - length)
    return len(free_space)


def assert_contiguous_packing(chunks: list, capacity: int) -> int:
    """Assert chunks are contiguous from offset 0 and fit `capacity`; return the sequence count."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda c: c.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
