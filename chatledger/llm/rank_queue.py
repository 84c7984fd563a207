"""Byte-pair merging using a bucket queue keyed by merge rank.

Rescanning all pairs after each merge is quadratic in the pre-token length. With the queue, a merge
takes only a few steps at any length, so even a megabyte of text without spaces is safe to process.
"""

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

_WORD_BITS = 8
_BIT_MASKS = [1 << bit for bit in range(1 << _WORD_BITS)]
_BIT_INDEX_MASK = len(_BIT_MASKS) - 1


class RankQueue:
    """A priority queue of positions bucketed by rank, with a two-level bitmap of non-empty buckets."""

    __slots__ = ("_buckets", "_summary", "_words")

    def __init__(self, ranks: int) -> None:
        self._buckets: list[list[int]] = [[] for _ in range(ranks)]
        self._words = [0] * ((ranks >> _WORD_BITS) + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Add an entry. Safe to call while the queue is being drained."""
        heappush(self._buckets[rank], position)
        word_index = rank >> _WORD_BITS
        bits = self._words[word_index]
        if bits:
            self._words[word_index] = bits | _BIT_MASKS[rank & _BIT_INDEX_MASK]
        else:
            self._words[word_index] = _BIT_MASKS[rank & _BIT_INDEX_MASK]
            self._summary |= 1 << word_index

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield the smallest `(rank, position)` until empty, using find-first-set."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            lowest_summary_bit = summary & -summary
            word_index = lowest_summary_bit.bit_length() - 1
            bits = words[word_index]
            lowest_bit = bits & -bits
            rank = (word_index << _WORD_BITS) + lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                words[word_index] = bits ^ lowest_bit
                if bits == lowest_bit:
                    self._summary = summary ^ lowest_summary_bit
            yield rank, position


def merge_bytes(
    pre_token: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Encode a pre-token to token ids by repeatedly merging the lowest-rank pair, leftmost first.

    Parts are stored as a linked list of byte positions. A queue entry is skipped as stale if the
    pair now at its position has a different rank. `queue` must be empty and is empty on return.
    """
    get_rank = ranks.get
    push = queue.push
    size = len(pre_token)
    if (token_id := get_rank(pre_token)) is not None:
        return [token_id]
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size - 1))
    pair_rank: list[int | None] = [None] * size
    for start in range(size - 1):
        pair_rank[start] = rank = get_rank(pre_token[start : start + 2])
        if rank is not None:
            push(rank, start)

    for rank, start in queue.drain():
        if pair_rank[start] != rank:
            continue
        right_start = next_pos[start]
        next_pos[start] = end = next_pos[right_start]
        pair_rank[start] = pair_rank[right_start] = None
        if end < size:
            prev_pos[end] = start
            pair_rank[start] = rank = get_rank(pre_token[start : next_pos[end]])
            if rank is not None:
                push(rank, start)
        if start:
            prev_start = prev_pos[start]
            pair_rank[prev_start] = rank = get_rank(pre_token[prev_start:end])
            if rank is not None:
                push(rank, prev_start)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_pos[start]]])
        start = next_pos[start]
    return ids
