"""Counting quotient filters: compact counters for pairs of numbers that lose
nothing.

A pair is permuted so that its bits are spread evenly, which can be undone.
The first bits of the result are its quotient, the others its remainder.  A
filter keeps the remainders in the order of their quotients and, instead of
each quotient, only how many remainders it has.  Filters with the same layout
merge into one, shard by shard: a shard has the quotients that begin alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rentalytics.llm.words import mix

ROUNDS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344), np.uint64(0xA4093822299F31D0))

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]  # quotients, remainders, counts


@dataclass(frozen=True)
class Layout:
    """How pairs are cut: ``half`` bits for each number, ``shard`` bits for the
    shards.  Meant for numbers of up to 42 bits or so: of longer pairs, many
    bits would go to the quotients, and each shard lists all of its own."""

    half: int
    shard: int

    @property
    def quotient(self) -> int:
        """Bits of a quotient: so many that the remainder fits in 64."""
        return max(self.shard, 2 * self.half - 64)

    @property
    def remainder_type(self) -> type:
        return np.uint32 if 2 * self.half - self.quotient <= 32 else np.uint64

    def split(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The quotients and remainders of pairs."""
        mask, low = np.uint64((1 << self.half) - 1), self.half - self.quotient
        for i, key in enumerate(ROUNDS):
            if i % 2:
                right = right ^ (mix(left ^ key) & mask)
            else:
                left = left ^ (mix(right ^ key) & mask)
        rest = ((left & np.uint64((1 << low) - 1)) << np.uint64(self.half)) | right if low else right
        return left >> np.uint64(low), rest.astype(self.remainder_type)

    def join(self, quotients: np.ndarray, remainders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of quotients and remainders."""
        mask, low = np.uint64((1 << self.half) - 1), self.half - self.quotient
        rest = remainders.astype(np.uint64)
        right = rest & mask
        left = (quotients.astype(np.uint64) << np.uint64(low)) | (rest >> np.uint64(self.half) if low else np.uint64(0))
        for i, key in reversed(list(enumerate(ROUNDS))):
            if i % 2:
                right = right ^ (mix(left ^ key) & mask)
            else:
                left = left ^ (mix(right ^ key) & mask)
        return left, right


def merge(parts: list[Entries]) -> Entries:
    """The entries of all parts in order, equal ones summed."""
    quotients, remainders, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    starts = np.flatnonzero(new)
    sums = np.add.reduceat(counts[order], starts) if len(starts) else counts
    return quotients[starts], remainders[starts], sums


class CountingFilter:
    """Counts pairs as they come.  It is written out when it holds ``most``
    different ones, so that its memory is bounded."""

    def __init__(self, layout: Layout, most: int = 2_000_000):
        self.layout, self.most = layout, most
        self.parts: list[Entries] = []
        self.size = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        if len(left):
            self.parts.append((*self.layout.split(left, right), np.ones(len(left), np.int64)))
            self.size += len(left)

    def full(self) -> bool:
        """Whether to write it out; merges what is equal first."""
        if self.size > 2 * self.most:
            self.parts = [merge(self.parts)]
            self.size = len(self.parts[0][0])
        return self.size > self.most

    def shards(self) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """Each shard's number, how many remainders its quotients have, the
        remainders and their counts; the filter is empty afterwards."""
        if self.parts:
            quotients, remainders, counts = merge(self.parts)
            self.parts, self.size = [], 0
            low = self.layout.quotient - self.layout.shard
            numbers = quotients >> np.uint64(low)
            starts = np.flatnonzero(np.concatenate(([True], numbers[1:] != numbers[:-1])))
            for a, b in zip(starts, [*starts[1:], len(numbers)]):
                own = (quotients[a:b] & np.uint64((1 << low) - 1)).astype(np.int64)
                yield (int(numbers[a]), np.bincount(own, minlength=1 << low).astype(np.uint32).tobytes(),
                       remainders[a:b].tobytes(), counts[a:b].tobytes())


def read_shard(layout: Layout, number: int, runs: bytes, remainders: bytes, counts: bytes) -> Entries:
    """The entries of a shard that a filter has written out."""
    own = np.repeat(np.arange(1 << (layout.quotient - layout.shard), dtype=np.uint64), np.frombuffer(runs, np.uint32))
    first = np.uint64(number << (layout.quotient - layout.shard))
    return own + first, np.frombuffer(remainders, layout.remainder_type), np.frombuffer(counts, np.int64)
