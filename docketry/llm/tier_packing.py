"""Bin-pack a pool of token sequences into tiered context windows. Uses only their lengths and runs on executors."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple


class Piece(NamedTuple):
    """A slice of ``length`` token ids starting at offset ``start`` in the pool's sequence at index ``item``."""

    length: int
    item: int
    start: int


class _UnpackedPieces:
    """Pieces not yet assigned to a window. Each is routed to the smallest tier that fits it and sorted by length."""

    def __init__(self, tiers: Sequence[int]) -> None:
        self.tiers = tiers
        self.routed: list[list[Piece]] = [[] for _ in tiers]

    def add(self, piece: Piece) -> None:
        insort(self.routed[bisect_left(self.tiers, piece.length)], piece)

    def take_whole(self, tier: int, capacity: int) -> Iterator[Piece]:
        """Repeatedly pop and yield the tier's longest piece that fits the remaining capacity, until none fits."""
        pieces = self.routed[tier]
        while num_fitting := bisect_right(pieces, capacity, key=itemgetter(0)):
            piece = pieces.pop(num_fitting - 1)
            capacity -= piece.length
            yield piece

    def take_part(self, capacity: int) -> list[Piece]:
        """Split off and return the first ``capacity`` tokens of the shortest piece, if any pieces remain.

        The remainder is put back and is now the shortest piece, so it is also the next one to be split.
        """
        for pieces in filter(None, self.routed):
            shortest = pieces.pop(0)
            self.add(
                Piece(
                    shortest.length - capacity, shortest.item, shortest.start + capacity
                )
            )
            return [shortest._replace(length=capacity)]
        return []


def pack_pool(
    lengths: Iterable[int], tiers: Sequence[int], close_gaps: bool
) -> Iterator[tuple[int, list[Piece]]]:
    """Pack items of the given lengths and yield each window's size and pieces. ``tiers`` lists ascending window sizes.

    An item longer than the largest window is split into full windows, and its remainder is packed like any other
    piece. Tiers are processed from largest to smallest. Each window takes pieces from its own tier, longest first, then
    fills the remaining space with whole pieces from progressively smaller tiers. With ``close_gaps``, a piece is split
    to fill any space left, so only the last window can have a gap.
    """
    unpacked = _UnpackedPieces(tiers)
    max_window = tiers[-1]
    for item, length in enumerate(lengths):
        remainder = length % max_window
        yield from (
            (max_window, [Piece(max_window, item, start)])
            for start in range(0, length - remainder, max_window)
        )
        if remainder:
            unpacked.add(Piece(remainder, item, length - remainder))

    for tier, window_size in reversed(list(enumerate(tiers))):
        while unpacked.routed[tier]:
            packed: list[Piece] = []
            for source_tier in range(tier, -1, -1):
                packed += unpacked.take_whole(
                    source_tier, window_size - _total_length(packed)
                )
            if close_gaps and (gap := window_size - _total_length(packed)):
                packed += unpacked.take_part(gap)
            yield window_size, packed


def _total_length(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)
