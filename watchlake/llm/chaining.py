"""Collinear chaining and alignment of exact matches between two word sequences."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` words, at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end offset in the text."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """The exclusive end offset in the source."""
        return self.source_start + self.length

    def gap_after(self, earlier: "Match") -> int:
        """Return the word gap after ``earlier`` in the text or the source, whichever is larger."""
        return max(self.start - earlier.end, self.source_start - earlier.source_end)


class _MaxFenwickTree:
    """A Fenwick tree for O(log n) prefix-maximum queries over (score, index) pairs."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._nodes = [self.NOTHING] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def best(self, prefix_length: int) -> tuple[float, int]:
        maximum = self.NOTHING
        while prefix_length:
            maximum = max(maximum, self._nodes[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return maximum


def score_chains(matches: Sequence[Match], gap_cost: float) -> list[tuple[float, int]]:
    """Return the score and predecessor index of the best chain ending at each sorted match.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped on either side.
    The gap cost separates into one term per match, so the best predecessor is a prefix maximum over
    the source ends of matches already ended in the text. A chain's first match has predecessor -1.
    """
    source_ends = sorted(match.source_end for match in matches)
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree, scores = _MaxFenwickTree(len(matches)), []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            earlier = matches[index := pending.pop()]
            adjusted_score = scores[index][0] + gap_cost * (
                earlier.end + earlier.source_end
            )
            tree.offer(
                bisect_left(source_ends, earlier.source_end), (adjusted_score, index)
            )
        adjusted_score, predecessor = tree.best(
            bisect_right(source_ends, match.source_start)
        )
        gain = adjusted_score - gap_cost * (match.start + match.source_start)
        scores.append(
            (match.length + gain, predecessor) if gain > 0 else (match.length, -1)
        )
    return scores


def chains(
    matches: Sequence[Match], gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Partition matches into collinear chains, best first, splitting at gaps over ``max_gap``."""
    matches = sorted(matches)
    if len(matches) == 1:
        yield matches
        return
    scores = score_chains(matches, gap_cost)
    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda end_index: -scores[end_index][0]):
        chain: list[Match] = []
        while index in unassigned and (
            not chain or chain[-1].gap_after(matches[index]) <= max_gap
        ):
            unassigned.remove(index)
            chain.append(matches[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def align(
    chain: Sequence[Match], text: list[int], source: list[int], flank: int
) -> list[Match]:
    """Return the matching blocks along a chain, in order.

    Each match is verified and extended while the words are equal. The gaps between matches, and
    ``flank`` words beyond each end, are then aligned to find blocks too short to contain a seed.
    """
    extended: list[Match] = []
    for match in chain:
        block = _extend_match(
            match, text, source, extended[-1] if extended else Match(0, 0, 0)
        )
        if block.length:
            extended.append(block)
    if not extended:
        return []
    previous = Match(
        max(extended[0].start - flank, 0), max(extended[0].source_start - flank, 0), 0
    )
    blocks: list[Match] = []
    for block in [
        *extended,
        Match(extended[-1].end + flank, extended[-1].source_end + flank, 0),
    ]:
        gaps = (
            text[previous.end : block.start],
            source[previous.source_end : block.source_start],
        )
        for offset, source_offset, length in _find_matching_blocks(*gaps):
            blocks.append(
                Match(
                    previous.end + offset, previous.source_end + source_offset, length
                )
            )
        blocks.append(previous := block)
    return blocks[:-1]


def find_similar_segments(
    blocks: Sequence[Match], min_identity: float
) -> Iterator[Sequence[Match]]:
    """Split an alignment into its highest-scoring segments, each meeting ``min_identity``."""
    penalty = round(min_identity / (1 - min_identity), 9)
    first = 0
    while first < len(blocks):
        last, score = first, blocks[first].length
        best_score = score
        for index in range(first + 1, len(blocks)):
            score -= penalty * blocks[index].gap_after(blocks[index - 1])
            if score < 0:
                break
            score += blocks[index].length
            if score >= best_score:
                best_score, last = score, index
        yield blocks[first : last + 1]
        first = last + 1


def _find_matching_blocks(
    text: list[int], source: list[int]
) -> Sequence[tuple[int, int, int]]:
    """Find matching blocks. Most gaps share no words, so check that before the costly alignment."""
    if set(text).isdisjoint(source):
        return []
    return SequenceMatcher(None, text, source, False).get_matching_blocks()[:-1]


def _extend_match(
    match: Match, text: list[int], source: list[int], after: Match
) -> Match:
    """Extend ``match`` both ways from its start along its diagonal, staying past ``after``."""
    diagonal = match.source_start - match.start
    low = max(after.end, after.source_end - diagonal)
    high = min(len(text), len(source) - diagonal)
    start = end = max(match.start, low)
    expected_end = min(match.end, high)
    if (
        start < expected_end
        and text[start:expected_end]
        == source[start + diagonal : expected_end + diagonal]
    ):
        end = expected_end
    while end < high and text[end] == source[end + diagonal]:
        end += 1
    while low < start < end and text[start - 1] == source[start - 1 + diagonal]:
        start -= 1
    return Match(start, start + diagonal, end - start)
