"""Word sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    The anchors are the longest common subsequence of the words that occur exactly once on each side.
    Gaps between anchors are aligned the same way, since a frequent word may be unique within a gap.
    """
    matches: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_end, tmpl_start, tmpl_end = gaps.pop()
        # Matches adjacent to an anchor are safe to accept. The text's start and end do not count as anchors.
        while (
            0 < text_start < text_end
            and tmpl_start < tmpl_end
            and text[text_start] == template[tmpl_start]
        ):
            matches.append((text_start, tmpl_start))
            text_start = text_start + 1
            tmpl_start = tmpl_start + 1
        while (
            text_start < text_end < len(text)
            and tmpl_start < tmpl_end
            and text[text_end - 1] == template[tmpl_end - 1]
        ):
            text_end, tmpl_end = text_end - 1, tmpl_end - 1
            matches.append((text_end, tmpl_end))
        if text_start == text_end or tmpl_start == tmpl_end:
            continue
        if anchors := _find_anchors(
            _index_word_positions(text, text_start, text_end),
            _index_word_positions(template, tmpl_start, tmpl_end),
        ):
            matches += anchors
            boundaries = [
                (text_start - 1, tmpl_start - 1),
                *anchors,
                (text_end, tmpl_end),
            ]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in pairwise(boundaries)
            ]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence of pairs whose second elements increase, using patience sorting.

    `pairs` must already be sorted by first element.
    """
    pile_tops: list[int] = []
    pile_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position in range(start, end):
        positions[words[position]].append(position)
    return positions


def _find_anchors(
    text_index: dict[str, list[int]], tmpl_index: dict[str, list[int]]
) -> list[Pair]:
    """Select anchors from unique words, falling back to the first occurrences of the rarest shared word."""
    shared = [
        (positions, tmpl_index[word])
        for word, positions in text_index.items()
        if word in tmpl_index
    ]
    unique = [
        (text_pos[0], tmpl_pos[0])
        for text_pos, tmpl_pos in shared
        if len(text_pos) == len(tmpl_pos) == 1
    ]
    if unique or not shared:
        return longest_increasing_subsequence(unique)
    text_pos, tmpl_pos = min(
        shared, key=lambda pair: (len(pair[0]) + len(pair[1]), pair[1][0])
    )
    return [(text_pos[0], tmpl_pos[0])]
