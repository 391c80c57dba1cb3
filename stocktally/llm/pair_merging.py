"""The merging of adjacent parts that byte-pair encodings share."""

from __future__ import annotations

from collections.abc import Mapping
from math import inf


def merge_pairs(parts: list, ranks: Mapping) -> list:
    """Merge adjacent parts, texts or bytes, while ``ranks`` has what they make together.

    The pair of least rank merges first, the leftmost of equals.
    """
    pairs = [ranks.get(a + b, inf) for a, b in zip(parts, parts[1:])]
    while pairs and (least := min(pairs)) < inf:
        i = pairs.index(least)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], inf)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], inf)
    return parts
