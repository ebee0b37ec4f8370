"""Content-defined chunking of text into phrases, used to detect duplicate byte windows.

A phrase starts where the hash of eight bytes is a strict local minimum within a given radius.
Identical substrings therefore get the same boundaries, except within one radius of either end. The
complete phrases between those margins form a window's *core*.
"""

import numpy as np

from tunelake.llm.arrays import (
    GOLDEN_RATIO_64,
    eight_byte_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Duplicate detection states for the window starting at each byte.
# The core is unique, so the window is too.
UNIQUE = 0
# The core is duplicated, but the window's ends extend into phrases that differ.
CANDIDATE = 1
# The window is duplicated, and represents its duplicates when candidate windows are looked up.
WITNESS = 2
# The window is duplicated and needs no further checks.
CONFIRMED = 3

_MARK_BYTES = 8


class PhraseParser:
    """Split text into phrases, sized so that a window of `length` bytes holds about six."""

    def __init__(self, length: int):
        self.length = length
        self.radius = max(1, length // 12)
        self.most_phrases = (length - 1) // (self.radius + 1) + 2
        self.core_bytes = length - 2 * self.radius - _MARK_BYTES

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted phrase boundaries for a batch of non-empty texts."""
        radius = self.radius
        hashes = (eight_byte_windows(data) * GOLDEN_RATIO_64 >> 32).astype(np.uint32)
        rolling_min, width = hashes, 1
        while width < radius:
            step = min(width, radius - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        neighbor_min = np.minimum(rolling_min[: -radius - 1], rolling_min[radius + 1 :])
        local_minima = radius + np.flatnonzero(hashes[radius:-radius] < neighbor_min)
        end_indices = np.searchsorted(offsets, local_minima, side="right")
        in_bounds = local_minima - radius >= offsets[end_indices - 1]
        in_bounds &= local_minima + radius + _MARK_BYTES <= offsets[end_indices]
        return np.sort(np.concatenate([offsets, local_minima[in_bounds]]))

    def window_states(
        self, boundaries: np.ndarray, max_lcp: np.ndarray, prev_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the duplicate detection state of each window in a text.

        For the suffix starting at each phrase, `max_lcp` is the longest common prefix (LCP) with
        any other suffix, and `prev_lcp` is the LCP with the previous suffix in sorted order. Both
        are measured in phrases.
        """
        n_phrases = len(boundaries) - 1
        indices = np.arange(n_phrases)
        ends = np.arange(self.length, boundaries[-1] + 1, dtype=boundaries.dtype)

        def get_match_ends(boundary_indices: np.ndarray, offset: int = 0) -> np.ndarray:
            ends_by_byte = np.repeat(
                boundaries.take(boundary_indices, mode="clip"), np.diff(boundaries)
            )
            return ends_by_byte[offset : offset + len(ends)]

        # The core starts at the phrase after the one containing the end of the window's left margin.
        first_mismatch = indices + 1 + np.append(max_lcp[1:], 0)
        core_repeats = get_match_ends(first_mismatch + 1, self.radius - 1) > ends - (
            self.radius + _MARK_BYTES
        )
        window_repeats = get_match_ends(indices + max_lcp) >= ends
        matches_prev = get_match_ends(indices + prev_lcp) >= ends
        return (
            (core_repeats | window_repeats).astype(np.uint8)
            + window_repeats
            + matches_prev
        )

    def window_hashes(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return 64-bit hashes of the `counts[i]` consecutive windows from each `starts[i]`."""
        span_lengths = counts + self.length - 1
        hashes = eight_byte_windows(data[concat_ranges(starts, span_lengths)])
        width = _MARK_BYTES
        while width < self.length:
            step = min(width, self.length - width)
            hashes = mix64(hashes[:-step] + width) + hashes[step:]
            width = width + step
        return hashes[concat_ranges(lengths_to_offsets(span_lengths)[:-1], counts)]

    def covered(self, is_duplicate: np.ndarray) -> np.ndarray:
        """Merge the flagged windows into maximal byte ranges and return each start and end."""
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        edges[1::2] += self.length - 1
        overlaps = np.flatnonzero(edges[2::2] <= edges[1:-1:2])
        return np.delete(edges, np.concatenate([2 * overlaps + 1, 2 * overlaps + 2]))
