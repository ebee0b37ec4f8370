"""Lattice algorithms that sum over all segmentations of byte strings under a fixed vocabulary."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tunelake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    chunk_ranges,
    concat_ranges,
)

MAX_RUN = 256
_DEAD, _ROOT = 0, 1
_BYTES_PER_LATTICE = 1 << 18


class Trie(NamedTuple):
    """A vocabulary trie keyed by nibble, with a mask of the byte pairs that occur within pieces."""

    children: np.ndarray
    piece: np.ndarray
    bridged: np.ndarray


def build_trie(pieces: Sequence[bytes]) -> Trie:
    """Build a trie. `pieces` must include every single byte so that any text can be segmented."""
    if len({piece for piece in pieces if len(piece) == 1}) < 256:
        raise ValueError("The vocabulary must have a piece for every single byte")
    edges, terminal_nodes = {}, []
    for piece in pieces:
        node = _ROOT
        for byte in piece:
            node = edges.setdefault(16 * node + (byte >> 4), len(edges) + 2)
            node = edges.setdefault(16 * node + (byte & 15), len(edges) + 2)
        terminal_nodes.append(node)
    n_nodes = len(edges) + 2
    trie = Trie(
        np.zeros(16 * n_nodes, np.int32), np.full(n_nodes, -1), np.zeros(1 << 16, bool)
    )
    trie.children[list(edges)] = list(edges.values())
    trie.piece[terminal_nodes] = np.arange(len(pieces))
    trie.bridged[[a << 8 | b for piece in pieces for a, b in zip(piece, piece[1:])]] = (
        True
    )
    return trie


def split_independent_runs(trie: Trie, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no piece can span, and return the runs and per-text offsets.

    A text's likelihood is the product of its runs' likelihoods, so each distinct run (usually a
    word) only needs to be scored once. Runs are also capped at `MAX_RUN` bytes.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~trie.bridged[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    long_runs = np.flatnonzero(np.diff(boundaries) > MAX_RUN)
    if len(long_runs):
        n_splits = (boundaries[long_runs + 1] - boundaries[long_runs] - 1) // MAX_RUN
        is_boundary[
            np.repeat(boundaries[long_runs], n_splits)
            + MAX_RUN * concat_ranges(1, n_splits)
        ] = True
        boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def log_likelihoods(trie: Trie, runs: pa.Array, log_probs: np.ndarray) -> np.ndarray:
    """Compute each run's log-likelihood per column of `log_probs` with the forward algorithm."""
    results = [np.zeros((0, log_probs.shape[1]))]
    for _, start_nodes, end_nodes, arcs in _build_lattices(trie, runs):
        results.append(
            _sum_paths(arcs, start_nodes, end_nodes[-1] + 1, log_probs)[end_nodes]
        )
    return np.concatenate(results)


def expected_counts(
    trie: Trie, runs: pa.Array, weights: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts with forward-backward, given run frequencies in `weights`."""
    counts = np.zeros(len(log_probs))
    for run_slice, start_nodes, end_nodes, arcs in _build_lattices(trie, runs):
        forward = _sum_paths(arcs, start_nodes, end_nodes[-1] + 1, log_probs)
        reversed_arcs = [
            (target, source, piece) for source, target, piece in reversed(arcs)
        ]
        backward = _sum_paths(reversed_arcs, end_nodes, end_nodes[-1] + 1, log_probs)
        backward += np.repeat(
            np.log(weights[run_slice]) - forward[end_nodes], end_nodes - start_nodes + 1
        )
        source, target, piece = map(np.concatenate, zip(*arcs))
        posterior = np.exp(forward[source] + log_probs[piece] + backward[target])
        counts += np.bincount(piece, posterior, len(counts))
    return counts


def _build_lattices(
    trie: Trie, runs: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list]]:
    """Yield (run slice, start nodes, end nodes, arcs) for each chunk of runs."""
    data, offsets = flatten_bytes(runs)
    for start, end in chunk_ranges(offsets, _BYTES_PER_LATTICE):
        run_offsets = offsets[start:end]
        lengths = np.diff(offsets[start : end + 1])
        start_nodes = run_offsets - run_offsets[0] + np.arange(len(run_offsets))
        arcs = list(_iter_arcs(trie, data, run_offsets, lengths, start_nodes))
        yield slice(start, end), start_nodes, start_nodes + lengths, arcs


def _iter_arcs(
    trie: Trie,
    data: np.ndarray,
    run_offsets: np.ndarray,
    lengths: np.ndarray,
    start_nodes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (source, target, piece) batches left to right, each with at most one arc per run."""
    for start in range(lengths.max()):
        active_runs = np.flatnonzero(lengths > start)
        state = _ROOT
        end = start
        while len(active_runs):
            byte = data[run_offsets[active_runs] + end]
            state = trie.children[
                16 * trie.children[16 * state + (byte >> 4)] + (byte & 15)
            ]
            end += 1
            piece = trie.piece[state]
            matched_idx = np.flatnonzero(piece >= 0)
            base_nodes = start_nodes[active_runs[matched_idx]]
            yield base_nodes + start, base_nodes + end, piece[matched_idx]
            remaining_idx = np.flatnonzero(
                (state != _DEAD) & (lengths[active_runs] > end)
            )
            active_runs = active_runs[remaining_idx]
            state = state[remaining_idx]


def _sum_paths(
    arcs: list, start_nodes: np.ndarray, n_nodes: int, log_probs: np.ndarray
) -> np.ndarray:
    """Return the log of the total probability of all paths that reach each node."""
    log_sums = np.full((n_nodes, *log_probs.shape[1:]), -np.inf)
    log_sums[start_nodes] = 0
    for source, target, piece in arcs:
        current = log_sums.take(target, axis=0)
        incoming = log_sums.take(source, axis=0) + log_probs.take(piece, axis=0)
        log_sums[target] = np.maximum(current, incoming) + np.log1p(
            np.exp(-np.abs(current - incoming))
        )
    return log_sums
