"""Simplify a time series to the fewest points whose linear interpolation stays within an error bound.

Two points can be joined if the segment between them is within tolerance of every intermediate point.
The minimal subset is a shortest path over these segments (Imai and Iri, 1988). The search is exact
and uses divide and conquer: a segment can cross the midpoint only if its slope is feasible for both
endpoints, and a point's feasible slope range quickly becomes empty unless the series is nearly linear.

A segment is within tolerance of a set of points if it is within tolerance of their convex hull. This avoids checking
every point of a linear stretch, and lets a second pass merge segments across the boundary of two simplified series.
"""

from typing import NamedTuple

import numpy as np

from thermowatch.operators.readings import MAX_STEP

# Point roles. ON_HULL points are also omitted from the output, but a merged segment must stay within tolerance of them.
OMITTED, ON_HULL, NEGOTIABLE, KEPT = range(4)

REVISABLE_SEGMENTS = 8

# Accept a point exactly at the error bound despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-10
# Size of the recursion base case, and number of point pairs evaluated per batch. Neither affects the result.
_SMALL_SERIES_THRESHOLD = 64
_PAIR_BATCH_SIZE = 2**15
_UNREACHED = 2**31


class _Fans(NamedTuple):
    """Feasible slope ranges: for each point, the lines through it that are within tolerance of all points up to a boundary."""

    readings: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def chosen(self, indexer: np.ndarray | slice) -> "_Fans":
        return _Fans(*(values[indexer] for values in self))

    def open(self) -> "_Fans":
        return self.chosen(self.lowest <= self.highest)

    def joined(self, other: "_Fans") -> "_Fans":
        return _Fans(*map(np.concatenate, zip(self, other)))


class _ShortestPathSearch:
    """Find a shortest path from the first point to the last, using only `eligible` points."""

    def __init__(
        self,
        times: np.ndarray,
        values: np.ndarray,
        eligible: np.ndarray,
        max_error: float,
    ):
        self._times = times.astype(float)
        self._values = values
        self._eligible = eligible
        self._error = max_error
        self._hops = np.r_[0, np.full(len(times) - 1, _UNREACHED)]
        self._before = np.zeros(len(times), np.int64)

    def path(self) -> list[int]:
        for relax_edges, *args in self._survey(0, len(self._times))[2]:
            relax_edges(*args)
        path = [len(self._times) - 1]
        while path[-1]:
            path.append(self._before[path[-1]])
        return path

    def _lines(
        self, sources: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return [source, target] matrices of slopes and of the slope deviation that keeps the target within tolerance."""
        time_deltas = self._times[targets] - self._times[sources, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            return (
                self._values[targets] - self._values[sources, None]
            ) / time_deltas, self._error / np.abs(time_deltas)

    def _survey(self, start: int, end: int) -> tuple[_Fans, _Fans, list[tuple]]:
        """Return the slope ranges feasible back to `start`, those feasible up to `end`, and the edge relaxations in order."""
        if end - start > _SMALL_SERIES_THRESHOLD:
            middle = (start + end) // 2
            backward, outgoing, left_relaxations = self._survey(start, middle)
            incoming, forward, right_relaxations = self._survey(middle, end)
            backward = backward.joined(
                self._narrowed(incoming, np.arange(start, middle)[::-1])
            )
            forward = self._narrowed(outgoing, np.arange(middle, end)).joined(forward)
            return (
                backward,
                forward,
                [
                    *left_relaxations,
                    (self._cross, outgoing, incoming),
                    *right_relaxations,
                ],
            )
        indices = np.arange(start, end)
        (slopes, tolerance), is_forward = (
            self._lines(indices, indices),
            indices[:, None] < indices,
        )
        slopes = np.where(is_forward, slopes, 0)
        tolerance = np.where(is_forward, tolerance, np.inf)
        lower = slopes - tolerance
        upper = slopes + tolerance
        eligible = self._eligible[indices]
        min_slopes = np.maximum.accumulate(lower, axis=1)
        max_slopes = np.minimum.accumulate(upper, axis=1)
        adjacency = (
            is_forward & eligible & (min_slopes <= slopes) & (slopes <= max_slopes)
        )
        backward = _Fans(indices, lower.max(axis=0), upper.min(axis=0))
        forward = _Fans(indices, min_slopes[:, -1], max_slopes[:, -1])
        return (
            backward.chosen(eligible).open(),
            forward.chosen(eligible).open(),
            [(self._walk, start, adjacency.T)],
        )

    def _narrowed(self, slope_ranges: _Fans, constraint_indices: np.ndarray) -> _Fans:
        """Narrow the slope ranges against additional points, ordered nearest first, and drop empty ranges."""
        for indices in np.split(constraint_indices, [_SMALL_SERIES_THRESHOLD]):
            if len(slope_ranges.readings) > _SMALL_SERIES_THRESHOLD < len(indices):
                indices, candidates = np.sort(indices), np.arange(len(indices))
                times, values = self._times[indices], self._values[indices]
                hulls = (
                    _upper_convex_hull(
                        times,
                        sign * values,
                        candidates,
                        np.zeros(len(candidates), bool),
                    )
                    for sign in (1, -1)
                )
                indices = indices[np.union1d(*hulls)]
            while len(slope_ranges.readings) and len(indices):
                batch, indices = np.split(
                    indices, [_PAIR_BATCH_SIZE // len(slope_ranges.readings) + 1]
                )
                slopes, tolerance = self._lines(slope_ranges.readings, batch)
                min_slopes = np.maximum(
                    slope_ranges.lowest, (slopes - tolerance).max(axis=1)
                )
                slope_ranges = _Fans(
                    slope_ranges.readings,
                    min_slopes,
                    np.minimum(slope_ranges.highest, (slopes + tolerance).min(axis=1)),
                ).open()
        return slope_ranges

    def _walk(self, start: int, adjacency: np.ndarray) -> None:
        """Relax the edges within one base-case range, as given by `adjacency[target, source]`."""
        hops = self._hops[start : start + len(adjacency)]
        for target, costs in enumerate(np.where(adjacency, 1, _UNREACHED)):
            costs += hops
            if costs[best := costs.argmin()] < hops[target]:
                hops[target], self._before[start + target] = costs[best], start + best

    def _cross(self, outgoing: _Fans, incoming: _Fans) -> None:
        """Relax the edges across a midpoint in ascending order of source hop count, until no target can improve."""
        outgoing = outgoing.chosen(
            np.lexsort((-outgoing.readings, self._hops[outgoing.readings]))
        )
        while len(outgoing.readings):
            incoming = incoming.chosen(
                self._hops[incoming.readings] > self._hops[outgoing.readings[0]] + 1
            )
            if not len(incoming.readings):
                return
            batch_size = _PAIR_BATCH_SIZE // len(incoming.readings) + 1
            batch = outgoing.chosen(slice(batch_size))
            outgoing = outgoing.chosen(slice(batch_size, None))
            slopes = self._lines(batch.readings, incoming.readings)[0]
            adjacency = np.maximum(batch.lowest[:, None], incoming.lowest) <= slopes
            adjacency &= slopes <= np.minimum(batch.highest[:, None], incoming.highest)
            sources = batch.readings[adjacency.argmax(axis=0)]
            is_shorter = adjacency.any(axis=0) & (
                self._hops[sources] + 1 < self._hops[incoming.readings]
            )
            self._hops[incoming.readings[is_shorter]] = (
                self._hops[sources[is_shorter]] + 1
            )
            self._before[incoming.readings[is_shorter]] = sources[is_shorter]


def settle(
    times: np.ndarray,
    values: np.ndarray,
    roles: np.ndarray,
    max_error: float,
    search_no: int,
) -> np.ndarray:
    """Return a mask of the points to keep: all `KEPT` points and a minimal subset of the `NEGOTIABLE` ones.

    The rounding tolerance grows with `search_no`, so each pass accepts every segment from the previous pass.
    """
    active_indices = np.flatnonzero(roles)
    keep_mask = roles == KEPT
    error_bound = max_error + search_no * _ROUNDING_TOLERANCE
    fixed_positions = np.flatnonzero(keep_mask[active_indices])
    for first, last in zip(
        *(
            bounds[np.diff(fixed_positions) > 1]
            for bounds in (fixed_positions[:-1], fixed_positions[1:])
        )
    ):
        indices = active_indices[first : last + 1]
        endpoints = active_indices[[first, last]]
        if (
            np.abs(
                np.interp(times[indices], times[endpoints], values[endpoints])
                - values[indices]
            ).max()
            > error_bound
        ):
            keep_mask[
                indices[
                    _ShortestPathSearch(
                        times[indices],
                        values[indices],
                        roles[indices] != ON_HULL,
                        error_bound,
                    ).path()
                ]
            ] = True
    return keep_mask


def _upper_convex_hull(
    times: np.ndarray, values: np.ndarray, candidates: np.ndarray, is_vertex: np.ndarray
) -> np.ndarray:
    """Return the candidate indices on the upper convex hull between each pair of consecutive polyline vertices."""
    while True:
        time_deltas = np.diff(times[candidates])
        value_deltas = np.diff(values[candidates])
        is_redundant = ~is_vertex[candidates[1:-1]] & (
            value_deltas[:-1] * time_deltas[1:] <= value_deltas[1:] * time_deltas[:-1]
        )
        if not is_redundant.any():
            return candidates
        candidates = np.delete(candidates, np.flatnonzero(is_redundant) + 1)


def mark_revisable_near_cuts(
    times: np.ndarray,
    values: np.ndarray,
    keep_mask: np.ndarray,
    is_fixed: np.ndarray,
    is_cut: np.ndarray,
) -> np.ndarray:
    """Return point roles for another pass, marking kept points near a cut as `NEGOTIABLE` unless they are fixed."""
    vertices = np.flatnonzero(keep_mask)
    near_cuts = np.flatnonzero(is_cut[vertices])[:, None] + np.arange(
        -REVISABLE_SEGMENTS, REVISABLE_SEGMENTS + 1
    )
    is_revisable = np.zeros(len(vertices) + 1, bool)
    is_revisable[near_cuts.clip(0, len(vertices) - 1)] = True
    is_revisable[:-1] &= ~is_fixed[vertices]

    segment_ids = np.cumsum(keep_mask) - 1
    candidates = np.flatnonzero(
        keep_mask | is_revisable[segment_ids] | is_revisable[segment_ids + 1]
    )
    roles = np.full(len(times), OMITTED, np.int8)
    roles[_upper_convex_hull(times, values, candidates, keep_mask)] = roles[
        _upper_convex_hull(times, -values, candidates, keep_mask)
    ] = ON_HULL
    roles[vertices] = np.where(is_revisable[:-1], NEGOTIABLE, KEPT)
    return roles


def find_boundary_readings(breaks: np.ndarray) -> np.ndarray:
    """Return a mask of the first and last readings and those on either side of each break."""
    return np.r_[True, breaks] | np.r_[breaks, True]


def simplify_polylines(
    series_ids: np.ndarray, times: np.ndarray, values: np.ndarray, max_error: float
) -> np.ndarray:
    """Return a mask of the points to keep from several concatenated series, each sorted by time."""
    breaks = (np.diff(series_ids) != 0) | (np.diff(times) > MAX_STEP)
    return settle(
        times,
        values,
        np.where(find_boundary_readings(breaks), KEPT, NEGOTIABLE),
        max_error,
        search_no=1,
    )
