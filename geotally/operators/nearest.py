"""Exact nearest-centroid labelling of 2-D points against a broadcast centroid set.

Spark has no nearest-neighbour join, and a cross join of points with
centroids does n * k work and shuffles every pair. Instead the centroids
(at most k rows, size-checked by the caller) are broadcast once per round
and every task labels its own points with a vectorised grid search, so points
never leave their partition:

* Centroids are bucketed into square cells of side ``s * 2**j`` for levels
  j = 0, 1, 2, ...; the finest side ``s`` is chosen from the data so that a
  typical centroid shares its cell with only a few others, even in dense
  city centres.
* A point looks at the 3 x 3 cells around it, starting at the finest level.
  Any centroid outside that block is farther than one cell side, so once the
  best distance found is at most the side, the answer is exact. Points that
  are not settled move up one level; the rare rest are compared with all
  centroids in bounded chunks.
* The distance is sqrt(dx*dx + dy*dy); among equal least distances the lowest
  id wins. Points with a null, NaN or infinite coordinate, points whose group
  has no centroids, and points without any finite distance get -1.

Centroids may carry a group code (for example one per network or per map
square); a point is then only compared with the centroids of its own group.

This module only imports numpy and pyarrow and is shipped to executors by
value, so workers need not have the package installed.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except Exception:  # pragma: no cover - older cloudpickle without by-value support
    pass

NO_CENTROID = -1
_MAX_PAIRS = 1 << 20          # candidate pairs held in memory at once
_BRUTE_CHUNK = 1 << 20        # point x centroid distances per brute-force chunk
_RUN = 256                    # successive points that are looked at together
_FEW = 32                     # centroids that a run of points is compared with at most
_MOST_FOR_RUNS = 4096         # centroids up to which runs are tried
_TARGET_OCCUPANCY = 4.0       # mean centroids per cell, weighted by centroid
_MAX_LEVELS = 64
_NO_ID = np.iinfo(np.int64).max
_DX = np.arange(-1, 2)


class GridIndex:
    """Exact nearest-neighbour search over one fixed set of centroids."""

    def __init__(self, rows: np.ndarray, xs: np.ndarray, ys: np.ndarray, ids: np.ndarray):
        ok = np.isfinite(xs) & np.isfinite(ys)
        rows, xs, ys, ids = rows[ok], xs[ok], ys[ok], ids[ok]
        if len(rows):
            # Entries at the same position always tie; only the lowest id can win.
            order = np.lexsort((ids, ys, xs))
            rows, xs, ys, ids = rows[order], xs[order], ys[order], ids[order]
            first = np.ones(len(rows), dtype=bool)
            first[1:] = (xs[1:] != xs[:-1]) | (ys[1:] != ys[:-1])
            rows, xs, ys, ids = rows[first], xs[first], ys[first], ids[first]
        self.rows, self.xs, self.ys, self.ids = rows, xs, ys, ids
        self.size = len(rows)
        self._levels: dict[int, tuple] = {}
        if self.size == 0:
            return
        self.max_abs = float(max(np.abs(xs).max(), np.abs(ys).max()))
        extent = float(max(xs.max() - xs.min(), ys.max() - ys.min()))
        if not extent > 0.0:
            extent = max(self.max_abs, 1.0)
        side = extent / max(np.sqrt(self.size), 1.0)
        floor_side = extent * 2.0 ** -28
        while side / 2 >= floor_side and self._occupancy(side) > _TARGET_OCCUPANCY:
            side /= 2
        self.side = side

    def _cells(self, side: float):
        cx = np.floor(self.xs / side).astype(np.int64)
        cy = np.floor(self.ys / side).astype(np.int64)
        return cx, cy

    def _occupancy(self, side: float) -> float:
        cx, cy = self._cells(side)
        cx -= cx.min()
        cy -= cy.min()
        keys = np.sort(cx * (int(cy.max()) + 1) + cy)
        runs = np.diff(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]))
        return float((runs.astype(np.float64) ** 2).sum() / self.size)

    def _level(self, j: int):
        lvl = self._levels.get(j)
        if lvl is None:
            side = self.side * 2.0 ** j
            cx, cy = self._cells(side)
            x0, y0 = int(cx.min()), int(cy.min())
            nx, ny = int(cx.max()) - x0 + 1, int(cy.max()) - y0 + 1
            keys = (cx - x0) * ny + (cy - y0)
            order = np.argsort(keys, kind="stable")
            lvl = (side, x0, y0, nx, ny, keys[order], order)
            self._levels[j] = lvl
        return lvl

    def nearest(self, px: np.ndarray, py: np.ndarray):
        """(entry row or -1, distance or NaN) for finite query points."""
        n = len(px)
        best_d = np.full(n, np.inf)
        best_row = np.full(n, NO_CENTROID, dtype=np.int64)
        best_id = np.full(n, _NO_ID, dtype=np.int64)
        if self.size == 0 or n == 0:
            return best_row, np.full(n, np.nan)
        active = self._runs(px, py, best_d, best_row) if self.size <= _MOST_FOR_RUNS else np.arange(n)
        for j in range(_MAX_LEVELS):
            if active.size == 0:
                break
            side, x0, y0, nx, ny, keys, order = self._level(j)
            qx = np.floor(np.clip(px[active] / side, -2.0 ** 62, 2.0 ** 62)).astype(np.int64) - x0
            qy = np.floor(np.clip(py[active] / side, -2.0 ** 62, 2.0 ** 62)).astype(np.int64) - y0
            # The 3 x 3 cells around every point, as three runs of neighbouring
            # keys, point-major, so that candidate pairs come out grouped by point.
            ax = qx[:, None] + _DX[None, :]
            first, last = np.maximum(qy - 1, 0), np.minimum(qy + 1, ny - 1)
            inside = ((ax >= 0) & (ax < nx) & (first <= last)[:, None]).ravel()
            ax = np.where(inside, ax.ravel(), 0) * ny
            lo = np.searchsorted(keys, ax + np.repeat(np.minimum(first, ny - 1), 3), "left")
            hi = np.where(inside, np.searchsorted(keys, ax + np.repeat(np.maximum(last, 0), 3), "right"), lo)
            self._scan(lo, hi, np.repeat(active, 3), order, px, py, best_d, best_row, best_id)
            guard = side * (1.0 - 1e-9) - 1e-13 * (1.0 + self.max_abs
                                                   + np.abs(px[active]) + np.abs(py[active]))
            active = active[~(best_d[active] <= guard)]
        if active.size:
            self._brute(active, px, py, best_d, best_row, best_id)
        dist = np.where(best_row >= 0, best_d, np.nan)
        return best_row, dist

    def _runs(self, px, py, best_d, best_row) -> np.ndarray:
        """Settle the runs of points that few centroids can be nearest to; the points of all other runs.

        A centroid nearest to a point within r of some middle is at most 2 r farther
        from that middle than the centroid nearest to it.
        """
        starts = np.arange(0, len(px), _RUN)
        size = np.diff(np.r_[starts, len(px)])
        mx, my = np.add.reduceat(px / _RUN, starts) * (_RUN / size), np.add.reduceat(py / _RUN, starts) * (_RUN / size)
        r = np.maximum.reduceat(np.hypot(px - np.repeat(mx, size), py - np.repeat(my, size)), starts)
        by_id = np.argsort(self.ids, kind="stable")  # of equal distances the first counts
        xs, ys, rows = self.xs[by_id], self.ys[by_id], self.rows[by_id]
        far = np.hypot(xs - mx[:, None], ys - my[:, None])
        reach = (far.min(axis=1) + 2 * r) * (1 + 1e-9) + 1e-12 * (1 + self.max_abs + np.abs(mx) + np.abs(my) + r)
        near = far <= reach[:, None]
        few = (near.sum(axis=1) <= _FEW) & (reach < 1e150)  # squares stay finite
        for k in np.flatnonzero(few):
            own = slice(starts[k], starts[k] + size[k])
            entry = np.flatnonzero(near[k])
            dx, dy = xs[entry, None] - px[own], ys[entry, None] - py[own]
            d = np.sqrt(dx * dx + dy * dy)
            first = d.argmin(axis=0)
            best_d[own], best_row[own] = d[first, np.arange(size[k])], rows[entry[first]]
        return np.flatnonzero(np.repeat(~few, size))

    def _scan(self, starts, ends, owners, order, px, py, best_d, best_row, best_id):
        counts = ends - starts
        keep = counts > 0
        starts, counts, owners = starts[keep], counts[keep], owners[keep]
        if counts.size == 0:
            return
        # Split the candidate pairs into pieces of bounded size.
        piece_of = (np.cumsum(counts) - 1) // _MAX_PAIRS
        cuts = np.flatnonzero(piece_of[1:] != piece_of[:-1]) + 1
        for piece in np.split(np.arange(len(counts)), cuts):
            c = counts[piece]
            pair_owner = np.repeat(owners[piece], c)
            offsets = np.arange(int(c.sum())) - np.repeat(np.cumsum(c) - c, c)
            entry = order[np.repeat(starts[piece], c) + offsets]
            self._update(pair_owner, entry, px, py, best_d, best_row, best_id)

    def _update(self, owner, entry, px, py, best_d, best_row, best_id):
        """Fold candidate pairs (grouped by owner point) into the best so far."""
        dx = self.xs[entry] - px[owner]
        dy = self.ys[entry] - py[owner]
        d = np.sqrt(dx * dx + dy * dy)
        finite = np.isfinite(d)
        if not finite.all():
            owner, entry, d = owner[finite], entry[finite], d[finite]
        if owner.size == 0:
            return
        cid = self.ids[entry]
        seg = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        size = np.diff(np.r_[seg, owner.size])
        d_min = np.minimum.reduceat(d, seg)
        at_min = d == np.repeat(d_min, size)
        id_min = np.minimum.reduceat(np.where(at_min, cid, _NO_ID), seg)
        winners = np.flatnonzero(at_min & (cid == np.repeat(id_min, size)))
        first = np.r_[True, owner[winners[1:]] != owner[winners[:-1]]]
        win = winners[first]
        who = owner[seg]
        better = (d_min < best_d[who]) | ((d_min == best_d[who]) & (id_min < best_id[who]))
        who, win = who[better], win[better]
        best_d[who] = d[win]
        best_row[who] = self.rows[entry[win]]
        best_id[who] = cid[win]

    def _brute(self, active, px, py, best_d, best_row, best_id):
        step = max(1, _BRUTE_CHUNK // max(self.size, 1))
        all_entries = np.arange(self.size)
        for i in range(0, active.size, step):
            pts = active[i:i + step]
            owner = np.repeat(pts, self.size)
            entry = np.tile(all_entries, pts.size)
            self._update(owner, entry, px, py, best_d, best_row, best_id)


class CentroidTable:
    """Centroids as plain arrays (group code, id, x, y), sorted by group then id."""

    def __init__(self, groups, ids, xs, ys):
        g = np.asarray(groups, dtype=np.int64)
        i = np.asarray(ids, dtype=np.int64)
        x = np.asarray(xs, dtype=np.float64)
        y = np.asarray(ys, dtype=np.float64)
        order = np.lexsort((y, x, i, g))
        self.g, self.id, self.x, self.y = g[order], i[order], x[order], y[order]
        self.size = len(self.g)
        self._bounds = {}
        if self.size:
            starts = np.flatnonzero(np.r_[True, self.g[1:] != self.g[:-1]])
            ends = np.r_[starts[1:], self.size]
            self._bounds = {int(self.g[s]): (int(s), int(e)) for s, e in zip(starts, ends)}
        self._indexes: dict[int, GridIndex] = {}

    def index(self, group: int) -> GridIndex | None:
        if group not in self._bounds:
            return None
        idx = self._indexes.get(group)
        if idx is None:
            s, e = self._bounds[group]
            rows = np.arange(s, e, dtype=np.int64)
            idx = GridIndex(rows, self.x[s:e], self.y[s:e], self.id[s:e])
            self._indexes[group] = idx
        return idx

    def nearest(self, groups: np.ndarray, px: np.ndarray, py: np.ndarray):
        """Entry row (-1 when none) and distance (NaN when none) for every point."""
        n = len(px)
        row = np.full(n, NO_CENTROID, dtype=np.int64)
        dist = np.full(n, np.nan)
        ok = np.isfinite(px) & np.isfinite(py) & (groups >= 0)
        if not ok.any() or self.size == 0:
            return row, dist
        sel = np.flatnonzero(ok)
        sel = sel[np.argsort(groups[sel], kind="stable")]
        gsel = groups[sel]
        cuts = np.flatnonzero(np.r_[True, gsel[1:] != gsel[:-1], True])
        for s, e in zip(cuts[:-1], cuts[1:]):
            idx = self.index(int(gsel[s]))
            if idx is None:
                continue
            members = sel[s:e]
            r, d = idx.nearest(px[members], py[members])
            row[members] = r
            dist[members] = d
        return row, dist


def centroid_payload(groups, ids, xs, ys) -> dict:
    """What is broadcast: plain arrays, so executors need only numpy to read it."""
    return {"g": np.asarray(groups, dtype=np.int64), "id": np.asarray(ids, dtype=np.int64),
            "x": np.asarray(xs, dtype=np.float64), "y": np.asarray(ys, dtype=np.float64)}


def _table(bc) -> CentroidTable:
    # A Python worker unpickles a broadcast once and hands the same dict to
    # every later task, so the index built from it is kept in that dict and
    # reused across the tasks and batches of a round.
    payload = bc.value
    table = payload.get("table")
    if table is None:
        table = CentroidTable(payload["g"], payload["id"], payload["x"], payload["y"])
        payload["table"] = table
    return table


def _column(batch: pa.RecordBatch, name: str | None, dtype, fill) -> np.ndarray:
    if name is None:
        return np.full(batch.num_rows, fill, dtype=dtype)
    col = batch.column(batch.schema.get_field_index(name))
    return col.to_numpy(zero_copy_only=False).astype(dtype) if col.null_count == 0 else \
        col.fill_null(fill).to_numpy(zero_copy_only=False).astype(dtype)


def label_batches(bc, x: str, y: str, group: str | None, with_distance: bool):
    """mapInArrow function: append ``centroid`` (and ``distance``) to every batch."""

    def run(batches):
        table = _table(bc)
        for batch in batches:
            px = _column(batch, x, np.float64, np.nan)
            py = _column(batch, y, np.float64, np.nan)
            g = _column(batch, group, np.int64, -1) if group else np.zeros(batch.num_rows, np.int64)
            row, dist = table.nearest(g, px, py)
            cid = np.where(row >= 0, table.id[np.maximum(row, 0)], NO_CENTROID) if table.size else row
            arrays = list(batch.columns) + [pa.array(cid, pa.int64())]
            names = list(batch.schema.names) + ["centroid"]
            if with_distance:
                arrays.append(pa.array(dist, pa.float64(), mask=row < 0))
                names.append("distance")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def sum_batches(bc, x: str, y: str, group: str | None, mark: str):
    """mapInArrow function: per task, the coordinate sums, count, squared error
    and sum of ``mark`` of the points labelled with every centroid entry.

    Only one row per centroid entry that attracted points leaves the task, so
    the shuffle that merges entries carries at most k rows per task.
    """

    def run(batches):
        table = _table(bc)
        k = table.size
        sx = np.zeros(k)
        sy = np.zeros(k)
        sse = np.zeros(k)
        cnt = np.zeros(k, dtype=np.int64)
        marks = np.zeros(k, dtype=np.int64)
        for batch in batches:
            if k == 0:
                continue
            px = _column(batch, x, np.float64, np.nan)
            py = _column(batch, y, np.float64, np.nan)
            g = _column(batch, group, np.int64, -1) if group else np.zeros(batch.num_rows, np.int64)
            row, dist = table.nearest(g, px, py)
            hit = row >= 0
            r = row[hit]
            sx += np.bincount(r, weights=px[hit], minlength=k)
            sy += np.bincount(r, weights=py[hit], minlength=k)
            sse += np.bincount(r, weights=dist[hit] * dist[hit], minlength=k)
            cnt += np.bincount(r, minlength=k)
            marks += np.bincount(r, weights=_column(batch, mark, np.int64, 0)[hit], minlength=k).astype(np.int64)
        used = np.flatnonzero(cnt > 0)
        if used.size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.g[used]), pa.array(table.id[used]), pa.array(sx[used]),
                 pa.array(sy[used]), pa.array(cnt[used]), pa.array(sse[used]), pa.array(marks[used])],
                names=["g", "id", "sum_x", "sum_y", "n", "sse", "mark"])

    return run
