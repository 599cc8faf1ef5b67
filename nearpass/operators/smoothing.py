"""The most likely path of each voyage, with the receiver's jitter taken out.

A path is smooth if it needs little acceleration. Given position and velocity at
both ends of a time chunk, the best path inside does not depend on anything
outside. So every chunk is first reduced to what it says about its ends, the ends
of a voyage's chunks are solved together (two rows per chunk), and then all
chunks are filled in. The result is that of solving the whole voyage at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.config import EARTH_RADIUS_KM
from nearpass.session import materialize

CHUNK = "_chunk"
_ENDS = [f"{end}_{c}" for end in ("first", "last") for c in ("x", "y", "vx", "vy")]


def on_plane(voyages: DataFrame) -> DataFrame:
    """Add x and y, metres east and north of the voyage's first report, and the voyage's size and first position."""
    first = voyages.groupBy("mmsi", "voyage_no").agg(F.min(F.struct("ts", "latitude", "longitude")).alias("_f"), F.count("*").alias("n_pings"))
    first = first.select("mmsi", "voyage_no", "n_pings", F.col("_f.latitude").alias("lat0"), F.col("_f.longitude").alias("lon0"))
    radius = F.lit(EARTH_RADIUS_KM * 1000)
    x = radius * F.radians(F.col("longitude") - F.col("lon0")) * F.cos(F.radians("lat0"))
    return voyages.join(first, ["mmsi", "voyage_no"]).withColumns({"x": x, "y": radius * F.radians(F.col("latitude") - F.col("lat0"))})


@dataclass
class Chain:
    """Linear equations for the states (position, velocity) of consecutive instants.

    `own` are the states' own blocks, `link` those between neighbours, `right` the right sides for x and y.
    """

    own: np.ndarray
    link: np.ndarray
    right: np.ndarray

    def solve(self) -> np.ndarray:
        """The states; every other one is expressed by its neighbours until one is left."""
        own, link, right = self.own, self.link, self.right
        if len(own) == 1:
            return np.linalg.solve(own, right)
        odd = np.linalg.inv(own[1::2])
        before, after = link[0::2], link[1::2]
        n = len(after)
        rest = Chain(own[0::2].copy(), -before[:n] @ odd[:n] @ after, right[0::2].copy())
        m = len(odd)
        rest.own[:m] -= before @ odd @ before.transpose(0, 2, 1)
        rest.right[:m] -= before @ odd @ right[1::2]
        rest.own[1 : n + 1] -= after.transpose(0, 2, 1) @ odd[:n] @ after
        rest.right[1 : n + 1] -= after.transpose(0, 2, 1) @ odd[:n] @ right[1::2][:n]
        out = np.empty_like(right)
        out[0::2] = rest.solve()
        known = right[1::2] - before.transpose(0, 2, 1) @ out[0::2][:m]
        known[:n] -= after @ out[2::2]
        out[1::2] = odd @ known
        return out

    def ends(self) -> Chain:
        """The equations of the first and last state alone."""
        if len(self.own) <= 2:
            return self
        first, last = self.link[0], self.link[-1]
        inner = np.zeros((len(self.own) - 2, 2, self.right.shape[2] + 4))
        inner[:, :, :-4] = self.right[1:-1]
        inner[0, :, -4:-2], inner[-1, :, -2:] = first.T, last
        found = Chain(self.own[1:-1], self.link[1:-1], inner).solve()
        own = np.stack([self.own[0] - first @ found[0, :, -4:-2], self.own[-1] - last.T @ found[-1, :, -2:]])
        right = np.stack([self.right[0] - first @ found[0, :, :-4], self.right[-1] - last.T @ found[-1, :, :-4]])
        return Chain(own, -(first @ found[0, :, -2:])[None], right)

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """All states, given the first and the last."""
        if len(self.own) <= 2:
            return np.stack([first, last])[: len(self.own)]
        right = self.right[1:-1].copy()
        right[0] -= self.link[0].T @ first
        right[-1] -= self.link[-1] @ last
        return np.concatenate([first[None], Chain(self.own[1:-1], self.link[1:-1], right).solve(), last[None]])


def steps(gap_s: np.ndarray, stiffness: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the least acceleration over each gap costs: the blocks of the state before, of the one after, and between them."""
    h = gap_s.astype(float)
    cost = stiffness * np.array([[12 / h**3, -6 / h**2], [-6 / h**2, 4 / h]]).transpose(2, 0, 1)
    move = np.zeros((len(h), 2, 2))
    move[:, 0, 0] = move[:, 1, 1] = 1
    move[:, 0, 1] = h
    return move.transpose(0, 2, 1) @ cost @ move, cost, -move.transpose(0, 2, 1) @ cost


def chain_of(time: np.ndarray, xy: np.ndarray, error_m: float, stiffness: float) -> Chain:
    """The equations of reports at given times and places."""
    own = np.zeros((len(time), 2, 2))
    own[:, 0, 0] = 1 / error_m**2
    right = np.zeros((len(time), 2, 2))
    right[:, 0] = xy / error_m**2
    before, after, link = steps(np.diff(time), stiffness)
    own[:-1] += before
    own[1:] += after
    return Chain(own, link, right)


def smoothed_tracks(voyages: DataFrame, error_m: float = 10.0, stiffness: float = 100.0) -> DataFrame:
    """Each clean report with its place on the voyage's most likely path.

    The path makes the squared distances to the reports, in units of `error_m`, plus `stiffness` times the
    integral of the squared acceleration (m/s2) least. Voyages of one or two reports stay as they are.
    """
    rows = on_plane(voyages).select("mmsi", "voyage_no", CHUNK, "ts", "epoch_s", "latitude", "longitude", "n_pings", "lat0", "lon0", "x", "y")
    # stored: the chunks are read for their ends and again to be filled in
    rows = materialize(rows)
    keys = ["mmsi", "voyage_no", CHUNK]

    def chunk_chain(part: pd.DataFrame) -> Chain:
        return chain_of(part["epoch_s"].to_numpy(), part[["x", "y"]].to_numpy(), error_m, stiffness)

    def reduce(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("epoch_s")
        ends = chunk_chain(part).ends()
        numbers = [np.concatenate([b.ravel() for b in (ends.own, ends.link, ends.right)])]
        return part.iloc[:1][keys].assign(start=part["epoch_s"].iloc[0], end=part["epoch_s"].iloc[-1], numbers=numbers)

    def solve(chunks: pd.DataFrame) -> pd.DataFrame:
        """The end states of all chunks of a voyage."""
        chunks = chunks.sort_values(CHUNK)
        own, link, right, at = [], [], [], []
        for numbers in chunks["numbers"]:
            # one report: 4 + 4 numbers; two ends: 8 + 4 + 8
            n = 1 if len(numbers) == 8 else 2
            at.append(len(own))
            own += list(numbers[: 4 * n].reshape(n, 2, 2))
            right += list(numbers[-4 * n :].reshape(n, 2, 2))
            link += [*numbers[4 * n : -4 * n].reshape(-1, 2, 2), np.zeros((2, 2))]
        first, last = np.array(at), np.array([*at[1:], len(own)]) - 1
        before, after, between = steps(chunks["start"].to_numpy()[1:] - chunks["end"].to_numpy()[:-1], stiffness)
        own, link = np.array(own), np.array(link[:-1]).reshape(-1, 2, 2)
        own[last[:-1]] += before
        own[first[1:]] += after
        link[last[:-1]] = between
        found = Chain(own, link, np.array(right)).solve()
        states = np.concatenate([found[first].reshape(-1, 4), found[last].reshape(-1, 4)], axis=1)
        return pd.concat([chunks[keys].reset_index(drop=True), pd.DataFrame(states, columns=_ENDS)], axis=1)

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("epoch_s")
        ends = part.iloc[0][_ENDS].to_numpy(float).reshape(2, 2, 2)
        place = chunk_chain(part).between(ends[0], ends[1])[:, 0]
        return part[["mmsi", "voyage_no", "ts", "latitude", "longitude", "lat0", "lon0"]].assign(x=place[:, 0], y=place[:, 1])

    long = rows.filter("n_pings > 2")
    key_kind = "mmsi long, voyage_no int, _chunk long"
    chunks = long.groupBy(*keys).applyInPandas(reduce, f"{key_kind}, start long, end long, numbers array<double>")
    ends = chunks.groupBy("mmsi", "voyage_no").applyInPandas(solve, ", ".join([key_kind, *(f"{c} double" for c in _ENDS)]))
    kind = "mmsi long, voyage_no int, ts timestamp, latitude double, longitude double, lat0 double, lon0 double, x double, y double"
    filled = long.join(ends, keys).groupBy(*keys).applyInPandas(fill, kind)
    radius = F.lit(EARTH_RADIUS_KM * 1000)
    smooth_lat = F.col("lat0") + F.degrees(F.col("y") / radius)
    smooth_lon = F.col("lon0") + F.degrees(F.col("x") / radius / F.cos(F.radians("lat0")))
    out = ["mmsi", "voyage_no", "ts", "latitude", "longitude"]
    short = rows.filter("n_pings <= 2").select(*out, F.col("latitude").alias("smooth_lat"), F.col("longitude").alias("smooth_lon"))
    return filled.select(*out, smooth_lat.alias("smooth_lat"), smooth_lon.alias("smooth_lon")).unionByName(short)
