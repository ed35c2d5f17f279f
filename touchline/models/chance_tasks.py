"""Monte Carlo season simulation on Arrow batches of remaining matches. See ``chances`` for the model."""

import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZONE_CANDIDATES_SCHEMA = (
    "league string, zone string, trial int, place bigint, points bigint, trials bigint"
)


def play_out(
    trials: int, gains: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Simulate the remaining matches and yield the teams that finish in each zone of their block.

    Rows must be sorted by league, block and place, with each team's row (null ``seed``) before its match rows.
    A block that covers a whole league yields each team's count of ``trials`` per zone. Other blocks yield
    candidate rows per ``trial``, to be ranked against those from the league's other blocks.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block_rows in groupby(rows, lambda row: (row["league"], row["block"])):
        points_by_place = {}
        for row in block_rows:
            if row["seed"] is None:
                team = row
                points = points_by_place[team["place"]] = np.full(
                    trials, team["points"]
                )
            else:
                # Both teams share the match's seed. The away team uses the complement so the outcomes agree.
                samples = np.random.default_rng(row["seed"] % 2**64).random(trials)
                samples = samples if row["at_home"] else 1 - samples
                points += np.where(
                    samples < row["p_win"],
                    gains[0],
                    gains[1] * (samples < 1 - row["p_loss"]),
                )
        yield from _select_zone_candidates(
            team,
            np.array(list(points_by_place)),
            np.array(list(points_by_place.values())),
        )


def _select_zone_candidates(
    block: dict, places: np.ndarray, points: np.ndarray
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(-points, axis=0, kind="stable")
    for zone, size in block["zones"]:
        team_idx = (order[:size] if size >= 0 else order[size:]).ravel()
        if block["is_whole"]:
            team_idx, counts = np.unique(team_idx, return_counts=True)
            trial = pa.nulls(len(team_idx), pa.int32())
            final_points = pa.nulls(len(team_idx), pa.int64())
        else:
            trial = np.arange(len(team_idx), dtype=np.int32) % points.shape[1]
            counts = np.ones_like(team_idx)
            final_points = points[team_idx, trial]
        key_columns = {
            "league": pa.repeat(block["league"], len(team_idx)),
            "zone": pa.repeat(zone, len(team_idx)),
        }
        value_columns = {
            "trial": trial,
            "place": places[team_idx],
            "points": final_points,
            "trials": counts,
        }
        yield pa.record_batch(key_columns | value_columns)
