"""Single-task rating solvers over Arrow edge tables. See each rating's own module for its definition."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from touchline.operators.graph_tasks import index_teams

# Serialise this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_schedule(links: pa.Table, tolerance: float) -> pa.Table:
    """Compute schedule-adjusted ratings using conjugate gradients with a Jacobi preconditioner."""
    teams, team_idx, opponent_idx = index_teams(links)
    matches = links["matches"].to_numpy()
    diagonal = 2 + np.bincount(team_idx, matches)
    rating = np.full(len(teams), 0.5)
    residual = (
        np.bincount(team_idx, links["wins"].to_numpy() - links["losses"].to_numpy()) / 2
    )
    direction, rho = np.zeros(len(teams)), 1.0
    while np.abs(residual).max() > tolerance:
        rho, previous_rho = (residual**2 / diagonal).sum(), rho
        direction = residual / diagonal + rho / previous_rho * direction
        matvec = diagonal * direction - np.bincount(
            team_idx, matches * direction[opponent_idx]
        )
        step = rho / (direction * matvec).sum()
        rating += step * direction
        residual -= step * matvec
    return teams.append_column("rating", pa.array(rating))


def solve_prestige(links: pa.Table, damping: float, tolerance: float) -> pa.Table:
    """Compute prestige (unnormalised PageRank) by iteratively propagating it from losers to winners."""
    teams, team_idx, opponent_idx = index_teams(links)
    out_degree = np.maximum(np.bincount(team_idx, links["losses"].to_numpy()), 1)
    weight = links["wins"].to_numpy() / out_degree[opponent_idx]
    prestige = np.ones(len(teams))
    previous = np.zeros(len(teams))
    while (np.abs(prestige - previous) > tolerance * prestige).any():
        prestige, previous = (
            1 + damping * np.bincount(team_idx, weight * prestige[opponent_idx]),
            prestige,
        )
    return teams.append_column("prestige", pa.array(prestige))


def solve_strengths(links: pa.Table, prior: float, tolerance: float) -> pa.Table:
    """Estimate opponent-adjusted attack and defence strengths using alternating updates."""
    teams, team_idx, opponent_idx = index_teams(links)
    scored = prior + np.bincount(team_idx, links["goals_for"].to_numpy())
    conceded = prior + np.bincount(team_idx, links["goals_against"].to_numpy())
    baseline_for = links["usual_for"].to_numpy()
    baseline_against = links["usual_against"].to_numpy()
    attack = np.ones(len(teams))
    defence = np.ones(len(teams))
    previous = np.zeros(len(teams))
    while (np.abs(attack - previous) > tolerance * attack).any():
        defence = conceded / (
            np.bincount(team_idx, baseline_against * attack[opponent_idx]) + prior
        )
        attack, previous = (
            scored
            / (np.bincount(team_idx, baseline_for * defence[opponent_idx]) + prior),
            attack,
        )
    return teams.append_column("attack", pa.array(attack)).append_column(
        "defence", pa.array(defence)
    )


def replay_elo(games: pa.Table, k: float, scale: float) -> pa.Table:
    """Compute each team's final and peak Elo rating from its ``start`` rating, updating once per date."""
    games = games.sort_by("day")
    teams, team_idx, opponent_idx = index_teams(games)
    matches = games["matches"].to_numpy()
    score = games["score"].to_numpy()
    rating = np.empty(len(teams))
    peak = np.full(len(teams), -np.inf)
    rating[team_idx] = games["start"].to_numpy()
    day_offsets = [
        *np.unique(games["day"].to_numpy(), return_index=True)[1],
        len(games),
    ]
    for day_slice in map(slice, day_offsets, day_offsets[1:]):
        active_idx = team_idx[day_slice]
        expected = 1 / (
            1
            + 10
            ** np.minimum(
                (rating[opponent_idx[day_slice]] - rating[active_idx]) / scale, 300
            )
        )
        np.add.at(
            rating, active_idx, k * (score[day_slice] - matches[day_slice] * expected)
        )
        peak[active_idx] = np.maximum(peak[active_idx], rating[active_idx])
    match_counts = np.bincount(team_idx, matches).astype(np.int64)
    for name, values in {
        "matches": match_counts,
        "rating": rating,
        "peak_rating": peak,
    }.items():
        teams = teams.append_column(name, pa.array(values))
    return teams
