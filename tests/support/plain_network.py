"""In-memory iterative reference implementations of the graph jobs."""

from collections import defaultdict
from itertools import combinations, pairwise
from math import inf

import numpy as np

from tests.support.builders import read_rows
from tests.support.compare import collect_tuples, run_sql
from tests.support.plain_polls import get_station_id


def read_ordered_trip_calls(data_dir: str) -> list[list[dict]]:
    """Return each trip's calls in stop order."""
    trips = defaultdict(list)
    for call in run_sql("sequenced_calls", data_dir).sort_by("place").to_pylist():
        trips[call["trip_id"]].append(call)
    return list(trips.values())


def network_components(data_dir):
    neighbours = defaultdict(set)
    for row in read_rows(data_dir, "stops") + read_rows(data_dir, "stop_times"):
        if row["stop_id"] is not None:
            station = "station", get_station_id(row)
            neighbour = (
                station if row.get("trip_id") is None else ("trip", row["trip_id"])
            )
            neighbours[station].add(neighbour)
            neighbours[neighbour].add(station)
    while neighbours:
        reachable = [next(iter(neighbours))]
        for node in reachable:
            reachable += neighbours.pop(node, ())
        stations = {
            node_id for node_type, node_id in reachable if node_type == "station"
        }
        component_id = min(stations)
        yield from (
            (station_id, component_id, len(stations)) for station_id in stations
        )


def _compute_min_costs(data_dir: str, start_cost: int, cost_fn):
    rides = defaultdict(list)
    for calls in read_ordered_trip_calls(data_dir):
        for from_call, to_call in combinations(calls, 2):
            rides[from_call["station_id"]].append((from_call, to_call))
    sources = set(collect_tuples(run_sql("watched_stations", data_dir)))
    min_costs = dict.fromkeys(sources, start_cost)
    frontier = set(sources)
    while frontier:
        frontier.remove(node := min(frontier, key=min_costs.get))
        for from_call, to_call in rides[node[1]]:
            neighbour = node[0], to_call["station_id"]
            cost = cost_fn(min_costs[node], node in sources, from_call, to_call)
            if cost < min_costs.get(neighbour, inf):
                min_costs[neighbour] = cost
                frontier.add(neighbour)
    return [(*key, cost) for key, cost in min_costs.items()]


def fewest_rides(data_dir):
    return _compute_min_costs(data_dir, 0, lambda n_rides, *_: n_rides + 1)


def earliest_arrivals(data_dir):
    def get_arrival_time(reached_s, is_source, from_call, to_call):
        dep_s = from_call["departure_s"]
        arr_s = to_call["arrival_s"]
        ready_s = reached_s if is_source else reached_s + 180
        return (
            arr_s if None not in (dep_s, arr_s) and ready_s <= dep_s <= arr_s else inf
        )

    return _compute_min_costs(data_dir, 7 * 3600, get_arrival_time)


def station_rank(data_dir) -> dict[str, float]:
    trips = [
        [call["station_id"] for call in calls]
        for calls in read_ordered_trip_calls(data_dir)
    ]
    index = {
        station: i for i, station in enumerate({s for trip in trips for s in trip})
    }
    edges = [
        (index[a], index[b]) for trip in trips for a, b in pairwise(trip) if a != b
    ]
    source, target = np.array(edges, dtype=int).reshape(-1, 2).T
    n = len(index)
    out_degree = np.bincount(source, minlength=n)
    scores = np.ones(n) / n
    for _ in range(300):
        contributions = 0.85 * np.bincount(
            target, scores[source] / out_degree[source], minlength=n
        )
        scores = contributions + (1 - contributions.sum()) / n
    return dict(zip(index, scores))
