"""Test iterative and equation-solving jobs against dense single-node reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelake.analytics.effects import surge_effects
from farelake.analytics.network import fastest_rush_paths, zone_flow_rank
from farelake.analytics.pooling import shared_ride_regions
from farelake.models.rhythms import (
    CLUSTER_CENTRES,
    cluster_zones,
    build_pickup_profiles,
    zone_profile_clusters,
)
from farelake.plain_sql import get_reference_sql
from farelake.sources.tables import InputTables
from tests.builders import make_trip, make_trips_df, write_tables, make_zones_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_tuples,
)

KNOWN_PICKUPS = "trips SEMI JOIN zones pu ON pu.locationid = pulocationid"
KNOWN_ROUTES = f"{KNOWN_PICKUPS} SEMI JOIN zones dz ON dz.locationid = dolocationid"


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a 40-zone directed chain with increasing edge weights, a separate two-zone cycle and an isolated zone.

    The cycle's trips share no hour or weekday with the chain's, so their individual effects are not identifiable.
    """
    zone_ids = random.Random(2).sample(range(100), 43)
    shared_flags = {"shared_request_flag": "Y", "shared_match_flag": "Y"}
    trips = [
        make_trip(
            pickup=f"2024-09-0{2 + trip_idx % 2} {7 + edge_idx % 3:02d}:00",
            pulocationid=src,
            dolocationid=dst,
            **shared_flags,
        )
        | {"base_passenger_fare": 5.0 + edge_idx * trip_idx % 7}
        for edge_idx, (src, dst) in enumerate(itertools.pairwise(zone_ids[:40]))
        for trip_idx in range(3 + edge_idx)
    ]
    trips += [
        make_trip(pulocationid=zone_ids[0], dolocationid=zone_ids[5], trip_time=5 * 600)
    ] * 3
    trips += [
        make_trip(pulocationid=zone_ids[1], dolocationid=zone_ids[30], trip_time=99_000)
    ] * 3
    for src, dst in itertools.permutations(zone_ids[40:42]):
        trips += [
            make_trip(
                pickup="2024-09-06 17:00",
                pulocationid=src,
                dolocationid=dst,
                **shared_flags,
            )
        ] * 3
    zones = [(zone, "North", f"Zone {zone}", "Core") for zone in zone_ids]
    return write_tables(tmp_path_factory.mktemp("chain"), trips=trips, zones=zones)


@pytest.fixture(params=["sample_dir", "awkward_dir", "chain_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_flow_rank_matches_closed_form_pagerank(spark, data_dir):
    names = dict(
        collect_tuples(run_sql("SELECT locationid, zone_name FROM zones", data_dir))
    )
    zone_index = {zone: position for position, zone in enumerate(names)}
    flows = np.zeros((len(names), len(names)))
    for src, dst in collect_tuples(
        run_sql(f"SELECT pulocationid, dolocationid FROM {KNOWN_ROUTES}", data_dir)
    ):
        flows[zone_index[src], zone_index[dst]] += 1
    flows[flows.sum(axis=1) == 0] = 1
    transitions = flows / flows.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transitions.T,
        np.full(len(names), 0.15 / len(names)),
    )
    assert_same_rows(
        zone_flow_rank(spark, data_dir),
        list(zip(names, names.values(), scores.tolist())),
    )


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    sql = f"""
        SELECT pulocationid, dolocationid, median(trip_time) FROM {KNOWN_ROUTES}
        WHERE pulocationid <> dolocationid AND trip_time > 0
          AND isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18)
        GROUP BY ALL HAVING count(*) >= 3
    """
    edge_weights = {row[:2]: row[2] for row in collect_tuples(run_sql(sql, data_dir))}
    shortest_paths = {pair: (seconds, 1) for pair, seconds in edge_weights.items()}
    for via in set(itertools.chain(*edge_weights)):
        incoming = [
            (src, cost) for (src, dst), cost in shortest_paths.items() if dst == via
        ]
        outgoing = [
            (dst, cost) for (src, dst), cost in shortest_paths.items() if src == via
        ]
        for (src, in_cost), (dst, out_cost) in itertools.product(incoming, outgoing):
            cost = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
            if src != dst:
                shortest_paths[src, dst] = min(
                    cost, shortest_paths.get((src, dst), cost)
                )
    expected = [
        (*pair, *cost, edge_weights.get(pair)) for pair, cost in shortest_paths.items()
    ]
    assert_same_rows(fastest_rush_paths(spark, data_dir), expected)


def test_regions_match_connected_components_on_long_chains(spark, chain_dir):
    regions_df = shared_ride_regions(spark, chain_dir)
    assert_matches_sql(regions_df, get_reference_sql(shared_ride_regions), chain_dir)
    assert_same_rows(regions_df.select("region_size").distinct(), [(40,), (2,), (1,)])


def test_surge_effects_match_dense_least_squares(spark, data_dir):
    sql = f"""
        SELECT pulocationid, hour(pickup_datetime), isodow(pickup_datetime),
               count(*), avg(ln(base_passenger_fare / trip_miles))
        FROM {KNOWN_PICKUPS}
        WHERE pickup_datetime IS NOT NULL AND base_passenger_fare > 0 AND trip_miles > 0
        GROUP BY ALL
    """
    cells = collect_tuples(run_sql(sql, data_dir))
    terms = sorted({term for cell in cells for term in enumerate(cell[:3])})
    design_matrix = np.array(
        [[cell[factor] == level for factor, level in terms] for cell in cells], float
    )
    design_matrix = design_matrix.reshape(len(cells), len(terms))
    weights = np.sqrt([cell[3] for cell in cells])
    observed = np.array([cell[4] for cell in cells])
    fitted = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix * weights[:, None], observed * weights, rcond=None
        )[0]
    )
    rates = np.exp([observed, fitted, observed - fitted]).T.tolist()
    assert_same_rows(
        surge_effects(spark, data_dir),
        [(*cell[:4], *rate) for cell, rate in zip(cells, rates)],
    )


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    sql = f"""
        SELECT pulocationid, list(hour(pickup_datetime) + 24 * (isodow(pickup_datetime) > 5)::INT)
        FROM {KNOWN_PICKUPS} WHERE pickup_datetime IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 20
    """
    hour_bins = dict(collect_tuples(run_sql(sql, data_dir)))
    profiles = {
        zone: np.bincount(hours, minlength=48) / len(hours)
        for zone, hours in hour_bins.items()
    }
    rows = zone_profile_clusters(spark, data_dir).collect()
    members = defaultdict(list)
    for row in rows:
        members[row.cluster_id].append(row.locationid)
    centroids = {
        cluster: np.mean([profiles[zone] for zone in zones], axis=0)
        for cluster, zones in members.items()
    }

    assert sorted(row.locationid for row in rows) == sorted(profiles)
    assert len(centroids) == min(
        4, len({tuple(profile) for profile in profiles.values()})
    )
    for row in rows:
        distances = {
            cluster: np.linalg.norm(profiles[row.locationid] - centroid)
            for cluster, centroid in centroids.items()
        }
        assert (row.trip_count, row.profile) == (
            len(hour_bins[row.locationid]),
            profiles[row.locationid].tolist(),
        )
        assert row.cluster_id == min(members[row.cluster_id])
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-10)
        assert row.distance <= min(distances.values()) + 1e-10


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir, warehouse):
    tables = InputTables(spark, sample_dir)
    profiles_df = build_pickup_profiles(tables.trips, tables.zone_lookup)
    assert_same_rows(
        cluster_zones(warehouse, profiles_df.repartition(7)),
        cluster_zones(warehouse, profiles_df),
    )


def test_identical_profiles_share_cluster_and_centroids_are_stored(spark, warehouse):
    hours = {1: "08", 2: "08", 3: "23", 4: "23", 5: "08"}
    trips = [
        make_trip(pickup=f"2024-09-02 {hour}:00", pulocationid=zone)
        for zone, hour in hours.items()
    ] * 20
    clusters_df = cluster_zones(
        warehouse,
        build_pickup_profiles(make_trips_df(spark, trips), make_zones_df(spark)),
    )
    assert Counter(row.cluster_id for row in clusters_df.collect()) == {1: 3, 3: 2}
    assert_same_rows(
        warehouse.read(CLUSTER_CENTRES).selectExpr("cluster_id", "centre[8]"),
        [(1, 1.0), (3, 0.0)],
    )
