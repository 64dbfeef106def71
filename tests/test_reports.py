"""Incidents, network ranges and payload fields against plain-Python statements, on made-up rows."""

from __future__ import annotations

import ipaddress
import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from conftest import data_dir
from trafficlens.operators.incidents import incidents
from trafficlens.operators.ranges import smallest_ranges
from trafficlens.plans import store

START = datetime(2026, 11, 3, 8)


@pytest.mark.parametrize("hot_share", [0.2, 0.95])
def test_incidents_as_by_walking_through_each_address(spark, hot_share):
    rng = random.Random(2)
    rows = [(i, "hot" if rng.random() < hot_share else rng.choice("ab"), START + timedelta(seconds=rng.choice([0, 300, 601, rng.random() * 40_000])), rng.choice(["SQLi", "DDoS"]), rng.choice(["x", "y", None])) for i in range(600)]
    expected, by_address = [], defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        own = by_address[row[1]]
        if not own or row[2] - own[-1][-1][2] > timedelta(seconds=300):
            own.append([])
        own[-1].append(row)
    for ip, found in by_address.items():
        expected += [(ip, f[0][2], f[-1][2], len(f), sorted({r[3] for r in f}), len({r[4] for r in f} - {None})) for f in found]
    hits = spark.createDataFrame(rows + rows[:30], "event_id long, source_ip string, event_time timestamp, attack_label string, destination_ip string")
    assert sorted(map(tuple, incidents(hits.repartition(4)).collect())) == sorted(expected)
    assert incidents(hits.limit(0)).count() == 0


def test_ranges_are_those_of_the_standard_library(spark):
    rng = random.Random(8)
    numbers = {rng.randrange(1 << 32) for _ in range(50)} | set(range(3_000_000_001, 3_000_000_900)) | {0, 1, 2, 3, (1 << 32) - 1, (1 << 32) - 2} | {167_772_160 + rng.randrange(64) for _ in range(60)}
    addresses = [str(ipaddress.IPv4Address(n)) for n in numbers]
    odd = ["01.2.3.4", "1.2.3.256", "1.2.3", "2001:db8::1", "1.2.3.4\n", "None"]
    rows = [(a,) for a in [*addresses, *addresses[:9], f" {addresses[0]} ", None, "", " ", *odd, odd[0]]]
    found = smallest_ranges(spark.createDataFrame(rows, "source_ip string").repartition(3)).collect()
    expected = [(str(n), n.num_addresses) for n in ipaddress.collapse_addresses(map(ipaddress.IPv4Address, addresses))]
    assert sorted(map(tuple, found), key=str) == sorted([*expected, *((text, None) for text in odd)], key=str)
    assert smallest_ranges(spark.createDataFrame([], "source_ip string")).count() == 0


def test_ranges_hold_every_blocked_address(spark):
    blocked = {r["source_ip"].strip() for r in store.blocked_ips_api(spark, data_dir("sf0.01")).collect() if r["source_ip"]}
    rows = store.firewall_ranges(spark, data_dir("sf0.01")).collect()
    assert sum(r["addresses"] or 1 for r in rows) == len(blocked) > 0
