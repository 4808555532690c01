"""Standing and split ids in the network of inventors, against direct solutions."""

import itertools
import random

import numpy as np
import pytest

from grantlake.plans import network
from tests.test_trends import tables


def partners_of(links):
    """Plain version: every inventor's coinventors."""
    found = {}
    for (p, a), (q, b) in itertools.product(links, links):
        if p == q and a != b and "UNKNOWN" not in (a, b):
            found.setdefault(a, set()).add(b)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_standing_solves_the_equations(spark, seed):
    draw = random.Random(seed)
    # One busy inventor, random teams, a separate pair, someone alone and missing ids.
    links = [(f"p{p}", f"i{draw.randrange(25)}") for p in range(20) for _ in range(3)] + [(f"p{p}", "busy") for p in range(0, 20, 2)]
    links += [("q", "x"), ("q", "y"), ("q", "y"), ("r", "alone"), ("r", "UNKNOWN"), ("q", "UNKNOWN")]
    partners = partners_of(links)
    ids = sorted(partners)
    passes = np.array([[(b in partners[a]) / len(partners[b]) for b in ids] for a in ids])
    exact = dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.85 * passes, np.full(len(ids), 0.15 / len(ids)))))
    got = {r.inventor_id: r for r in network.inventor_network_rank(tables(spark, inventor_links=links)).collect()}
    assert {i: r.coinventor_count for i, r in got.items()} == {i: len(v) for i, v in partners.items()}
    assert {i: r.score for i, r in got.items()} == {i: pytest.approx(v, rel=1e-4) for i, v in exact.items()}
    assert sum(r.score for r in got.values()) == pytest.approx(1, rel=1e-4)


def test_no_standing_without_coinventors(spark):
    assert network.inventor_network_rank(tables(spark, inventor_links=[("p", "a"), ("q", "b")])).collect() == []


def persons_of(names, links):
    """Plain version: join ids until nothing is left to join."""
    partners, person = partners_of(links), {i: i for i in names}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sorted(names), 2):
            same_name = names[a].lower() == names[b].lower() != "unknown"
            met = [{person[o] for o in partners.get(i, ())} for i in (a, b)]
            if same_name and person[a] != person[b] and met[0] & met[1]:
                low, high = sorted((person[a], person[b]))
                person = {i: low if v == high else v for i, v in person.items()}
                changed = True
    return person


def test_one_merge_reveals_the_next(spark):
    names = {"a1": "Ann Lee", "a2": "ANN LEE", "b1": "Bo Chen", "b2": "Bo Chen", "c": "Cy Poe", "a3": "Ann Lee", "u1": "Unknown", "u2": "Unknown"}
    # Both Anns worked with Cy. The two Bos have only the two Anns in common.
    links = [("p1", "a1"), ("p1", "c"), ("p2", "a2"), ("p2", "c"), ("p3", "a1"), ("p3", "b1"), ("p4", "a2"), ("p4", "b2"), ("p5", "a3"), ("p1", "u1"), ("p2", "u2")]
    people = [(i, n, "US") for i, n in names.items()] + [(None, "Ann Lee", "US")]
    got = dict(map(tuple, network.merge_split_inventors(tables(spark, inventors=people, inventor_links=links)).collect()))
    assert got == {"a1": "a1", "a2": "a1", "b1": "b1", "b2": "b1", "c": "c", "a3": "a3", "u1": "u1", "u2": "u2"} == persons_of(names, links)


@pytest.mark.parametrize("seed", [3, 4])
def test_split_ids_equal_the_plain_version(spark, seed):
    draw = random.Random(seed)
    names = {f"i{n:02d}": draw.choice(["Ann Lee", "ann lee", "Bo Chen", "Cy Poe", "Di Roe", "Unknown"]) for n in range(40)}
    links = [(f"p{p}", draw.choice(sorted(names))) for p in range(24) for _ in range(2)]
    got = network.merge_split_inventors(tables(spark, inventors=[(i, n, "") for i, n in names.items()], inventor_links=links))
    assert dict(map(tuple, got.collect())) == persons_of(names, links)


def test_passes_move_numbers_in_the_order_of_the_ids(spark):
    teams, ids = network._numbered_teams(tables(spark, inventor_links=[("p1", "b"), ("p1", "c"), ("p2", "a"), ("p2", "b")]))
    assert {kind for _, kind in network.coinventors(teams).dtypes} == {"bigint"}
    assert [r["inventor_id"] for r in sorted(ids.collect(), key=lambda r: r["inventor"])] == ["a", "b", "c"]


def test_a_pass_moves_its_rows_once(spark, monkeypatch, capsys):
    given = []
    components = network.connected_components
    monkeypatch.setattr(network, "connected_components", lambda links: given.append(links) or components(links))
    links = [("p1", "a1"), ("p1", "c"), ("p2", "a2"), ("p2", "c")]
    people = [("a1", "Ann Lee", ""), ("a2", "Ann Lee", ""), ("c", "Cy Poe", "")]
    network.merge_split_inventors(tables(spark, inventors=people, inventor_links=links))
    given[0].explain()
    # Once to those who met the same person; the other move is of the links found.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
