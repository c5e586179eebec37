"""Blocs of committees and candidates: planted groups, and no better move left on a tangled network."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from campaignlake.operators import blocs
from campaignlake.operators.blocs import committee_blocs

ROW = "year int, cmte_id string, cand_id string, transaction_tp string, transaction_amt decimal(14,2)"


def _table(spark, links, year=2020):
    return spark.createDataFrame([(year, c, to, "24K", Decimal(a)) for c, to, a in links], ROW)


def _score(links, bloc):
    total = sum(a for _, _, a in links)
    inside, ends = defaultdict(int), defaultdict(int)
    for c, to, a in links:
        ends[bloc[c]] += a
        ends[bloc[to]] += a
        inside[bloc[c]] += a if bloc[c] == bloc[to] else 0
    return sum(inside[b] / total - (ends[b] / (2 * total)) ** 2 for b in ends)


def test_planted_groups_are_found(spark):
    links = [(f"C{g}{i}", f"H{g}{j}", 100 + i) for g in range(3) for i in range(4) for j in range(3)]
    links += [("C00", "H10", 5), ("C11", "H20", 5)]
    other = [(2020, "C00", "H20", "24A", Decimal(9000)), (2020, "C00", None, "24K", Decimal(9000)), (2020, "C9", "H9", "24K", Decimal(-1)), (2020, "C9", "H9", "24K", None)]
    found = committee_blocs(_table(spark, links).unionByName(spark.createDataFrame(other, ROW))).collect()
    assert {(r.kind, r.member_id): r.bloc_id for r in found} == {
        (kind, f"{letter}{g}{i}"): f"C{g}0" for kind, letter, n in (("committee", "C", 4), ("candidate", "H", 3)) for g in range(3) for i in range(n)
    }


def test_no_move_or_merger_is_left_and_row_order_does_not_matter(spark):
    chosen = random.Random(5)
    # One candidate is backed by every second committee.
    links = {(f"C{i:02}", "H00" if i % 2 else f"H{chosen.randrange(12):02}"): chosen.randrange(1, 500) for i in range(30)}
    links |= {(f"C{chosen.randrange(30):02}", f"H{chosen.randrange(12):02}"): chosen.randrange(1, 500) for _ in range(40)}
    links = [(*pair, a) for pair, a in links.items()]
    bloc = {r.member_id: r.bloc_id for r in committee_blocs(_table(spark, links)).collect()}
    score = _score(links, bloc)
    most = {to: to for _, to, _ in links} | {c: min((-a, to) for d, to, a in links if d == c)[1] for c, _, _ in links}
    assert score >= _score(links, most)
    for member in bloc:
        assert all(_score(links, bloc | {member: b}) <= score + 1e-6 for b in {*bloc.values(), "new"})
    for one, two in combinations({*bloc.values()}, 2):
        assert _score(links, {m: one if b == two else b for m, b in bloc.items()}) <= score + 1e-6
    chosen.shuffle(links)
    assert {r.member_id: r.bloc_id for r in committee_blocs(_table(spark, links).repartition(5)).collect()} == bloc


def test_empty_table(spark):
    assert committee_blocs(spark.createDataFrame([], ROW)).collect() == []


def test_steps_broadcast_nothing(spark, monkeypatch, capsys):
    write = blocs.written

    def explained(df, purpose):
        if purpose == "offers" or "moved" in df.columns:
            df.explain()
        return write(df, purpose)

    monkeypatch.setattr(blocs, "written", explained)
    committee_blocs(_table(spark, [("C1", "H1", 5), ("C2", "H1", 5), ("C3", "H2", 5)]))
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
