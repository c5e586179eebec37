"""Cards published together, and kept when a later run fails."""

from __future__ import annotations

import pytest

from campaignlake.operators import dashboards
from campaignlake.plans import jobs
from campaignlake.plans.publish import CARDS, publish_dashboards, published_cards
from campaignlake.session import new_work_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cards_change_together(spark, sf0001, monkeypatch):
    warehouse = new_work_root(spark, "test-publish")
    with pytest.raises(ValueError):
        published_cards(spark, warehouse)
    first = _rows(publish_dashboards(spark, sf0001, warehouse))
    assert {card for card, _, _ in first} == set(CARDS)
    for card in ("indiv_contr_by_cand_table", "quarterly_contributions", "top_ten_donors", "median_indiv_contr_tot_among_cand"):
        amount = CARDS[card][1]
        want = [
            (card, [None if v is None else str(v) for c, v in r.asDict().items() if c != amount], float(r[amount]))
            for r in getattr(jobs, card)(spark, sf0001).collect()
        ]
        assert sorted(want, key=repr) == [r for r in first if r[0] == card]
    totals = [sum(a for card, _, a in first if card == name) for name in ("indiv_contr_by_office", "indiv_contr_by_party")]
    assert totals[0] == pytest.approx(totals[1])

    def fails(_):
        raise RuntimeError("no card")

    with monkeypatch.context() as broken:
        broken.setattr(dashboards, "top_contributors", fails)
        with pytest.raises(RuntimeError):
            publish_dashboards(spark, sf0001, warehouse)
    assert _rows(published_cards(spark, warehouse)) == first
    assert _rows(publish_dashboards(spark, sf0001, warehouse)) == first
