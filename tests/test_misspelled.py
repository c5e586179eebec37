"""Donors with misspelled names: what links, what doesn't, and what is learned."""

from __future__ import annotations

import random

from campaignlake.operators.donors import resolve_donors
from campaignlake.operators.misspelled import link_misspelled_donors, one_person

CONTRIBUTION = "sub_id long, name string, zip_code string, employer string"


def donors(spark, rows):
    return dict(link_misspelled_donors(spark.createDataFrame(rows, CONTRIBUTION)).collect())


def people(draw, n):
    """Made-up donors: (name, ZIP, employer)."""
    part = lambda k: "".join(draw.choices("ABCDEFGHIKLMNOPRSTUW", k=k))
    return [(f"{part(7)}, {part(6)}", f"{draw.randrange(100):05}", f"WORKS {draw.randrange(30)}") for _ in range(n)]


def test_planted_slips_are_found(spark):
    draw = random.Random(4)
    rows, truth = [], {}
    for person, (name, zip_code, employer) in enumerate(people(draw, 150)):
        for copy in range(4):
            at = draw.randrange(1, 5)
            spelled = [name, name, name[:at] + name[at + 1 :], name[:at] + name[at + 1] + name[at] + name[at + 2 :]][copy]
            rows.append((4 * person + copy + 1, spelled, zip_code, draw.choice([employer, None])))
            truth[4 * person + copy + 1] = 4 * person + 1
    found = donors(spark, rows)
    wrong = sum(found[i] != truth[i] for i in truth)
    assert wrong <= len(truth) // 50


def test_similar_names_without_common_ground_stay_apart(spark):
    rows = [(1, "SMITH, JOHN", "11111", "ACME"), (2, "SMITH, JOAN", "22222", "OTHER"), (3, "SMIHT, JOHN", "11111", None), (4, "SMITH, JOHN", None, None)]
    rows += [(10 + i, *p) for i, p in enumerate(people(random.Random(5), 40))]
    found = donors(spark, rows)
    assert (found[1], found[2], found[3], found[4]) == (1, 2, 1, 4)


def test_initials_and_titles_are_no_slips(spark):
    rows = [(1, "SMITH, JOHN D", "11111", "ACME"), (2, "SMITH, JOHN DR", "11111", "ACME"), (3, "SMITH, JOHN J", "11111", "ACME")]
    assert donors(spark, rows) == {1: 1, 2: 2, 3: 3}


def test_without_slips_equals_equal_names(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/individual_contributions.parquet").where("year = 2020")
    assert dict(link_misspelled_donors(table).collect()) == dict(resolve_donors(table).collect())
    assert donors(spark, []) == {}


def test_signs_of_chance_pairs_are_told_from_those_of_one_person():
    patterns = {
        ("missing", True, True): 400, ("missing", True, False): 100, ("replaced", False, False): 900, ("replaced", False, True): 5,
    }
    likely = one_person(patterns, [0.001, 0.01])
    assert likely["missing", True, True] > 0.99 and likely["missing", True, False] > 0.99 and likely["replaced", False, False] < 0.01
