"""Contributions of the same person, also where the name is misspelled in some.

Names that differ by one slip of the pen -- two letters swapped, one missing,
one replaced -- may be one person's or two people's. What tells them apart is
learned from the table itself: each pair of such names shows a pattern of
signs, and expectation maximisation finds how often each sign occurs among
pairs of one person and among chance pairs. There are a few dozen patterns,
whatever the size of the table. Names held to be one person's then count as
equal wherever they share a ZIP or an employer.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .donors import resolve_donors

# Shortest word of a name in which a slip is looked for; shorter ones are initials and titles.
SLIP_LETTERS = 3
# How often two spellings of one person's name are taken to have a ZIP or an employer in common before anything is learned.
SHARED_AT_FIRST = 0.9
# Pairs that the first guess counts for, and least probability of a link.
GUESS_WEIGHT, LIKELY = 1.0, 0.9
STEPS = 200


def name_keys(name: Column) -> Column:
    """Keys that two names share if they differ by one slip: the name with one word marked and one letter less in it, or none."""
    words = F.split(name, " ")

    def marked(word: Column, i: Column) -> Column:
        def without(at: Column) -> Column:
            rest = F.concat(F.lit("_"), word.substr(F.lit(1), at - 1), word.substr(at + 1, F.length(word)))
            return F.array_join(F.concat(F.slice(words, F.lit(1), i), F.array(rest), F.slice(words, i + 2, F.size(words))), " ")

        return F.when(F.length(word) >= SLIP_LETTERS, F.transform(F.sequence(F.lit(1), F.length(word) + 1), without))

    return F.array_distinct(F.flatten(F.array_compact(F.transform(words, marked))))


def _slip(a: Column, b: Column) -> Column:
    """The kind of slip between two names; NULL if they differ more."""
    letters = lambda name: F.array_sort(F.split(name, ""))
    apart = F.levenshtein(a, b)
    return (
        F.when((apart == 1) & (F.length(a) == F.length(b)), "replaced").when(apart == 1, "missing")
        .when((apart == 2) & (letters(a) == letters(b)), "swapped")
    )


def one_person(patterns: dict[tuple, int], by_chance: list[float]) -> dict[tuple, float]:
    """Probability that the names of each pattern are one person's.

    ``patterns`` counts the pairs with each combination of signs; the last two
    signs tell whether the names have a ZIP and an employer in common, and
    ``by_chance`` how often any two names do.
    """
    signs = range(len(next(iter(patterns), ())))
    values = [{p[i] for p in patterns} for i in signs]
    even = [{v: 1 / len(v_all) for v in v_all} for v_all in values[:-2]]
    first = {
        "one": even + [{True: SHARED_AT_FIRST, False: 1 - SHARED_AT_FIRST}] * 2,
        "two": even + [{True: s, False: 1 - s} for s in by_chance],
    }
    rates, share, likely = dict(first), {"one": 0.5, "two": 0.5}, {}
    for _ in range(STEPS):
        for pattern in patterns:
            weight = {c: share[c] * prod(rates[c][i][pattern[i]] for i in signs) for c in share}
            likely[pattern] = weight["one"] / sum(weight.values())
        held = {"one": {p: n * likely[p] for p, n in patterns.items()}, "two": {p: n * (1 - likely[p]) for p, n in patterns.items()}}
        total = {c: sum(held[c].values()) + GUESS_WEIGHT for c in held}
        share = {c: total[c] / sum(total.values()) for c in total}
        rates = {
            c: [
                {v: (GUESS_WEIGHT * p + sum(n for q, n in held[c].items() if q[i] == v)) / total[c] for v, p in first[c][i].items()}
                for i in signs
            ]
            for c in held
        }
        # What chance pairs share needs no learning.
        rates["two"][-2:] = first["two"][-2:]
    return likely


def _shared_by_chance(circles: DataFrame, kind: str, names: int) -> float:
    """How often two different names have a ``kind`` in common."""
    sizes = circles.where(F.col("kind") == kind).groupBy("value").count()
    pairs = sizes.agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1))).first()[0] or 0.0
    return min(max(pairs / max(names * (names - 1), 1), 1e-9), 0.5)


def slip_links(profiles: DataFrame) -> DataFrame:
    """Pairs (a, b) of circles with a ZIP or employer in common whose names are likely one person's."""
    spark = profiles.sparkSession
    profiles = written(profiles, "profiles")
    keys = profiles.groupBy("name").agg(F.sum("n").alias("n")).withColumn("key", F.explode(name_keys(F.col("name"))))
    sides = [keys.select("key", F.col("name").alias(side), F.col("n").alias(f"n_{side}")) for side in ("a", "b")]
    # Few names share all letters but one, so this join stays in proportion to the names.
    pairs = sides[0].join(sides[1], "key").where("a < b").withColumn("slip", _slip(F.col("a"), F.col("b"))).where("slip is not null")
    seen = F.when(F.least("n_a", "n_b") == 1, "once").otherwise("again")
    pairs = written(pairs.select("a", "b", "slip", seen.alias("seen")).distinct(), "slips")

    circles = profiles.where("by_zip is not null").select("name", F.lit("zip").alias("kind"), F.col("zip").alias("value"), F.col("by_zip").alias("id"))
    circles = circles.union(profiles.where("by_employer is not null").select("name", F.lit("employer"), "employer", "by_employer")).distinct()
    ends = [circles.select(F.col("name").alias(side), "kind", "value", F.col("id").alias(f"id_{side}")) for side in ("a", "b")]
    common = written(pairs.join(ends[0], "a").join(ends[1], ["b", "kind", "value"]).select("a", "b", "kind", "id_a", "id_b"), "common-circles")
    shared = common.groupBy("a", "b").agg(*[F.bool_or(F.col("kind") == kind).alias(f"same_{kind}") for kind in ("zip", "employer")])
    pairs = pairs.join(shared, ["a", "b"], "left").na.fill(False)
    signs = ["slip", "seen", "same_zip", "same_employer"]
    patterns = {tuple(r[s] for s in signs): r["count"] for r in pairs.groupBy(*signs).count().collect()}
    names = profiles.select("name").distinct().count()
    by_chance = [_shared_by_chance(circles, kind, names) for kind in ("zip", "employer")]
    likely = [p for p, chance in one_person(patterns, by_chance).items() if chance >= LIKELY]
    chosen = spark.createDataFrame(likely, "slip string, seen string, same_zip boolean, same_employer boolean")
    return common.join(pairs.join(chosen, signs).select("a", "b"), ["a", "b"]).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def link_misspelled_donors(contributions: DataFrame) -> DataFrame:
    """(sub_id, donor_id) as from ``resolve_donors``, with misspelled names linked too.

    Contributions without ZIP and employer, and those without a name, are
    treated as there. An empty table gives an empty result.
    """
    return resolve_donors(contributions, slip_links)
