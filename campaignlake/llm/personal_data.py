"""Personal data in documents, with Spark's own functions only.

Regular expressions propose spans. Checks on their digits confirm them: a range
for address parts, Luhn's sum for cards, the remainder by 97 for bank accounts.
Words near a span raise its score, and kinds whose form alone says little need
such a word.

The expressions never go back over what a group has taken, and a long run of
letters or digits is tried from its first character only, so the time grows with
the length of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
MIN_SCORE = 0.5
# Matches whose places are found together.
BLOCK = 256
_LOCAL = "[A-Za-z0-9._%+-]"


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes, ``confirm`` checks the matched text; ``score`` goes up
    by ``context_score`` if one of the ``context`` words is near. ``hint``: a
    character that every match holds."""

    name: str
    pattern: str
    confirm: str
    score: float
    context: str
    context_score: float = 0.2
    hint: str = ""


def _digits(match: str = "m") -> str:
    return f"regexp_replace({match}, '[^0-9]', '')"


# Every second digit from the right counts twice; the digits of all that add up to tens.
_LUHN = f"""aggregate(transform(split(reverse({_digits()}), ''), (d, i) ->
    int(d) * (1 + i % 2) - if(i % 2 = 1 and int(d) > 4, 9, 0)), 0, (a, d) -> a + d) % 10 = 0"""
# The first four characters go to the end, letters count as 10 to 35.
_MOD_97 = """aggregate(split(substr(m, 5) || left(m, 4), ''), 0, (a, c) ->
    if(c between '0' and '9', (a * 10 + int(c)) % 97, (a * 100 + ascii(c) - 55) % 97)) = 1"""

BASE_KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", 0.9, "mail|contact|write", hint="@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
         r"m rlike r'^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$'", 0.6, "ip|address|host|server", hint="."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", f"length({_digits()}) between 13 and 19 and {_LUHN}", 0.7, "card|visa|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_digits()}) between 9 and 15", 0.7, "phone|tel|call|mobile|fax", hint="+"),
)
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+(?![A-Za-z0-9])", _MOD_97, 0.8, "iban|account|konto|cuenta|compte"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "true", 0.3, "ssn|social security|tax id", 0.4, hint="-"),
)


def _positioned(kind: Kind, matches: Column) -> Column:
    """(start, end, match, near) of every match: the text between matches gives the offsets.

    Appending copies a list, so matches are placed in blocks, and the blocks one after another.
    """
    gaps = F.split("text", kind.pattern, -1)
    steps = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), F.slice(gaps, 2, F.size(gaps)).alias("next"))
    steps = F.slice(steps, 1, F.size(matches))
    empty = F.expr("named_struct('at', 0L, 'spans', cast(array() as array<struct<start:bigint,end:bigint,match:string,near:string>>))")

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["match"])
        near = F.concat_ws(" ", F.right(step["gap"], F.lit(CONTEXT_CHARS)), F.left(step["next"], F.lit(CONTEXT_CHARS)))
        span = F.struct(start.alias("start"), end.alias("end"), step["match"].alias("match"), near.alias("near"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(
            block["spans"],
            lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["match"].alias("match"), s["near"].alias("near")),
        )

    def place(blocks: Column) -> Column:
        starts = F.aggregate(
            blocks, F.array(F.lit(0).cast("long")), lambda done, block: F.array_append(done, F.element_at(done, -1) + block["at"])
        )
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), moved))

    def blocks_of(steps: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(steps, first, BLOCK), empty, add))

    # A one-element list gives the steps and the blocks a name, so that each is computed once.
    named = F.transform(F.array(steps), blocks_of)
    return F.element_at(F.transform(named, place), 1)


def find_personal_data(docs: DataFrame, kinds=BASE_KINDS + MORE_KINDS, min_score: float = MIN_SCORE) -> DataFrame:
    """Spans of personal data in ``docs.text``.

    Returns one row per document with ``found``: (kind, start, end, score) of
    every confirmed span that reaches ``min_score``, in the order of ``kinds``
    and then by start. Offsets count characters and the end is exclusive. Spans
    of one kind do not overlap; those of different kinds may. A null or empty
    text has none. Other columns are not read.
    """
    proposed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    proposed = proposed.withColumns(
        {f"m_{k.name}": F.when(F.contains("text", F.lit(k.hint)), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))) for k in kinds}
    )
    placed = proposed.select(
        "doc_id", *(F.when(F.size(f"m_{k.name}") > 0, _positioned(k, F.col(f"m_{k.name}"))).alias(k.name) for k in kinds)
    )
    parts = [
        f"""transform(filter(coalesce({k.name}, array()), s -> exists(array(s.match), m -> {k.confirm})),
            s -> named_struct('kind', '{k.name}', 'start', s.start, 'end', s.end,
                'score', {k.score}D + if(s.near rlike '(?i)({k.context})', {k.context_score}D, 0D)))"""
        for k in kinds
    ]
    return placed.select("doc_id", F.expr(f"filter(concat({', '.join(parts)}), s -> s.score >= {float(min_score)}D)").alias("found"))
