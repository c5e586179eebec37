"""Phrases against a count of every phrase of small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from campaignlake.llm.phrases import find_phrases


def every_phrase(rows, least, top):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    found = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    out = []
    for (lang, words), a in found.items():
        longer = [n for (other, w), n in found.items() if other == lang and len(w) == 3 and len(words) == 2 and words in (w[:2], w[1:])]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.append((lang, " ".join(words), a, l, r, sizes[lang], score))
    ranked = []
    for lang in sizes:
        best = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:top]
        ranked += [(lang, i, *r[1:]) for i, r in enumerate(best, 1)]
    return sorted(ranked)


def phrases_of(spark, rows, **how):
    docs = spark.createDataFrame([(i, t, g, 7, "x") for i, (t, g) in enumerate(rows)], "doc_id long, text string, lang string, n long, key string")
    return sorted(tuple(r) for r in find_phrases(docs, **how).collect())


def test_equals_a_count_of_every_phrase(spark):
    draw = random.Random(5)
    words = ["New", "york", "city", "of", "the", "É", "a.", "b,c", "-", "x\ty", "end!\n"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(60))), draw.choice(["en", "fr", None])) for _ in range(60)]
    rows += [("new york city", "en")] * 40 + [(None, "en"), ("", "de"), ("  . ", None), ("the " * 3000, "fr")]
    expected = every_phrase(rows, 5, 30)
    assert len(expected) > 60
    assert phrases_of(spark, rows, least=5, top=30) == expected


def test_nothing_frequent_gives_nothing(spark):
    assert phrases_of(spark, [("one two three", "en"), (None, None)]) == []
    assert phrases_of(spark, []) == []
