"""Credentials in documents, found with one automaton for all rules.

Each rule has a regular expression for its least match. They are compiled into
one deterministic automaton by subset construction, which is then minimised and
kept as a transition array. A batch of texts is cut into pieces that no match
can span, and all pieces step through the array side by side, each byte once.
Only pieces that reach the final state are read again, for the exact spans.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from re import _parser

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE = 1024


@dataclass(frozen=True)
class Rule:
    """``span`` finds matches; they count if group ``group`` has ``least`` characters.
    ``probe`` matches in every text that has such a match."""

    kind: str
    span: str
    probe: str
    group: int = 0
    least: int = 0
    any_case: bool = False


_VALUE = "[A-Za-z0-9+/_.=-]"
_NAMED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", f"{_NAMED}({_VALUE}+)", f"{_NAMED}{_VALUE}{{6}}", group=2, least=6, any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{2}", least=20),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{24}", least=24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]{2}", least=40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{2}", least=24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"eyJ[A-Za-z0-9_-]+\.eyJ"),
)


class Automaton:
    """``table[state + byte_class[b]]`` is the next state; ``final`` is never left.

    States are multiples of the number of byte classes. ``border`` marks bytes
    that lead from every state but the final one back to the start.
    """

    def __init__(self, rules):
        import numpy as np

        # Nondeterministic states: (set of bytes, next), or (None, [next, ...]) for a free choice.
        self._nodes: list[tuple] = [(None, [])]
        starts = [self._chain(_parser.parse(r.probe), 0, r.any_case) for r in rules]
        sets = {n[0] for n in self._nodes if n[0]}
        kinds = {b: tuple(b in s for s in sets) for b in range(256)}
        numbers = {kind: i for i, kind in enumerate(dict.fromkeys(kinds.values()))}
        byte_class = np.array([numbers[kinds[b]] for b in range(256)], np.uint8)
        samples = [int(np.flatnonzero(byte_class == i)[0]) for i in range(len(numbers))]

        first = self._reach(starts)
        states, rows = {first: 0}, []
        for state in (queue := [first]):
            row = []
            for byte in samples:
                step = state if 0 in state else self._reach([*starts, *(n[1] for n in map(self._nodes.__getitem__, state) if n[0] and byte in n[0])])
                if 0 in step:
                    step = frozenset([0])
                if step not in states:
                    states[step] = len(states)
                    queue.append(step)
                row.append(states[step])
            rows.append(row)
        steps = np.array(rows)

        # Minimise: split groups of states until all in a group lead to the same groups.
        group = np.array([0 in s for s in states], np.int64)
        while True:
            _, finer = np.unique(np.column_stack([group, group[steps]]), axis=0, return_inverse=True)
            if finer.max() == group.max():
                break
            group = finer.ravel()
        _, chosen = np.unique(group, return_index=True)
        self.table = (group[steps[chosen]] * len(samples)).astype(np.int32).ravel()
        self.byte_class = byte_class
        self.start = int(group[0]) * len(samples)
        self.final = int(group[states[frozenset([0])]]) * len(samples)
        inner = self.table.reshape(-1, len(samples))[np.arange(len(chosen)) * len(samples) != self.final]
        self.border = (inner == self.start).all(axis=0)[byte_class]

    def _node(self, node) -> int:
        self._nodes.append(node)
        return len(self._nodes) - 1

    def _chain(self, parsed, after: int, any_case: bool) -> int:
        """Add the states of a parsed expression that goes on at ``after``; return its start."""
        for op, value in reversed(list(parsed)):
            name = str(op)
            if name == "MAX_REPEAT":
                least, most, inner = value
                if most is _parser.MAXREPEAT:
                    loop = self._node((None, []))
                    self._nodes[loop][1].extend([self._chain(inner, loop, any_case), after])
                    after = loop
                else:
                    for _ in range(most - least):
                        after = self._node((None, [self._chain(inner, after, any_case), after]))
                for _ in range(least):
                    after = self._chain(inner, after, any_case)
            elif name == "SUBPATTERN":
                after = self._chain(value[-1], after, any_case)
            elif name == "BRANCH":
                after = self._node((None, [self._chain(way, after, any_case) for way in value[1]]))
            elif name in ("LITERAL", "IN"):
                parts = [(op, value)] if name == "LITERAL" else value
                chars = {c for o, v in parts for c in ([v] if str(o) == "LITERAL" else range(v[0], v[1] + 1))}
                if any_case:
                    chars |= {ord(f(chr(c))) for c in chars for f in (str.lower, str.upper)}
                after = self._node((frozenset(chars), after))
            else:
                raise ValueError(f"a probe can't hold {name}")
        return after

    def _reach(self, nodes) -> frozenset[int]:
        seen, todo = set(), list(nodes)
        while todo:
            node = todo.pop()
            if node not in seen:
                seen.add(node)
                if self._nodes[node][0] is None:
                    todo.extend(self._nodes[node][1])
        return frozenset(n for n in seen if n == 0 or self._nodes[n][0])

    def pieces_with_matches(self, data, ends):
        """(start, end) of the pieces of ``data`` (bytes as an array) that hold a match.

        ``ends``: where each text ends. Texts are cut after border bytes only.
        """
        import numpy as np

        inside = np.ones(len(data), bool)
        inside[:-1] = (data[1:] & 0xC0) != 0x80
        cuts = np.flatnonzero(self.border[data] & inside) + 1
        wanted = np.searchsorted(cuts, np.arange(PIECE, len(data), PIECE))
        stops = np.unique(np.concatenate([cuts[wanted[wanted < len(cuts)]], ends]))
        stops = stops[stops > 0]
        starts = np.concatenate([[0], stops[:-1]])
        order = np.argsort(starts - stops, kind="stable")
        starts, lengths = starts[order], (stops - starts)[order]
        classes = self.byte_class[data]
        state = np.full(len(starts), self.start, np.int32)
        open_ = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for i, n in enumerate(open_):
            state[:n] = self.table[state[:n] + classes[starts[:n] + i]]
        found = np.flatnonzero(state == self.final)
        return sorted(zip(starts[found].tolist(), (starts + lengths)[found].tolist()))


def _scanned(batches, rules):
    import numpy as np
    import pyarrow as pa

    automaton = Automaton(rules)
    exact = [(i, r, re.compile(r.span.encode(), re.IGNORECASE if r.any_case else 0)) for i, r in enumerate(rules)]

    def characters(part: bytes) -> int:
        return len(part.decode("utf-8", "surrogatepass"))

    for batch in batches:
        texts = [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column("text")]
        found: list[list] = [[] for _ in texts]
        first = 0
        while first < len(texts):
            # Some megabytes at a time, whole texts only.
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) <= 8_000_000):
                size += len(texts[last])
                last += 1
            data = b"".join(texts[first:last])
            ends = np.cumsum([len(t) for t in texts[first:last]])
            for start, end in automaton.pieces_with_matches(np.frombuffer(data, np.uint8), ends):
                text = int(np.searchsorted(ends, start, side="right"))
                begin = int(ends[text]) - len(texts[first + text])
                piece = data[start:end]
                before = characters(data[begin:start])
                for i, rule, pattern in exact:
                    for match in pattern.finditer(piece):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            at = before + characters(piece[: match.start()])
                            found[first + text].append((at, i, rule.kind, at + len(match[0])))
            first = last
        spans = [[{"kind": k, "start": s, "end": e} for s, _, k, e in sorted(f)] for f in found]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "found"])


def find_secrets(docs: DataFrame, rules=BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of ``docs.text`` that look like credentials.

    Returns one row per document with ``found``: (kind, start, end) of every
    match, by start and then in the order of ``rules``. Offsets count characters
    and the end is exclusive. Matches of one rule do not overlap; those of
    different rules may. A null or empty text has none. Other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda it: _scanned(it, rules), "doc_id long, found array<struct<kind:string,start:long,end:long>>"
    )


def span_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
