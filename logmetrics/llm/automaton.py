"""One deterministic automaton for many regular expressions.

Rules are compiled to a nondeterministic automaton, made deterministic by
subset construction and minimised. The result is a flat transition array:
scanning is one lookup per byte, however many rules there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np

_CATEGORIES = {"CATEGORY_DIGIT": b"0123456789", "CATEGORY_SPACE": b" \t\n\r\x0b\x0c"}


@dataclass
class Automaton:
    """``classes`` maps bytes to columns; ``table[state + column]`` is the next state.

    States are multiples of the number of columns. Those from ``accepting``
    on report rules: bit i of ``rules[state]`` stands for rule i.
    """

    classes: bytes
    table: list[int]
    accepting: int
    rules: dict[int, int]
    start: int

    def scan(self, data: bytes) -> int:
        """The rules that match somewhere in ``data``, as a bit mask."""
        state, found = self.start, 0
        table, accepting, rules = self.table, self.accepting, self.rules
        for column in data.translate(self.classes):
            state = table[state + column]
            if state >= accepting:
                found |= rules[state]
        return found


class _Builder:
    """States of the nondeterministic automaton: empty moves, and moves on byte sets."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def _bytes(self, op, value, any_case: bool) -> frozenset[int]:
        if op is ops.LITERAL:
            letters = {chr(value).lower(), chr(value).upper()} if any_case else {chr(value)}
            return frozenset(map(ord, letters))
        if op is ops.RANGE:
            return frozenset(range(value[0], value[1] + 1))
        if op is ops.CATEGORY:
            return frozenset(_CATEGORIES[str(value)])
        if op is ops.IN:
            negated = value[0][0] is ops.NEGATE
            members = frozenset().union(*[self._bytes(o, v, any_case) for o, v in value[negated:]])
            return frozenset(range(256)) - members if negated else members
        raise ValueError(f"{op} is not supported in a scan rule")

    def add(self, parsed, start: int, any_case: bool) -> int:
        """Append the parsed expression behind ``start``; returns its end state."""
        for op, value in parsed:
            if op is ops.SUBPATTERN:
                start = self.add(value[3], start, any_case)
            elif op is ops.BRANCH:
                end = self.state()
                for branch in value[1]:
                    head = self.state()
                    self.free[start].append(head)
                    self.free[self.add(branch, head, any_case)].append(end)
                start = end
            elif op is ops.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    start = self.add(body, start, any_case)
                if most is ops.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(body, loop, any_case)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(body, start, any_case)
                    self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                inner = self.state()
                self.free[start].append(inner)
                self.moves[inner] = (self._bytes(op, value, any_case), end)
                start = end
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(s for s in seen if self.moves[s] or not self.free[s])


def compile_rules(rules: list[tuple[str, bool]]) -> Automaton:
    """An automaton over (expression, any case) pairs that finds matches anywhere.

    Expressions may use ASCII literals, sets, groups, alternatives and greedy
    repeats. A rule is reported at the end of its shortest match.
    """
    nfa, begin, ends = _Builder(), [], {}
    for i, (expression, any_case) in enumerate(rules):
        head = nfa.state()
        begin.append(head)
        ends[nfa.add(parser.parse(expression), head, any_case)] = 1 << i
    sets = [m[0] for m in nfa.moves if m]
    signature: dict[tuple, int] = {}
    classes = bytes(signature.setdefault(tuple(b in s for s in sets), len(signature)) for b in range(256))
    sample = [classes.index(c) for c in range(len(signature))]
    # Subset construction: every state also contains the rules' beginnings.
    start = nfa.closure(set(begin))
    number, todo, moves, reports = {start: 0}, [start], [], []
    while todo:
        current = todo.pop()
        row = []
        for byte in sample:
            reached = nfa.closure({m[1] for s in current if (m := nfa.moves[s]) and byte in m[0]}) | start
            if reached not in number:
                number[reached] = len(number)
                todo.append(reached)
            row.append(number[reached])
        moves.append((number[current], row))
        reports.append((number[current], sum(ends.get(s, 0) for s in current)))
    table = np.array([row for _, row in sorted(moves)])
    report = np.array([mask for _, mask in sorted(reports)])
    # Minimisation: split groups of states until members of a group move to equal groups.
    group = np.unique(report, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    firsts = np.unique(group, return_index=True)[1]
    order = np.argsort(report[firsts] > 0, kind="stable")  # reporting states last
    place = np.empty_like(order)
    place[order] = np.arange(len(order)) * len(sample)
    firsts = firsts[order]
    return Automaton(classes, place[group[table[firsts]]].ravel().tolist(),
                     int((report[firsts] == 0).sum()) * len(sample),
                     {int(i) * len(sample): int(report[f]) for i, f in enumerate(firsts) if report[f]},
                     int(place[group[0]]))
