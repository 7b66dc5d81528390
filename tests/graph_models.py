"""Plain-Python models of the graph algorithms, used as brute-force models."""

from __future__ import annotations

from collections import Counter, defaultdict


def pagerank(edges, rounds=10, reset=0.15):
    out = Counter(s for s, _ in edges)
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        got = defaultdict(float)
        for s, d in edges:
            if s in ranks:
                got[d] += ranks[s] / out[s]
        ranks = {v: reset + (1 - reset) * x for v, x in got.items()}
    return ranks


def ppr(edges, seed, tol=0.001, reset=0.15):
    out = Counter(s for s, _ in edges)
    verts = {v for e in edges for v in e}
    rank = dict.fromkeys(verts, 0.0)
    delta = dict.fromkeys(verts, 0.0)
    rank[seed] = delta[seed] = 1.0
    while True:
        msgs = defaultdict(float)
        for s, d in edges:
            if delta[s] > tol:
                msgs[d] += delta[s] / out[s]
        if not msgs:
            break
        delta = dict.fromkeys(verts, 0.0)
        for v, m in msgs.items():
            delta[v] = (1 - reset) * m
            rank[v] += delta[v]
    total = sum(rank.values())
    return {v: r / total for v, r in rank.items()}


def weak_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    verts = {v for e in edges for v in e}
    groups = defaultdict(list)
    for v in verts:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def _reach(adj, start, allowed):
    seen, stack = {start}, [start]
    while stack:
        x = stack.pop()
        for y in adj.get(x, ()):
            if y in allowed and y not in seen:
                seen.add(y)
                stack.append(y)
    return seen


def strong_components(edges, rounds=None):
    verts = {v for e in edges for v in e}
    fwd, bwd = defaultdict(set), defaultdict(set)
    for s, d in edges:
        fwd[s].add(d)
        bwd[d].add(s)
    label = {v: v for v in verts}
    active = set(verts)
    r = 0
    while True:
        r += 1
        changed = True
        while changed:
            changed = False
            for v in list(active):
                if not (fwd[v] & active) or not (bwd[v] & active):
                    active.discard(v)
                    changed = True
        if (rounds is not None and r >= rounds) or not active:
            break
        colour = {}
        for v in sorted(active):
            for w in _reach(fwd, v, active):
                colour.setdefault(w, v)
        done = set()
        for root in {c for c in colour.values()}:
            same = {v for v in active if colour[v] == root}
            for v in _reach(bwd, root, same):
                label[v] = root
                done.add(v)
        active -= done
    return label


def label_propagation(edges, rounds=50):
    verts = {v for e in edges for v in e}
    label = {v: v for v in verts}
    for _ in range(rounds):
        votes = defaultdict(Counter)
        for s, d in edges:
            votes[d][label[s]] += 1
            votes[s][label[d]] += 1
        label = {v: min(c, key=lambda l: (-c[l], l)) for v, c in votes.items()}
    return label
