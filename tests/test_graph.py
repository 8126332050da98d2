"""Graph jobs compared with plain-Python graph walks over the same edges."""

import collections

import pytest

from lexspark.operators import graph as G
from lexspark.plans import corpus


@pytest.fixture(scope="module", params=["small", "odd"])
def graph_case(request, spark):
    folder = request.getfixturevalue(request.param)
    lex = corpus.current_lex(spark, folder)
    rels = corpus.relations(spark, folder)
    edges_all = {(r.lexicon_id, r.src, r.dst) for r in G.resolved_edges(lex, rels).collect()}
    edges_comp = {(r.lexicon_id, r.src, r.dst) for r in G.resolved_edges(lex, rels, ["_component-lexeme"]).collect()}
    return folder, edges_all, edges_comp


def _adj(edges):
    out = collections.defaultdict(set)
    for lex, s, d in edges:
        out[(lex, s)].add((lex, d))
    return out


def test_edges_resolve_to_current_entries(spark, graph_case):
    folder, edges_all, _ = graph_case
    ids = {(r.lexicon_id, r.entry_id) for r in corpus.current_entries(spark, folder).collect()}
    want = set()
    for r in corpus.relations(spark, folder).collect():
        if r.sense_ord is None and r.ref is not None and r.ref != r.entry_id and (r.lexicon_id, r.ref) in ids:
            want.add((r.lexicon_id, r.entry_id, r.ref))
    assert edges_all == want


def test_component_closure(spark, graph_case):
    folder, _, edges = graph_case
    adj = _adj(edges)
    want = set()
    for start in list(adj):
        seen = {start: 0}
        queue = collections.deque([start])
        while queue:
            n = queue.popleft()
            for m in adj.get(n, ()):
                if m not in seen:
                    seen[m] = seen[n] + 1
                    queue.append(m)
        for node, depth in seen.items():
            if node != start:
                want.add((start[0], start[1], node[1], depth))
    got = {tuple(r) for r in corpus.component_closure(spark, folder).collect()}
    assert got == want


def test_relation_components(spark, graph_case):
    folder, edges, _ = graph_case
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for lex, s, d in edges:
        parent[find((lex, s))] = find((lex, d))
    groups = collections.defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    want = set()
    for members in groups.values():
        if len(members) >= 2:
            cid = min((m[1] for m in members), key=lambda s: s.encode("utf-8"))
            for lex, e in members:
                want.add((lex, e, cid, len(members)))
    got = {tuple(r) for r in corpus.relation_components(spark, folder).collect()}
    assert got == want


def _scc(nodes, adj):
    index, low, stack, on, out, counter = {}, {}, [], set(), [], [0]

    def strong(v):
        work = [(v, iter(adj.get(v, ())))]
        index[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on.add(v)
        while work:
            node, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on.add(w)
                    work.append((w, iter(adj.get(w, ()))))
                    advanced = True
                    break
                if w in on:
                    low[node] = min(low[node], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[node])
            if low[node] == index[node]:
                comp = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    comp.append(w)
                    if w == node:
                        break
                out.append(comp)

    for n in nodes:
        if n not in index:
            strong(n)
    return out


def test_relation_cycles(spark, graph_case):
    folder, edges, _ = graph_case
    adj = _adj(edges)
    nodes = {(lex, s) for lex, s, _ in edges} | {(lex, d) for lex, _, d in edges}
    want = set()
    for comp in _scc(sorted(nodes), adj):
        if len(comp) >= 2:
            cid = min((m[1] for m in comp), key=lambda s: s.encode("utf-8"))
            for lex, e in comp:
                want.add((lex, e, cid, len(comp)))
    got = {tuple(r) for r in corpus.relation_cycles(spark, folder).collect()}
    assert got == want


def test_cycles_found_in_a_made_up_graph(spark):
    edges = spark.createDataFrame(
        [("L", "a", "b"), ("L", "b", "c"), ("L", "c", "a"), ("L", "c", "d"), ("L", "d", "e"), ("L", "e", "d"), ("M", "a", "b")],
        "lexicon_id string, src string, dst string",
    )
    got = {tuple(r) for r in G.strongly_connected(edges).collect()}
    assert got == {("L", "a", "a", 3), ("L", "b", "a", 3), ("L", "c", "a", 3), ("L", "d", "d", 2), ("L", "e", "d", 2)}
