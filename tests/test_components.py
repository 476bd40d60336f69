"""Connected components of chains, stars and mixed graphs against a plain search."""

import random
import time

from ledgerline.operators.components import connected_components


def searched(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        if start not in found:
            todo = [start]
            while todo:
                node = todo.pop()
                if node not in found:
                    found[node] = start
                    todo.extend(near[node])
    return found


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:]))
    began = time.time()
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == 1000 and {r["component"] for r in got} == {0}
    assert time.time() - began < 240


def test_mixed_graph_matches_a_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    links += [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), links[0], links[0][::-1]]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == searched([x for x in links if x[0] != x[1]])


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
