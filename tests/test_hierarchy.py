import random

from zonemart.operators.hierarchy import root_of_chain


def brute_force(parent):
    out = {}
    for start in parent:
        seen, node, depth = {start}, start, 0
        while True:
            p = parent.get(node)
            if p is None or p not in parent:
                out[start] = (node, depth)
                break
            if p in seen:
                out[start] = (None, None)
                break
            seen.add(p)
            node, depth = p, depth + 1
    return out


def test_roots_depths_and_cycles_match_a_walk(spark):
    rng = random.Random(7)
    ids = [f"n{i}" for i in range(300)]
    parent = {}
    for i, n in enumerate(ids):
        r = rng.random()
        parent[n] = None if r < 0.1 else ("missing" if r < 0.15 else ids[rng.randrange(len(ids))])
    parent["n1"] = "n1"  # its own parent
    parent["n2"], parent["n3"] = "n3", "n2"  # a two-node cycle
    chain = [f"c{i}" for i in range(40)]  # a deep chain
    for i, n in enumerate(chain):
        parent[n] = chain[i - 1] if i else None
    df = spark.createDataFrame(list(parent.items()), "id string, parentid string")
    got = {r["id"]: (r["root"], r["depth"]) for r in root_of_chain(df).collect()}
    assert got == brute_force(parent)
