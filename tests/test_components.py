import random

from fleetsync.operators.components import connected_components


def expected(links):
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(3).shuffle(ids)
    assert set(found(spark, list(zip(ids, ids[1:]))).values()) == {0}


def test_random_graph_repeats_and_self_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += links[:20] + [(b, a) for a, b in links[:20]] + [(999, 999)]
    assert found(spark, links) == expected(links)


def test_no_links(spark):
    assert found(spark, []) == {}
