"""Connected components of long chains, hubs and repeated links."""

import numpy as np

from skypulse.llm import components


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    order = np.random.default_rng(3).permutation(600).tolist()
    chain = list(zip(order[:-1], order[1:]))
    hub = [(1000, k) for k in range(1001, 1050)]
    links = spark.createDataFrame(chain + chain[:5] + hub + [(2001, 2000)], "a bigint, b bigint")
    rounds, store = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: rounds.append(name) or store(df, name))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {k: 0 for k in range(600)} | {k: 1000 for k in range(1000, 1050)} | {2000: 2000, 2001: 2000}
    assert len(rounds) <= 20


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_more_links_join_components(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (5, 6), (8, 9)], "a bigint, b bigint")
    groups = components.connected_components(links)
    more = spark.createDataFrame([(5, 1), (4, 5), (10, 11)], "a bigint, b bigint")  # 4, 10 and 11 are new
    found = {r.node: r.component for r in components.join_components(groups, more).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 8: 8, 9: 8, 10: 10, 11: 10}
    assert components.join_components(groups, more.limit(0)).count() == 7
