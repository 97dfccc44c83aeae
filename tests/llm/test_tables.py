"""Sharding, vector search, URL verdicts and tool calls on small made-up rows."""

import json
from collections import Counter

import numpy as np

from shelfwise.llm.host_reputation import judge_urls
from shelfwise.llm.jobs import page_verdicts
from shelfwise.llm.sharding import shard_records
from shelfwise.llm.tool_calls import call_levels, link_tool_calls
from shelfwise.llm.vector_search import top_products


def test_shards_follow_weights_and_keep_rows_when_one_is_added(spark):
    keys = spark.range(6000).selectExpr("id as key").union(spark.sql("select cast(null as long) union all select 5L"))
    rows = shard_records(keys, "key", [1.0, 1.0, 2.0], ["key"]).collect()
    before = {r.key: r.shard for r in rows}
    after = {r.key: r.shard for r in shard_records(keys, "key", [1.0, 1.0, 2.0, 1.0], ["key"]).collect()}
    sizes = Counter(r.shard for r in rows)
    assert 0.45 < sizes[2] / len(rows) < 0.55
    assert all(after[k] in (s, 3) for k, s in before.items()) and set(after.values()) == {0, 1, 2, 3}
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-30, 30, (700, 5))
    vectors[100:400] = vectors[100]  # many equal vectors, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1, None, 2, 3, 4]), (None, [1, 2, 3, 4, 5]), (902, [5, 5]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = top_products(table, table.where("vec_id % 100 = 0 or vec_id = 902"), 10).collect()
    expected = []
    for q in range(0, 700, 100):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert top_products(table.limit(0), table, 3).count() == 0


def test_url_rules_and_reputation(spark):
    rules = {"net/": "block", "ok.net/en/": "allow"}
    urls = ["http://A.OK.net/en/1?x", "http://ok.net/de/1", "https://notok.net", "ftp://h.good.com/a#b", "no url", None, "http://ok.net?/en/"]
    rows = [(k, u, None) for k, u in enumerate(urls)]
    rows += [(100 + k, "http://spam.bad.com/x", True) for k in range(40)] + [(200 + k, "http://h.good.com/x", False) for k in range(40)]
    rows += [(300, "http://new.bad.com/", True), (301, "http://new.good.com/", True)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), rules).collect()}
    assert len(found) == len(rows)
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(7)] == [
        ("a.ok.net", "/en/1", "ok.net/en/"), ("ok.net", "/de/1", "net/"), ("notok.net", "", None), ("h.good.com", "/a", None),
        ("", "", None), ("", "", None), ("ok.net", "", None),
    ]
    assert (found[0].verdict, found[1].verdict, found[3].verdict, found[100].verdict) == ("allow", "block", "allow", "block")
    assert found[300].bad_share > found[301].bad_share and found[100].bound < found[100].bad_share


def test_new_hosts_inherit_from_domains_under_long_suffixes(spark, tmp_path):
    # Pages and labels made up for the test.
    pages = [(k, f"http://{'old.bad' if k % 2 else 'old.good'}.co.uk/{k}") for k in range(80)]
    pages += [(100, "http://new.bad.co.uk/x"), (101, "http://new.good.co.uk/x")]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(k, 1, k % 2) for k in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    share = {r.page_id: r.bad_share for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert share[100] > share[101] + 0.1


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Conversations made up for the test.
    calls = [
        (1, "c", "f", '{"n":1.0,"a":{"y":2,"b":"é"}}', ["b", "missing"]),
        (1, "b", "f", '{"n":"x","z":1}', ["a", "a"]),
        (1, "a", "f", "[1]", None),
        (1, "a", "f", "[1]", None),
        (1, "a", "f", "{}", None),
        (2, "a", "g", "{}", ["b"]),
        (2, "b", "f", "{", ["a"]),
        (None, "a", "f", "{}", None),
    ]
    results = [(1, "a", "one"), (1, "a", "two"), (1, "c", 'say "hi"'), (3, "a", "lost"), (1, None, "x"), (1, None, "x")]
    schemas = [("f", "n", "number", True), ("f", "a", "object", False), ("f", None, "string", False)]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, tool string, arguments string, depends_on array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame(schemas, "tool string, parameter string, type string, required boolean"),
    )
    found = found.collect()
    alone = [(r.conv_id, r.call_id, r.status, r.level, r.n_calls, r.n_results, json.loads(r.message)["result"]) for r in found if r.status.endswith(" id")]
    assert sorted(alone, key=str) == [
        (1, "a", "repeated id", None, 0, 1, "two"), (1, "a", "repeated id", None, 1, 0, None),
        (1, None, "no id", None, 0, 2, "x"), (None, "a", "no id", None, 1, 0, None),
    ]
    assert (sum(r.n_calls for r in found), sum(r.n_results for r in found)) == (len(calls), len(results))
    rows = {(r.conv_id, r.call_id): r for r in found if not r.status.endswith(" id")}
    assert {k: (r.level, r.status, r.errors) for k, r in rows.items()} == {
        (1, "a"): (0, "linked", ["arguments are not an object"]),
        (1, "b"): (1, "no result", ["n is not of type number", "z is not a parameter"]),
        (1, "c"): (2, "linked", []),
        (2, "a"): (None, "no result", ["unknown tool"]),
        (2, "b"): (None, "no result", ["arguments are not an object"]),
        (3, "a"): (None, "no call", None),
    }
    assert (rows[1, "a"].n_calls, rows[1, "a"].n_results) == (2, 1)
    assert rows[1, "c"].message == '{"arguments":{"a":{"b":"é","y":2},"n":1},"id":"c","name":"f","result":"say \\"hi\\""}'
    assert json.loads(rows[1, "a"].message) == {"arguments": None, "id": "a", "name": "f", "result": "one"}


def test_levels_of_long_chains_forks_and_circles(spark):
    needs = {k: [k - 1] for k in range(1, 50)} | {0: [], 60: [49, 3], 61: [60, 10], 62: [61, 60], 70: [71], 71: [72], 72: [70], 73: [72, 5]}
    rows = [(1, str(k), [str(n) for n in v]) for k, v in needs.items()]
    found = call_levels(spark.createDataFrame(rows, "conv_id long, call_id string, depends_on array<string>")).collect()
    expected = {k: k for k in range(50)} | {60: 50, 61: 51, 62: 52} | dict.fromkeys(range(70, 74))
    assert {int(r.call_id): r.level for r in found} == expected
