"""Embedding links against all pairs, and article text against pages whose article is known."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlake.llm import groups, vectors
from vidlake.llm.pages import INPUTS, BlockLabeller, _padded, extract_articles, fit_labeller, page_blocks


@pytest.mark.parametrize("block", [256])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(groups, "BLOCK", block)
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    near = [centres[i] + rng.normal(size=32) * 0.12 for i in range(40) for _ in range(3)]
    cluster = [centres[0] + rng.normal(size=32) * 0.05 for _ in range(70)] + [centres[1]] * 10
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate([*near, *cluster])]
    n = len(rows)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, float("inf")], [1.0]]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 10, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.array([r[1] for r in rows[:n]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(n)[:, None] % 2 == np.arange(n) % 2)
    roots, links = groups.star_roots(linked), linked.sum(axis=1) - 1
    got = {r.vec_id: r for r in vectors.vector_links(df).collect()}
    assert len(got) == len(rows)
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in range(n)] == [
        (links[i], roots[i], roots[i] == i) for i in range(n)]
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in rows[n:])
    assert vectors.vector_links(df.limit(0)).count() == 0


def page(i):
    side = "".join(f"<li><a href='/{k}'>link {k}</a></li>" for k in range(5))
    body = "".join(f"<p>Story {i} part {k} is <b>told</b> here &amp; ends.</p>" for k in range(i % 6 + 1))
    return (f"<html><head><title>t{i}</title><script>var p='<p>no</p>'</script></head><body><nav><ul>{side}</ul></nav>"
            f"<div class='ad'>Buy {i}</div><article><h1>Story {i}</h1>{body}</article>"
            f"<div class='comments'><p>I disagree.</p></div><footer>&copy; {i}</footer></body></html>")


def test_articles_are_told_from_the_rest(spark):
    rows = [(i, f"http://example.com/{i}", page(i)) for i in range(120)] + [(900, None, None), (901, "u", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_articles(df, fit_labeller(df, sample=80)).collect()}
    want = {i: " ".join([f"Story {i}", *(f"Story {i} part {k} is told here & ends." for k in range(i % 6 + 1))])
            for i in range(120)} | {900: "", 901: ""}
    assert got == want
    assert extract_articles(df.limit(0), BlockLabeller()).count() == 0


def test_side_parts_that_no_training_page_has_are_left_out(spark):
    plain = spark.createDataFrame([(i, "u", page(i)) for i in range(120)], "page_id long, url string, html string")
    mixed = ("<html><body><div class='cookie notice'><p>We use cookies to tell a story.</p></div><header><h2>The site</h2></header>"
             "<div id='sidebar'><h3>Story 7</h3><p>Story 7 part 2 is told here.</p></div>"
             "<article><h1>Story 1</h1><p>Story 1 part 0 is told here &amp; ends.</p><p>Story 1 part 1 goes on.</p></article>"
             "<form><label>Your name and mail.</label><p>Story news by mail.</p></form>"
             "<section class='comments'><p>Story 1 is told well.</p><p>I read it twice here.</p></section></body></html>")
    labeller = fit_labeller(plain, sample=80)
    assert labeller.article([page_blocks(mixed)]) == ["Story 1 Story 1 part 0 is told here & ends. Story 1 part 1 goes on."]


def test_blocks_of_broken_markup():
    html = "a&nbsp;&lt; b<p>one<b> two<br>three<p>four <!-- <p>x --> five</div><style>p{}</style><script>open"
    assert [b.text for b in page_blocks(html)] == ["a < b", "one two three", "four five"]
    assert page_blocks("<article class='post'><p>x</article>")[0].path == ("article", "post", "p")


def test_network_gradients_match_small_changes():
    network, rng = BlockLabeller(), np.random.default_rng(2)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, mask, labels = _padded([(rng.random((n, INPUTS)).astype(np.float32), [0, 1] * (n // 2)) for n in (4, 6)])
    slopes = network.gradients(x, mask, labels)

    def loss():
        p = network.chances(x, mask)
        return -(mask * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / mask.sum()

    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        network.weights[name][place] += 1e-3
        above = loss()
        network.weights[name][place] -= 2e-3
        below = loss()
        network.weights[name][place] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(slope[place], rel=0.02, abs=1e-5)


def test_repeated_members_and_samples_stay_off_the_driver(spark, monkeypatch):
    plans = {}

    def stored(df, job):
        plans.setdefault(job, df._jdf.queryExecution().executedPlan().toString())
        return real(df, job)

    real = groups.stored
    monkeypatch.setattr(groups, "stored", stored)
    items = spark.range(300).select("id", F.lit(b"x").alias("data"))
    members = items.select("id", F.explode(F.expr("sequence(1L, 40L)")).alias("group"))
    links = groups.link_within_groups(members, items, lambda data: np.ones((len(data), len(data)), bool)).collect()
    assert {b for _, b in links} == set(range(300))
    assert "SortMergeJoin" in plans["members"] and "BroadcastHashJoin" not in plans["members"]

    ids = spark.range(20_000)
    picked = vectors._first_by_hash(ids, 20_000, 100)
    assert picked.collect() == ids.orderBy(F.xxhash64("id")).limit(100).collect()
    assert "xxhash64(id" in picked._jdf.queryExecution().optimizedPlan().toString().split("Filter")[1]
