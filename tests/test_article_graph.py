"""Link ranking and topics of made-up pages."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tessera.plans import article_links as AL, article_topics as AT, articles as AR

from .conftest import data_dir

PAGES = "id long, title string, revision struct<id: long, timestamp: timestamp, text: string>"


def pages(spark, rows):
    return spark.createDataFrame([(i, t, (i, None, text)) for i, t, text in rows], PAGES)


def test_links_resolve_by_title(spark):
    found = AL.article_link_ranking(pages(spark, [
        (1, "Oak", "[[elm tree|elms]] and [[ Elm tree #bark]], [[Oak]], [[oak]] [[missing]] [[Ash]] [[]] [[a[b]]"),
        (2, "Elm tree", "[[Ash|Elm tree]] [[Elm Tree]]"), (3, "Ash", None), (4, "Ash", "[[élan]]"), (5, "Élan", "")]))
    rows = {r["id"]: r for r in found.collect()}
    assert {i: (r["title"], r["links_in"], r["links_out"]) for i, r in rows.items()} == {
        1: ("Oak", 0, 2), 2: ("Elm tree", 1, 1), 3: ("Ash", 2, 0), 4: ("Ash", 0, 1), 5: ("Élan", 1, 0)}
    assert abs(sum(r["pagerank"] for r in rows.values()) - 1) < 1e-9
    assert rows[3]["pagerank"] == max(r["pagerank"] for r in rows.values())


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_ranks_match_power_iteration(spark, scale):
    texts = AR.latest_texts(AR.load_articles(spark, data_dir(scale))).collect()
    by_title: dict[str, int] = {}
    for r in sorted(texts, key=lambda r: -r["id"]):
        by_title[r["title"]] = r["id"]
    links = set()
    for r in texts:
        for link in re.findall(r"\[\[([^\[\]]+)\]\]", r["text"] or ""):
            name = re.split(r"[|#]", link)[0].strip(" ")
            target = by_title.get(name[:1].upper() + name[1:])
            if target not in (None, r["id"]):
                links.add((r["id"], target))
    place, n = {r["id"]: k for k, r in enumerate(texts)}, len(texts)
    step = np.zeros((n, n))
    for src, dst in links:
        step[place[dst], place[src]] = 1
    step = np.where(step.sum(axis=0) > 0, step / np.maximum(step.sum(axis=0), 1), 1 / n)
    ranks = np.full(n, 1 / n)
    for _ in range(300):
        ranks = 0.15 / n + 0.85 * step @ ranks
    want = {i: ranks[k] for i, k in place.items()}
    got = {r["id"]: r for r in AL.article_link_ranking_job(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys() and links
    assert all(abs(got[i]["pagerank"] - value) < 1e-9 for i, value in want.items())
    assert sum(r["links_in"] for r in got.values()) == sum(r["links_out"] for r in got.values()) == len(links)


def test_planted_topics_come_back(spark):
    # Made-up pages, each about one of three subjects, with words that all share.
    subjects = [["violin", "cello", "trumpet", "piano", "flute", "drums"], ["glacier", "volcano", "canyon", "desert", "island", "river"],
                ["flour", "butter", "sugar", "pepper", "onion", "garlic"]]
    draw, common = random.Random(2), ["about", "which", "there"]
    rows = [(i, f"Page {i}", " ".join(draw.choices(subjects[i % 3], k=40) + draw.choices(common, k=20))) for i in range(90)]
    found = AT.article_topic_model(pages(spark, rows + [(900, "Empty", None)]), topics=3, top_words=6).collect()
    main = {}
    for r in found:
        if r["share"] > 0.8:
            main[r["id"]] = (r["topic"], frozenset(r["top_words"]))
    assert len(main) == 90 and {main[i] for i in range(90)} == {main[i] for i in range(3)}
    assert all(main[i] == main[i % 3] for i in range(90))
    assert all(main[k][1] == set(words) for k, words in enumerate(subjects))
    assert AT.article_topic_model(pages(spark, [(1, "One", "short")])).collect() == []
