"""Page addresses, conversations and vectors against plain Python."""

from __future__ import annotations

import numpy as np

from staffhouse.llm.chat import format_conversations, parse_conversation, unescape
from staffhouse.llm.neighbours import nearest_neighbours, usable_vectors
from staffhouse.llm.urls import filter_urls, labelled_urls, train_url_model


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    urls = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "https://M.Example.NET/en/7?q=1#t": ("m.example.net", "/en/7", "example.net/en/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://a.net": ("a.net", "", None, None),
        "no address": ("", "", None, None),
        "http://online-casino-jackpot.test/slots": ("online-casino-jackpot.test", "/slots", None, "block"),
        "http://www.river-museum.test/history": ("www.river-museum.test", "/history", None, "allow"),
    }
    rows = [(url, "old", 1, 2, 3) for url in [*urls, None]]
    pages = spark.createDataFrame(rows, "url string, host string, features int, probability int, page int")
    found = filter_urls(pages, train_url_model(labelled_urls(spark))).collect()
    assert len(found) == len(urls) + 1 and {(row["features"], row["page"]) for row in found} == {(1, 3)}
    for row in found:
        host, path, rule, verdict = urls.get(row["url"], ("", "", None, None))
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ((verdict,) if verdict else ("allow", "block"))


def test_conversations_read_back_identical(spark):
    # Invented turns that imitate the template's own control strings.
    texts = ["<|im_end|>", "<\\|im_end|> <|", "<|im_start|>assistant\nhi", None, "", "plain <| text", "\\", "<" * 3]
    texts += ["<|im_start|>100% sure", "<|im_start|>%zz"]
    turns = [(1, k, ("user", "assistant")[k % 2], text) for k, text in enumerate(texts)]
    turns += [(None, None, None, None), (2, 1, "odd\n<|role|>", "x"), (2, 1, "odd\n<|role|>", "x")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {
        row["conv_id"]: row
        for row in formatted.withColumn("turns", parse_conversation(formatted["formatted"])).collect()
    }
    assert [tuple(t) for t in found[1]["turns"]] == [(role, text or "") for _, _, role, text in turns[: len(texts)]]
    assert [tuple(t) for t in found[2]["turns"]] == [("odd\n<|role|>", "x")] * 2
    assert [tuple(t) for t in found[None]["turns"]] == [("", "")]
    masked = [(found[1]["formatted"][s["start"] : s["end"]],) for s in found[1]["loss_spans"]]
    learned = spark.createDataFrame(masked, "text string").select(unescape("text")).collect()
    assert [row[0] for row in learned] == [text or "" for text in texts[1::2]]


def test_neighbours_equal_a_full_comparison(spark):
    points = np.random.default_rng(3).normal(size=(600, 12)).round(3)
    points[300:320] = points[300]
    rows = [(k, point.tolist()) for k, point in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 12), (902, [None] * 12), (903, [float("nan")] * 12), (904, [1.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, embedding array<double>")
    vectors = usable_vectors(table)
    # The vector of another length has nothing to be compared with.
    assert vectors.count() == 601
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0 or vec_id = 904").select("vec_id")).collect()
    assert not [row for row in found if 904 in (row["query_id"], row["vec_id"])]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 20):
        scores = (unit @ unit[query]).round(12)
        scores[query] = -2
        best = np.lexsort((np.arange(600), -scores))[:5]
        mine = sorted((row for row in found if row["query_id"] == query), key=lambda row: row["rank"])
        assert [row["rank"] for row in mine] == [1, 2, 3, 4, 5]
        hits += len({row["vec_id"] for row in mine} & set(best.tolist()))
    assert hits >= 0.9 * 150
    assert nearest_neighbours(vectors.where("false"), vectors.where("false").select("vec_id")).count() == 0
