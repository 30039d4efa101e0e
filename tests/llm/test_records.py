"""Archives, URL verdicts, reply trees and token files, by exact round trips."""

from __future__ import annotations

import base64
import hashlib

from revscope.llm import reply_trees, token_files, url_filter, warc_index


def test_archives_return_what_was_written(spark, tmp_path):
    rows = [(3, "http://a.example.org/x?y#z", "same"), (1, "http://example.org/", "same"), (1, "http://example.org/", "same"), (2, None, None)]
    rows += [(None, "no address\r\nat all", ""), (4, "http://b.example.org/é", "é" * 70000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc_index.archived_pages_job(spark, str(tmp_path)).collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert found == {
        (1, "response", None, 4, digest("same")), (1, "revisit", 1, 4, digest("same")), (3, "revisit", 1, 4, digest("same")),
        (None, "response", None, 0, digest("")), (2, "revisit", None, 0, digest("")), (4, "response", None, 140000, digest("é" * 70000)),
    }


def test_lookup_finds_only_the_captures_asked_for(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_index, "BLOCK_CAPTURES", 3)
    pages = spark.createDataFrame([(i, f"http://h{i % 7}.example.com/{i % 21}", str(i)) for i in range(200)], "page_id long, url string, html string")
    index = warc_index.write_index(warc_index.write_archives(pages, str(tmp_path)), str(tmp_path))
    wanted = spark.createDataFrame([("com,example,h3)/3",), ("com,example,h3)/999",)], "url_key string")
    records = warc_index.read_records(warc_index.find_captures(index, wanted)).collect()
    assert sorted(int(r.payload) for r in records) == [i for i in range(200) if i % 21 == 3]
    missing = spark.createDataFrame([("aaa)/",), ("zzz)/",)], "url_key string")
    assert warc_index.find_captures(index, missing).count() == 0
    assert warc_index.find_captures(index.limit(0), wanted).count() == 0


def test_rules_come_before_the_list(spark):
    urls = ["http://X.org/a", "http://x.org", "http://y.com/p/?utm_source=a#b", "http://www.y.com/p", "http://y.com/q", None, "nothing"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://y.com/p",), ("http://x.org/a",), (None,), ("https://y.com/p",)], "url string")
    rules = [url_filter.SiteRule("org", "/", "allow"), url_filter.SiteRule("x.org", "/a", "block")]
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, rules).orderBy("page_id").collect()]
    assert found == [
        (0, "x.org", "/a", "x.org/a", "block"), (1, "x.org", "", None, "allow"), (2, "y.com", "/p/", None, "block"), (3, "www.y.com", "/p", None, "block"),
        (4, "y.com", "/q", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"),
    ]


def test_reply_trees_give_their_best_branches_back(spark):
    # Made-up chat turns.
    text = "</s>[INST] ok <\\|im_end|> <|im_end|>\n"
    rows = [(1, 1, None, "user", text, 0.0), (1, 2, 1, "assistant", text, 1.0), (1, 3, 1, "assistant", "worse", 0.5), (1, 4, 2, "a\nb", None, 1.0)]
    rows += [(2, 1, 9, None, "parent is missing", None), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0), (None, 1, None, "user", "", 0.0)]
    messages = spark.createDataFrame(rows + rows[:1], "conv_id long, message_id long, parent_id long, role string, text string, score double")
    formatted = reply_trees.format_reply_trees(messages)
    read = formatted.select("conv_id", "branch", reply_trees.read_turns(formatted.formatted).alias("turns")).collect()
    assert {(r.conv_id, r.branch): [tuple(t) for t in r.turns] for r in read} == {
        (1, 1): [("user", text), ("assistant", text), ("a\nb", "")], (1, 2): [("user", text), ("assistant", "worse")],
        (2, 1): [("", "parent is missing")], (None, 1): [("user", "")],
    }
    assert reply_trees.format_reply_trees(messages, branches=1).where("conv_id = 1").count() == 1


def test_documents_that_span_blocks_are_stitched(spark, tmp_path):
    lengths = [0, 3, 17, 1, 0, 0, 40, 2]
    docs = spark.createDataFrame([(i, "x" * n if n else None) for i, n in enumerate(lengths)], "doc_id long, text string").coalesce(1)
    encoder = lambda: lambda texts: [[7] * len(t) for t in texts]
    contents = token_files.write_token_files(docs, str(tmp_path), encoder, separator=0)
    for block_bytes in (2, 10, 1 << 20):
        found = token_files.document_lengths(contents, 0, block_bytes=block_bytes).join(contents, ["path", "place"])
        assert [r.n_tokens for r in found.orderBy("doc_id").collect()] == lengths
