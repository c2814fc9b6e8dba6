"""Web archives, URL rules and chat formatting, against plain Python versions over rows made for the tests."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import chat_format, url_filter, warc


@pytest.mark.parametrize("least_bytes", [0, 4])
def test_archive_round_trip(spark, tmp_path, least_bytes):
    pages = [(1, "http://a.example/ x\r\nEvil: 1", "same"), (5, None, "same"), (3, "http://b.example/", "same"), (2, "u", None), (4, "u", ""),
             (6, "http://c.example/ü", "<p>é</p>\r\n\r\nContent-Length: 5\r\n\r\n" * 3000), (7, "u", "abc"), (8, "u", "abc")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    folder = str(tmp_path / "archives")
    index = warc.write_archives(table, folder, least_bytes=least_bytes)
    got = {int(r.record_id): r for r in warc.read_records(index, folder).collect()}
    largest = {}
    for page, _, html in pages:
        largest[html or ""] = max(page, largest.get(html or "", 0))
    for page, _, html in pages:
        body = (html or "").encode()
        first = largest[html or ""] if len(body) >= least_bytes else page
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == page else ("revisit", str(first)))
        assert r.payload == (body if first == page else None)
    assert got[1].url == "http://a.example/%20x%0D%0AEvil:%201" and got[5].url is None
    chosen = warc.read_records(index.where("record_id = '6'"), folder).collect()
    assert [r.record_id for r in chosen] == ["6"]
    assert warc.write_archives(table.where("false"), folder).count() == 0


def test_url_rules(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "https://EXAMPLE.net/en/1?q#f": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://www.example.net/english": ("www.example.net", "/english", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://m.example.com/de/casino": ("m.example.com", "/de/casino", "example.com/de/", "block"),
        "https://x.org/fr/casino": ("x.org", "/fr/casino", "org/fr/", "allow"),
        "https://x.org/en/Casino": ("x.org", "/en/Casino", None, "block"),
        "https://casinos.org/": ("casinos.org", "/", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "x") for i, u in enumerate([*cases, "http://a.net/x"])]
    got = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string, rule string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: cases[u] for i, u, _ in rows} and len(got) == len(rows)
    plan = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_chats_read_back_whole(spark):
    # Made-up turns full of control strings.
    tricky = ["<|end|>", "<\\|end|>", "<\\\\|next|><|", "<", "|", "\\", "$1 \\1", "line\n", "", None, "<|start|>user<|message|>hi<|end|>\n"]
    turns = [(1, i, ["user", "assistant"][i % 2], t, "x") for i, t in enumerate(tricky)]
    turns += [(2, i, r, t, "x") for i, (r, t) in enumerate([("system", "s"), ("assistant", "a<"), ("assistant", "|b"), ("assistant", ""), (None, "n")])]
    turns += [(3, None, "user", "first", "x"), (3, 1, "user", "same", "x"), (3, 1, "user", "same", "x"), (4, 0, "a<|b", "", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, segments string").orderBy(F.rand(1))
    done = chat_format.format_conversations(table)
    got = {r.conv_id: r for r in done.select("conv_id", "formatted", "segments", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                             chat_format.loss_text(F.col("segments")).alias("loss")).collect()}
    for conv in (1, 2, 3, 4):
        expected = [(r or "", t or "") for c, _, r, t, _ in turns if c == conv]
        assert [tuple(t) for t in got[conv].turns] == expected
        assert got[conv].loss == "".join(t for r, t in expected if r == "assistant")
    assert got[2].formatted.count("<|start|>assistant") == 1 and got[2].formatted.count("<|next|>") == 2
    assert chat_format.format_conversations(table.where("false")).count() == 0
