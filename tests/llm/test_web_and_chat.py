"""Pages, archives and quoted messages. All of them are made up."""

import base64
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from candela.llm import threads, warc

PAGE = "page_id bigint, url string, html string"


def test_archives_round_trip(spark):
    html = ["<p>é</p>\r\n\r\nWARC/1.1", "<p>b</p>", "<p>b</p>", None, "", "x" * 3_000_000]
    rows = [(i, f"http://a.b/{i}" if i else None, h) for i, h in enumerate(html)] + [(None, None, "<p>b</p>"), (1, "u", "<p>b</p>")]
    archives = warc.archive_pages(spark.createDataFrame(rows, PAGE))
    found = warc.read_archives(archives).collect()
    assert len(found) == len(rows)
    for r in found:
        payload = ("<p>b</p>" if r.page_id is None else html[r.page_id] or "").encode()
        first = {None: 1, 2: 1, 4: 3}.get(r.page_id)
        assert (r.record_type, r.refers_to) == (("revisit", first) if first is not None else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload == (None if first is not None else payload)
    path = warc.open_store(archives.first().archive)[1]
    with open(path, "rb") as f:
        assert f.read(2) == gzip.compress(b"")[:2]


def test_quoted_messages_become_conversations(spark):
    messages = [
        (1, "user", "How do I boil an egg?"),
        (2, "assistant", "On Monday A wrote:\n> How do I   boil an egg?\n\nSeven minutes."),
        (3, "user", ">> How do I boil an egg?\n> Seven minutes.\nThanks!"),
        (4, "assistant", "> how do i boil an egg?\nAsk somebody else."),
        (5, "user", "How do I boil an egg?"),
        (6, "user", "> Nobody said this\nReally?"),
        (7, "user", None),
        (7, "user", None),
        (None, "user", "lost"),
    ]
    table = spark.createDataFrame(messages, "message_id bigint, role string, text string")
    found = {r.conversation_id: [t.text for t in r.turns] for r in threads.build_conversations(table).collect()}
    egg = "How do I boil an egg?"
    assert found == {
        3: [egg, "Seven minutes.", "Thanks!"], 4: [egg, "Ask somebody else."], 5: [egg], 6: ["Really?"], 7: [""],
    }


def conversations(spark, messages):
    table = spark.createDataFrame(messages, "message_id bigint, role string, text string")
    return {r.conversation_id: [t.message_id for t in r.turns] for r in threads.build_conversations(table).collect()}


def test_replies_follow_the_latest_posting(spark):
    # Made up: one conversation stored twice, then another that ends alike.
    chat = ["Hello", "> Hello\nWhat is it?", ">> Hello\n> What is it?\nA bug.", ">> What is it?\n> A bug.\nWhere?"]
    other = ["Good evening", "> Good evening\nWhat is it?", ">> Good evening\n> What is it?\nA bug.", chat[3]]
    messages = [(i, "user", text) for i, text in enumerate(chat + chat + other)]
    assert conversations(spark, messages) == {3: [0, 1, 2, 3], 7: [4, 5, 6, 7], 11: [8, 9, 10, 11]}


def test_replies_may_quote_parts_of_messages(spark):
    # Made up: mail with shortened, newly wrapped and mixed quotes.
    messages = [
        (1, "user", "Hello,\n\nthe pump is loud. It also\nleaks at the valve.\n\nRegards"),
        (2, "user", "Hello,\n\nwhere is my order?\n\nRegards"),
        (3, "assistant", "> Hello,\n> the pump is loud.\nSince when?\nAnd which model?"),
        (4, "assistant", "> It also leaks\n> at the valve.\nClose it."),
        (5, "user", "> the pump is loud.\n\nStill so.\n\n> And which model?\n\nThe blue one."),
        (6, "assistant", "> where is my order?\nOn its way."),
    ]
    assert conversations(spark, messages) == {4: [1, 4], 5: [1, 3, 5], 6: [2, 6]}


def test_long_threads_write_few_ids(spark, monkeypatch):
    n, written = 200, []

    def stage(df, name, stage=threads.stage):
        df = stage(df, name)
        ids = [F.size(c) if kind.startswith("array") else F.lit(1) for c, kind in df.dtypes]
        written.append(df.select(F.sum(sum(ids))).first()[0] or 0)
        return df

    monkeypatch.setattr(threads, "stage", stage)
    messages = [(i, "user", f"> turn {i - 1}\nturn {i}" if i else "turn 0") for i in range(n)]
    assert conversations(spark, messages) == {n - 1: list(range(n))}
    assert sum(written) < n * n / 2
