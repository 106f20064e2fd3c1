"""Operators that find things in texts and URLs."""

import random
import re
import time

from pyspark.sql import functions as F

from roadpulse.llm import byte_bpe, decontamination, licenses, personal_data, url_filter
from tests.llm.conftest import prose


def test_licence_expressions():
    assert licenses.evaluate("MIT OR GPL-2.0-only WITH Classpath-exception-2.0") == ({"mit", "gpl"}, 1.0)
    assert licenses.evaluate("(MIT OR GPL-3.0) AND LGPL-2.1+") == ({"mit", "gpl", "lgpl"}, 0.5)
    for broken in ("", "MIT OR", "(MIT", "MIT)", "MIT GPL", "AND MIT", "()"):
        assert licenses.evaluate(broken) is None, broken


def test_licence_places(spark, odd_docs, no_docs):
    text = "Under the MIT-License, under THE mit license.\n# SPDX-License-Identifier: Apache-2.0 AND BSD-3-Clause\n"
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (2, 0, 4, "mit")
    assert row.labels == "apache-2,bsd-3-clause,mit"
    assert licenses.scan(odd_docs).count() == odd_docs.count() and licenses.scan(no_docs).count() == 0


def test_personal_data_by_pattern_and_by_shape(spark, odd_docs, no_docs):
    # All numbers and addresses are made up.
    text = "é mail a.b@example.com or call (212) 555-0142, host 192.0.2.1 not 999.1.1.1; card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "in 2019 we sold 44 units")], "doc_id long, text string")
    rows = {r.doc_id: [(s.kind, text[s.start : s.end], s.by_pattern) for s in r.personal_data]
            for r in personal_data.find(docs).collect()}
    assert rows[1] == [
        ("email", "a.b@example.com", True),
        ("ip", "192.0.2.1", True),
        ("card", "4111 1111 1111 1111", True),
        ("phone", "(212) 555-0142", False),
    ]
    assert rows[2] == rows[3] == []
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked[1] == "é mail [email] or call [phone], host [ip] not 999.1.1.1; card [card]."
    assert masked[2] is None and masked[3] == "in 2019 we sold 44 units"
    assert personal_data.mask(odd_docs).columns == odd_docs.columns and personal_data.find(no_docs).count() == 0


def test_patterns_equal_their_plain_forms(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, span):
        digits = [int(c) for c in span if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in span.split("."))
        if kind == "phone":
            return 9 <= len(digits) <= 15
        doubled = (d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return kind == "email" or 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0

    pick, texts = random.Random(4), []
    for letters in ("ab.@-_", "12.", "0123456789 -", "+123456789 ()", "a1é@.+ 4"):
        texts += ["".join(pick.choices(letters, k=pick.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find(docs).collect():
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, row.text) if fits(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.personal_data if s.by_pattern] == expected, row.text


def test_no_single_text_holds_up_a_job(spark):
    # Made-up texts: long runs without a space, many tags, and bytes that aren't UTF-8.
    tags = "".join(f"// SPDX-License-Identifier: MIT, {i % 7}\n# SPDX-License-Identifier: ISC,\n" for i in range(10_000))
    texts = ["7" * 100_000, "a" * 100_000 + " x@", "1." * 100_000, "x@" * 100_000, "5 " * 50_000, tags + "cc by nc " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.unionByName(spark.sql("SELECT 6L AS doc_id, CAST(X'61FF62406578616D706C652E636F6D20' AS STRING) AS text"))
    start = time.monotonic()
    found = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert (found[5].n_base, found[5].labels) == (20_000, "cc-by-nc,isc")
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked[0] == texts[0] and masked[6].endswith("[email] ")
    assert byte_bpe.encode(docs).where("token_ids is null").count() == 0
    assert time.monotonic() - start < 60


def test_leaks_copied_and_reworded(spark, odd_docs, no_docs):
    items = [(i, prose(1000 + i, 40) + ". " + prose(2000 + i, 3) + ".") for i in range(30)]
    bench = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    reworded = " ".join("neu" if i % 6 == 5 and i < 40 else w for i, w in enumerate(items[3][1].split()))
    rows = [(i, prose(i, 300)) for i in range(40)]
    rows += [(100, f"{prose(50, 77)} {items[7][1].upper()} {prose(51, 90)}"), (101, f"{prose(52, 30)} {reworded} {prose(53, 9)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.find_leaks(docs, bench).collect()}
    assert {i: x for i, x in found.items() if x} == {100: [7], 101: [3]}
    assert decontamination.find_leaks(odd_docs, bench).count() == odd_docs.count()
    assert decontamination.find_leaks(no_docs, bench).count() == 0
    assert decontamination.find_leaks(docs, bench.limit(0)).where("size(leaks) > 0").count() == 0


def test_reworded_items_are_found_in_a_large_corpus(spark, monkeypatch):
    # Made-up items; every third word is replaced by one that no item has, except in the last sentence.
    items = [(i, prose(3000 + i, 40) + ". " + prose(4000 + i, 3) + ".") for i in range(30)]
    rows = [(100 + i, prose(5000 + i, 1000)) for i in range(40)]
    for i, item in items:
        reworded = " ".join(f"neu{i}x{k}" if k % 3 == 2 and k < 40 else w for k, w in enumerate(item.split()))
        rows.append((i, f"{prose(6000 + i, 50 + i)} {reworded} {prose(7000 + i, 60)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Words are as frequent as if each document stood for a million.
    count = decontamination._frequencies
    monkeypatch.setattr(decontamination, "_frequencies", lambda *args: tuple(10**6 * n for n in count(*args)))
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found if r.leaks} == {i: [i] for i, _ in items}


def test_longest_common_subsequence():
    import numpy as np

    pick = np.random.default_rng(1)
    for _ in range(50):
        a, b = pick.integers(0, 6, pick.integers(1, 20)), pick.integers(0, 6, pick.integers(0, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_words(a, b) == table[-1, -1]


def test_url_rules(spark):
    urls = [
        "https://WWW.Example.com/en/1?q", "http://m.example.com/en/", "http://example.com", "http://a.net/es/x#t",
        "http://a.net/de/", "net/es/", None, "", "x://", "http://example.com/english", "http://com/", "http://a.net/es/x#t",
    ]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    for i, url in enumerate(urls):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, verdict)
    assert url_filter.judge(pages, rules.limit(0), "block").where("verdict = 'block'").count() == len(urls)


def test_long_url_lists(spark):
    listed = [(f"site{i}.example", "/a/" if i % 2 else "/", "block") for i in range(6000)]
    rules = spark.createDataFrame(listed, "host string, path string, verdict string")
    urls = [(i, f"http://www.site{i}.example/{'ab'[i % 3 == 0]}/") for i in range(0, 12000, 5)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge(pages, rules).collect()}
    assert found == {i: "block" if i < 6000 and (i % 2 == 0 or i % 3) else "allow" for i, _ in urls}
    keys = rules.select(F.concat("host", "path").alias("key"))
    may_be_listed = url_filter._possible(keys)
    assert keys.where(~may_be_listed(F.col("key"))).isEmpty()
    others = spark.range(20000).select(F.concat(F.lit("other"), "id").alias("key"))
    assert others.where(may_be_listed(F.col("key"))).count() < 1000
    assert url_filter.judge(pages.limit(0), rules).count() == 0
