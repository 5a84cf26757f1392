"""Quality rules, personal data, credentials, licenses and URL rules against
plain statements of the same results."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemart.llm import credentials, licenses, personal_data, quality_rules, url_rules
from tablemart.llm.alignment import bridge


def _repeated_words(words, window=8):
    windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    counts = Counter(windows)
    return len({k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + window)})


def test_quality_measurements(make_docs, prose):
    texts = [
        prose(100),
        prose(30) + "\n" + prose(30),
        "a b c d e f g h " * 4,
        "one line\none line\n\none line\n",
        "word*** " * 30,
        " lead\x0band trail\r\n",
        "é ü 漢字 ##",
    ]
    ledger, name = quality_rules.quality_ledger(make_docs(texts))
    got = {r.doc_id: r[name] for r in ledger.collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)))
        assert tuple(got[i])[1:] == (*expected, _repeated_words(words)), text


def test_policy_and_ablations(make_docs, prose):
    docs = make_docs([prose(100), "too short", prose(40) + " " + prose(40), "word*** " * 5])
    assert [r.doc_id for r in quality_rules.keep_good_documents(docs).collect()] == [0]
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    ledger, name = quality_rules.quality_ledger(docs)
    report = quality_rules.rule_ablations(ledger.select(F.col(f"{name}.failed")), "standard-1")
    got = {r.rule: (r.failing, r.only_this) for r in report.collect()}
    assert got["too_few_words"] == (2, 1)
    assert got["repeated_passages"] == (1, 1)
    assert got["symbol_heavy"] == (1, 0)


# Made-up personal data: addresses and numbers that only look real.
PERSONAL = [
    "Mail a.b+c@mail.example.com, or x@y.z_q@r.s.",
    "host 10.0.0.1 and 1.2.3.4.5.6.7.8 but not 300.1.1.1 or 1.2.3",
    "card 4111 1111 1111 1111 and 4111 1111 1111 1112 and 12345",
    "call +1 (499) 555-6503 or +12 or +49 30 1234567.",
    "é漢 pay to IBAN DE89 3704 0044 0532 0130 00.",
    "IBAN DE89 3704 0044 0532 0130 01",
]


def test_personal_data_positions(make_docs):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    good = {"email": lambda m: True, "ip": lambda m: max(map(int, m.split("."))) < 256, "phone": lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15}
    for row in personal_data.find_personal_data(make_docs(PERSONAL)).collect():
        text = PERSONAL[row.doc_id]
        for kind, pattern in patterns.items():
            expected = [m.span() for m in re.finditer(pattern, text) if good[kind](m.group())]
            assert [(s.start, s.end) for s in row.spans if s.kind == kind] == expected
        found = {s.kind: text[s.start : s.end] for s in row.spans}
        assert found.get("card") == ("4111 1111 1111 1111" if row.doc_id == 2 else None)
        assert found.get("iban") == ("DE89 3704 0044 0532 0130 00" if row.doc_id == 4 else None)


def test_numbers_end_before_what_follows(make_docs):
    # Made-up text with the usual sample numbers of banks and card issuers.
    texts = {
        "IBAN DE89 3704 0044 0532 0130 00 BIC: COBADEFF": ["DE89 3704 0044 0532 0130 00"],
        "to GB82 WEST 1234 5698 7654 32 Thanks": ["GB82 WEST 1234 5698 7654 32"],
        "DE89370400440532013000 NO93 8601 1117 947 5 EUR": ["DE89370400440532013000", "NO93 8601 1117 947"],
        "card 3782 822463 10005 12/26": ["3782 822463 10005"],
        "cards 3782 822463 10005 3714 496353 98431": ["3782 822463 10005", "3714 496353 98431"],
        "é card 4111 1111 1111 1111 12/26": ["4111 1111 1111 1111"],
        "card 3782 822463 10006 12/26": [],
    }
    for row in personal_data.find_personal_data(make_docs(list(texts))).collect():
        text = list(texts)[row.doc_id]
        assert [text[s.start : s.end] for s in row.spans] == texts[text]


def test_context_raises_the_score(make_docs):
    near, far = personal_data.find_personal_data(make_docs(["my phone: +4930123456", "it was +4930123456"])).orderBy("doc_id").collect()
    assert near.spans[0].score > far.spans[0].score


def test_weak_parts_count_only_together(make_docs):
    # Made-up credentials that open nothing.
    bare = "Zx9Kq2Lm8Vt4Rw7Yp3Nc6Bd1"
    texts = [
        f"value {bare} alone",
        f"é client_id = robot77 then {bare} at https://api.example.com/v1",
        f"client_id = robot77 {'. ' * 400} {bare}",
        "password: short7 password: longenough8",
    ]
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in credentials.find_secrets(make_docs(texts)).collect()}
    assert kinds == {0: [], 1: ["identifier", "bare_secret", "endpoint"], 2: [], 3: ["assign"]}
    second = credentials.find_secrets(make_docs(texts)).where("doc_id = 1").first()
    assert texts[1][second.spans[1].start : second.spans[1].end] == bare


def test_long_bare_secret(make_docs):
    # Made-up credentials that open nothing.
    bare = "Zx9Kq2Lm8Vt4Rw7Yp3Nc6Bd1aQ5sJe" * 10
    row = credentials.find_secrets(make_docs([f"client_id = robot77 then {bare}== here"])).first()
    assert [(s.kind, s.end - s.start) for s in row.spans] == [("identifier", 19), ("bare_secret", 302)]


def test_licenses_with_edits(make_docs, prose):
    whole = dict(licenses.NOTICES)["BSD-3-Clause"]
    texts = [f"{prose(50)} {whole}: more", f"é {whole.replace('source and', 'source or any')}", prose(80), "the license of the work"]
    rows = {r.doc_id: r for r in licenses.find_licenses(make_docs(texts)).collect()}
    assert set(rows) == {0, 1} and rows[0].coverage == 1.0 and 0.8 <= rows[1].coverage < 1.0
    assert texts[0][rows[0].start : rows[0].end] == whole


def test_whole_licenses_with_gaps_and_repeats(make_docs, prose):
    """Whole texts, with a part left out and another put in, twice in one text,
    and a short notice very often."""
    apache, gpl = dict(licenses.TEXTS)["Apache-2.0"], dict(licenses.TEXTS)["GPL-3.0"]
    cut = gpl[:9000] + gpl[12000:20000] + prose(40) + gpl[20000:]
    notice = "Licensed under CC BY 4.0"
    texts = [f"{prose(50)} {apache.strip()} {prose(90)} {apache.strip()}", cut, gpl[:20000], "; ".join([notice] * 3000)]
    found = {}
    for r in licenses.find_licenses(make_docs(texts)).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert set(found) == {0, 1, 3}
    assert [(r.license, r.coverage, r.distance) for r in found[0]] == [("Apache-2.0", 1.0, 0)] * 2
    assert len({texts[0][r.start : r.end].split("END OF TERMS")[0] for r in found[0]}) == 1
    assert [r.license for r in found[1]] == ["GPL-3.0"] and 0.85 < found[1][0].coverage < 0.95
    assert [texts[3][r.start : r.end] for r in found[3]] == [notice] * 3000


def test_license_tags(make_docs):
    texts = ["// SPDX-License-Identifier: MIT", "# SPDX-License-Identifier: MIT-0\nimport os", "SPDX-License-Identifier: Apache-1.1", "-- SPDX-License-Identifier: GPL-2.0-or-later"]
    found = licenses.find_licenses(make_docs(texts)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (1, "MIT-0"), (3, "GPL-2.0")}


def test_bridged_gaps_have_least_edits():
    """Against the plain recurrence for edits, then unchanged tokens."""
    random = np.random.default_rng(5)
    for _ in range(200):
        a, b = (random.integers(0, 4, random.integers(0, 8)).astype(np.uint64) for _ in range(2))
        row = [(j, 0) for j in range(len(b) + 1)]
        for i, x in enumerate(a):
            new = [(i + 1, 0)]
            for j, y in enumerate(b):
                edits, same = row[j]
                over = [(row[j + 1][0] + 1, row[j + 1][1]), (new[j][0] + 1, new[j][1])]
                new.append(min((edits + (x != y), same - (x == y)), *over))
            row = new
        assert bridge(a, b)[:2] == (row[-1][0], -row[-1][1])
        assert bridge(a, b, open_end=True)[:2] == (lambda best: (best[0], -best[1]))(min(row))


def test_licenses_are_told_apart(make_docs):
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = [
        ("GPL-2.0", header.format("General Public License", "2")),
        ("GPL-3.0", header.format("General Public License", "3")),
        ("LGPL-2.1", header.format("Lesser General Public License", "2.1")),
        ("AGPL-3.0", header.format("Affero General Public License", "3")),
        ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
        ("CC-BY-4.0", "Licensed under CC BY 4.0"),
        *licenses.TEXTS,
    ]
    found = licenses.find_licenses(make_docs([f"Here: {t}" for _, t in texts])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (name, _) in enumerate(texts)]
    other = licenses.find_licenses(make_docs([header.format("General Public License", "9"), "Licensed under CC BY-XY 4.0"]))
    assert other.count() == 0


def test_every_rule_is_found_by_its_token(spark):
    urls = [
        "https://A.example.net/en/1?q", "http://net/x", "ftp://fr.org/fr/", "http://example.com/de/1#a", "http://www.cheap-pills.org/", "http://x.net", None,
        "no address", "http://notexample.net/en/", "http://user@h.net:80/a",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = url_rules.SITE_RULES + url_rules.SPAM_RULES
    for r in url_rules.judge_urls(pages).collect():
        fitting = [x for x in rules if re.search(x.regex(), r.host + r.path, re.S)]
        best = max(fitting, key=lambda x: (x.rank, len(x.name)), default=None)
        assert (r.rule, r.verdict) == ((best.name, best.verdict) if best else (None, "allow"))


def test_unwanted_sites_by_kind(spark):
    urls = {
        "https://www.royal-casino.de/": "block",
        "http://best-poker-rooms.io/a": "block",
        "http://ads.news.com/x": "block",
        "http://pills-24.biz": "block",
        "http://news.com/pills": "allow",
        "http://adsl.example.de/": "allow",
        "http://adult-education.uk/": "allow",
        "http://issue-tracker.dev/": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    assert {list(urls)[r.page_id]: r.verdict for r in url_rules.judge_urls(pages).collect()} == urls


@pytest.mark.parametrize(
    "operator", [personal_data.find_personal_data, credentials.find_secrets, lambda d: quality_rules.quality_ledger(d)[0]]
)
def test_odd_rows_keep_their_number(odd_docs, operator):
    assert operator(odd_docs).count() == odd_docs.count()
    assert operator(odd_docs.limit(0)).count() == 0


def test_odd_rows_hold_no_license(odd_docs):
    assert licenses.find_licenses(odd_docs).count() == 0
