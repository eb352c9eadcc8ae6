"""Secrets, personal data, quality counts, URLs, licences and mixing against plain Python over single texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wharf.llm import licenses, mixing, pii, quality, secrets, urls

WORD = r"[^\x20\x09-\x0D]+"
# Credentials and personal data in this file are made up for the test.
ODD = [
    'password = "hunter22" token:abc secret: abcdef, API_KEY=\'Zz9/+_.=-\' apikey:12345',
    "AKIA" + "A1" * 8 + " AKIAB " + "0af" * 8 + " " + "ab" * 11 + " é TOKEN=é token= aaaaaa\U0001f600 secret=bbbbbb",
    "a.b@example.com x@@y.org @z.com ü.b@c.de a@b a@b.c. 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 001.2.3.4",
    "4111 1111 1111 1111, 4111-1111-1111-1112 \U0001f600 +49 (30) 1234-5678 +1 2 +1234567890123456 4111111111111111",
    "a b c d e a b c d e f g\n\na b\n a b\na b\n#*$ <x>", "a a a a a a a a a a", "one two", "1234" * 5000, "a@" * 3000, "x\x0by\x0cz\u00a0w",
]


def at(found: dict[str, list[tuple[int, int]]]) -> set:
    return {(kind, *span) for kind, spans in found.items() for span in spans}


def plain_secrets(text: str) -> set:
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return at({
        "assign": [m.span() for m in re.finditer(assign, text) if len(m[2]) >= 6],
        "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    })


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_pii(text: str) -> set:
    def digits(m) -> str:
        return re.sub("[^0-9]", "", m[0])

    return at({
        "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] if text.count("@") < 999 else [],
        "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))] if len(text) < 9999 else [],
        "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15],
    })


def plain_quality(text: str) -> tuple:
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall("[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


@pytest.fixture(scope="module")
def table(spark, docs, small_dir):
    odd = spark.createDataFrame([(-1 - i, t, "en", "web", 0) for i, t in enumerate(ODD)], docs.schema)
    given = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("doc_id", F.col("doc_id") + 10_000)
    return docs.unionByName(odd).unionByName(given.select(*docs.columns)).cache()


def test_secrets(table, tmp_path):
    kinds = [r.kind for r in secrets.BASE_RULES]
    scanned = set()
    for _ in range(2):  # The second scan finds everything in the ledger.
        for r in secrets.scan_versions(table, str(tmp_path / "ledger")).collect():
            found = {(s["kind"], s["start"], s["end"]) for s in r["secrets"] if s["kind"] in kinds}
            assert found == plain_secrets(r["text"] or ""), r["doc_id"]
        scanned.add(table.sparkSession.read.parquet(str(tmp_path / "ledger")).count())
    assert len(scanned) == 1


def test_personal_data(spark, table):
    for r in pii.find_pii(table, pii.train_pii_model(spark)).collect():
        found = {(s["kind"], s["start"], s["end"]) for s in r["pii"] if s["kind"] in pii.BASE_KINDS}
        assert found == plain_pii(r["text"] or ""), r["doc_id"]


def test_numbers_side_by_side_are_found_apart(spark):
    # Cards and phone numbers are made up for the test.
    rows = [
        ("a 4111111111111111 5500000000000004 b", {("joined_card", "4111111111111111"), ("joined_card", "5500000000000004")}),
        ("des +1 (826) 555-4081 190.137.223.204 du", {("joined_phone", "+1 (826) 555-4081"), ("ip", "190.137.223.204")}),
        ("20150102 20150103 20150104 20150105 20150106", set()),
    ]
    texts = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "n int, text string")
    found = pii.find_pii(texts, pii.train_pii_model(spark)).withColumn("clean", pii.redacted("text", "pii")).collect()
    for r in found:
        assert {(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["pii"]} == rows[r["n"]][1]
    assert {r["clean"] for r in found} == {"a [CARD] [CARD] b", "des [PHONE] [IP] du", rows[2][0]}


def test_looser_forms_of_personal_data(spark):
    # Numbers and names are made up for the test, or are well-known samples.
    rows = {
        "my ssn is 219-09-9999 ok": "my ssn is [NATIONAL_ID] ok",
        "phone 4155550132 now": "phone [LOCAL_PHONE] now",
        "call (415) 555-0132": "call [LOCAL_PHONE]",
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to [ACCOUNT] today",
        "iban GB29 NWBK 6016 1331 9268 19 FOR rent": "iban [ACCOUNT] FOR rent",
        "iban DE89370400440532013000.": "iban [ACCOUNT].",
        "ann (at) example.com": "[HIDDEN_EMAIL]",
    }
    others = ["dated 2015-09-07 12 30 x", "2015-09-07 12 30", "order 4155550132", "part AB12 PART 1234 5678 XY99", "version 10.12.2014"]
    rows |= {text: text for text in others}
    texts = spark.createDataFrame([(text,) for text in rows], "text string")
    found = pii.find_pii(texts, pii.train_pii_model(spark)).select("text", pii.redacted("text", "pii").alias("clean"))
    assert {r["text"]: r["clean"] for r in found.collect()} == rows


def test_quality(table):
    for r in quality.judge_quality(table).collect():
        found = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert found == plain_quality(r["text"] or ""), r["doc_id"]
        assert not (r["kept"] and r["base_failed"])


def test_mix_meets_targets(table, no_docs):
    rows = mixing.words_taken(table).collect()
    assert len(rows) == table.count()
    by_source: dict = {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"]
        by_source.setdefault(r["source"], []).append(r)
    for source in by_source.values():
        assert source[0]["source_size"] == sum(r["size"] for r in source)
        assert abs(sum(r["taken"] for r in source) - source[0]["target"]) <= 0.05 * source[0]["target"] + 256
    mix = mixing.mix_sources(table)
    taken = Counter(r["source"] for r in mix.collect() for _ in r["text"].split(" "))
    assert taken == {s: n for s, rs in by_source.items() if (n := sum(r["taken"] for r in rs))}
    assert mixing.words_taken(no_docs).count() == mixing.mix_sources(no_docs).count() == 0


@pytest.mark.parametrize(("mix", "column", "expected"), [(mixing.mix_sources, "block", 600_000), (mixing.words_taken, "taken", 80)])
def test_blocks_of_a_mix_are_not_broadcast(spark, mix, column, expected):
    rows = [(i, "a b c d " * 1250, "web") for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "40m")
    try:
        found = mix(table, mixing.MixRules(block_words=1)).groupBy().agg(F.count("*"), F.max(column)).first()
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", before)
    assert found[0] == expected


def test_urls(spark):
    rows = [
        ("http://WWW.Example.com/en/a?x", "www.example.com/en/"), ("x://example.com/en/", "example.com/en/"),
        ("http://a.example.com/en/b", "example.com/en/"), ("http://example.com/english", "com/"), ("http://notcom/a", None),
        ("http://a.net/es/1", "net/es/"), ("https://net/fr/#", "net/fr/"), ("a.com/", None), (None, None), ("", None), ("http://b.com", None),
    ]
    pages = spark.createDataFrame(rows, "url string, rule string")
    model = urls.train_url_model(urls.labelled_urls(spark))
    judged = urls.judge_urls(pages.withColumnRenamed("rule", "wanted"), model).collect()
    assert len(judged) == len(rows)
    for r in judged:
        assert r["rule"] == r["wanted"] and r["verdict"] in ("allow", "block"), r
    assert [(r["host"], r["path"]) for r in judged if r["url"] in (None, "", "a.com/")] == [("", "")] * 3


def test_url_model_judges_names_not_domains_or_languages(spark):
    # Made-up hosts that are not in the labelled table.
    names = {
        "allow": ["ththon", "tionble", "m.therin", "blog.ththsh", "old-bridge", "www.lake-school", "bird-atlas", "kirchenchor", "fromagerie", "zapateria"],
        "block": ["casino-gold", "www.crazy-bets", "discount-pills", "m.adult-films", "ads-network", "spam-hub", "poker-stars-club", "quick-loans"],
    }
    assert not {n.split(".")[-1] for ns in names.values() for n in ns} & {*urls.ORDINARY_NAMES, *urls.SPAM_NAMES}
    places = ["net/en", "net/de", "org/en", "org/de", "org/fr", "org/es"]
    rows = [(f"http://{n}.example.{p}/{i}77", v) for v, ns in names.items() for n in ns for i, p in enumerate(places)]
    pages = spark.createDataFrame(rows, "url string, wanted string")
    judged = urls.judge_urls(pages, urls.train_url_model(urls.labelled_urls(spark))).collect()
    assert all(r["rule"] is None for r in judged)
    for verdict in names:
        right = [r["verdict"] == verdict for r in judged if r["wanted"] == verdict]
        assert sum(right) >= 0.9 * len(right), {r["host"] for r in judged if r["wanted"] == verdict != r["verdict"]}


def test_url_model_on_hosts_of_other_kinds(spark):
    # Well-known sites, some with a spam word inside their name, and made-up spam hosts; none is in the labelled table.
    hosts = {
        "allow": """www.bbc.co.uk en.wikipedia.org www.nytimes.com github.com www.lemonde.fr www.spiegel.de elpais.com stackoverflow.com
            www.nature.com arxiv.org www.sussex.ac.uk www.middlesex.gov diabetes.org www.adidas.com docs.python.org www.toyota.com
            madrid.es www.nasa.gov ikea.com www.scunthorpe.gov.uk m.weather.com www.zeit.de ebay.com www.theguardian.com www.lequipe.fr
            www.heise.de www.marca.com archive.org www.who.int developer.mozilla.org www.ox.ac.uk www.ouest-france.fr""".split(),
        "block": """casino-royal77.com best-slots.net cheapviagra.biz hotsexcams.com superbetting.net freepornvideos.org payday-cash.net
            buy-replica-watches.com www.onlinepills.org xxxtube.com jackpot-city.net www.casino777.de seo-backlinks.com adserver7.net
            lottery-winner.org vegas-slots.org cheap-cialis.net sexy-webcams.com betting-tips24.com replicarolex.com""".split(),
    }
    pages = spark.createDataFrame([(f"http://{h}/a", v) for v, hs in hosts.items() for h in hs], "url string, wanted string")
    judged = urls.judge_urls(pages, urls.train_url_model(urls.labelled_urls(spark)), rules=()).collect()
    right = Counter(r["wanted"] for r in judged if r["verdict"] == r["wanted"])
    assert right["allow"] >= 0.95 * len(hosts["allow"]) and right["block"] >= 0.7 * len(hosts["block"]), right


def test_licences(spark):
    rows = {
        "This project is licensed under the MIT License.": ["MIT"],
        "x = 1\n# SPDX-License-Identifier: MPL-2.0\ny = 2": ["MPL-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL-3.0"],
        'Licensed under the Apache License, Version 2.0 (the "License"); you may': ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "All of our code is available under the LGPLv3.": ["LGPL-3.0"],
        "Distributed under the terms of the ISC license. Bye": ["ISC"],
        "Released under the 3-clause BSD license": ["BSD-3-Clause"],
        "The data are published under CC0.": ["CC0-1.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Text: licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "; ".join(licenses.SENTENCES[s] for s in ("bsd-permitted", "bsd-source", "bsd-binary")): ["BSD-2-Clause"],
        "; ".join(licenses.SENTENCES[s] for s in ("bsd-source", "bsd-permitted", "bsd-binary")): [],
        "The driver is licensed under the old rules, no license at all.": [],
        "We wrote about the MIT license. It was released under pressure.": [],
    }
    for name, sentences in licenses.RULES[len(licenses.NAMES) :]:
        rows["\n\n".join(f"{licenses.SENTENCES[s]}." for s in sentences)] = [name]
    found = licenses.find_licenses(spark.createDataFrame([(text,) for text in rows], "text string")).collect()
    assert {r["text"]: r["licenses"] for r in found} == rows
    assert {r["reusable"] for r in found if r["licenses"] == ["CC-BY-NC-4.0"]} == {False}
    assert {r["reusable"] for r in found if r["licenses"] == ["GPL-3.0"]} == {True}


def test_licences_of_odd_texts(table):
    found = licenses.find_licenses(table.where("doc_id < 10000")).collect()
    assert not any(r["licenses"] for r in found)
