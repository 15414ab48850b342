"""Benchmark passages, personal data, licence notices and URL rules."""

import random
import re

import pytest

from slidekit.llm import decontaminate
from slidekit.llm.decontaminate import contamination, remove_contamination
from slidekit.llm.licenses import known_templates, longest_increasing, patience_matches, scan_licenses
from slidekit.llm.personal_data import find_disguised, find_personal_data, find_plain, mask_personal_data
from slidekit.llm.url_filter import Rule, judge_urls

DOC = "doc_id long, text string"
LONG = " ".join(f"q{i}" for i in range(14))


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame([(1, LONG), (2, "Tiny item"), (3, None), (4, "...")],
                                 "item_id long, text string")


@pytest.mark.parametrize("table_chars", [10, 10**6])
def test_hits_are_counted_once_per_word(spark, benchmark, table_chars, monkeypatch):
    monkeypatch.setattr(decontaminate, "MAX_TABLE_CHARS", table_chars)
    docs = spark.createDataFrame(
        [(1, "x " + LONG.upper() + " y"), (2, " ".join(LONG.split()[:9])), (3, "a tiny,ITEM tiny item!"),
         (4, None), (5, ""), (6, LONG + " tiny item")], DOC)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, benchmark).collect()}
    assert got == {1: (16, 14, ["1"]), 2: (9, 0, []), 3: (5, 4, ["2"]), 4: (0, 0, []), 5: (0, 0, []),
                   6: (16, 16, ["1", "2"])}


def hits_by_comparison(texts, items, size=10):
    words = {k: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
             for k, t in [*texts.items(), *((("item", k), t) for k, t in items.items())]}
    out = {}
    for key in texts:
        own, hit, found = words[key], set(), set()
        for item in items:
            theirs = words["item", item]
            length = min(size, len(theirs))
            windows = {tuple(theirs[i:i + length]) for i in range(len(theirs) - length + 1)} if length else set()
            for i in range(len(own) - length + 1):
                if tuple(own[i:i + length]) in windows:
                    hit |= set(range(i, i + length))
                    found.add(str(item))
        out[key] = (len(own), len(hit), sorted(found))
    return out


def test_hits_match_a_comparison_of_all_windows(spark):
    rng = random.Random(4)
    items = {i: rng.choice([" ", "-", ", "]).join(rng.choices(["a", "b", "É", "7"], k=k))
             for i, k in enumerate([0, 1, 3, 9, 10, 11, 14, 40, 40])}
    items |= {20: items[7], 21: None}
    texts = {i: rng.choice([" ", "\n"]).join(rng.choices(["A", "b", "É", "7", "c"], weights=[4, 4, 4, 4, 1], k=k))
             for i, k in enumerate([0, 1, 2, 8, 30, 60, 200, 500])}
    texts |= {30: "c " + items[7] + " c " + items[8][5:60], 31: None, 32: "c" * 9 + " c" * 30_000 + " " + items[6]}
    del items[1], items[2]
    got = contamination(spark.createDataFrame(list(texts.items()), DOC),
                        spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == hits_by_comparison(texts, items)


def test_passages_are_cut_and_mostly_copied_documents_go(spark, benchmark):
    rest = "some other words that stay here for good and make the text long enough, all of it."
    docs = spark.createDataFrame([(1, f"{rest} {LONG}. {rest}", "a"), (2, LONG, "b"), (3, None, "c"),
                                  (4, "clean", "d")], "doc_id long, text string, n_words string")
    got = remove_contamination(docs, benchmark)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: f"{rest} . {rest}", 3: None, 4: "clean"}


def test_empty_benchmark_hits_nothing(spark, benchmark):
    docs = spark.createDataFrame([(1, LONG)], DOC)
    assert contamination(docs, benchmark.limit(0)).first().n_hit == 0
    assert contamination(docs.limit(0), benchmark).count() == 0


# All identifiers below are made up for the tests.
def test_plain_finds_equal_the_patterns_they_stand_for():
    text = ("a@b.cc@d.ee x_y@h-1.org. @no.name me@nodot a@b.c_x@d.e 1.2.3.4 1.2.3.999 01.002.3.4.5.6.7.8 "
            "card 4111 1111-1111 1111 +1 (017) 555-7713 +12 34 " + "9" * 5000 + ".1.1.1 " + "a" * 50_000)
    emails = [("email", *m.span()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text[:130])]
    found = find_plain(text)
    assert [s for s in found if s[0] == "email"] == emails
    assert [text[a:b] for k, a, b in found if k == "ip"] == ["1.2.3.4", "01.002.3.4", "5.6.7.8"]
    assert [text[a:b] for k, a, b in found if k == "card"] == ["4111 1111-1111 1111"]
    assert [text[a:b] for k, a, b in found if k == "phone"] == ["+1 (017) 555-7713"]


@pytest.mark.parametrize(("kind", "disguise"), [
    ("email", "jane (at) mail.example [dot] org"), ("email", "jane at mail dot example dot org"),
    ("email", "jаne@ex​ample.org"), ("ip", "one nine two dot one six eight dot one dot two"),
    ("card", "４111 1111 1111 1111"),
    ("phone", "+one two one two five five five zero one two three")])
def test_disguised_data_is_found_at_its_source(kind, disguise):
    text = f"Café: {disguise}, and so on"
    found = find_plain(text)
    more = [s for s in find_disguised(text, found) if s[0] == kind]
    assert [text[a:b] for _, a, b in found + more if _ == kind][-1] == disguise


@pytest.mark.parametrize(("kind", "disguise"), [
    ("email", "jоhn@example.com"), ("email", "john@example.cоm"), ("email", "jane dot doe at example dot com"),
    ("email", "jane dot doe (at) mail.example dot com"), ("phone", "+1 555 010 45６７"),
    ("phone", "+1 555 010 45 six seven")])
def test_partly_disguised_data_is_found_and_masked_whole(spark, kind, disguise):
    text = f"Café: {disguise}, and so on"
    plain = find_plain(text)
    assert (kind, 6, 6 + len(disguise)) in find_disguised(text, plain)
    docs = spark.createDataFrame([(1, text)], DOC)
    assert mask_personal_data(docs).first().text == f"Café: <{kind}>, and so on"
    assert set(find_personal_data(docs).first().spans.split(",")) >= {f"{k}:{a}:{b}" for k, a, b in plain}


def test_long_chains_of_spoken_dots_are_read_once():
    assert find_disguised("a" + " dot b" * 200_000, []) == []


def test_ordinary_prose_has_no_disguised_data():
    text = "Look at that dot. One or two of them are at home. Été at one, two or three o'clock (at last)."
    assert find_plain(text) == [] and find_disguised(text, []) == []


def test_personal_data_in_a_table(spark):
    docs = spark.createDataFrame([(1, "\U0001f600 a@b.cc"), (1, "\U0001f600 a@b.cc"), (2, None), (3, "")],
                                 "plain long, text string")
    got = sorted(map(tuple, find_personal_data(docs, key="plain").toDF("k", "p", "s").collect()))
    assert got == [(1, "email:2:8", "email:2:8")] * 2 + [(2, "", ""), (3, "", "")]
    masked = mask_personal_data(docs).collect()
    assert sorted(str(r.text) for r in masked) == ["", "None", "\U0001f600 <email>", "\U0001f600 <email>"]


def test_patience_alignment():
    a, b = "x the cat sat on the mat".split(), "the cat lay on the mat".split()
    assert patience_matches(a, b) == [(1, 0), (2, 1), (4, 3), (5, 4), (6, 5)]
    assert longest_increasing([(0, 5), (1, 2), (2, 3), (3, 1), (4, 4)]) == [(1, 2), (2, 3), (4, 4)]
    assert longest_increasing([]) == [] and patience_matches([], b) == []


def test_licences_are_found_whole_altered_and_repeated(spark):
    notice = "This work is licensed under the GNU General Public License, version 3"
    altered = "this work is licensed, under the terms of GNU General Public License version 3"
    docs = spark.createDataFrame(
        [(1, f"Text. {notice}. More.\n{notice}."), (2, altered), (3, "the license of the work"),
         (4, None), (5, ""), (6, "word " * 30_000 + "Licensed under CC BY-NC 4.0.")], DOC)
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert [(x.name, x.start, x.end) for x in got[1]] == [
        ("GPL-3.0", 6, 6 + len(notice)), ("GPL-3.0", 14 + len(notice), 14 + 2 * len(notice))]
    assert [x.name for x in got[2]] == ["GPL-3.0"] and 0.8 <= got[2][0].coverage <= 1
    assert got[3] == got[4] == got[5] == [] and [x.name for x in got[6]] == ["CC-BY-NC-4.0"]
    assert scan_licenses(docs, {}).filter("size(licenses) > 0").count() == 0


def test_whole_licences_and_file_headers_are_found(spark):
    whole = {name: given[-1] for name, given in known_templates().items() if len(given[-1]) > 600}
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "GPL-3.0", "LGPL-2.1", "Apache-2.0"} <= set(whole)
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
           "as published by the Free Software Foundation, either version {} of the License, or (at your option) "
           "any later version.")
    headers = {"GPL-3.0": gnu.format("General Public License", 3), "GPL-2.0": gnu.format("General Public License", 2),
               "AGPL-3.0": gnu.format("Affero General Public License", 3),
               "LGPL-2.1": gnu.format("Lesser General Public License", 2.1)}
    rows = [(name, f"Some words. {t} Some more.") for given in (whole, headers) for name, t in given.items()]
    for r in scan_licenses(spark.createDataFrame(rows, "name string, text string")).collect():
        assert [x.name for x in r.licenses] == [r.name]
    bsd = whole["BSD-3-Clause"].replace("copyright holder", "Example Institute")
    assert [x.name for x in scan_licenses(spark.createDataFrame([(1, bsd)], DOC)).first().licenses] == ["BSD-3-Clause"]


@pytest.mark.parametrize(("text", "name"), [
    ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("Licensed under CC-BY-NC-ND-4.0.", "CC-BY-NC-ND-4.0"),
    ("Licensed under CC BY-SA 3.0", "CC-BY-SA-3.0"), ("Licensed under CC BY-NC 7.0", None),
    ("This work is licensed under the GNU General Public License, version 9", None),
    ("Licensed under the Example License, Version 2.0", None)])
def test_words_that_tell_licences_apart_must_match(spark, text, name):
    got = scan_licenses(spark.createDataFrame([(1, text)], DOC)).first().licenses
    assert [x.name for x in got] == ([name] if name else [])


RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "org", "/a"), Rule("allow", "org", "/a/b/c")]


@pytest.mark.parametrize("most", [100, 1])
def test_longest_rule_wins_in_trie_and_join(spark, most):
    urls = {"http://Example.COM/en/1?x=/fr/": "example.com/en/", "https://a.www.example.com/en/": "www.example.com/en/",
            "http://example.com": None, "http://example.com/en": "com/", "http://notexample.com/en/1": "com/",
            "http://x.org/abc": "org/a", "http://x.org/a/b/cd#y": "org/a/b/c", "http://x.net/": None,
            "no scheme/en/": None, None: None, "": None}
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, host int")
    got = judge_urls(pages, RULES, max_trie_rules=most)
    assert {r.url: r.rule for r in got.collect()} == urls
    assert {r.url: r.verdict for r in got.collect()}["http://x.org/abc"] == "block"
    assert got.columns == ["url", "host", "path", "rule", "verdict"]
    assert judge_urls(pages.limit(0), RULES).count() == 0
