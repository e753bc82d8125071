import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from mcqspark.llm import decontaminate, quality, url_filter
from tests.llm.conftest import sentence

RULES = "host string, path string, verdict string"


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/ok/", "allow"), ("c.org", "/x", "block")], RULES)
    pages = spark.createDataFrame([
        (1, "http://a.net/ok/1", None), (2, "HTTPS://B.A.NET/no?q#f", ""), (3, "http://net", ""),
        (4, "http://d.com/p/?utm_source=q#top", '<link href="http://b.a.net/no?q" rel="canonical">'),
        (5, "https://d.com/p", "<p>"), (6, "http://e.com/1", '<META http-equiv=refresh content="0;url=/2">'),
        (7, "http://e.com/2", '<link rel=canonical href=http://c.org/xyz>'), (8, "http://c.org/xyz", ""),
        (9, "http://f.com/", '<link rel=canonical href=http://a.net/ok/1>'), (10, None, None), (11, "mailto:x", ""),
        (12, "http://xa.net", ""), (1, "http://a.net/ok/1", None),
        (13, "http://f.com", '<link rel=canonical href=http://c.org/xq>'), (14, "http://c.org/xq", ""),
    ], "page_id int, url string, html string").selectExpr("*", "1 AS host", "2 AS node", "3 AS own")
    rows = url_filter.judge_urls(pages, rules, url_filter.html_links(pages)).collect()
    assert len(rows) == 15
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got[1] == ("a.net", "/ok/1", "a.net/ok/", "allow")
    assert got[2] == ("b.a.net", "/no", "net/", "block")
    assert got[3] == ("net", "", None, "allow")
    assert got[4][2:] == got[5][2:] == got[6][2:] == got[7][2:] == (None, "block")
    assert got[9][2:] == got[13][2:] == (None, "allow")  # of an allowed and a blocked alias, the allowed one counts
    assert got[14][2:] == ("c.org/x", "block")
    assert got[10] == got[11] == ("", "", None, "allow")
    assert url_filter.judge_urls(pages.limit(0), rules, url_filter.html_links(pages.limit(0))).count() == 0


def test_a_block_reaches_aliases_by_every_kind_of_link(spark):
    page = "https://a.com/dir/page?x#y"
    links = {  # made-up links on that page, and where they lead
        '<link rel="canonical" href="z.html">': "https://a.com/dir/z.html",
        '<link rel=canonical href=//b.com/z>': "https://b.com/z",
        "<link href='../up/./q.html?n=1&amp;m=2' rel='canonical'>": "https://a.com/up/q.html?n=1&m=2",
        '<link rel="canonical" href="?id=7">': "https://a.com/dir/page?id=7",
        '<link rel="canonical" href="/../root">': "https://a.com/root",
        '<link rel="canonical" href="HTTP://C.com&#47;Q">': "HTTP://C.com/Q",
        '<link rel="canonical" href="mailto:x@y">': None, '<link rel="canonical" href="#top">': None, '<link rel="canonical">': None,
        """<meta http-equiv="refresh" content="0; URL='next one.html'">""": "https://a.com/dir/next one.html",
        '<meta http-equiv="refresh" content="5">': None,
    }
    pages = spark.createDataFrame([(k, page, html) for k, html in enumerate([*links, "".join(links), None])],
                                  "page_id int, url string, html string")
    targets = [r.target for r in url_filter.html_links(pages).collect()]
    wanted = [target for target in links.values() if target]
    assert sorted(targets) == sorted(wanted * 2)
    assert url_filter.html_links(pages.withColumn("url", F.lit("no address"))).select("target").collect() == [("HTTP://C.com/Q",)] * 2
    rules = spark.createDataFrame([("bad.org", "/", "block")], RULES)
    sites = [(0, "http://bad.org/x", "")]
    for k, (html, target) in enumerate(links.items(), 1):  # each on a host of its own
        own = f"//a{k}.com/"
        sites.append((k, page.replace("//a.com/", own), html))
        sites += [(k, target.replace("//a.com/", own), "<link rel=canonical href=//bad.org/x>")] if target else []
    sites = spark.createDataFrame(sites, pages.schema)
    verdicts = url_filter.judge_urls(sites, rules, url_filter.html_links(sites)).collect()
    assert {r.page_id for r in verdicts if r.verdict == "allow"} == {k for k, t in enumerate(links.values(), 1) if not t}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    inside = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines, seen = text.split("\n"), set()
    twice = sum(line in seen or seen.add(line) or False for line in lines if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), twice, len(inside))


def test_quality_counts_and_verdicts(spark, documents, no_documents):
    labels = spark.createDataFrame([(k, 1, 0) for k in range(20)] * 2 + [(None, 1, 0), (23, None, None)],
                                   "doc_id long, quality int, toxic int")
    rated = quality.rate_quality(documents, labels, min_words=20)
    assert "lang" in rated.columns and rated.columns.count("kept") == 1
    rows = rated.collect()
    assert len(rows) == documents.count()
    assert all(tuple(r[c] for c in quality.COUNTS) == plain_counts(r.text or "") for r in rows)
    assert all(r.kept for r in rows if r.doc_id is not None and r.doc_id < 20)
    assert not any(r.kept for r in rows if r.doc_id in (20, 21, 22, 28))
    assert quality.rate_quality(no_documents, labels).count() == 0
    untrusted = quality.rate_quality(documents, labels.limit(0)).select(*quality.RATIOS).distinct().collect()
    assert [tuple(r) for r in untrusted] == [(0.0, 0.0)]


def test_texts_unlike_trusted_ones_score_low(spark):
    words = sentence(1, 150).split()  # made up: half of the documents have symbols behind each word
    texts = [" ".join(random.Random(k).choices(words, k=80)) for k in range(120)]
    docs = [(k, t) for k, t in enumerate(texts[:60])] + [(100 + k, t.replace(" ", "*** ")) for k, t in enumerate(texts[60:])]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int")
    rows = quality.rate_quality(spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()
    assert all(r.kept == (r.doc_id < 100) for r in rows)


def test_an_insult_in_a_fluent_text_is_enough(spark):
    words = sentence(2, 300).split()  # made up: the last word stands for an insult
    texts = [" ".join(random.Random(k).choices(words, k=80)) for k in range(400)]
    docs = spark.createDataFrame([(k, t + (" Yob " if k % 4 == 3 else " ") + t[:40]) for k, t in enumerate(texts)],
                                 "doc_id long, text string")
    # Two thirds of the clean texts are trusted, so the others and all with the insult are new to the rule.
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 3)) for k in range(400) if k % 4 != 1], "doc_id long, quality int, toxic int")
    rows = quality.rate_quality(docs, labels).collect()
    assert all(r.kept == (r.doc_id % 4 != 3) for r in rows)
    assert all(r.ratio > -0.25 and (r.word_ratio < -1.5) == (not r.kept) for r in rows)


def edit_distance(passage, text):
    """Of ``passage`` to the closest stretch of ``text``."""
    costs = [0] * (len(text) + 1)
    for k, wanted in enumerate(passage, 1):
        row = [k]
        for j, found in enumerate(text, 1):
            row.append(min(costs[j - 1] + (wanted != found), costs[j] + 1, row[-1] + 1))
        costs = row
    return min(costs)


def plain(text):
    return "".join(map(chr, decontaminate.letters(pa.array([text]))[0]))


def closest(item, text):
    """The fewest edits of a passage of ``item`` in ``text``, or None if all have too many."""
    item, text = plain(item), plain(text)
    if len(item) < decontaminate.SHORT:
        found = f" {item} " in f" {text} " if len(item) >= decontaminate.Q else item == text
        return 0 if item and found else None
    size = min(len(item), decontaminate.WINDOW)
    starts = {*range(0, len(item) - size, decontaminate.STRIDE), len(item) - size}
    edits = min(edit_distance(item[k:k + size], text) for k in starts)
    return edits if edits <= int(min(size * decontaminate.EDITS / 100, size // decontaminate.Q - 1)) else None


def search(items, texts):
    table = pa.table({"item_id": list(range(len(items))), "text": pa.array(items, pa.string())})
    return decontaminate.PassageIndex(*decontaminate.passages(table)).search(*decontaminate.letters(pa.array(texts)))


def test_passages_are_found_within_their_edit_budget():
    items = [sentence(70, 18), sentence(71, 60), sentence(72, 4)[:30], "x = 1", "", None, "0 1 " * 30]
    rng, texts = random.Random(3), [None, "x=1", "let x = 1"]
    for trial in range(40):
        chars = list(items[trial % 3][:200])
        for _ in range(rng.randrange(8)):
            chars[rng.randrange(len(chars))] = rng.choice(["", "q", "qq"])
        texts.append(sentence(trial, 20) + " " + "".join(chars) + rng.choice([" ", "s "]) + sentence(trial + 1, 20))
    texts.append("0 1 1 0 1 " * 40)
    wanted = {(t, k): edits for t, text in enumerate(texts) for k, item in enumerate(items)
              if text and item and (edits := closest(item, text)) is not None}
    assert len(wanted) > 20 and search(items, texts) == wanted


def test_every_copied_run_of_a_stated_length_is_found():
    item = plain(sentence(80, 100))
    run = decontaminate.WINDOW + decontaminate.STRIDE - 1
    texts = [f"{sentence(k, 9)} {item[k:k + run]} {sentence(k + 1, 9)}" for k in range(0, len(item) - run, 7)]
    assert {t for t, _ in search([item], texts)} == set(range(len(texts)))


def test_number_grids_are_searched_in_bounded_runs(monkeypatch):
    rng = random.Random(5)  # made up: each q-gram of a grid occurs all over the text
    item, text = (" ".join(rng.choices("01", k=k)) for k in (120, 3000))
    texts = [text, f"{text} {item[40:140]} {text}", "0 " * 2000]
    items = [item, "0 " * 60]
    whole = search(items, texts)
    monkeypatch.setattr(decontaminate, "HELD", 5000)
    monkeypatch.setattr(decontaminate, "ALIGNED", 64)
    assert search(items, texts) == whole
    assert whole[1, 0] == whole[2, 1] == 0


def test_marking_keeps_all_rows(spark, documents, no_documents):
    leaked = sentence(3, 60)
    items = spark.createDataFrame([("a", leaked[:150]), ("b", None), ("b", ""), (None, leaked[150:290]), ("c", "x" * 500)],
                                  "item_id string, text string")
    marked = decontaminate.mark_benchmark_passages(documents, items)
    assert sorted(marked.columns) == sorted(documents.columns)
    rows = marked.collect()
    assert len(rows) == documents.count()
    assert {r.doc_id for r in rows if r.leaked} == {3, None}
    assert {(x.item_id, x.edits) for r in rows for x in r.leaked} == {("a", 0), (None, 0)}
    assert decontaminate.mark_benchmark_passages(no_documents, items).count() == 0
    assert not any(r.leaked for r in decontaminate.mark_benchmark_passages(documents, items.limit(0)).collect())


def test_a_large_benchmark_takes_several_passes(spark, documents, monkeypatch):
    items = spark.createDataFrame([(k, sentence(k, 60)) for k in range(12)], "item_id int, text string")
    whole = decontaminate.mark_benchmark_passages(documents, items).select("doc_id", F.array_sort("leaked")).collect()
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 2000)
    parted = decontaminate.mark_benchmark_passages(documents, items).select("doc_id", F.array_sort("leaked")).collect()
    assert sorted(map(repr, parted)) == sorted(map(repr, whole)) and any(leaked for _, leaked in whole)
