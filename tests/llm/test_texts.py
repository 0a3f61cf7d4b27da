"""Fingerprints, pseudonyms, languages, quality, addresses, pages and secrets.

All texts, personal values and credentials are made up for the tests.
"""

import base64
import bz2
import bz2
import gzip
import hashlib
import random
import re
import textwrap
import time
import urllib.parse
import zlib

import pytest
from pyspark.sql import functions as F

from floodline.llm.fingerprints import edited_copies, fingerprints, likeness
from floodline.llm.language import identify_languages, keep_known_languages, learn_languages
from floodline.llm.page_text import extract_text, main_text
from floodline.llm.pseudonyms import permute_text, pseudonymize, pseudonymize_text
from floodline.llm.quality import learn_quality, score_quality
from floodline.llm.secret_scan import find_secrets, scan
from floodline.llm.url_rules import judge_urls


def test_fingerprints_add_up(spark):
    one, two = "a b c d e f\n\ng h i j", "k l m n o p"
    rows = spark.createDataFrame([(1, one), (2, two), (3, f"{two}\n{one}"), (4, f"{one}\n{two}"), (5, ""), (6, None)],
                                 "k int, text string")
    prints = {r["k"]: r["fingerprint"] for r in fingerprints(rows, ["k"]).collect()}
    assert [a + b for a, b in zip(prints[1], prints[2])] == prints[3] == prints[4]
    assert prints[5] == prints[6] and set(prints[5]) == {0} and prints[1] != prints[2]
    near = fingerprints(rows, ["k"]).where("k in (3, 5)").groupBy().pivot("k", [3, 5]).agg(F.first("fingerprint"))
    assert near.select(likeness(F.col("3"), F.col("3")), likeness(F.col("3"), F.col("5"))).first()[:] == (1.0, 0.0)


def test_likeness_survives_an_inserted_word(spark):
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(words), " ".join([*words[:5], "new", *words[5:]]), " ".join(words[::-1])]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    near = fingerprints(rows, ["k"]).groupBy().pivot("k", [0, 1, 2]).agg(F.first("fingerprint"))
    edited, other = near.select(likeness(F.col("0"), F.col("1")), likeness(F.col("0"), F.col("2"))).first()
    assert edited > 0.9 and other < 0.5
    pieces = fingerprints(spark.createDataFrame([(0, "a b c d e f\n g h \n\ni j k l")], "k int, text string"), ["k"])
    assert pieces.first()["fingerprint"][0] == 5


def test_edited_copies_take_the_next_documents_start(spark):
    texts = {5: "abcdefg", 9: "12", -3: "ÄÖÜßéè", 20: None, 7: "", 8: "same" * 9}
    got = edited_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    order = sorted(texts)
    for r in got:
        own, after = texts[r["id"]] or "", texts[order[(order.index(r["id"]) + 1) % len(order)]] or ""
        half = len(own) // 2
        assert r["edited"] == own[:len(own) - half] + after[:half]
    assert len(got) == len(texts)


def test_pseudonyms_keep_format_and_links(spark):
    text = ("card 4845168114407329, +1 (499) 555-6503; 2020-02-29 but 2020-02-30, "
            "10.0.0.1 but 999.1.1.1, ann.92@mail.example.com, 4845168114407328")
    rows = spark.createDataFrame([(1, text), (2, "4845168114407329"), (3, None), (4, "nothing")], "doc_id int, text string")
    got = {r["doc_id"]: r["text"] for r in pseudonymize(rows, "key").collect()}
    card = got[2]
    assert card != "4845168114407329" and card.isdigit() and len(card) == 16 and card in got[1]
    assert sum(int(c) if k % 2 == 0 else sum(divmod(int(c) * 2, 10)) for k, c in enumerate(reversed(card))) % 10 == 0
    for gone in ("4845168114407329", "555-6503", "2020-02-29", "10.0.0.1", "ann.92@"):
        assert gone not in got[1]
    for kept in ("+1 (", "2020-02-30", "999.1.1.1", "@mail.example.com", "4845168114407328"):
        assert kept in got[1]
    assert got[3] is None and got[4] == "nothing"
    numbers = spark.range(1000).select(F.format_string("%03d", "id").alias("n"))
    assert numbers.select(permute_text(F.col("n"), "key", "any")).distinct().count() == 1000
    days = spark.range(2000).select(F.date_add(F.lit("1999-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("n"))
    assert days.select(pseudonymize_text(F.col("n"), "key")).distinct().count() == 2000


def test_pseudonyms_beside_other_numbers(spark):
    card, phone = "4111 1111 1111 1111", "743-555-3824"
    alone = [card, phone, "4111111111111111", "378282246310005", "2024-01-02", "743 555 3824", "030 1234567"]
    texts = ["{0} 12/27", "{2} 123", "123 {0}", "{3} 1234 12/27", "{0} {0}", "{2} {3}", "{0} {1}", "{1} {0}", "{1} {1}",
             "{4} {0}", "{0} {4}", "{4} {4}", "{5} {5}", "123 456 {0}", "call {1}, {6}.", "12-{2}", "{0} 5th", "1 2 3 4 5 6 7 8 9 0 1 2 3 {4}"]
    rows = [(k, t) for k, t in enumerate([*alone, *(t.format(*alone) for t in texts), "1 " * 20_000])]
    got = [r["text"] for r in pseudonymize(spark.createDataFrame(rows, "doc_id int, text string"), "key").orderBy("doc_id").collect()]
    assert all(a != b and len(a) == len(b) for a, b in zip(alone, got))
    assert got[len(alone):-1] == [t.format(*got) for t in texts]


def test_pseudonyms_of_other_forms_and_a_hidden_key(spark, capsys):
    # made-up values
    values = ["123-45-6789", "12/31/1980", "3/4/1980", "2024-01-02", "7435553824", "31.12.1980", "jürgen.groß@mail.example"]
    text = "; ".join(values) + "; 2024-01-02T10:00:00Z; 000-12-3456; 13/13/1980"
    changed = pseudonymize(spark.createDataFrame([(1, text)], "doc_id int, text string"), "a hidden key")
    got = changed.first()["text"].split("; ")
    assert not set(got[:7]) & set(values)
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", got[0]) and 1 <= int(got[1][:2]) <= 12 < int(got[1][3:5])
    assert got[7] == got[3] + "T10:00:00Z" and got[8:] == ["000-12-3456", "13/13/1980"]
    changed.explain(True)
    assert "a hidden key" not in capsys.readouterr().out
    late = spark.range(1500).select(F.date_add(F.lit("1999-01-01").cast("date"), F.col("id").cast("int")).alias("d")).where("day(d) > 12")
    assert late.select(pseudonymize_text(F.date_format("d", "MM/dd/yyyy"), "key")).distinct().count() == late.count()


@pytest.fixture(scope="module")
def two_languages(spark):
    rng = random.Random(1)
    parts = {"aa": ["lo", "mi", "ta", "su"], "bb": ["krz", "ołt", "esch", "ung"]}
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for k, lang in enumerate(["aa", "bb"] * 40)]
    return spark.createDataFrame(rows, "doc_id int, text string, lang string")


def test_languages_on_held_out_and_odd_texts(spark, two_languages):
    model = learn_languages(two_languages.where("doc_id % 5 > 0"))
    held = identify_languages(two_languages.where("doc_id % 5 = 0"), model, keep=("doc_id", "lang")).collect()
    assert all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in held)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- !"), (4, "LOMI " * 100_000)], "doc_id int, text string")
    assert [r["lang_pred"] for r in identify_languages(odd, model).orderBy("doc_id").collect()] == ["und"] * 3 + ["aa"]
    untaught = learn_languages(two_languages.where("false"))
    assert {r["lang_pred"] for r in identify_languages(odd, untaught).collect()} == {"und"}
    mixed = two_languages.unionByName(odd.where("doc_id < 4").withColumn("lang", F.lit(None).cast("string")))
    assert keep_known_languages(mixed.withColumn("score", F.lit("own"))).count() == 80


def test_quality_learns_from_document_labels(spark):
    rng = random.Random(2)
    clean = lambda: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(12)) + "."
    rows = [(k, "\n".join([clean(), ("X!! " * 12 if k % 2 else clean()), clean()]), 1 - k % 2) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    docs = table.drop("quality").union(spark.createDataFrame([(-1, None), (-2, "")], "doc_id int, text string"))
    network = learn_quality(docs.where("doc_id % 3 > 0"), table.drop("text"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, network).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] > 0.5) == (label == 1) for k, _, label in rows if k % 3 == 0)
    blank = learn_quality(docs, table.drop("text").limit(0))
    assert {r["score"] for r in score_quality(docs, blank).collect()} == {0.5}


def test_longest_rule_wins(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("b-c.com", "", "block")]
    urls = ["http://example.com/en/1", "https://WWW.example.com/en/?q", "http://x.www.example.com/en/", "http://example.com",
            "http://notexample.com/en/", "http://b-c.com/", "http://b.com/x://example.com/en/", None, "no address", "x://", "a://com/y#z"]
    want = ["example.com/en/", "www.example.com/en/", "www.example.com/en/", None, "com/", "b-c.com", "com/", None, None, None, "com/"]
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id int, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = judge_urls(pages, table).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == [w for w in want for _ in range(2)]
    assert {r["verdict"] for r in judge_urls(pages, table.limit(0), default="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), table).count() == 0


def test_main_text_leaves_the_site_out():
    page = """<html><head><title>t</title><script>var a="</p><p>no";</script></head><body><nav><a>Menu</a></nav>
      <article><h1>Head &amp; line</h1><p><b>First<br>part <i>he</i>re<p>Second&nbsp;one<div class="share">Share</div>
      <section id="comments"><article>Reply</article></section></article><footer>&copy; x</footer>"""
    assert main_text(page) == "Head & line\nFirst part here\nSecond one"
    assert main_text("") == "" and main_text("plain < text") == "plain < text"


def test_recurring_subtrees_are_deleted_where_no_part_is_main(spark):
    page = "<body><div><p>Our site</p></div><div><p>Text {0}</p><p>more {0}</p></div></body>"
    rows = [(k, "http://a.example/x", page.format(k)) for k in range(20)] + [(90, None, None), (91, "http://b.example/", page.format(1))]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[3] == "Text 3\nmore 3" and got[90] == "" and got[91] == "Our site\nText 1\nmore 1" and len(got) == 22


def test_only_whole_names_mark_parts_of_the_site():
    page = """<html><body class="home has-sidebar"><div id=sidebar-left>no</div><article class="share-count">
        <h2 id="related-work">Related work</h2><p>Text</p><div class="post-share">no</div></article></body></html>"""
    assert main_text(page) == "Related work\nText"
    assert main_text("<body class='sidebar'>only <b>this</b> and 1 < 2") == "only this and 1 < 2"


def test_recurring_containers_go_from_main_parts_but_articles_stay(spark):
    page = "<main><div><p>Read our terms</p></div><p>A long text of page {0} that is its own.</p><p>Often said.</p></main>"
    copied = "<article><h1>News</h1><div><p>The same long article on many pages.</p></div></article>"
    rows = [(k, "http://a.example/x", page.format(k)) for k in range(20)] + [(k, "http://a.example/y", copied) for k in range(20, 40)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {k: f"A long text of page {k} that is its own.\nOften said." if k < 20 else
                   "News\nThe same long article on many pages." for k in range(40)}


@pytest.mark.parametrize("part", ["<b>", "<div>", "<p><b>", "<a ", "</b><b>", "<div><i>x", "<a href='"])
def test_broken_pages_take_time_in_proportion(part):
    page = "<p>start</p>" + part * (1_000_000 // len(part))
    start = time.process_time()
    assert main_text(page, frozenset([1])).startswith("start")
    assert time.process_time() - start < 15


def test_secrets_in_encoded_layers(spark):
    secret = 'token = "abcdefghij0123456789"'
    once = base64.b64encode(secret.encode()).decode()
    packed = base64.b64encode(zlib.compress(once.encode())).decode()
    for hidden, depth in ((once, 1), (packed, 2), (urllib.parse.quote(secret, safe=""), 1),
                          ("".join(f"\\u{ord(c):04x}" for c in secret), 1)):
        [(start, end, kind, found)] = scan(f"é {hidden} z")
        assert (kind, found, start) == ("assign", depth, 2) and len(hidden) - 6 <= end - start <= len(hidden)
    assert scan("password = token: longvalue12345") == []  # the first assignment takes the word after it
    assert scan("AKIA" + "A" * 14 + " deadbeefdeadbeef") == [(0, 18, "access", 0), (19, 35, "hex", 0)]
    rows = spark.createDataFrame([(1, None), (1, ""), (2, hashlib.md5(b"x").hexdigest())], "doc_id int, text string")
    assert sorted(len(r["spans"]) for r in find_secrets(rows).collect()) == [0, 0, 1]


def test_secrets_across_words_lines_and_compressions():
    assert scan("{\\u0022password\\u0022: \\u0022abcdefghijkl\\u0022} %41") == [(7, 41, "assign", 1)]
    secret = "password=abcdefghijklmnopqrstuvwxyz"
    for before in range(90):
        text = "." * before + " " + secret + " and some more words after it, to fill a further line or two of the code"
        for width, gap in ((76, "\n"), (64, "\r\n  ")):
            code = gap.join(textwrap.wrap(base64.b64encode(text.encode()).decode(), width))
            for around in ("{}", "data: {}\nEnd", "Words\n{}\n\nmore words"):
                whole = around.format(code)
                [(start, end, kind, depth)] = scan(whole)
                assert (kind, depth) == ("assign", 1)
                found = "".join(whole[start:end].split())
                assert found in "".join(code.split()) and abs(len(found) - len(secret) * 4 / 3) < 3
    noise = random.Random(3).randbytes(300).hex(" ")
    for data in (gzip.compress(gzip.compress(f"{noise} {secret}".encode())), zlib.compress(bz2.compress(gzip.compress(secret.encode())))):
        code = base64.encodebytes(data).decode()
        assert scan(f"{code}End") == [(0, len(code) - 1, "assign", 1)]
    assert scan(base64.b64encode(f"x {secret}".encode()).decode())[0][2:] == ("assign", 1)
    separate = [base64.b64encode(f"{k} {secret}{'.' * k}".encode()).decode() for k in (5, 1, 9)]
    assert len(scan("\n".join(separate))) == 3
    hashes = "\n".join(hashlib.sha256(bytes([k % 251, k // 251])).hexdigest() for k in range(20_000))
    assert len(scan(hashes)) == 20_000


def test_credentials_in_very_long_and_wide_layers():
    """The credentials are made up for the test."""
    line = "password=abcdefghijkl1\n"
    long = gzip.compress(b"some words to read\n" * 3_700_000 + line.encode())
    for data in (long, gzip.compress(long), bz2.compress(line.encode() * 2), line.encode("utf-16"), line.encode("utf-16-le")):
        text = "See " + base64.b64encode(data).decode() + " there"
        assert any(kind == "assign" and depth == 1 for *_, kind, depth in scan(text)), data[:4]


def test_very_long_texts_without_common_words_are_unlike(spark):
    # Rows with one key are parts of one text: 4.6 million words each.
    words = "concat_ws(' ', transform(sequence(1, 2000), i -> concat(if(id % 2 = 0, 'a', 'b'), id, '-', i)))"
    texts = spark.range(4600).selectExpr("id % 2 AS id", f"{words} AS text")
    one, other = (F.max(F.when(F.col("id") == i, F.col("fingerprint"))) for i in (0, 1))
    assert fingerprints(texts, ["id"]).agg(one.alias("a"), other.alias("b")).select(likeness(F.col("a"), F.col("b"))).first()[0] < 0.5
