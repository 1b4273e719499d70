"""Learnt and packed results: accuracy, recall and round trips.  All rows are made up for the tests."""

import os
import random
import zlib

import numpy as np

from blotter.llm import packing, quality, quotations, url_rules, vector_links, wrappers

TEXT = "doc_id long, text string"


def test_quality_on_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = quality.document_quality(spark, medium_dir).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.quality for r in rows)
    assert len(rows) > 50 and right >= 0.95 * len(rows)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (3, "!" * 100_000)], TEXT)
    none = spark.createDataFrame([], "doc_id long, quality int")
    for labels in (none, spark.createDataFrame([(3, 1)], "doc_id long, quality int")):
        rows = quality.score_quality(docs, labels).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert quality.score_quality(docs.limit(0), none).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(2)
    texts = ["".join(pick.choice(["ab", "Z", "9", " ", "\n", "é", "中", "'ll", "<|endoftext|>"]) for _ in range(pick.choice([0, 5, 500, 9000]))) for _ in range(60)]
    rows = packing.pack_documents(spark.createDataFrame([*enumerate(texts), (99, None)], TEXT).coalesce(2)).collect()
    ids = {k: plain.encode(t, add_special_tokens=False).ids + [1] for k, t in enumerate(texts)} | {99: [1]}
    places = {}
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        places.setdefault(("document", r.doc_id), []).append((r.start, r.length))
        places.setdefault(("sequence", r.sequence_id), []).append((r.offset, r.length))
    for (kind, key), runs in places.items():
        at = 0
        for start, length in sorted(runs):
            assert start == at and length > 0
            at += length
        assert at == len(ids[key]) if kind == "document" else at <= 2048
    assert {k for kind, k in places if kind == "document"} == set(ids)
    partial = {r.sequence_id for r in rows} - {k for (kind, k), v in places.items() if kind == "sequence" and sum(n for _, n in v) in (64, 128, 256, 512, 1024, 2048)}
    assert len(partial) <= 2


def test_vector_links_equal_all_pairs(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(40, 16))
    x = np.repeat(centres, 12, axis=0) + pick.normal(size=(480, 16)) * np.tile(np.linspace(0, 0.5, 12), 40)[:, None]
    rows = [(k, [float(v) for v in x[k]], k % 2) for k in range(480)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, rows[0][1], None), (504, [1.0], 0), (505, [None] + [1.0] * 15, 0)]
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(480)[:, None] % 2 == np.arange(480) % 2) & ~np.eye(480, dtype=bool)
    found = sum(got[k].n_links for k in range(480))
    assert 0.9 * linked.sum() <= found <= linked.sum()
    assert all(got[k].n_links <= linked[k].sum() for k in range(480))
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(500, 506))


def test_vectors_of_every_length_are_linked(spark):
    pick = np.random.default_rng(6)
    rows = [(1000 * n + k, [float(v) for v in x], 0) for n, size, count in ((0, 8, 1000), (1, 5, 900), (2, 3, 2)) for k, x in enumerate(pick.normal(size=(count, size)))]
    copies = [(key + 10_000, [2 * v for v in x], label) for key, x, label in rows]
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows + copies, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == 2 * len(rows)
    assert all(got[key].n_links >= 1 and got[key].component_id == got[key + 10_000].component_id and not got[key + 10_000].kept for key, _, _ in rows)


def test_url_rules(spark):
    urls = ["http://A.Example.com/en/1", "https://www.example.com/en/?q", "x://example.com/e", "x://example.net/es/", "x://notnet/es/", "//example.com/en/", None, "x://net?/es/"]
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "verdict string, rule string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[k] for k in range(8)] == [("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"), ("net/es/", "block"),
                                          (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert url_rules.judge_urls(pages, rules.limit(0)).count() == 8


def test_page_texts(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a>Menu</a></nav><article><h1>A &amp; B</h1>{}'
            '<div class="ad">Buy</div><p>One <b>two</b><br>three<p>four&nbsp;</article><section id="comments"><p>Nice!</p></section><footer>F</footer></body></html>')
    plain = "<body><h2>Same on all</h2><div>Own {}</div></body>"
    rows = [(k, "http://a.b/c", page.format("<p>x</p>" * k)) for k in range(3)] + [(3 + k, "http://c.d/", plain.format(k)) for k in range(2)]
    rows += [(5, None, None), (6, "", ""), (7, "http://e.f", "<div>" * 5000 + "deep")]
    got = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "A & B\n\nx\n\nx\n\nOne two three\n\nfour" and got[0] == "A & B\n\nOne two three\n\nfour"
    assert (got[3], got[4], got[5], got[6]) == ("Own 0", "Own 1", "", "")


def page_texts(spark, rows):
    return {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_only_different_pages_tell_what_a_host_repeats(spark):
    page = "<body><h2>Heading</h2><p>Short.</p></body>"
    rows = [(0, "http://one.page/", page), (1, "http://two.copies/a", page), (2, "http://two.copies/b", page.replace("<h2>", "<nav>7</nav><h2>"))]
    long = "<h2>" + "On every page. " * 30 + "</h2><p>{}</p>"
    rows += [(3 + k, "http://long.notice/", long.format(k)) for k in range(2)]
    assert page_texts(spark, rows) == {0: "Heading\n\nShort.", 1: "Heading\n\nShort.", 2: "Heading\n\nShort.", 3: "0", 4: "1"}


def test_texts_repeated_in_every_article(spark):
    page = '<article><h1>Title {0}</h1><p>Own <b>bold</b> text {0}</p><div class="x7">Read our <i>terms</i>.</div></article>'
    rows = [(k, "http://many.pages/", page.format(k)) for k in range(6)] + [(6 + k, "http://few.pages/", page.format(k)) for k in range(2)]
    own = "Title {0}\n\nOwn bold text {0}"
    assert page_texts(spark, rows) == ({k: own.format(k) for k in range(6)} | {6 + k: own.format(k) + "\n\nRead our terms." for k in range(2)})


def test_deeply_nested_pages(spark):
    page = "<div>" * 3000 + "<nav>Menu</nav><article><p>Deep {}</p></article>" + "<i>" * 3000 + "</b>" * 3000
    rows = [(k, "http://deep.pages/", page.format(k)) for k in range(3)] + [(3, "http://deep.text/", "<div>" * 5000 + "deep")]
    assert page_texts(spark, rows) == {0: "Deep 0", 1: "Deep 1", 2: "Deep 2", 3: "deep"}


def test_neutral_pages_give_their_article(spark):
    page = ('<div class="q"><div class="a1"><span>Home</span> <span>All</span></div><div class="b"><div>Title {0}</div><div>First text {0}, long enough.</div>'
            '<div>Second text {0}, longer than that.</div></div><div class="k"><div class="r"><b>Ann {0}</b><div>Reply {0}</div></div>'
            '<div class="r"><b>Bob {0}</b><div>No {0}</div></div></div><div class="z">One firm</div></div>')
    rows = [(k, "http://neutral.pages/", page.format(k)) for k in range(5)]
    texts = {k: f"Title {k}\n\nFirst text {k}, long enough.\n\nSecond text {k}, longer than that." for k in range(5)}
    assert page_texts(spark, rows) == texts
    empty = wrappers.settle(wrappers.group_of(wrappers.parse(""), 0))
    assert "One firm" in wrappers.extract(wrappers.parse(rows[0][2]), empty)  # only the wrapper tells


def test_names_inside_articles_do_not_mislead(spark):
    page = ('<article><h2>Method</h2><p>Way {0}</p><section id="discussion"><p>Found {0}</p></section><h2 id="related-work">Older work</h2><p>Paper {0}</p>'
            '<p class="share-price">Price {0}</p><div class="share-buttons">Send {0}</div><h2>Share this</h2></article>')
    rows = [(k, "http://many.articles/", page.format(k)) for k in range(6)]
    text = "Method\n\nWay {0}\n\nFound {0}\n\nOlder work\n\nPaper {0}\n\nPrice {0}"
    assert page_texts(spark, rows) == {k: text.format(k) for k in range(6)}


def test_forms_and_headers_around_articles(spark):
    whole = '<form id="page{0}"><header>Site {0}</header><article><p>Text {0}, and more of it.</p><form><label>Name</label> Ask {0}</form></article><button>Go</button></form>'
    bare = '<header>Site</header><div class="header">Day {0}</div><h1>Title {0}</h1><p>Text {0}</p>'
    rows = [(k, "http://in.forms/", whole.format(k)) for k in range(3)] + [(3 + k, "http://no.article/", bare.format(k)) for k in range(2)]
    assert page_texts(spark, rows) == ({k: f"Text {k}, and more of it." for k in range(3)} | {3 + k: f"Title {k}\n\nText {k}" for k in range(2)})


def test_wrappers_stay_small_when_ids_differ(spark):
    page = "".join(f'<div id="n{{0}}x{k}" class="post-{{0}}{k}"><p>Text {{0}} {k}</p></div>' for k in range(20))
    united = None
    for n in range(40):
        parsed = wrappers.parse(page.format(n))
        group = wrappers.group_of(parsed, wrappers.page_hash(parsed))
        united = wrappers.merge(united, group) if united else group
    assert len(wrappers.to_json(united)) < 500


def test_quotation_threads(spark):
    rows = [(1, 0, "a", "First line.\nSecond line."), (1, 1, "b", "> first   line.\n\nAnswer one"), (1, 2, "a", "On Monday b wrote:\n> > First line.\n> Answer one\nAnswer two"),
            (1, 3, "b", "New topic"), (2, 0, "a", None), (None, 0, "a", "> x"), (1, 3, "b", "New topic")]
    got = {(r.conv_id, r.turn): r for r in quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(got) == 6
    assert [(got[1, k].thread, got[1, k].depth, got[1, k].reply_to) for k in range(4)] == [(0, 0, None), (0, 1, 0), (0, 2, 1), (3, 0, None)]
    assert (got[1, 1].text, got[1, 2].text, got[1, 2].quote_levels) == ("Answer one", "Answer two", 2)


def test_replies_equal_a_plain_search(spark):
    """Turns repeat and quote each other's lines at random; all are made up for the test."""
    pick, rows, want = random.Random(8), [], {}
    lines = ["a", "bb", "ccc", "dddd", "eeeeee", "a long line that comes back"]
    for conv in range(40):
        turns = []
        for turn in range(12):
            own, quoted = pick.sample(lines, pick.randrange(4)), pick.sample(lines, pick.randrange(4))
            rows.append((conv, turn, "a", "\n".join([f"> {x}" for x in quoted] + own)))
            scores = [(sum(len(x) + 2 for x in quoted if x in old), k) for k, old in enumerate(turns)]
            size, source = max(scores, default=(0, None))
            want[conv, turn] = source if size else None
            turns.append(own)
    repeated = ["A line of some length.", "x", "y", "A line of some length.", "> A line of some length.\nYes"]
    rows += [(99, turn, "a", text) for turn, text in enumerate(repeated)]
    want |= {(99, turn): 3 if turn == 4 else None for turn in range(5)}
    got = quotations.link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in got} == want
