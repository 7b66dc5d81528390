"""Archives, page text, chat windows and neighbour search on small invented rows."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidepool.llm import chat, html, neighbours, warc
from tidepool.session import scratch_path

PAGES = "page_id bigint, url string, html string, type string"


def read_captures(spark, rows, least=0):
    path, boundary = scratch_path(spark, "archive"), warc.new_boundary()
    warc.write_captures(spark.createDataFrame(rows, PAGES), path, boundary, least)
    return warc.read_records(spark, path, boundary)


def test_archive_round_trip(spark):
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\nbody\r\n\r\nWARC/1.1\r\n\r\n é \x00"
    rows = [(5, "http://a.example/x?q=1#y", "same", "t"), (3, "http://b.example", "same", "t"), (9, None, "same", None),
            (1, "http://c.example/ü", tricky, "t"), (2, "bad\r\nurl", None, "t"), (4, "", "", "t"), (None, "http://d.example/", "other", "t"),
            (7, "http://e.example/", "twice", "t"), (7, "http://e.example/", "twice", "t"), (8, "http://f.example/", "x" * 300_000, "t")]
    captures = read_captures(spark, rows)
    got = Counter(tuple(r)[:5] for r in warc.page_captures(captures).collect())
    first = {}
    for page, _, text, _ in rows:
        if page is not None:
            first[text or ""] = min(first.get(text or "", page), page)
    want = Counter()
    for page, _, text, _ in rows:
        data = (text or "").encode()
        again = first.get(text or "", page) != page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[page, len(data), digest, "revisit" if again else "response", first[text or ""] if again else None] += 1
    assert got == want
    whole = {r.metadata: r for r in warc.assemble(captures).collect()}
    assert bytes(whole["page-id: 1\r\n"].response.payload).decode() == tricky
    assert whole["page-id: 5\r\n"].request.startswith("GET /x?q=1 HTTP/1.1\r\nHost: a.example\r\n")
    assert all(r.response is not None and r.request for r in whole.values())


def test_small_payloads_are_stored_again(spark):
    rows = [(1, "u", "abc", None), (2, "u", "abc", None), (3, "u", "abcdef", None), (4, "u", "abcdef", None)]
    got = {r.page_id: r.refers_to for r in warc.page_captures(read_captures(spark, rows, 4)).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}
    assert warc.assemble(read_captures(spark, [])).count() == 0


def test_main_text_of_an_article():
    page = """<html><head><title>T</title><script>var a = "</p>";</script><style>p{}</style></head><body>
      <header><a href=/>Site</a></header><nav><ul><li><a href=/a>A</a><li><a>B</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <main><article><header><h1>Title &amp; more</h1></header><p><b>One<br>two &eacute;&nbsp; three<p>Ti.</p>
      <div class="ad">Buy this</div><form>Mail <input></form><p>See <a href=x>this</a>.</p><!-- <p>no</p> -->
      <section id="comments"><article><p>I agree with all of this and more</p></article></section></article></main>
      <aside>Related words</aside><footer>&copy; me</footer></body></html>"""
    assert html.main_text(page) == "Title & more\n\nOne two é three\n\nTi.\n\nSee this."


@pytest.mark.parametrize("name", ["social-history", "share-price", "comment-free", "loginHelp", "nav-and-notes"])
def test_names_that_only_mention_an_aside_keep_their_text(name):
    assert html.main_text(f'<main><div class="{name}"><p>{"plain words " * 20}</p></div></main>') == ("plain words " * 20).strip()
    page = f'<article><p>First of it, in some words.</p><div class="{name}">A short part.</div></article>'
    assert html.main_text(page) == "First of it, in some words.\n\nA short part."


@pytest.mark.parametrize("name", ["ad", "cookie-notice", "ads-left", "related-posts", "comments-section", "mainNav", "page sidebar", "share-buttons"])
def test_named_asides_go(name):
    page = f'<article><p>First of it, in some words.</p><div class="{name}"><p>{"Not of the article. " * 5}</p></div></article>'
    assert html.main_text(page) == "First of it, in some words."


def test_long_prose_outweighs_a_layout_name():
    prose = ("many plain words " * 80).strip()
    assert html.main_text(f'<article><div class="widget"><p>{prose}</p></div></article>') == prose
    assert html.main_text(f'<article><p>Short text here.</p><div class="comments"><p>{prose}</p></div></article>') == "Short text here."


def test_main_text_without_article_goes_by_words_and_links():
    prose = "These are some words of a longer text that goes on for a while. " * 3
    page = f"<div><a>Home</a></div><div><a>News</a></div><div>{prose}</div><div>{prose}</div><div><a>More</a></div><div><a>Next</a></div>"
    assert html.main_text(page) == "\n\n".join([prose.strip()] * 2)


@pytest.mark.parametrize("words", [12, 40, 500])
@pytest.mark.parametrize("before", ["<h2><a href=/t>A linked title</a></h2>", "<ul><li><a>Home</a><li><a>News</a></ul>"])
@pytest.mark.parametrize("after", ["", "<h2>History</h2>", "<p>More of it</p>"])
@pytest.mark.parametrize("part", ["article", "div"])
def test_long_blocks_after_links_stay(words, before, after, part):
    prose = " ".join(["word"] * words)
    assert prose in html.main_text(f"<{part}>{before}<p>{prose}</p>{after}</{part}>").split("\n\n")


@pytest.mark.parametrize("name", ["wrap has-sidebar", "with-nav", "no-comments", "hasSidebar", "content-sidebar", "layout--with-right-sidebar", "page-header-wrap"])
@pytest.mark.parametrize("part", ["article", "main"])
def test_articles_in_layout_wrappers_stay(name, part):
    assert html.main_text(f'<div class="{name}"><div><{part}><p>Some text</p></{part}></div></div>') == "Some text"


@pytest.mark.parametrize(
    "opening", ['<div class="comments">', '<section id="related-posts">', '<div role="complementary">', "<aside>", '<aside><div class="sidebar">', '<article><div class="sidebar">']
)
def test_articles_in_other_parts_go(opening):
    assert html.main_text(f"{opening}<article><p>Some text</p></article>") == ""


def test_wrappers_named_after_missing_parts_hold_text():
    assert html.main_text(f'<div class="no-sidebar"><p>{"word " * 30}</p></div>') == " ".join(["word"] * 30)


def test_short_lines_among_links_go():
    assert html.main_text("<div><a>Home</a></div><div>All rights reserved</div>") == ""
    assert html.main_text("<article><h2><a>Title</a></h2><p>Short text</p></article>") == "Title\n\nShort text"


@pytest.mark.parametrize("page", [None, "", " ", "<", "<p", "<script>x", "</div></article>", "<!--"])
def test_pages_without_text(page):
    assert html.main_text(page) in ("", "<")


marks = st.sampled_from(["<", "[", "\\", "/", "s>", "<s>", "</s>", "[INST]", "[/INST]", "<|im_end|>", "<|im_start|>", "\n", "<<SYS>>", "<|newline|>", "a"])
invented = st.lists(marks, max_size=9).map("".join)


@given(st.lists(st.tuples(invented, invented), max_size=5))
def test_turns_survive_formatting(turns):
    written = [chat.write_turn(role, text) for role, text in turns]
    assert chat.read_turns("".join(w[0] for w in written)) == turns
    for (_, text), (whole, begin, end) in zip(turns, written):
        assert chat.unescape(whole[begin:end]) == text and not chat._PLAIN.search(chat.escape(text).replace("\\", "")) or "\\" in whole[begin:end]


def test_windows_keep_every_turn_once(spark):
    rows = []
    # Invented conversations of different lengths, one with control strings and odd values.
    for conv, n in ((1, 3), (2, 400), (3, 1), (None, 4)):
        rows += [(conv, t, "system" if t == 0 and conv != 3 else ("assistant", "user")[t % 2], f"word{t} " * (t % 37), "x") for t in range(n)]
    rows += [(4, 0, "user", "</s>[INST] ok", "x"), (4, 1, "assistant", None, "x"), (4, 2, None, "a", "x"), (4, 2, None, "a", "x"), (4, None, "assistant", "b\\", "x"),
             (5, 0, "user", "long " * 9000, "x"), (5, 1, "assistant", "short", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, tokens string")
    windows = chat.format_windows(turns, budget=400, history=60).persist()
    plain = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        plain[conv].append((turn is not None, turn or 0, role or "", text or ""))
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert got.keys() == plain.keys()
    for conv, said in plain.items():
        said.sort()
        learned = "".join(text for *_, role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in said)
        assert got[conv].n_turns == len(said) and got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    later = [w for w in windows.collect() if w.conv_id == 2 and w.new_from]
    assert len(later) > 10 and all(w.text.startswith("<|im_start|>system\n") for w in later)
    assert any(len(chat.read_turns(w.text[: w.new_from])) > 1 for w in later)
    encoding = chat._encoding(chat.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    sizes = [len(encoding.encode_ordinary(chat.unescape(t))) + 6 for w in later for _, t in [("", "".join(t for _, t in chat.read_turns(w.text)))]]
    assert max(sizes) <= 400
    assert chat.read_back(chat.format_windows(turns.limit(0))).count() == 0


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(3)
    values = random.normal(size=(900, 16)).astype(np.float32)
    values[700:] = values[699]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    rows += [(2000, None, "x"), (2001, [0.0] * 16, "x"), (2002, [float("nan")] + [1.0] * 15, "x"), (2003, [None] + [1.0] * 15, "x"), (None, [1.0] * 16, "x"), (2004, [1.0], "x")]
    table = spark.createDataFrame(rows, "id bigint, vector array<float>, score string")
    got = defaultdict(list)
    for r in neighbours.nearest(table, table.where("id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.id, r.score))
    assert set(got) == set(range(0, 900, 20))
    exact, hits = values.astype(np.float64), 0
    for query, found in got.items():
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        hits += len({i for i, _ in found} & set(order))
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in found], scores[[i for i, _ in found]])
    assert hits >= 0.9 * 20 * len(got)
    few = neighbours.nearest(table.where("id < 4"), table)
    assert few.count() == 12 and neighbours.nearest(table.limit(0), table).count() == 0


def test_search_effort_grows_with_the_graph():
    sizes = [neighbours.effort(n) for n in (0, 10_000, 50_000, 1_000_000)]
    assert sizes[0] == sizes[1] == (20, 200)
    assert all(a < b for low, high in zip(sizes[1:], sizes[2:]) for a, b in zip(low, high))


def test_clustered_vectors_need_few_lists():
    random = np.random.default_rng(5)
    middles = random.normal(size=(30, 16))
    middles *= 10 / np.linalg.norm(middles, axis=1, keepdims=True)
    clustered = (np.repeat(middles, 60, axis=0) + random.normal(size=(1800, 16)) / 10).astype(np.float32)
    loose = random.normal(size=(1800, 16)).astype(np.float32)
    few, many = (neighbours.fit_lists(values, 30, 200, 20)[1] for values in (clustered, loose))
    assert few <= 5 < many <= 30


def test_small_tables_miss_no_neighbour(spark):
    values = np.random.default_rng(7).normal(size=(500, 64)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id bigint, vector array<float>")
    found = {(r.query_id, r.id) for r in neighbours.nearest(table, table.where("id % 20 = 0")).collect()}
    scores = values.astype(np.float64) @ values.T.astype(np.float64)
    np.fill_diagonal(scores, -np.inf)
    assert found == {(q, int(i)) for q in range(0, 500, 20) for i in np.argsort(-scores[q])[:20]}
