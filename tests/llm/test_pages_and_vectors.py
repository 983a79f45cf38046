"""Page text and nearest neighbours, on small rows made up for the tests."""

import numpy as np

from clickpulse.llm import neighbours, page_text

PAGE = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><ul><li>menu</ul></nav>
<div class="sidebar"><p>side</div><main><article><header><h1>News &amp; more</h1></header><p>one<br>two <b>three
<p class="ad">buy<p>four&nbsp;five<script>var a = "</p>";</script><form>ask</form><div id="comments"><article>reader
</article></div></article><p>more stories</main><footer>end</footer></body>"""


def test_marked_article():
    assert page_text.page_blocks(PAGE)[0] == ["News & more", "one two three", "four five"]
    assert page_text.page_blocks(None) == ([], [], False)
    assert page_text.page_blocks("1 < 2 <p>plain")[0] == ["1 < 2", "plain"]


def test_only_whole_names_leave_an_element_out():
    def main(html):
        return page_text.page_blocks(html)[0]

    assert main('<div class="has-sidebar no-comments"><article><p>story</article></div>') == ["story"]
    assert main('<article><h2 id="social">Social</h2><p>a <span class="token comment"># b</span></article>') == ["Social", "a # b"]
    assert main('<p>story<div class="left sidebar">side</div><div class="cookie-banner">ok?</div>') == ["story"]


def test_an_element_around_the_article_stays():
    def main(html):
        return page_text.page_blocks(html)[0]

    wrapped = '<div class="banner">top</div><form id="page"><div class="widget"><nav>menu</nav><article><p>the story</article></div></form>end'
    assert main(wrapped) == ["the story"]
    assert main('<form><main><p>story</main></form><p>a longer line at the end') == ["story"]
    assert main('<p>a story without marks<div class="comments"><article>first</article><article>second</article></div>') == ["a story without marks"]


def test_a_page_keeps_its_only_text():
    def main(html):
        return page_text.page_blocks(html)[0]

    nav = '<nav><a>a menu that is longer than the story of this page</a></nav>'
    for opened, closed in (('<form id="aspnetForm">', "</form>"), ('<div class="widget">', "</div>"), ('<div class="content social">', "</div>")):
        assert main(f"<body>{nav}{opened}<h1>News</h1><p>the story{closed}<footer>end</footer>") == ["News", "the story"]
        assert main(f"<body><h1>News</h1>{opened}<p>the whole story<form>ask</form>{closed}") == ["News", "the whole story"]
    assert main(f"<body>{nav}<footer>end</footer>") == []
    assert main("<p>story</p><div class='comments'>a comment longer than the story") == ["story"]


def test_named_and_hidden_parts_go():
    def main(html):
        return page_text.page_blocks(html)[0]

    for mark in ("class='comment-section'", "id=commentlist", "class='x reader-comments'", 'class="cookie-consent-banner"', "class=advertisement-box",
                 "hidden", "style='color: red; display: none'", 'title="a b" hidden=""'):
        assert main(f"<article><p>the story</p><div {mark}>other words</div></article>") == ["the story"], mark
    for mark in ("title='a hidden gem'", "class='no-comments'", "data-hidden=1", "style='display:block'", "class='commented-code'"):
        assert main(f"<article><p>the story</p><div {mark}>more words</div></article>") == ["the story", "more words"], mark


def test_repeated_runs_match_brute_force():
    draw = np.random.default_rng(6)
    for least in (2, 3, 5):
        tokens, pages = draw.integers(0, 3, 120), np.sort(draw.integers(0, 9, 120))
        runs, want = {}, np.zeros(120, bool)
        places = [i for i in range(121 - least) if pages[i] == pages[i + least - 1]]
        for i in places:
            runs.setdefault(tuple(tokens[i : i + least]), set()).add(pages[i])
        for i in places:
            if len(runs[tuple(tokens[i : i + least])]) > 1:
                want[i : i + least] = True
        assert (page_text.repeated_runs(pages, tokens, least) == want).all()


def test_pages_without_an_article_lose_what_their_host_repeats(spark):
    top, end = "<div>Home About Us Contact Shop Cart Login Help</div>", "<p>All rights are reserved by the big host company</p>"
    rows = [(i, f"http://h/{i}", f"<body>{top}<p>k{i} says l{i} m{i}</p>{end}", "x") for i in range(5)]
    rows += [(9, None, None, "x"), (10, "http://h/10", PAGE, "x"), (10, "http://h/10", PAGE, "x")]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: (r.text, r.n_chars) for r in got}
    assert len(got) == 8
    assert texts[3] == ("k3 says l3 m3", 13)
    assert texts[9] == ("", 0)
    assert texts[10][0] == "News & more\n\none two three\n\nfour five"


def test_repeated_pages_without_an_article_keep_their_text(spark):
    end, story = "<p>All rights are reserved by the big host company</p>", " ".join(f"s{i}" for i in range(30))
    rows = [(i, f"http://h/{i}", f"<nav>menu {i}</nav><p>{story}</p>{end}") for i in (1, 2, 2)] + [(3, "http://h/3", f"<p>other words</p>{end}")]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, story), (2, story), (2, story), (3, "other words")]


def test_texts_do_not_depend_on_how_a_host_is_cut(spark):
    notice = "<p>this one notice stands on just two pages here</p>"
    rows = [(i, f"http://h/{i}", f"<p>page {i} says w{i}</p>{notice if i in (3, 58) else ''}") for i in range(60)]
    rows += [(i, "http://small/", f"<p>s{i}</p>{notice}") for i in (70, 71)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = {i: f"page {i} says w{i}" for i in range(60)} | {70: "s70", 71: "s71"}
    for size in (2, 7, 500):
        assert {r.page_id: r.text for r in page_text.extract_text(pages, host_pages=size).collect()} == want


def test_neighbours_recall_and_ties(spark):
    draw = np.random.default_rng(8)
    points = draw.normal(size=(400, 20))
    points[50:90] = points[50]  # ties
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(900, None, "x"), (901, [0.0] * 20, "x"), (902, [float("nan")] * 20, "x"), (903, [None] * 20, "x"), (7, points[7].tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket string")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 25 = 0"), block_rows=30).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for query in range(0, 400, 25):
        away = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        near = np.lexsort((np.arange(400), away))[:10]
        assert sorted(got[query]) == list(range(1, 11))
        hits += len({v for v, _ in got[query].values()} & set(near.tolist()))
        assert all(abs(score - away[v]) < 1e-9 for v, score in got[query].values())
    assert hits >= 0.9 * 160
    assert [got[50][k][0] for k in range(1, 11)] == list(range(51, 61))
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_small_tables_give_all_neighbours(spark):
    points = np.random.default_rng(3).normal(size=(11, 64))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    for count in (5, 11):
        own = table.where(f"vec_id < {count}")
        got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest_neighbours(own, own, block_rows=4).collect()}
        away = np.linalg.norm(points[:count, None] - points[None, :count], axis=2)
        assert got == {(q, k): int(v) for q in range(count) for k, v in enumerate(np.argsort(away[q])) if k}
