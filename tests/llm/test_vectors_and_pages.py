"""Embedding near duplicates against brute force, and main text of made-up pages."""

import numpy as np

from cinegrid.llm.main_text import extract, main_text
from cinegrid.llm.pivots import near_duplicate_groups


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 16))
    x = np.concatenate([base, base[:60] + rng.normal(size=(60, 16)) * 0.05, base[:1].repeat(40, 0), base[1:2] * 3])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [1.0], 1), (905, [float("inf")] * 16, 1)]
    got = {r["vec_id"]: r for r in near_duplicate_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = sum(got[i]["n_links"] for i in range(len(x)))
    assert all(got[i]["n_links"] <= n for i, n in enumerate(linked.sum(axis=1))) and found >= 0.97 * linked.sum()
    assert all(got[i]["component_id"] == 0 for i in range(360, 400)) and got[0]["kept"] and not got[360]["kept"]
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(900, 906))


def test_links_in_a_large_group_of_distinct_near_copies(spark):
    rng = np.random.default_rng(6)
    group = rng.normal(size=64) + rng.normal(size=(1000, 64)) * 0.2
    for others in (2000, 0):  # a third of all vectors, and all of them
        x = np.concatenate([group, rng.normal(size=(others, 64))])
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = {r["vec_id"]: r["n_links"] for r in near_duplicate_groups(table).collect()}
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
        assert all(got[i] <= n for i, n in enumerate(links)) and sum(got.values()) >= 0.97 * links.sum() > 900_000


def test_vectors_of_every_length_link(spark):
    x = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [3.0, -1.0, 0.0], [1.0, 2.0], [1.0, 2.0], [1.0, 2.1], [5.0]]
    for rows, want in ((x, [(1, 0), (1, 0), (0, 2), (2, 3), (2, 3), (2, 3), (0, 6)]), ([[0.0]], [(0, 0)])):
        got = near_duplicate_groups(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
        assert [(r["n_links"], r["component_id"]) for r in got] == want


def test_main_text_leaves_out_everything_else(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies, a lot of them, really.</div><main><article><h1>A &amp; B</h1>"
        "<p>First   <b>bold</b>\ntext, with words.<p>Short.</p><script>if (a < b) { x('</p>') }</script><form><input>Mail</form></article>"
        "<section id='comments'><p>Great post, thanks, I liked it very much.</p></section></main><aside>More</aside><footer>&copy; us</footer>"
    )
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "only text"), (5, "u", "<p>cut <a href='x"), (5, "u", "<nav>x</nav>")]
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    want = "A & B\nFirst bold text, with words.\nShort."
    assert got == [(1, want, len(want)), (2, "", 0), (3, "", 0), (4, "only text", 9), (5, "", 0), (5, "cut", 3)]


LONG = "This is a long sentence of the article, with several words, commas and a full stop. " * 6
LINE = LONG.strip()


def test_pages_without_a_declared_article_keep_all_its_parts():
    menu = "<div><ul><li><a href='/'>Home</a></li><li><a href='/b'>About us</a></li></ul></div>"
    bodies = {
        f"<div><h1>Title</h1><p>Lead</p><div>{LONG}</div></div>": ["Title", "Lead", LINE],
        f"<div><h1>Title</h1><ul><li>{LONG}</li><li>{LONG}</li></ul><p>End.</p></div>": ["Title", LINE, LINE, "End."],
        f"<div><p>Lead</p><table><tr><td>{LONG}</td></tr></table></div>": ["Lead", LINE],
        f"<div><section><p>{LONG * 6}</p></section><section><p>{LONG}</p></section></div>": [" ".join([LINE] * 6), LINE],
    }
    for body, want in bodies.items():
        assert main_text(f"<body>{menu}{body}<footer>us</footer></body>").split("\n") == want


def test_wrappers_named_after_their_layout_keep_the_article():
    side = "<div class='sidebar'><p>Other stories</p></div>"
    for wrapper in ("div class='page has-sidebar'", "div class='no-sidebar'", "div id='header-fixed'", "div class='post with-comments'", "form id='all'"):
        for tag in ("article", "main", "div"):
            page = f"<body><{wrapper}><{tag}><h1>Title</h1><p>{LONG}</p></{tag}>{side}</{wrapper.split()[0]}><p class='copyright'>us</p></body>"
            assert main_text(page) == f"Title\n{LINE}"
    comments = f"<div id='comments'><p>{LONG * 3}</p></div>"
    assert main_text(f"<body><div class='with-comments'><p>{LONG}</p>{comments}</div></body>") == LINE
