"""Page text and neighbour search on small tables that the tests build."""

import numpy as np
import pyarrow as pa

from lakestage.llm import html_text, neighbours


def text_of(html):
    return "\n\n".join(html_text.page_blocks(html)[0])


def test_article_without_boilerplate():
    page = (
        "<head><title>T</title></head><body><header><h1>Site</h1></header><div id=sidebar>x</div><main><article class=post>"
        "<header><h1>Title &amp; co</h1></header><p>One<br>two <i>it</i>s<p>Three &lt;b&gt;<ul><li>a<li>b</ul>"
        "<div class='comments'><p>c</div></article></main><script>var a='</p>'</script><footer>f"
    )
    assert text_of(page) == "Title & co\n\nOne two its\n\nThree <b>\n\na\n\nb"


def test_common_attributes_do_not_hide_an_article():
    for shown in ("style='overflow:hidden'", "aria-hidden=false", "data-note='hidden'", "class='has-sidebar'"):
        assert text_of(f"<div {shown}><p>Story</p></div>") == "Story"
    for hidden in ("hidden", "aria-hidden='true'", "style='color:red; display: none'", "class='sidebar'"):
        assert text_of(f"<div {hidden}><p>Gone</p></div><p>Story</p>") == "Story"
    assert text_of("<body class='comments-open'><article class='post comments-open'><p>Story</p></article></body>") == "Story"
    assert text_of("<main><p>Story</p><article class=comment><p>Reply</p></article></main>") == "Story"
    assert text_of("<article><h2 id='related-work'>Related work</h2><p id=search-results>Found</p></article>") == "Related work\n\nFound"


def test_odd_markup():
    assert text_of("") == "" and text_of("a < b and 3 > 2") == "a < b and 3 > 2"
    assert text_of("<p>open <b>never <p>closed") == "open never\n\nclosed"


def test_long_broken_pages_take_linear_time():
    """Markup broken on purpose: tags that never end, odd quotes, elements nested without end."""
    n = 100_000
    assert text_of("<a " * n) == ("<a " * n).strip() and text_of("x<a \"" * n).startswith("x<a")
    assert text_of("<p>one</p>" + "<script " * n).startswith("one") and text_of("<!" * n + "<!-- one") == "<!" * n
    assert text_of("<div>x" * n).count("x") == n and text_of("<b>" * n + "</i>" * n + "one") == "one"
    assert text_of("<ul><li>one<ul>" + "<b>" * n + "<li>two</li>" * n).count("two") == n


def test_tags_end_outside_quotes():
    assert text_of("<p title='a > b'>one</p><p title=\"it's\">two</p>") == "one\n\ntwo"
    assert text_of("<SCRIPT src='>'>if (a < b) '</p>'</Script ><p>one</p><title>never ends") == "one"


def test_what_a_site_repeats_is_deleted(spark):
    rows = [(i, f"http://A.example/{i}", f"<div><div>Welcome to our site</div><p>Story number {i}</p></div>") for i in range(12)]
    rows += [(90, "http://b.example/", "<div>Welcome to our site</div><p>Other</p>"), (91, None, None), (None, "", "<p>x</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found[3] == "Story number 3" and found[90] == "Welcome to our site\n\nOther" and found[91] == "" and found[None] == "x"
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_templates_are_told_by_their_share_of_different_pages(spark):
    story = "<div><p>One story under many addresses</p></div>"
    rows = [(i, f"http://big.example/{i}", f"<p>Page {i}</p>") for i in range(300)]
    rows += [(1000 + i, f"http://big.example/story?from={i}", story) for i in range(12)]
    rows += [(2000 + i, f"http://big.example/print/{i}", f"{story}<p>Visit {i}</p>") for i in range(12)]
    rows += [(3000 + i, f"http://small.example/{i}", f"<div>Our shop</div><p>Page {i}</p>") for i in range(4)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1003] == "One story under many addresses" and found[2003] == "One story under many addresses\n\nVisit 3"
    assert found[3001] == "Page 1"


def test_a_template_is_deleted_wherever_it_stands_on_a_page(spark):
    rows = [(i, f"http://a.example/{i}", f"<div>Our shop</div><p>Story {i}</p><div>Our shop</div>") for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in html_text.extract_text(pages).collect()} == {f"Story {i}" for i in range(12)}


def test_hilbert_neighbours_differ_in_one_cell():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]  # equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, []), (None, [1.0] * 16), (5100, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 1500, 20):
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        mine = found[found.query_id == query].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11)) and np.allclose(mine.score, scores[mine.vec_id], rtol=1e-12)
        hits += len(set(best) & set(mine.vec_id))
    assert hits >= 0.9 * 750 and set(found.query_id) == set(range(0, 1500, 20))
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_compared_rows_grow_with_the_queries(spark, monkeypatch):
    random, rows = np.random.default_rng(2), {}
    for n in (5000, 25_000):
        vectors = random.normal(size=(n, 16))
        table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": list(vectors)}))
        queries = table.where("vec_id % 50 = 0")
        rows[n] = neighbours.candidates(table, queries, k=10, curves=2, reach=0.3, seed=3).count()
    assert rows[25_000] <= 5.5 * rows[5000]

    found = neighbours.nearest(table, queries, k=10).toPandas()
    scores = vectors[::50] @ vectors.T
    scores[np.arange(500), np.arange(0, n, 50)] = -np.inf
    best = {(50 * q, i) for q, ids in enumerate(np.argsort(-scores, axis=1)[:, :10]) for i in ids}
    assert len(found) == 5000 and len(best & set(zip(found.query_id, found.vec_id))) >= 0.9 * 5000
    # Few queries in a task at a time: the same neighbours.
    monkeypatch.setattr(neighbours, "QUERY_BYTES", 200 * 16 * 8)
    assert set(map(tuple, neighbours.nearest(table, queries, k=10).collect())) == set(found.itertuples(index=False, name=None))
