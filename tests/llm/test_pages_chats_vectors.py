"""Page text, chat formatting and vector search on small made-up tables."""

from __future__ import annotations

import numpy as np

from fitlake.llm import chat_format, html_extraction, vector_search

PAGE = (
    "<!DOCTYPE html><html><head><title>T {i}</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>"
    "<div class='cookie-notice'>We use cookies</div><div class='content'><h1>Title {i}</h1><p>First &amp; <b>bold</b>\n text {i}"
    "<p class='advert big'>Buy <b>now</b><p>Second<br>line<script>var t='</p>';</script></p><div class='comments'><p>Nice!</p></div></div>"
    "<aside>Side {i}</aside><form>Mail <input></form><footer>&copy; {i}</footer></body></html>"
)


def test_pages_without_an_article_element(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i=i), "x") for i in range(5)]
    rows += [(7, None, "<article>Only &lt;b&gt; text", "x"), (8, "https://b.example", None, "x"), (9, "odd", "", "x"), (10, "https://c.example/", "no markup  at\nall", "x")]
    found = {r["page_id"]: r for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert len(found) == len(rows)
    assert found[3]["text"] == "Title 3\n\nFirst & bold text 3\n\nSecond line"
    assert found[7]["text"] == "Only <b> text" and found[10]["text"] == "no markup at all"
    assert found[8]["text"] == found[9]["text"] == "" and found[8]["n_chars"] == 0


def test_frame_words_around_the_article():
    nav, comments = "<div class='sidebar'>Links</div>", "<div id='comments'><article class='comment'>Nice!</article></div>"
    story = "<h1>Title</h1><p>A text of some length</p>"
    for page in (
        f"{nav}<div class='layout no-sidebar'><article>{story}</article>{comments}</div>",
        f"{nav}<article class='post comments-open'>{story}{comments}</article>",
        f"{nav}<main class='search'><div class='post'>{story}</div>{comments}</main>",
        f"{nav}<div class='layout no-sidebar'><div>{story}</div>{comments}</div>",
        f"{nav}<div class='post'>{story}</div>{comments}",
        f"{nav}<article>{story}</article><div class='comments-area'>{'Very nice! ' * 50}</div>",
    ):
        assert html_extraction.main_text(f"<body>{page}</body>", None) == "Title\n\nA text of some length", page


def test_template_decides_the_main_slot(spark):
    rows = [("h", i, PAGE.format(i=i)) for i in range(4)]
    rows += [("two", i, f"<body><div class='{kind}'>{i}{'<p>x' * i}</div><div class='imprint'>Same</div></body>") for i, kind in enumerate("ababababab")]
    rows += [("copies", i, "<body><div class='post'>Same <div>everywhere</div></div></body>") for i in range(3)]
    found = {r["host"]: r for r in html_extraction.templates(spark.createDataFrame(rows, "host string, page_id long, html string")).collect()}
    assert found["h"]["slots"] == ["body/div.content"] and found["h"]["frame_texts"] == []
    assert sorted(found["two"]["slots"][:2]) == ["body/div.a", "body/div.b"]  # two layouts, each with a slot of its own
    assert html_extraction.main_text("<body><div class='post'>Same <div>everywhere</div></div></body>", found["copies"]["slots"]) == "Same\n\neverywhere"


def test_classes_inside_an_article_do_not_decide_alone(spark):
    article = (
        "<body><article><h2 class='section-header'>Part {i}</h2><p class='search-method'>How {i} was found</p><ul class='related-work'><li>Work {i}</ul>"
        "<p class='notice'>Read this first</p><p class='notice'>Mind {i}</p><p>Text <span class='advert'>Buy <span>it</span> now</span> {i}</p>"
        "<section class='comments'><p>Nice {i}</section></article><div class='sidebar'>Side {i}</div></body>"
    )
    rows = [(i, f"https://{'a' if i else 'single'}.example/{i}", article.format(i=i)) for i in range(6)]
    for row in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        i = row["page_id"]
        varying = [f"Mind {i}"] if i else []  # one page alone does not show what varies
        assert row["text"].split("\n\n") == [f"Part {i}", f"How {i} was found", f"Work {i}", *varying, f"Text {i}"]


def test_titles_beside_the_inner_container_stay(spark):
    story = "<h1>Title {i}</h1><p>Lead {i}</p><div class='entry'><p>" + "Long text {i} " * 40 + "</p></div>"
    layouts = {
        "a": f"<article>{story}</article>",
        "b": f"<div class='post'>{story}</div><div class='imprint'>Same everywhere</div>",
        "c": f"<main><h1>Title {{i}}</h1><p>Lead {{i}}</p><article>{'Long text {i} ' * 40}</article></main>",
    }
    rows = [(n * 10 + i, f"https://{h}.example/{i}", f"<body>{layout.format(i=i)}</body>") for n, (h, layout) in enumerate(layouts.items()) for i in range(4)]
    rows.append((99, "https://single.example/", f"<body><div class='post'>{story.format(i=9)}</div></body>"))
    for row in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        i = row["page_id"] % 10
        assert row["text"] == f"Title {i}\n\nLead {i}\n\n" + " ".join([f"Long text {i}"] * 40)


def test_chat_round_trip(spark):
    # Made-up turns, among them texts that imitate the template.
    rows = [
        (1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant\nok"),
        (1, 1, "assistant", r"é <\|im_end\|> <\\| <|"),
        (1, 2, "assistant", ""),
        (2, 0, None, None),
        (2, None, "assistant", "日本 😀\n"),
        (3, 0, "odd\nrole \\n <|", "x"),
        (4, 1, "assistant", "b"),
        (4, 1, "assistant", "a"),
        (None, 1, "user", "lost"),
    ]
    found = {r["conv_id"]: r for r in chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    read = {i: chat_format.turns(r["formatted"]) for i, r in found.items()}
    assert read[1] == [(r[2], r[3]) for r in rows[:3]]
    assert read[2] == [("assistant", "日本 😀\n"), ("", "")]
    assert read[3] == [("odd\nrole \\n <|", "x")] and read[4] == [("assistant", "a"), ("assistant", "b")]
    learned = {i: [chat_format.unescape(r["formatted"][a:b]) for a, b in zip(r["loss_starts"], r["loss_ends"], strict=True)] for i, r in found.items()}
    assert learned == {1: [rows[1][3], ""], 2: ["日本 😀\n"], 3: [], 4: ["a", "b"]}


def test_vector_search_against_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16)) * 2
    x = (centres[rng.integers(12, size=3000)] + rng.normal(size=(3000, 16))).astype(float)
    x[:300] = x[0]  # many equal vectors
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 1), (5060, [None] * 16, 1), (5080, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = vector_search.nearest(table, table.filter("vec_id % 20 = 0"), k=10, partition_rows=300).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = x @ x[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:10]
        group = group.sort_values("rank")
        assert len(group) == 10 and list(group["rank"]) == list(range(1, 11))
        assert np.allclose(group["score"], [x[i] @ x[query] for i in group["vec_id"]])
        hits += len(set(best) & set(group["vec_id"]))
    assert found["query_id"].nunique() == 150 and hits / 1500 >= 0.9
    assert vector_search.nearest(table.limit(0), table).count() == 0


def test_long_vectors_are_found_from_any_direction(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16)) * 2
    x = centres[rng.integers(12, size=6000)] + rng.normal(size=(6000, 16))
    x *= rng.lognormal(sigma=0.7, size=(6000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.filter("vec_id % 20 = 0"), k=10, partition_rows=300).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(group["vec_id"]))
    assert hits / 3000 >= 0.95


def test_rows_compared_grow_far_slower_than_the_table(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 150)  # partitions are also cut into blocks
    rng = np.random.default_rng(3)
    compared = {}
    for size in (3_000, 30_000):
        groups = size // 50
        centres = rng.normal(size=(15, 16))[rng.integers(15, size=groups)] * 2 + rng.normal(size=(groups, 16))
        x = centres[rng.integers(groups, size=size)] + rng.normal(size=(size, 16)) / 2
        table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
        queries = table.filter(f"vec_id % {size // 150} = 0")
        small = {"sample": 800, "partition_rows": 150}  # a sample that tells 20 partitions apart
        placed, asked, _ = vector_search.partitioned(vector_search.usable(table), vector_search.usable(queries), **small)
        assert placed.count() == size and asked.select("vec_id").distinct().count() == 150
        compared[size] = asked.join(placed.groupBy("part").count(), "part").agg({"count": "sum"}).first()[0] / 150
        found = vector_search.nearest(table, queries, k=20, **small).toPandas()
        hits = 0
        for query, group in found.groupby("query_id"):
            scores = x @ x[query]
            scores[query] = -np.inf
            hits += len(set(np.argsort(-scores)[:20]) & set(group["vec_id"]))
        assert len(found) == 3000 and hits / 3000 >= 0.9
    assert compared[30_000] < 4 * compared[3_000]
