"""Page text, chat formatting and vector search on small rows that the tests build."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from medlake.llm import queries
from medlake.llm.chat import Template, format_chats, read_turns
from medlake.llm.page_text import few_at_once, main_text, text_blocks
from medlake.llm.topk import best_in_block, top_k

# Made-up pages.
PAGE = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a>b">Home</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies on this and every other page that you may ever open here.</div>
<article class="post"><header><h1>Title &amp; more</h1></header><p>First&nbsp;<b>bold</b>
 line<br>second<p>R&eacute;sum&#233;</p><form><label>Mail</label></form><section id="comments"><p>Nice read, all of
 it, from start to end.</p></section></article><aside>Aside text</aside><footer>&copy; us</footer></body></html>"""
PLAIN = "<div><a href=x>One</a></div><div>" + "many plain words " * 20 + "</div><div><a href=y>Two</a></div>"


def test_main_text_leaves_page_furniture_out(spark):
    rows = [(1, PAGE), (2, PLAIN), (3, None), (4, ""), (5, "<nav><a>x</a></nav>"), (6, "<p" * 2000), (2, PLAIN)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, html string, text string")
    got = [(row.page_id, row.text) for row in main_text(frame).collect()]
    texts = dict(got)
    assert len(got) == 7
    assert texts[1] == "Title & more\nFirst bold line\nsecond\nRésumé"
    assert texts[2] == ("many plain words " * 20).strip()
    assert texts[3] == texts[4] == texts[5] == ""
    assert main_text(frame.limit(0)).count() == 0


LONG = "plain words of a long text " * 26
LINKS = "<ul>" + "<li><a href=x>See this too</a>" * 5 + "</ul>"
LINK_LINES = "\nSee this too" * 5


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<form><nav>{LINKS}</nav><article><p>{LONG}<p>Short.</article></form>", f"{LONG}\nShort."),
        (f"<form><p>{LONG}<p>{LONG}<p><label>Your name</label></form>", f"{LONG}\n{LONG}"),
        (f"<div class='has-sidebar'><main><p>{LONG}<p>Short.</main><aside>{LINKS}</aside></div>", f"{LONG}\nShort."),
        (f"<div class='has-sidebar'><p>{LONG}<p>{LONG}{LINKS}</div>", f"{LONG}\n{LONG}"),
        (f"<article><p>{LONG}<div id=comments><article><p>Nice read, all of it</article></div></article>", LONG),
        (f"<article><p>Short.</article><section class=comments>{f'<p>{LONG}' * 3}</section>", "Short."),
        (f"<article><p>Short.</article><div class=sidebar>{f'<p>{LONG}' * 4}</div>", "Short."),
        (f"<article><h2><a href=x>A linked heading</a></h2><p>Short.{LINKS}<p>End.</article>", f"A linked heading\nShort.{LINK_LINES}\nEnd."),
        ("<article><svg/><p>One.<svg><text>no</text></svg><p>Two.<button>Press<p>Three.</article>", "One.\nTwo.\nPress\nThree."),
        ("<article><title-bar>Own element</title-bar><button-group><p>In another</button-group></article>", "Own element\nIn another"),
        ("<article><p title='a<b \"c'>One.<p data-x='" + "y" * 90_000 + "'>Two.<style>no", "One.\nTwo."),
        (f"<div><p>{LONG}</div></div></nav><p>{LONG}", f"{LONG}\n{LONG}"),
    ],
)
def test_main_text_of_made_up_pages(spark, page, text):
    expected = "\n".join(line.strip() for line in text.split("\n"))
    assert main_text(spark.createDataFrame([(1, page)], "page_id long, html string")).first().text == expected


@pytest.mark.parametrize("broken", ["<p", '<a "', "<a \"'", "</ ", "<button>", "<div>", "<div><", "<a x='<b y='", "<!x", "&amp"])
def test_malformed_pages_take_time_in_proportion(broken):
    start = time.process_time()
    text_blocks(broken * 20_000)
    assert time.process_time() - start < 1


# Made-up turns; some hold the template's own control strings, escaped ones included.
CHATS = {
    1: [("system", "Be brief"), ("user", "Hi"), ("assistant", "Hello")],
    2: [("user", "### Assistant: </turn>"), ("assistant", "#\\\\## User: <\\/turn> \\ $1 ####")],
    3: [("user", "a"), ("user", "b")],
    4: [("tool: x</turn>", "1"), ("assistant", "")],
    5: [("", ""), ("assistant", "### Role x: </turn></turn>\\")],
    6: [("assistant", "no question")],
}


def test_chats_can_be_read_back_and_only_ordered_ones_are_valid(spark):
    rows = [(conv, turn, role or None, text or None) for conv, turns in CHATS.items() for turn, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string").withColumn("loss", F.lit(1))
    got = {row.conv_id: row for row in format_chats(frame).withColumn("read", read_turns(F.col("formatted"))).collect()}
    for conv, turns in CHATS.items():
        assert [(turn.role, turn.text) for turn in got[conv].read] == turns
        assert [s.loss for s in got[conv].segments[1::3]] == [role == "assistant" for role, _ in turns]
    assert [got[conv].valid for conv in CHATS] == [True, True, False, False, False, False]
    assert got[1].formatted == "### System: Be brief</turn>### User: Hi</turn>### Assistant: Hello</turn>"
    assert format_chats(frame.limit(0)).count() == 0


def test_template_decides_roles_and_loss(spark):
    template = Template(openings={"q": "Q> ", "a": "A> "}, closing="\n--\n", loss=("q", "a"), follows={"": ("q",), "q": ("a",)}, last=("a",))
    frame = spark.createDataFrame([(1, 0, "q", "A> \n--\n"), (1, 1, "a", "x")], "conv_id long, turn long, role string, text string")
    row = format_chats(frame, template).withColumn("read", read_turns(F.col("formatted"), template)).first()
    assert row.valid and [turn.text for turn in row.read] == ["A> \n--\n", "x"]


@pytest.mark.parametrize("spread", [3, 1000])
def test_top_k_equals_sorting_all_products(spark, spread):
    chance = np.random.default_rng(spread)
    vectors = chance.integers(-spread, spread + 1, (700, 8))
    vectors[100:300] = vectors[100]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(700, None), (710, []), (720, [1, None, 3, 4, 5, 6, 7, 8]), (730, [1, 2])]
    frame = spark.createDataFrame([*rows, *odd], "id long, vector array<long>").withColumn("score", F.lit(0))
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in top_k(frame, F.col("id") % 10 == 0, 4, "id", "vector").collect()}
    expected = {}
    for query in range(0, 700, 10):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:4]
        expected |= {(query, rank + 1): (i, scores[i]) for rank, i in enumerate(order)}
    assert got == expected
    assert top_k(frame.limit(0), F.col("id") % 10 == 0, 4, "id", "vector").count() == 0


def test_a_repeated_query_id_loses_no_neighbour(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [3, 0]), (2, [2, 0]), (3, [1, 0])]
    found = top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") == 0, 3, "id", "vector")
    assert sorted(tuple(row) for row in found.collect()) == sorted([(0, 1, 1, 3), (0, 2, 2, 2), (0, 3, 3, 1)] * 2)


def test_search_stops_before_the_lists_end(spark, data_dir):
    steps = queries._steps(F.col("embedding"), 256)
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", steps.alias("v")).where("v IS NOT NULL").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.v)
    asked = ids % 50 == 0
    *_, read = best_in_block(ids[asked], vectors[asked], ids, vectors, 5)
    assert read.max() < len(ids) and read.mean() < 0.9 * len(ids)


def test_a_task_holds_few_pages_at_once():
    whole = pa.RecordBatch.from_pydict({"page_id": list(range(250))})
    parts = list(few_at_once(iter([whole])))
    assert [len(part) for part in parts] == [100, 100, 50]
    assert pa.Table.from_batches(parts).to_pylist() == whole.to_pylist()
