"""Tests for HTML parsing, tree CRF message passing and main text extraction. All pages are synthetic."""

import html
import re
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from moodtape.llm import queries
from moodtape.llm.dom import parse
from moodtape.llm.extraction import extract_main_text, train_content_model
from moodtape.llm.page_examples import generate_example_pages
from moodtape.llm.tree_crf import Forest, TreeCrf
from tests.comparing import assert_same_rows, to_records
from tests.llm.corpus import prose, make_df

PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("html", pa.string()), ("text", pa.string())]
)
TITLE = "A headline of some length"
FIRST = prose(1, 70)
SECOND = prose(2, 45)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World news", "Sport", "About us")
)
OTHER_PARAGRAPHS = [prose(seed, 90) for seed in range(3, 8)]
PAGE_LAYOUTS = [
    f"<header><h1>Site</h1><nav><ul>{MENU_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments>{''.join(f'<article><p>{text}</article>' for text in OTHER_PARAGRAPHS)}</section></main>"
    f"<aside><p>{OTHER_PARAGRAPHS[0]}</aside><footer><p>{OTHER_PARAGRAPHS[1]}</footer>",
    "<div id=cookieBanner>We use cookies. <button>OK</button></div>"
    f"<div class='layout has-sidebar'><div class=post>{ARTICLE_HTML}"
    f"<div class=ad-slot>{OTHER_PARAGRAPHS[0]}</div><div class=share><a href=#>Share</a></div></div>"
    f"<div class=sidebar><p>{OTHER_PARAGRAPHS[1]}</div></div><div id=footer>{OTHER_PARAGRAPHS[2]}</div>",
    f"<div><ul>{MENU_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div><h3>Popular</h3><ul>{MENU_HTML}</ul></div></div>"
    f"<div>{''.join(f'<div><div><a href=/u>reader</a></div><p>{text}</p></div>' for text in OTHER_PARAGRAPHS)}</div>"
    "<div>&copy; Site</div>",
    f"<form><table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}</table></form>",
    f"<article>{ARTICLE_HTML}<form><p>Get our letter.</p><input><button>Go</button></form>"
    f"<p style='display: none'>{OTHER_PARAGRAPHS[0]}</p>"
    f"<aside>{OTHER_PARAGRAPHS[1]}</aside><div class=comments><p>{OTHER_PARAGRAPHS[2]}<p>{OTHER_PARAGRAPHS[3]}</div>"
    "<footer>Filed under news</footer></article>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(generate_example_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P title='a>b'>One <b>wo</b>rd\n\t and<br>more <p>1 < 2 &amp;&#x20;&eacute;&lt;p&gt;",
            ["One word and more", "1 < 2 & é<p>"],
        ),
        (
            "<title>x</title><script>a='</p><p>b'</script ><!-- <p>c --><style>p{}</style>d<!-->e",
            ["de"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d</div></div></p>e<hr>f<p>&nbsp;",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ("<![odd[ x]]>a<iframe src=x>b<script>never closed", ["ab"]),
        ("a&#" + "9" * 5000 + ";<a href='cut off", ["a�"]),
    ],
    ids=["inline", "unseen", "nesting", "unclosed", "huge"],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [node.text for node in parse(page) if node.text] == blocks


def test_parses_malformed_html_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "<a ",
        "<!--",
        "<",
        "<b>",
        "</div>",
        "<iframe>",
        "<p a='",
        "<div>",
        "&",
    ):
        parse(fragment * 50_000)
    assert time.process_time() - start_time < 5


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(4)
    parents = np.array([-1, 0, 1, 1, 0, 4, 5])
    depths = np.array([0, 1, 2, 2, 1, 2, 3])
    tree = Forest(parents, depths, rng.integers(0, 9, (7, 2)))
    model = TreeCrf(rng.normal(size=(9, 3)), 2 * rng.normal(size=(3, 3)))
    beliefs = np.zeros((7, 3))
    edges = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        pairs = states[parents[1:]], states[1:]
        weight = np.exp(
            model.weights[tree.features, states[:, None]].sum()
            + model.transitions[pairs].sum()
        )
        beliefs[range(7), states] += weight
        np.add.at(edges, pairs, weight)
    actual_beliefs, actual_edges = model.marginals(Forest.join([tree, tree]))
    assert np.allclose(actual_beliefs, np.tile(beliefs, (2, 1)) / beliefs[0].sum())
    assert np.allclose(actual_edges, 2 * edges / beliefs[0].sum())


def test_extracts_article_from_every_layout(spark, model):
    pages = make_df(
        spark,
        [(page_id, page, "clashing") for page_id, page in enumerate(PAGE_LAYOUTS)],
        PAGE_SCHEMA,
    )
    expected = [
        (page_id, f"{TITLE} {FIRST} Yes. {SECOND}")
        for page_id in range(len(PAGE_LAYOUTS))
    ]
    assert_same_rows(
        extract_main_text(pages, model).select("page_id", "text"), expected
    )


def test_extracts_most_held_out_pages_exactly(spark, model):
    held_out_pages = to_records(
        extract_main_text(generate_example_pages(spark, 400, seed=1), model)
    )
    assert (
        np.mean([page["text"] == " ".join(page["blocks"]) for page in held_out_pages])
        > 0.85
    )


def test_extraction_handles_edge_case_pages(spark, model):
    paragraphs = [prose(seed, 50) for seed in range(3000)]
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>Twice 🙂.</p>"),
        (2, "<p>Twice 🙂.</p>"),
        (3, "<div>" * 3000 + FIRST),
    ]
    rows += [
        (4, "<article><p>" + "<p>".join(paragraphs)),
        (5, f"<nav><ul>{MENU_HTML}</ul></nav>"),
    ]
    expected_texts = ["", "", "Twice 🙂.", "Twice 🙂.", FIRST, " ".join(paragraphs), ""]
    extracted_df = extract_main_text(
        make_df(spark, rows, PAGE_SCHEMA, clashing=True), model
    ).select("page_id", "text", "n_chars")
    assert_same_rows(
        extracted_df,
        [(row[0], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA), model).count() == 0


def test_query_returns_exact_article_text(spark, large_data):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = to_records(queries.read_table(spark, large_data, "pages"))
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page in pages
        for text in [extract_article_text(page["html"])]
    ]
    assert_same_rows(queries.main_texts(spark, large_data), expected)
