"""Tests for main-text extraction. All HTML pages, including malformed ones, are synthetic."""

import random

import pytest

from tabclass.llm.html_blocks import split_blocks
from tabclass.llm.html_extraction import extract_main_text
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan

PAGES_SCHEMA = "page_id long, html string"
FLUENT_TEXT = (
    "The river rose in the night and it was at the door of the mill by noon. " * 4
).strip()
LONGER_TEXT = f"{FLUENT_TEXT} It fell again."
SHORT_TEXT = (
    "A boat was sent to the mill, and all of the sacks were saved before the evening."
)
KEYWORDS = ("cheap flour sacks mill tours " * 4).strip()
LINKS = "<ul><li><a href=/>Home</a><li><a href=/x>Weather</a></ul>"

CASES = {
    "marked article": (
        f"<head><title>T</title><style>p{{}}</style><script>x='</p>'</script></head>"
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><div class=cookie-bar>{FLUENT_TEXT}</div>"
        f"<article><header><h1>Flood</h1>By a reporter</header><p>Yes.<p><b>{KEYWORDS}<br><p>"
        f"{FLUENT_TEXT}<div class='adSlot'>{SHORT_TEXT}</div><p>End.</p><h2>More</h2>{LINKS}"
        f"<section id=comments><article>{FLUENT_TEXT}</article></section></article>"
        f"<div>{FLUENT_TEXT}</div><form>{SHORT_TEXT}</form><aside>{FLUENT_TEXT}</aside><footer>{FLUENT_TEXT}",
        ["Flood", "Yes.", KEYWORDS, FLUENT_TEXT, "End."],
    ),
    "densities alone": (
        f"<div>{LINKS}</div><div><div>Log in</div></div><div><h2>Flood</h2></div>"
        f"<div><p>{LONGER_TEXT}</p><div><p>Caption</p></div><p>{FLUENT_TEXT}</p><p>End.</p></div>"
        f"<div><p>{SHORT_TEXT}</p></div><div><p>{KEYWORDS}</p><p>{SHORT_TEXT}</p><p>Imprint</p></div>",
        ["Flood", LONGER_TEXT, "Caption", FLUENT_TEXT, "End.", SHORT_TEXT],
    ),
    "a short block between bad ones": (
        f"<div><p>{FLUENT_TEXT}</p></div><div>{LINKS}<p>or</p>{LINKS}</div><div><p>{LONGER_TEXT}</p></div>",
        [FLUENT_TEXT, LONGER_TEXT],
    ),
    "a teaser is not the article": (
        f"<div><p>{FLUENT_TEXT}</p><p>{LONGER_TEXT}</p></div>{LINKS}<article>Read on</article>",
        [FLUENT_TEXT, LONGER_TEXT],
    ),
    "a headline and its paragraphs among unnamed notices": (
        f"<div class=a>{SHORT_TEXT}</div><div class=b><h1>Flood</h1><p>{FLUENT_TEXT}<p>{LONGER_TEXT}<p>End."
        f"</div><div class=c><p>{FLUENT_TEXT}</div><div class=d>Imprint</div>",
        ["Flood", FLUENT_TEXT, LONGER_TEXT, "End."],
    ),
    "the name of the site is not the article": (
        f"<div><h1>Site</h1><p>All the news</div>{LINKS}<div><p>{FLUENT_TEXT}</div>",
        [FLUENT_TEXT],
    ),
    "paragraphs as divisions": (
        f"<div><div class=a>Log in</div><div class=t>{FLUENT_TEXT}</div><div class=t>End.</div>"
        "<div class=z>Imprint</div></div>",
        [FLUENT_TEXT, "End."],
    ),
    "layout around the article": (
        f"<form><div class='sidebar-left'><main class=has-ads><p>{FLUENT_TEXT}</main></div></form>",
        [FLUENT_TEXT],
    ),
    "references, inline tags and white space": (
        "<ARTICLE><p title='a>b'> caf&eacute;\n\t&amp;lt; <i>it</i>al<!-- <p> -->ic<br>1 < 2 "
        f"&#x1F600; <a href=x>on</a> &#{'0' * 5000}65;<span hidden>no</span></p><p></p>",
        ["café &lt; italic 1 < 2 😀 on A"],
    ),
    "another language": (
        f"{LINKS}<p>{make_random_text(1, 50, 'жзиклм')}",
        [make_random_text(1, 50, "жзиклм")],
    ),
    "furniture only": (f"<nav>{LINKS}</nav>{LINKS}<footer>{FLUENT_TEXT}</footer>", []),
    "plain text": ("just words", ["just words"]),
}


@pytest.fixture(scope="module")
def extracted(table):
    pages_df = table(
        "name string, html string", [(name, case[0]) for name, case in CASES.items()]
    )
    return dict(extract_main_text(pages_df).select("name", "blocks").collect())


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == CASES[name][1]


@pytest.mark.parametrize(
    "unit", ["<a ", "<!--", "<![", "<div>", "</div>", "<p x='", "<script>"]
)
def test_parses_malformed_html_in_linear_time(unit):
    assert split_blocks(unit * 50_000, frozenset()) == []


def test_arbitrary_tag_nesting_preserves_text_and_order():
    rng = random.Random(1)
    tag_names = "a article b br div form h1 header li main nav p".split()
    tags = [
        template.format(name)
        for name in tag_names
        for template in ("<{}>", "</{}>", "<{} class=ad>")
    ]
    words = list(map(str, range(40)))
    for _ in range(2000):
        page = "".join(f"{rng.choice(tags)} {word} " for word in words)
        assert (
            " ".join(block[0] for block in split_blocks(page, frozenset())).split()
            == words
        )


def test_long_page_is_not_truncated(table):
    blocks = [text for i in range(5000) for text in (FLUENT_TEXT, f"Part {i}.")]
    page = "<article><p>" + "<p>".join(blocks)
    result_df = extract_main_text(table(PAGES_SCHEMA, [(1, page)]))
    assert result_df.first().blocks == blocks
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_cases_column_collisions_and_empty_input(table):
    pages_df = table(PAGES_SCHEMA, [(1, None), (None, ""), (2, "<p>x"), (2, "<p>x")])
    result_df = extract_main_text(with_clashing_columns(pages_df, "Blocks"))
    assert_extra_columns_preserved(result_df)
    assert_same_rows(
        result_df.select("page_id", "blocks"), [(1, []), (None, []), *[(2, ["x"])] * 2]
    )
    assert extract_main_text(table(PAGES_SCHEMA, [])).collect() == []
