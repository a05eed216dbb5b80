"""Tests for article extraction and boilerplate removal, with and without semantic markup. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import main_text, queries
from tallyhouse.llm.main_text import extract_main_text, extract_main_blocks
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    with_colliding_columns,
    write_corpus,
)


def make_paragraph(topic: str) -> str:
    return " ".join(
        [
            f"The {topic} was one of the things that they had in the house, and it is still there."
        ]
        * 3
    )


ARTICLE = [
    "A headline",
    make_paragraph("clock"),
    "Short.",
    "A subheading",
    make_paragraph("lamp"),
]
BODY = "<h1>{}</h1><p>{}<p>{}<h2>{}</h2><p>{}</p>".format(*ARTICLE)
LINKS = "<ul><li><a href='/'>Home</a><li><a href=/about>About us</a></ul>"
NON_ARTICLE_HTML = f"<p>{make_paragraph('rest')}</p>"
KEYWORDS = "<div>" + "cheap clocks lamps vases chairs " * 8 + "</div>"

LAYOUTS = {
    "semantic": f"<header>{NON_ARTICLE_HTML}</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{NON_ARTICLE_HTML}</aside>{NON_ARTICLE_HTML}",
    "classes": f"<div id=cookieBar>{NON_ARTICLE_HTML}</div><div>{BODY}</div><div class='comment-list'>{NON_ARTICLE_HTML * 5}</div>",
    "bare divs": f"<div>{LINKS}</div><div>Log in</div><div>{BODY}</div>{KEYWORDS}<div>Top</div><div>© Someone</div>",
    "flat": f"{LINKS}Sunday{BODY}{LINKS}<p>Imprint",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Weather{LINKS}</table>",
    "wrapped in a form": f"<form><div class='page has-sidebar'>{LINKS}<div>{BODY}</div></div></form>",
    "comments as articles": f"<main><article>{BODY}</article><div id=comments><article>{NON_ARTICLE_HTML * 9}</article></div>",
    "comments by heading": f"<main>{BODY}<div><h3>2 Comments</h3>{NON_ARTICLE_HTML}{NON_ARTICLE_HTML}</div></main>",
    "unmarked extras": f"<div class=a>{make_paragraph('notice')[:99]}</div><div class=b>{BODY}</div>"
    + f"<div class=c>{f'<div class=d><b>Someone</b>{NON_ARTICLE_HTML * 3}</div>' * 2}</div>",
    "split by a menu": "<div class=b>{}</div>".format(
        BODY.replace("<h2>", f"</div>{LINKS}<div class=b><h2>")
    ),
    "paragraphs as divs": LINKS
    + "<div><h1>{}</h1><div>{}</div><div>{}</div><h2>{}</h2><div>{}</div>".format(
        *ARTICLE
    ),
    "unmarked insert": "<main><div>{}</div><div class=b>{}</div></main>".format(
        BODY.replace("<h2>", f"<div class=a>{make_paragraph('offer')}</div><h2>"),
        make_paragraph("rest"),
    ),
    "broken into lines": f"<table><tr><td>{make_paragraph('rest')[:99]}<td>{'<br><br>'.join(ARTICLE)}<td>Weather</table>",
    "own header": "<div><header class=post-header>{}</div>".format(
        BODY.replace("</h1>", "</h1></header>")
    ),
    "teasers": f"<div>{BODY}</div>{LINKS}<article><p>Next week: vases</p></article>",
    "headline outside": BODY.replace("</h1>", "</h1><div class=entry-content>")
    + "</div><p>Back",
    "inserts": "<article>{}</article>".format(
        BODY.replace(
            "<h2>",
            f"<div class=ad>{NON_ARTICLE_HTML}</div><form>Sign up<button>Go</button></form><p hidden>x<h2>",
        )
    ),
    "unmarked inserts in an article": "<article>{}<p>© 2026 Someone. All rights reserved</p></article>".format(
        BODY.replace("<h2>", f"{KEYWORDS}{KEYWORDS.replace('div', 'p')}{LINKS}<h2>")
    ),
    "tied containers": f"<div class=a>{BODY}</div>{LINKS}<section><div>{BODY.replace('lamp', 'vase')}</div></section>",
    **{
        f"section {attribute}": "<article>{}</section></article>".format(
            BODY.replace("<h2>", f"<section {attribute}><h2>")
        )
        for attribute in [
            "id=discussion",
            "id=related-work",
            "class=side-effects",
            "id=shareholders",
            "id=social-impact",
        ]
    },
    "marked inside an article": "<article>{}{}</article>".format(
        BODY,
        "".join(
            f"<div {attribute}>{NON_ARTICLE_HTML}</div>"
            for attribute in ["id=comments", "class=related-posts", "id=ad-2"]
        ),
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_blocks(layout):
    head = "<!doctype html><title>Site</title><style>p{}</style><script>let a = '<p>no</p>'</script><!-- <p>no -->"
    assert extract_main_blocks(f"{head}<body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize(
    "part", ["<div class=article-body>{}</div>", "<article>{}</article>"]
)
def test_keeps_both_long_and_short_article_containers(part):
    page = f"{part.format(BODY + NON_ARTICLE_HTML * 3)}<div class=ad>{NON_ARTICLE_HTML}</div>{part.format(make_paragraph('end'))}"
    assert extract_main_blocks(page) == [
        *ARTICLE,
        *[make_paragraph("rest")] * 3,
        make_paragraph("end"),
    ]


def test_removes_only_the_section_under_a_comments_heading():
    page = f"<article>{BODY}<h2>Responses</h2>{NON_ARTICLE_HTML}<h2>3 Responses</h2><h3>Someone</h3>{NON_ARTICLE_HTML}<h2>Outlook</h2><p>End."
    assert extract_main_blocks(page) == [
        *ARTICLE,
        "Responses",
        make_paragraph("rest"),
        "Outlook",
        "End.",
    ]


def brute_force_block_filter(texts: list[str], in_article: bool) -> list[str]:
    """Filter paragraphs by the block rules, using one letter per label. Text starting with 'Go' counts as a link."""

    def classify_block(text: str) -> str:
        words = text.lower().replace(",", "").replace(".", "").split()
        density = sum(word in main_text.STOP_WORDS for word in words) / len(words)
        if text.startswith("Go") or "©" in text:
            return "b"
        if in_article:
            density += (text.count(",") + text.count(".")) / len(words)
            return (
                "l"
                if len(text) < 200
                else "g" if density >= 0.15 else "l" if density else "b"
            )
        return (
            "s"
            if len(text) < 70
            else (
                "b"
                if density < 0.1
                else "g" if density >= 0.15 and len(text) >= 200 else "l"
            )
        )

    labels = "{0}{1}{0}".format(
        "g" if in_article else "b", "".join(map(classify_block, texts))
    )
    labels = re.sub(
        "(?<=g)[sl]+(?=g)|(?<=g)[sl]*l|l[sl]*(?=g)",
        lambda match: "g" * len(match[0]),
        labels,
    )
    return [text for text, label in zip(texts, labels[1:]) if label == "g"]


def generate_random_pages() -> dict[str, str]:
    """Map random pages, with and without an ``<article>`` wrapper, to their expected text after both passes."""
    sample_texts = [
        make_paragraph("clock"),
        make_paragraph("lamp")[:98],
        "Short.",
        "Go on",
        "© Someone",
        KEYWORDS[5:-7],
        KEYWORDS[5:99],
    ]
    rng, expected_by_page = random.Random(1), {}
    for wrapper in ["{}", "<article>{}</article>"] * 200:
        texts = rng.choices(
            [*sample_texts, KEYWORDS[5:-7] + "."], k=rng.randrange(1, 12)
        )
        body = "".join(
            f"<p><a href=x>{text}</a></p>" if text == "Go on" else f"<p>{text}</p>"
            for text in texts
        )
        expected_by_page[wrapper.format(body)] = "\n\n".join(
            brute_force_block_filter(texts, wrapper != "{}")
        )
    return expected_by_page


def test_query_matches_two_pass_reference_implementation(spark, tmp_path):
    expected = generate_random_pages()
    data_dir = write_corpus(
        tmp_path,
        pages=[
            {"page_id": page_id, "html": page} for page_id, page in enumerate(expected)
        ],
    )
    assert [
        row.text for row in sorted(queries.page_main_texts(spark, data_dir).collect())
    ] == list(expected.values())


@pytest.mark.parametrize("label", main_text.Label)
def test_constant_first_pass_label_changes_output_for_most_article_pages(
    monkeypatch, label
):
    monkeypatch.setattr(main_text, "_own_label", lambda *_: label)
    changed = [
        "\n\n".join(extract_main_blocks(page)) != text
        for page, text in generate_random_pages().items()
        if "<article>" in page
    ]
    assert sum(changed) > len(changed) / 2


def test_short_blocks_inherit_labels_from_adjacent_blocks():
    page = f"{LINKS}<p>before</p>{NON_ARTICLE_HTML}<p>between</p>{NON_ARTICLE_HTML}<p>after</p>{KEYWORDS}<p>alone</p>{LINKS}"
    assert extract_main_blocks(page) == [
        make_paragraph("rest"),
        "between",
        make_paragraph("rest"),
    ]


def test_normalizes_html_entities_whitespace_and_inline_markup():
    page = "<article><P title='a>b'> A&amp;B&nbsp;&lt;i&gt;\n<b>b</b>old <a href=x>and</a> 1 < 2<br>&#233;&#x41;"
    assert extract_main_blocks(page + "<br> <br>Z&#" + "9" * 5_000 + ";") == [
        "A&B <i> bold and 1 < 2 éA",
        "Z\ufffd",
    ]


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b><p>", "<a href='", "<title>", "<!--", "</x>", "<li><i>a ", "<"],
)
def test_parses_large_malformed_pages_in_linear_time(unit):
    assert extract_main_blocks(
        f"<article><p>{make_paragraph('clock')}</article><nav>{unit * 50_000}"
    ) == [make_paragraph("clock")]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|[^<]+", "".join(LAYOUTS.values())) + list("<>&'\"= ")
        )
    )
)
def test_arbitrary_html_yields_nonempty_normalized_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_main_blocks("".join(fragments))
    )


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    def build_expected_row(row: dict) -> dict:
        fragments = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row.pop("html"))[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", fragment)).split())
            for fragment in fragments
        )
        text = "\n\n".join(filter(None, blocks))
        return row | {"text": text, "n_chars": len(text)}

    data_dir = sample_dir("sf0.1")
    assert_same_rows(
        queries.page_main_texts(spark, data_dir),
        map(build_expected_row, read_table_rows(data_dir, "pages")),
    )


def test_preserves_null_empty_and_duplicate_rows(spark):
    pages_df = spark.sql("VALUES (NULL), (''), ('<main>😀'), ('<main>😀')").toDF("html")
    rows = collect_rows(
        extract_main_text(with_colliding_columns(pages_df, "text", "N_chars"))
    )
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        ("", 0),
        ("", 0),
        ("😀", 1),
        ("😀", 1),
    ]
    assert_colliding_columns_preserved(rows)
