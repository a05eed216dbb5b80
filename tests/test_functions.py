"""Test column expressions against hand-picked values."""

from datetime import datetime
from random import Random

import pyarrow as pa
from pyspark.sql.functions import array_remove, col, concat, lit, repeat, when

from tallyhouse.catalog.datasets import extract_dataset_year
from tallyhouse.catalog.responses import get_latest_lookups, parse_pages
from tallyhouse.functions import text as text_functions
from tallyhouse.functions.html import anchor_targets
from tallyhouse.functions.json import parse_json_column
from tallyhouse.functions.numbers import try_parse_integer, vote_count
from tallyhouse.functions.text import fold_text, trim_spaces, trim_white_space
from tallyhouse.functions.times import clock_hour, epoch_seconds
from tallyhouse.functions.urls import url_address, url_host
from tallyhouse.polls.links import feed_fetches
from tests.brute_force import polls
from tests.brute_force.text import folded


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", expression(col("value"))).collect()) == cases


def test_vote_count_strips_non_digits(spark):
    cases = {
        "1234": 1234,
        "1.234": 1234,
        "1 234": 1234,
        "12,5": 125,
        "-1": 1,
        "7\n": 7,
        "0" * 30 + "5": 5,
    }
    zero_cases = dict.fromkeys(["#NULO#", "", None, "٣", str(2**63), "1" * 22], 0)
    assert_expression_results(
        spark, vote_count, cases | zero_cases | {str(2**63 - 1): 2**63 - 1}
    )


def test_try_parse_integer_accepts_only_sign_digits_and_surrounding_spaces(spark):
    invalid_cases = dict.fromkeys(
        ["2018.0", "\t1", "1\n", "+ 1", "1e3", "", None, str(2**31)]
    )
    cases = {" 2018 ": 2018, "+7": 7, "-007": -7, str(-(2**31)): -(2**31)}
    assert_expression_results(
        spark, lambda text: try_parse_integer(text, "int"), cases | invalid_cases
    )


def test_space_and_whitespace_trimming(spark):
    assert_expression_results(
        spark,
        trim_spaces,
        {"\xa0 É\N{EM SPACE}": "É", "\tA ": "\tA", "A B": "A B", " ": "", None: None},
    )
    assert_expression_results(
        spark,
        trim_white_space,
        {"\t\xa0É\x85\n": "É", "\x1fA": "\x1fA", "": "", None: None},
    )


def test_fold_text_normalizes_accents_case_and_punctuation(spark):
    cases = {
        "Votação  nominal, por Município": "votacao nominal por municipio",
        "Votac\N{COMBINING CEDILLA}a\N{COMBINING TILDE}o, 2º": "votacao 2o",
        "A_B-c": "a_b c",
        "Perﬁl Ｚｏｎａ": "perfil zona",
        "!!!": "",
        None: "",
    }
    assert_expression_results(spark, fold_text, cases)


def assert_folding_matches_reference(spark, texts: list[str]) -> None:
    results = (
        spark.createDataFrame(pa.table({"text": texts}))
        .select(fold_text("text"))
        .toArrow()[0]
        .to_pylist()
    )
    assert [
        ascii(text)
        for text, result in zip(texts, results, strict=True)
        if result != folded(text)
    ] == []


def test_fold_text_matches_reference_for_every_code_point(spark):
    bmp_texts = [
        f"A{chr(code)}b {chr(code)}"
        for code in range(0x10000)
        if not 0xD800 <= code < 0xE000
    ]
    supplementary_texts = [
        " ".join(map(chr, range(start, start + 256)))
        for start in range(0x10000, 0x110000, 256)
    ]
    assert_folding_matches_reference(
        spark, [*bmp_texts, *supplementary_texts, "ΟΔΟΣ Σ É"]
    )


def test_fold_text_skips_python_udf_for_latin_text(spark, monkeypatch):
    monkeypatch.setattr(
        text_functions,
        "_fold_any_script",
        lambda text: when(text.isNotNull(), "by Python"),
    )
    rng = Random(0)
    alphabet = [*map(chr, range(0x250)), *"\u0301\u0327ẞệ–“…€™№Ⅷﬃ"]
    assert_folding_matches_reference(
        spark, ["".join(rng.choices(alphabet, k=12)) for _ in range(3_000)]
    )


def test_extract_dataset_year_prefers_title_over_name(spark):
    title_cases = {
        "Resultados - 2022 - Extra": 2022,
        "RESULTADOS\xa0-20٢٠": 2020,
        "Resultados - 1998": 2018,
        "": 2018,
    }
    assert_expression_results(
        spark,
        lambda title: extract_dataset_year(title, lit("resultados_2018")),
        title_cases,
    )
    name_cases = {
        "Resultados2014-x": 2014,
        "resultados_2022_x": None,
        "resultados-2022é": None,
        "x-resultados-2022": None,
    }
    assert_expression_results(
        spark, lambda name: extract_dataset_year(lit(""), name), name_cases
    )


def test_time_functions_ignore_session_time_zone(spark):
    in_dst_gap = datetime(2026, 10, 4, 2, 15, 0, 999_999)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    assert_expression_results(
        spark,
        epoch_seconds,
        {in_dst_gap: 1791080100, before_epoch: -1},
        "timestamp_ntz",
    )
    hour_cases = {
        in_dst_gap: datetime(2026, 10, 4, 2),
        before_epoch: datetime(1969, 12, 31, 23),
    }
    assert_expression_results(spark, clock_hour, hour_cases, "timestamp_ntz")


def test_url_host_extraction_and_address_normalization(spark):
    assert_expression_results(
        spark,
        url_host,
        {"https://WWW.A.example:80/x": "www.a.example:80", "x://B?c/d": "b", "b/c": ""},
    )
    address_cases = {
        "HTTPS://WWW.A.example/X?y#z": "a.example/X?y",
        "www.www.A": "www.a",
        " http://A/b": " http://A/b",
    }
    assert_expression_results(spark, url_address, address_cases)


def test_parse_json_column_validates_entire_document(spark):
    invalid = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1',
        '{"a": 1, "b": [',
        "{'a': 1}",
        '{"a": NaN}',
        "",
        None,
    ]
    invalid += ['{"a": 1},"x":1', '{"a": 1},"is_json":true}', '{"a": 1}]', "1,2"]
    expected = {' {"a": 1}\n': (True, 1), "[1]": (True, None)} | dict.fromkeys(
        invalid, (False, None)
    )
    input_df = spark.createDataFrame([(body,) for body in expected], "body string")
    parsed_df = parse_json_column(input_df, "body", "struct<a int>").select(
        "body", "is_json", "parsed.a"
    )
    assert {body: tuple(rest) for body, *rest in parsed_df.collect()} == expected


def test_malformed_feed_and_page_entries_do_not_affect_valid_entries(table):
    entries = r"""[1, {"url": "c", "name": "c", "k": 1, "k": 2}, "{\"url\": \"{\"}","""
    entries += '{ }, [{"url": "n"}], {"url": "{d"}]'
    feeds_df = feed_fetches(
        table("poll_feeds", [{"body": entries}, {"body": '[{"url":"a"}],"x":1'}])
    )
    assert [row.urls for row in feeds_df.collect()] == [
        [None, "c", None, None, None, "{d"],
        None,
    ]
    body = f'{{"result": {{"results": {entries}, "count": 9}}, "success": true}}'
    page_df = parse_pages(table("search_responses", [{"body": body}])).select(
        "error", "total", "listed", "packages.name"
    )
    assert page_df.collect() == [(None, 9, 6, [None, "c", None, None, None, None])]


def test_malformed_resources_do_not_affect_valid_resources(table):
    package = '{"resources": ["x", {"url": "u.zip", "size": 1, "k": 1, "k": 2}, [2], 3], "name": "n"}'
    pages_df = table(
        "search_responses",
        [{"body": f'{{"result": {{"results": [{package}, {{}}]}}, "success": true}}'}],
    )
    assert parse_pages(pages_df).selectExpr(
        "packages[0].resources.url", "packages.name"
    ).collect() == [([None, "u.zip", None, None], ["n", None])]
    lookups_df = get_latest_lookups(
        table(
            "detail_responses", [{"body": f'{{"result": {package}, "success": true}}'}]
        )
    )
    assert lookups_df.select("lookup_error", "lookup_resources.size").collect() == [
        (None, [None, 1, None, None])
    ]


def test_anchor_targets_handles_malformed_html(spark):
    cases = {
        '<a href="a?x=1&amp;y=2&copy=3&#x41;&eacute&nosuch;">': [
            "a?x=1&y=2&copy=3Aé&nosuch;"
        ],
        "<A\nHREF = 'a'><a href=b/><a/href=c>": ["a", "b/", "c"],
        "<!--><a href=a><!-- -- ><a href=b>": ["a"],
        "<script><a href=a></scripts><a href=b></script ><a href=c>": ["c"],
        '<a href="never closed><a href=b>': [],
        "<title><a href=a><iframe/><a href=b><iframe><a href=c></iframe>": [
            "a",
            "b",
            "c",
        ],
        None: [],
    }
    assert_expression_results(spark, anchor_targets, cases)


def test_anchor_targets_matches_html_parser_on_fuzzed_markup(spark):
    fragments = [
        "<a ",
        "<a href=",
        "<A HREF='u'",
        '<a href="v">',
        "<b ",
        " href=",
        "x",
        " ",
        ">",
        ">",
        '"',
        "'",
        "/",
    ]
    fragments += ["<!--c", "-->", "<script>", "</script>", "</a>", "<", "&amp;"]
    rng = Random(0)
    # Python's parser deviates from the HTML standard on '-- >' and on unterminated comments or quotes. The
    # previous test covers those cases, so the generated pages avoid them.
    pages = ["".join(rng.choices(fragments, k=12)) + "x\"'-->" for _ in range(3000)]
    expected = {page: polls.extract_hrefs(page) for page in pages}
    assert_expression_results(
        spark, lambda page: array_remove(anchor_targets(page), ""), expected
    )


def test_anchor_targets_handles_very_long_page(spark):
    padding = concat(
        lit("<!--"),
        repeat(lit("-x"), 500_000),
        lit("--><a"),
        repeat(lit(" a=b"), 200_000),
    )
    assert spark.range(1).select(
        anchor_targets(concat(padding, lit(" href=last>")))
    ).first()[0] == ["last"]
