"""Tests for the column expressions that parse pages. All malformed markup and JSON is synthetic."""

import html
import json
import math
import re
from datetime import date, datetime
from html.entities import html5
from random import Random

import pytest
from pyspark.sql import functions as F

from formguide.functions import markup, odds, payloads, text, urls
from formguide.functions.numbers import parse
from formguide.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, schema
from formguide.sources.inputs import create_small_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against a dict of inputs to expected outputs."""

    def assert_cases(expression, cases):
        input_df = create_small_dataframe(spark, zip(cases), schema(text=STRING))
        assert (
            dict(input_df.select("text", expression(F.col("text"))).collect()) == cases
        )

    return assert_cases


def random_texts(tokens, max_tokens):
    rng = Random(0)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(4000)
    }


def test_unescape_matches_left_to_right_decoder(check):
    def decode_escape(match):
        code = match[0][1:]
        return (
            chr(int(code[1:], 16))
            if len(code) > 1
            else {"n": "\n", "r": "\r", "t": "\t"}.get(code, code)
        )

    tokens = ["\\"] * 3 + ["5C", "22", "00", "e9", *"xuntb/'\"é🌲\n%+"]
    pattern = re.compile(r"""\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|[\\'"nrt])""")
    check(
        payloads.unescape,
        {raw: pattern.sub(decode_escape, raw) for raw in random_texts(tokens, 9)}
        | {None: None},
    )


def test_is_json_matches_strict_parser(check):
    def is_valid(candidate):
        try:
            json.loads(candidate, parse_constant=int)
        except ValueError:
            return False
        return True

    tokens = [
        *"{}[],10- ",
        '"a":',
        '"a"',
        "'a'",
        ".5",
        "null",
        "NaN",
        '"\t"',
        "{}",
        "[]",
    ]
    check(
        payloads.is_json,
        {candidate: is_valid(candidate) for candidate in random_texts(tokens, 5)},
    )


def test_extracts_payload_from_last_closed_script_with_marker(check):
    check(
        lambda page: payloads.extract_embedded_json(markup.scripts(page), "data"),
        {
            "<script>data('1')</script><script></script><script>data('2')</script><script>x('3')</script>": "2",
            "<SCRIPT type='a>b'>data('1 < 2') ; more('3')</Script >": "1 < 2",
            "<script>data('1')</script><script>data('2')": "1",
            "<script>data('it's (fine)')</script>": "it's (fine)",
            "<script>data('')</script>": "",
            "<script>DATA('1')</script>": None,
            "<script>data') then ('1')</script>": None,
            "<script>data('1</script>": None,
            "<!-- <script>data('1')</script> -->": None,
            None: None,
        },
    )


def test_parses_multi_megabyte_page_without_truncation(check):
    page = (
        "<p>x</p>" * 100_000
        + "<script>data('"
        + "<'\\x41" * 300_000
        + "')</script><title>End</title>"
    )
    check(
        lambda col: F.length(
            payloads.extract_embedded_json(markup.scripts(col), "data")
        ),
        {page: 900_000},
    )
    check(
        lambda col: markup.extract_title(markup.strip_scripts_and_comments(col)),
        {page: "End"},
    )


def test_extracts_label_text(check):
    check(
        lambda page: markup.plain_text(
            markup.extract_label(markup.strip_scripts_and_comments(page), "team-home")
        ),
        {
            '<label>x</label><label for="team-home">A</label><label for="team-home"> B </label>': " B ",
            "<LABEL class='a>b' FOR = 'team-home'><i></i>A <b>&amp;</b> B&#x27;s &Eacute;</label>": "A & B's É",
            "<label for=team-home>&lt;b&gt; &amp;amp;</label>": "<b> &amp;",
            '<label data-for="team-home">A</label><label for="team-home-2">B</label>': "",
            """<script>write('<label for="team-home">A</label>')</script>""": "",
            None: "",
        },
    )


def test_decode_entities_matches_html_unescape(check):
    code_points = [
        *range(300),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F332,
        0x1FFFF,
        0x10FFFD,
        0x110000,
        2**70,
    ]
    entities = [
        *(f"&{name}" for name in html5),
        *(f"&#{code};x&#X0{code:x}" for code in code_points),
    ]
    tokens = [*"&&&#;;xX09fé \n", "amp", "not", "notin", "lt", "&#", "&#x", "0000000"]
    texts = {*entities, *random_texts(tokens, 8)}
    check(
        text.decode_entities, {raw: html.unescape(raw) for raw in texts} | {None: None}
    )


def test_title_dates(check):
    valid_cases = dict.fromkeys(
        ["A (August 08 2015) (x)", "(august 8 2015)", "(AUGUST  8  2015)"],
        date(2015, 8, 8),
    )
    invalid_titles = [
        "(Aug 8 2015)",
        "(February 29 2015)",
        "(B) (May 1 2015)",
        ") (May 1 2015)",
        "(May 1 15)",
        "May 1 2015",
    ]
    check(markup.title_date, valid_cases | dict.fromkeys([*invalid_titles, None]))


def test_sitemap_locations(check):
    page = "<loc>\n a </loc><lastmod>1</lastmod><loc><![CDATA[b]]></loc><location>x</location><loc>cut"
    check(markup.sitemap_locations, {page: ["a", "b"], "": [], None: None})


def test_url_keys(check):
    check(
        lambda url: F.struct(
            urls.kind(url), urls.match_id(url), urls.league(url), urls.season(url)
        ),
        {
            "h/match/007?x=/league/EPL/2014": ("match", 7, None, None),
            "h/league/La_liga/2014?page=2": ("league", None, "La_liga", "2014"),
            "h/sitemap.xml?page=2": ("sitemap", None, None, None),
            **dict.fromkeys(
                [
                    "h/match/1/",
                    "h/Match/1",
                    "h/match/1\n",
                    "h/match/١",
                    f"h/match/{'9' * 19}",
                    "h/league//2014",
                    "",
                ],
                ("other", None, None, None),
            ),
        },
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (INT, {"-7": -7, "+07": 7}, ["", " 7", "7.5", "2147483648", "n/a"]),
        (BIGINT, {"2147483648": 2**31}, ["9" * 19, "7L"]),
        (
            DOUBLE,
            {"1": 1.0, "-.5": -0.5, "2E-1": 0.2},
            ["NaN", "Infinity", "1e999", "1,5", "1d", "0x1p0"],
        ),
        (DATE, {"2020-02-29": date(2020, 2, 29)}, ["2021-02-29", "2021", "2021-1-1"]),
        (
            TIMESTAMP,
            {"2021-03-28 02:30:00": datetime(2021, 3, 28, 2, 30)},
            ["2021-03-28", "2021-03-28 25:00:00"],
        ),
    ],
)
def test_parse_casts_valid_values_and_returns_null_for_invalid(
    check, kind, readable, unreadable
):
    check(lambda col: parse(col, kind), readable | dict.fromkeys([*unreadable, None]))


def test_normalizes_names(check):
    check(
        text.folded_name,
        {"\tE\u0301TOILE \n": "étoile", "A  B": "a  b", "": "", None: None},
    )


def test_outcome_probabilities_match_poisson_reference(spark):
    def poisson_pmf(mean):
        return [
            math.exp(goals * math.log(mean or 1e-300) - mean - math.lgamma(goals + 1))
            for goals in range(300)
        ]

    valid_means = [
        (0.0, 0.0),
        (0.0, 2.0),
        (1.4, 0.0),
        (1.7, 0.9),
        (0.3, 6.0),
        (100.0, 95.0),
    ]
    means = [*valid_means, (None, 1.0), (math.nan, 1.0), (1.0, -1.0), (math.inf, 1.0)]
    means_df = create_small_dataframe(spark, means, schema(own=DOUBLE, other=DOUBLE))
    actual = [
        row[0]
        for row in means_df.select(
            odds.outcome_probabilities(means_df.own, means_df.other)
        ).collect()
    ]
    assert actual[len(valid_means) :] == [None] * 4
    for pair, probabilities in zip(valid_means, actual):
        team_pmf, opponent_pmf = map(poisson_pmf, pair)
        assert probabilities.win == pytest.approx(
            sum(p * sum(opponent_pmf[:goals]) for goals, p in enumerate(team_pmf))
        )
        assert probabilities.draw == pytest.approx(math.sumprod(team_pmf, opponent_pmf))
