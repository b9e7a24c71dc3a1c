"""Tests for detecting benchmark contamination in documents, using synthetic questions."""

import random
import re
from itertools import groupby
from unittest.mock import patch

import pytest

from formguide.llm import decontamination, queries
from formguide.llm.decontamination import drop_contaminated, find_contamination
from formguide.llm.tables import read_text_table
from tests.compare import assert_same_rows, get_final_plan, collect_tuples
from tests.llm.samples import documents, make_edge_case_rows, prose, table

QUESTION = "{} walks {} {} to school and then {} runs {} {} to the lake. How many {} has {} covered on the whole way?"
ORIGINAL = QUESTION.format("Tom", 3, "miles", "Tom", 5, "miles", "miles", "Tom")
SUBSTITUTED_VARIANT = QUESTION.format(
    "Ines", "1,200", "metres", "Ines", "seven", "metres", "metres", "Ines"
)
INCONSISTENT_VARIANT = QUESTION.format("Ann", 3, "hours", "Ben", 5, "kg", "euros", "Cy")
PASSAGE = prose(60, 50, "bb")
SHORT = "Which planet is the largest?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, PASSAGE),
    (3, PASSAGE),
    (4, SHORT),
    (5, None),
    (6, ""),
    (7, "ka"),
]


def embed_in_prose(passage):
    return f"{prose(40, 1)} {passage} {prose(40, 2)}"


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, item_id="int64", text="string")


@pytest.mark.parametrize("broadcast_windows", [10**6, 0], ids=["broadcast", "shuffled"])
def test_detects_verbatim_and_consistently_substituted_items(
    spread_out, broadcast_windows
):
    words = PASSAGE.split()
    cases = [
        (embed_in_prose(ORIGINAL), [1], False),
        (embed_in_prose(ORIGINAL.upper().replace(" ", " -\n")), [1], False),
        (ORIGINAL.title(), [1], False),
        (embed_in_prose(SUBSTITUTED_VARIANT), [1], True),
        (f"{SUBSTITUTED_VARIANT} {ORIGINAL}", [1], True),
        (embed_in_prose(INCONSISTENT_VARIANT), [], False),
        (f"{prose(30_000, 3)} {SHORT}", [4], False),
        (embed_in_prose(" ".join(words[10:23])), [2, 3], False),
        (embed_in_prose(" ".join(words[10:22])), [], False),
        (
            embed_in_prose(" ".join([*words[:9], "inserted", *words[9:18]])),
            [2, 3],
            False,
        ),
    ]
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    docs_df = documents(spread_out, [*rows, *make_edge_case_rows(), (None, SHORT)])
    result_df = find_contamination(
        docs_df, benchmark(spread_out), max_broadcast_windows=broadcast_windows
    )
    expected = [
        (doc_id, bool(item_ids), item_ids, is_variant)
        for doc_id, (_, item_ids, is_variant) in enumerate(cases)
    ]
    expected += [
        *((doc_id, False, [], False) for doc_id, _ in make_edge_case_rows()),
        (None, True, [4], False),
    ]
    assert_same_rows(result_df.drop("coverage"), expected)


@pytest.mark.parametrize("broadcast_windows", [10**6, 0], ids=["broadcast", "shuffled"])
def test_value_heavy_items_are_compared_in_full(spread_out, broadcast_windows):
    format_question = (
        "{} walks {} {} in {} hours and {} walks {} {} in {} {}. Who is faster?".format
    )
    variant = format_question("Ines", 7, "km", 6, "Bo", 9, "km", 8, "hours")
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 20))) for start in (1, 51)
    )
    items = [
        (1, format_question("Tom", 3, "miles", 2, "Ann", 5, "miles", 4, "hours")),
        (2, "What is 12 times 7?"),
        (3, f"add {numbers}"),
        (4, "Give the next term of this plain row: " + "1 2 " * 10),
        (5, "11 13 17 19"),
    ]
    cases = [
        (embed_in_prose(variant), [1], 1.0, True),
        (variant.removeprefix("Ines walks 7"), [1], 15 / 18, True),
        (variant.removesuffix("Who is faster?"), [1], 15 / 18, True),
        (embed_in_prose("What is 9 times 31?"), [2], 1.0, True),
        (embed_in_prose("What is 9 plus 31?"), [], 0.0, False),
        (embed_in_prose(f"add {other_numbers}"), [3], 1.0, True),
        (embed_in_prose(other_numbers), [], 0.0, False),
        (embed_in_prose(numbers), [3], 20 / 21, False),
        ("Give the next term of this plain row: " + "5 6 " * 10, [4], 1.0, True),
        (
            "Give the next term of this plain row: " + "5 6 " * 4 + other_numbers,
            [],
            0.0,
            False,
        ),
        (embed_in_prose("11, 13, 17, 19"), [5], 1.0, False),
    ]
    docs_df = documents(
        spread_out, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    result_df = find_contamination(
        docs_df, benchmark(spread_out, items), max_broadcast_windows=broadcast_windows
    )
    assert_same_rows(
        result_df.drop("contaminated"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


def test_detects_short_and_unsegmented_items_and_ignores_generic_templates(spark):
    format_question = "小明有{}个苹果，他又买了{}个，现在一共有多少个苹果？".format
    items = [
        (1, "Define photosynthesis briefly."),
        (2, "Osmosis"),
        (3, format_question(3, 5)),
        (4, "Who is Barack Obama?"),
    ]
    cases = [
        (embed_in_prose("Define photosynthesis briefly."), [1]),
        (embed_in_prose("we define photosynthesis, briefly, as"), []),
        ("Terms:\r\nOsmosis\r\nMore", [2]),
        (embed_in_prose("Osmosis"), []),
        (f"这是今天的作业{format_question(3, 5)}请写出过程", [3]),
        (format_question(12, 7), [3]),
        ("小明有3个朋友", []),
        (embed_in_prose("who is BARACK OBAMA"), [4]),
        ("Our guest, who is Mary Jones, bakes bread.", []),
    ]
    result_df = find_contamination(
        documents(spark, list(enumerate(text for text, _ in cases))),
        benchmark(spark, items),
    )
    assert collect_tuples(result_df, "doc_id", "item_ids") == list(
        enumerate(ids for _, ids in cases)
    )


def test_common_prefix_generates_no_candidates_but_counts_towards_coverage(spark):
    prefix = "which of the following statements is true regarding this"
    suffixes = [
        " ".join(
            f"w{chr(97 + n // 26)}{chr(97 + n % 26)}{letter}"
            for letter in "abcdefghijkl"
        )
        for n in range(600)
    ]
    items = [(n, f"{prefix} {suffix}") for n, suffix in enumerate(suffixes)]
    gapped_match = f"{prefix} (see the figure) {suffixes[7][:39]}"
    docs_df = documents(
        spark,
        [*((n, f"{prefix} {prose(9, n)}") for n in range(100)), (100, gapped_match)],
    )
    with patch.object(
        decontamination, "_stretches", wraps=decontamination._stretches
    ) as spy:
        result_df = find_contamination(docs_df, benchmark(spark, items))
    assert collect_tuples(
        result_df.filter("contaminated"), "doc_id", "item_ids", "coverage"
    ) == [(100, [7], 17 / 21)]
    assert [len(row.places) for row in spy.call_args.args[1].collect()] == [2]


VALUES = {
    "<number>": ["2", "3", "45", "600"],
    "<name>": ["Ann", "Bo", "Cy"],
    "<unit>": ["kg", "miles", "hours"],
}
PLAIN_WORDS = "the of is buys sells apples pears road lake total".split()


def reference_coverage(item, text):
    """Compute the fraction of ``item`` covered by ``text`` by aligning the item's template at every offset."""
    placeholders = {
        value: placeholder for placeholder, values in VALUES.items() for value in values
    }

    def find_matched_positions(offset, normalize):
        aligned = {pos - offset: normalize(token) for pos, token in enumerate(text)}
        runs = groupby(
            range(len(item)), lambda pos: normalize(item[pos]) == aligned.get(pos)
        )
        runs = [list(run) for is_match, run in runs if is_match]
        return {pos for run in runs if len(run) >= min(8, len(item)) for pos in run}

    covered, covered_verbatim = set(), set()
    for offset in range(-len(item), len(text)):
        exact_matches, template_matches = find_matched_positions(
            offset, str
        ), find_matched_positions(offset, lambda token: placeholders.get(token, token))
        substitutions = {
            (item[pos], text[pos + offset])
            for pos in template_matches
            if item[pos] not in PLAIN_WORDS
        }
        covered |= (
            template_matches
            if len(dict(substitutions)) >= 0.8 * len(substitutions)
            else exact_matches
        )
        covered_verbatim |= exact_matches
    fixed_words = [item[pos] for pos in covered if item[pos] in PLAIN_WORDS]
    count = len(
        covered
        if set(fixed_words) - {"the", "of", "is"}
        and (len(covered) == len(item) or fixed_words[3:])
        else covered_verbatim
    )
    return count / len(item) if count >= min(13, 0.7 * len(item)) else None


def test_coverage_matches_reference_on_random_variants(spread_out):
    rng = random.Random(0)
    tokens = [
        *PLAIN_WORDS * 2,
        *(value for values in VALUES.values() for value in values),
    ]
    prefix = rng.choices(tokens, k=10)
    items = [
        prefix * (n % 2) + rng.choices(tokens, k=rng.randrange(5, 22))
        for n in range(16)
    ]

    def perturb_item(item):
        substitutions = {
            old: new
            for values in VALUES.values()
            for old, new in zip(values, rng.sample(values, len(values)))
        }
        inconsistent_choices = (
            {old: values for values in VALUES.values() for old in values}
            if rng.random() < 0.3
            else {}
        )
        variant = [
            rng.choice(
                inconsistent_choices.get(token, [substitutions.get(token, token)])
            )
            for token in item
        ]
        split_pos = rng.randrange(2 * len(variant))
        return [
            *rng.choices(tokens, k=5),
            *variant[:split_pos],
            "aside",
            *variant[split_pos + rng.choice([0, 0, 4, 30]) :],
        ]

    texts = [perturb_item(rng.choice(items)) for _ in range(120)]
    coverage_rows = [
        (doc_id, item_id, reference_coverage(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [row for row in coverage_rows if row[2]]
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, token_lists))) for token_lists in (texts, items)
    )
    result_df = decontamination.find_item_matches(
        documents(spread_out, doc_rows), benchmark(spread_out, item_rows)
    )
    assert_same_rows(result_df.select("doc_id", "item_id", "coverage"), expected)
    assert 40 < len(expected) < 110


def test_drops_only_contaminated_rows(spark):
    clean_df = drop_contaminated(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (4, SUBSTITUTED_VARIANT),
                (None, SUBSTITUTED_VARIANT),
            ],
        ),
        benchmark(spark),
    )
    assert_same_rows(clean_df, documents(spark, make_edge_case_rows()))


def test_handles_empty_tables_and_null_item_id(spark):
    docs_df = documents(spark, [(1, ORIGINAL)])
    assert find_contamination(docs_df.limit(0), benchmark(spark)).isEmpty()
    assert collect_tuples(find_contamination(docs_df, benchmark(spark, []))) == [
        (1, False, [], 0.0, False)
    ]
    assert collect_tuples(
        find_contamination(docs_df, benchmark(spark, [(None, ORIGINAL)]))
    ) == [(1, True, [], 1.0, False)]


def test_query_flags_contaminated_sample_documents(spark, medium_tables):
    items = [
        text.lower()
        for _, text in collect_tuples(
            read_text_table(spark, medium_tables, "benchmark")
        )
    ]
    doc_rows = collect_tuples(
        read_text_table(spark, medium_tables, "documents"), "doc_id", "text"
    )
    result_df = queries.benchmark_contamination(spark, medium_tables)
    assert not re.search("Python|Arrow|Cartesian", get_final_plan(result_df))
    expected = [
        (doc_id, any(item in text.lower() for item in items))
        for doc_id, text in doc_rows
    ]
    assert collect_tuples(result_df, "doc_id", "contaminated") == expected
