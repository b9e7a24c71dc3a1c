"""Tests for license detection on synthetic repositories."""

import math
import re
import textwrap
from collections import Counter

import pytest

from formguide.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from formguide.llm.licenses import scan_licenses, compute_similarities
from tests.compare import assert_same_rows, get_final_plan, collect_tuples
from tests.llm.samples import make_edge_case_rows, prose, table


def make_license_text(spdx_id, line_prefix=""):
    """Return the longest template for a license, rewrapped and preceded by a copyright line."""
    text = max(
        (text for template_id, text in TEMPLATES if template_id == spdx_id), key=len
    )
    lines = [
        "Copyright (c) 2020 A. Person. All rights reserved.",
        "",
        *textwrap.wrap(text, 60),
    ]
    return "".join(f"{line_prefix}{line}\n" for line in lines)


def files(spark, rows):
    return table(
        spark, rows, doc_id="int64", repository="string", path="string", text="string"
    )


def test_files_use_own_license_or_inherit_from_nearest_directory(spread_out):
    code = prose(50, 1)
    cases = [
        ("one", "LICENSE", make_license_text("MIT"), "MIT", "own", None),
        ("one", "./src//deep/a.py", code, "MIT", "inherited", ""),
        (
            "one",
            "src/b.py",
            make_license_text("GPL-2.0", "# ") + code,
            "GPL-2.0",
            "own",
            None,
        ),
        (
            "one",
            "src/c.c",
            f"/*\n{make_license_text('BSD-2-Clause', ' * ')} */\n{code}",
            "BSD-2-Clause",
            "own",
            None,
        ),
        (
            "one",
            "src/license.py",
            "He lost his driving license last year.",
            "MIT",
            "inherited",
            "",
        ),
        (
            "one",
            "vendor/COPYING.txt",
            make_license_text("BSD-3-Clause"),
            "BSD-3-Clause",
            "own",
            None,
        ),
        ("one", "vendor/lib/d.c", None, "BSD-3-Clause", "inherited", "vendor"),
        ("one", "vendored/e.c", code, "MIT", "inherited", ""),
        ("one", "vendor/odd/LICENSE", "Ask us first.", "NOASSERTION", "own", None),
        ("one", "vendor/odd/f.c", code, "NOASSERTION", "inherited", "vendor/odd"),
        ("one", None, code, None, "none", None),
        ("two", "src/a.py", code, None, "none", None),
        (
            "two",
            "essay",
            f"{prose(30_000, 2)}\nLicensed under CC BY-SA 4.0.",
            "CC-BY-SA-4.0",
            "own",
            None,
        ),
        (
            "two",
            "poem",
            f"{code}\nAll rights reserved.",
            ALL_RIGHTS_RESERVED,
            "own",
            None,
        ),
        (
            "two",
            "tie",
            "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: ISC",
            "MIT",
            "own",
            None,
        ),
        (None, "a/LICENSE-MIT", make_license_text("MIT"), "MIT", "own", None),
        (
            None,
            "a/LICENSE-APACHE",
            make_license_text("Apache-2.0"),
            "Apache-2.0",
            "own",
            None,
        ),
        (None, "a/b/main.rs", code, "Apache-2.0 AND MIT", "inherited", "a"),
        (
            None,
            "b/LICENSE",
            "SPDX-License-Identifier: MIT OR ISC",
            "MIT OR ISC",
            "own",
            None,
        ),
        (None, "b/COPYING", make_license_text("GPL-2.0"), "GPL-2.0", "own", None),
        (None, "b/main.rs", code, "GPL-2.0 AND (MIT OR ISC)", "inherited", "b"),
    ]
    licenses_df = scan_licenses(
        files(spread_out, [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)])
    )
    expected = [(doc_id, *case[3:]) for doc_id, case in enumerate(cases)]
    assert (
        collect_tuples(licenses_df, "doc_id", "license", "origin", "inherited_from")
        == expected
    )
    assert not re.search("Python|Arrow|Cartesian", get_final_plan(licenses_df))


def test_preserves_spdx_operators_and_distinguishes_similar_licenses(spark):
    spdx_cases = {
        "MIT OR Apache-2.0": "MIT OR Apache-2.0",
        "(GPL-2.0-only WITH Linux-syscall-note) AND Zed-9 */": "(GPL-2.0 WITH Linux-syscall-note) AND NOASSERTION",
        "LicenseRef-Ours": "NOASSERTION",
        **{spdx_id: spdx_id for spdx_id in ("EPL-2.0", "BUSL-1.1", "CC-BY-NC-ND-4.0")},
    }
    cases = {
        **{
            f"/* SPDX-License-Identifier: {expression}": expected
            for expression, expected in spdx_cases.items()
        },
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "GNU LIBRARY GENERAL PUBLIC LICENSE\n   Version 2, June 1991": "LGPL-2.0",
        "MOZILLA PUBLIC LICENSE\n   Version 1.1": "MPL-1.1",
        "This work is licensed under CC BY-SA 3.0": "NOASSERTION",
        make_license_text("GPL-2.0").replace("version 2", "version 4"): "NOASSERTION",
        "This work is licensed under Creative Commons Attribution-NoDerivs-ShareAlike 4.0 International": "NOASSERTION",
    }
    rows = [
        (doc_id, "one", "src/a.c", f"{text}\n\n{prose(50, 1)}")
        for doc_id, text in enumerate(cases)
    ]
    licenses_df = scan_licenses(
        files(spark, [*rows, (-1, "one", "LICENSE", make_license_text("ISC"))])
    ).filter("doc_id >= 0")
    assert collect_tuples(licenses_df, "doc_id", "license", "origin") == [
        (*case, "own") for case in enumerate(cases.values())
    ]


def test_detects_notices_without_license_keyword(spark):
    cases = [
        ("LICENSE", make_license_text("MIT"), "MIT", "own"),
        ("a.py", f"# Released under GPL v3\n{prose(50, 1)}", "GPL-3.0", "own"),
        ("essay", f"{prose(50, 1)}\nCC0-1.0\n{prose(50, 2)}", "CC0-1.0", "own"),
        ("art/LICENSE", "CC-BY-NC-4.0", "CC-BY-NC-4.0", "own"),
        ("art/poem", prose(50, 3), "CC-BY-NC-4.0", "inherited"),
        ("art/lied", "Komm mit.\nMit.\nKOMM MIT!", "CC-BY-NC-4.0", "inherited"),
        ("art/b.py", f"# MIT\n{prose(50, 1)}", "MIT", "own"),
        ("art/card", "license: mit", "MIT", "own"),
        ("art/tools/LICENSE", "mit", "MIT", "own"),
    ]
    licenses_df = scan_licenses(
        files(spark, [(doc_id, "one", *case[:2]) for doc_id, case in enumerate(cases)])
    )
    assert collect_tuples(licenses_df, "doc_id", "license", "origin") == [
        (doc_id, *case[2:]) for doc_id, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("templates", "min_similarity"),
    [
        (TEMPLATES, 0.7),
        ([("A", "use it freely"), ("B", "use it with care and with credit")], 0.3),
    ],
    ids=["standard", "custom"],
)
def test_detects_all_lines_meeting_similarity_threshold(
    spark, templates, min_similarity
):
    spans = (
        slice(None),
        slice(1, None),
        slice(-1),
        slice(1, -1),
        slice(-2, None),
        slice(None, None, 2),
    )
    lines = list(
        enumerate(
            sorted(
                {
                    " ".join(text.split()[span])
                    for _, text in templates
                    for span in spans
                }
            )
        )
    )
    similarities_df = compute_similarities(
        table(spark, lines, passage_hash="int64", passage="string"), templates
    )
    max_similarities = collect_tuples(
        similarities_df.groupBy("passage_hash").max("similarity")
    )
    input_df = files(
        spark, [(doc_id, None, None, f"qq\n\n{line}") for doc_id, line in lines]
    )
    matched_df = scan_licenses(input_df, templates, min_similarity).filter(
        "origin = 'own'"
    )
    assert collect_tuples(matched_df, "doc_id") == [
        (doc_id,) for doc_id, cosine in max_similarities if cosine >= min_similarity
    ]


def test_similarities_match_tf_idf_cosine_similarity(spark):
    templates = [("A", "use it freely"), ("B", "use it with care and with credit")]
    passage = "Use it, use it with joy"

    def count_terms(text):
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freqs = {
            term: sum(term in count_terms(template) for _, template in templates) or 2
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(2 / doc_freqs[term]))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    passage_vector = vectorize(passage)
    expected = {
        name: sum(
            w * passage_vector.get(term, 0) for term, w in vectorize(text).items()
        )
        for name, text in templates
    }
    similarities_df = compute_similarities(
        spark.createDataFrame([(1, passage)], "passage_hash long, passage string"),
        templates,
    )
    assert dict(
        collect_tuples(similarities_df, "license", "similarity")
    ) == pytest.approx(expected)


def test_handles_edge_case_rows(spark):
    input_df = files(
        spark, [(doc_id, None, "", text) for doc_id, text in make_edge_case_rows()]
    )
    assert_same_rows(
        scan_licenses(input_df).select("doc_id", "origin"),
        [(doc_id, "none") for doc_id, _ in make_edge_case_rows()],
    )
    assert scan_licenses(input_df.limit(0)).isEmpty()
