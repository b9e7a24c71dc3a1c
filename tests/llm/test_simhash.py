"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from formguide.llm import queries
from formguide.llm.components import connected_components
from formguide.llm.simhash import (
    _build_tiles,
    assign_anchors,
    drop_near_duplicates,
    find_fingerprint_roots,
    group_near_duplicates,
)
from formguide.llm.tables import read_text_table
from formguide.sources.scratch import materialize
from tests.compare import assert_same_rows, get_final_plan, collect_tuples
from tests.llm.samples import documents, make_edge_case_rows, prose
from tests.traffic import traffic


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_component_roots(fingerprints, max_distance=3):
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    roots = {}
    for root in sorted(set(fingerprints)):
        component = [] if root in roots else [root]
        for value in component:
            roots[value] = root
            neighbors = {
                other
                for other in fingerprints
                if ((value ^ other) % 2**64).bit_count() <= max_distance
            }
            component += neighbors - set(component)
    return roots


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_component_roots([value for _, value in fingerprints])
    min_id_by_root = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_id_by_root.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def test_query_matches_pairwise_reference(spark, small_tables):
    rows = collect_tuples(
        read_text_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_groups(rows)
    ]
    assert_same_rows(queries.simhash_components(spark, small_tables), expected)


def test_handles_edge_case_rows(spread_out):
    rows = [
        *make_edge_case_rows(),
        (20, "a b c d"),
        (21, "A\tB  C\nD"),
        (22, "é 🌲 ж"),
        (23, "a b"),
        (24, prose(30_000, 2) + " a"),
    ]
    input_df = documents(spread_out, rows)
    groups_df = group_near_duplicates(input_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        groups_df,
        [
            (doc_id, signed(value), component_id)
            for doc_id, value, component_id in reference_groups(rows)
        ],
    )
    assert group_near_duplicates(input_df.limit(0)).isEmpty()


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_splits_skewed_anchors_without_losing_edges(spread_out, distance):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    originals = [rng.getrandbits(64) for _ in range(200)]
    variants = [
        flip_random_bits(value, distance + i % 2) for i, value in enumerate(originals)
    ]
    fingerprints = list(
        map(
            signed,
            [
                *originals,
                *variants,
                *(
                    flip_random_bits(originals[0], rng.randint(1, 4))
                    for _ in range(200)
                ),
            ],
        )
    )
    fingerprints_df = spread_out.createDataFrame(zip(fingerprints), "fingerprint long")
    expected = [
        (value, root)
        for value, root in reference_component_roots(fingerprints, distance).items()
        if value != root
    ]
    assert_same_rows(
        find_fingerprint_roots(fingerprints_df, distance, tile_side=16), expected
    )


def test_fingerprint_half_probes_exactly_the_anchors_within_radius_plus_threshold(
    spark,
):
    def is_anchor(word):
        return all(
            sum(bit >> digit & word >> bit & 1 for bit in range(32)) % 2 == 0
            for digit in range(5)
        )

    fingerprint_half = 0x9ABC1234
    masks = [0, *(1 << bit for bit in range(32))]
    neighbors = {
        fingerprint_half ^ mask_a ^ mask_b for mask_a in masks for mask_b in masks
    }
    anchors_df = assign_anchors(
        spark.range(1).select(F.lit(fingerprint_half).alias("fingerprint"))
    ).filter(F.col("anchor") < 2**32)
    assert collect_tuples(anchors_df.filter("NOT resides"), "anchor") == [
        (word,) for word in sorted(neighbors) if is_anchor(word)
    ]
    ((nearest_anchor,),) = collect_tuples(anchors_df.filter("resides"), "anchor")
    assert (
        is_anchor(nearest_anchor)
        and (nearest_anchor ^ fingerprint_half).bit_count() <= 1
    )


def test_connects_long_chain_and_star_components_across_groups(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *(sorted(pair, reverse=True) for pair in zip(chain, chain[1:])),
        *([n, 1000] for n in range(1001, 1100)),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, root long"), links_per_group=60
    )
    assert collect_tuples(roots_df) == [
        *((n, 0) for n in range(1, 200)),
        *((n, 1000) for n in range(1001, 1100)),
    ]


def test_deduplication_keeps_one_row_per_group(spread_out):
    text_a, text_b, text_c = (prose(80, seed) for seed in range(3))
    rows = [
        (3, text_a),
        (2, text_a.upper()),
        (None, text_a),
        *[(5, text_b), (None, text_c)] * 2,
        (7, None),
        (8, ""),
    ]
    expected_df = documents(
        spread_out, [(2, text_a.upper()), (5, text_b), (None, text_c), (7, None)]
    )
    assert_same_rows(drop_near_duplicates(documents(spread_out, rows)), expected_df)


def test_anchor_assignments_are_not_broadcast_despite_small_size_estimate(spark):
    fingerprints_df = materialize(
        spark.range(500).select(F.col("id").alias("fingerprint"))
    )
    assert "Broadcast" not in get_final_plan(
        _build_tiles(assign_anchors(fingerprints_df), 16)
    )


def test_joins_groups_to_documents_without_broadcast(spark):
    rows = [(1, prose(3000, 1)), (2, prose(3000, 1) + " a"), (3, prose(80, 2))]
    assert "Broadcast" not in get_final_plan(
        group_near_duplicates(documents(spark, rows))
    )


def test_resolves_chains_across_groups_without_broadcast(spark):
    edges_df = spark.range(1, 12).selectExpr("id AS node", "id - 1 AS root")
    with traffic(spark) as metrics:
        roots = collect_tuples(connected_components(edges_df, links_per_group=6))
    assert (roots, metrics.broadcasts) == ([(node, 0) for node in range(1, 12)], 0)
