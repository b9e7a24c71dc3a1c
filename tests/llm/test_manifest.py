"""Tests for the Merkle manifest against an in-memory reference tree. All rows and tampering are synthetic."""

import zlib
from collections import Counter
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from formguide.llm import queries
from formguide.llm.manifest import ManifestLayout, Manifest, is_proof_valid
from formguide.llm.midstates import MidstateTree
from formguide.llm.tables import read_text_table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import make_edge_case_rows, table

COLUMNS = {
    "doc_id": "int64",
    "source": "string",
    "lang": "string",
    "n_chars": "int64",
    "text": "string",
}


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_proof(nodes, index, arity):
    """Return the Merkle root and the sibling hashes on the path from leaf ``index``, rehashing every parent."""
    proof = []
    while len(nodes) > 1:
        start = index - index % arity
        proof.append(
            ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + arity]))
        )
        nodes, index = [
            digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)
        ], index // arity
    return nodes[0], proof


def null_first(value):
    return value is not None, value.encode() if isinstance(value, str) else value or 0


def reference_verify(rows, rows_to_verify, arity=2):
    """Yield the expected ``verify`` result for each row to verify by rebuilding the trees with its leaf hash."""
    groups = sorted({row[2] for row in rows}, key=null_first)
    entries = [
        sorted((null_first(row[0]), leaf(row)) for row in rows if row[2] == group)
        for group in groups
    ]
    trees = [[node for _, node in tree] for tree in entries]
    subroots = [reference_merkle_proof(tree, 0, arity)[0] for tree in trees]
    for row in rows_to_verify:
        indexed_leaves = (
            (key, node, tree_idx, i)
            for tree_idx, nodes in enumerate(entries)
            for i, (key, node) in enumerate(nodes)
        )
        _, tree_idx, i = min(
            (node != leaf(row), tree_idx, i)
            for key, node, tree_idx, i in indexed_leaves
            if key == null_first(row[0])
        )
        root, subroot_proof = reference_merkle_proof(subroots, tree_idx, arity)
        new_subroot, leaf_proof = reference_merkle_proof(
            [*trees[tree_idx][:i], leaf(row), *trees[tree_idx][i + 1 :]], i, arity
        )
        computed_root, _ = reference_merkle_proof(
            [*subroots[:tree_idx], new_subroot, *subroots[tree_idx + 1 :]],
            tree_idx,
            arity,
        )
        yield row[0], trees[tree_idx][i], subroots[
            tree_idx
        ], root, leaf_proof + subroot_proof, computed_root, computed_root == root


def make_skewed_rows():
    """Build one large group, groups of 1-9 rows, and edge-case texts and IDs. A third of the rows have a null ID."""
    rows = [(doc_id, "web", "en", 1, f"text {doc_id}") for doc_id in range(-20, 45)]
    langs = [None, "", "de", "Z", "é", "\uffff", "🌲", "fr", "x"]
    rows += [
        (100 * size + i, None, lang, None, "t")
        for size, lang in enumerate(langs, 1)
        for i in range(size)
    ]
    rows += [
        (doc_id and 2000 + doc_id, "", "en", 0, text)
        for doc_id, text in make_edge_case_rows()
    ]
    return rows + [(None, "hot", "en", i % 40, "same") for i in range(60)]


@pytest.mark.parametrize(("arity", "tile_levels"), [(2, 2), (3, 7)])
def test_proofs_and_computed_roots_match_reference(spread_out, arity, tile_levels):
    rows = make_skewed_rows()
    rows_to_verify = [
        (*row[:4], f"{row[4]}!") if i % 3 == 0 else row for i, row in enumerate(rows)
    ]
    manifest = Manifest.build(
        table(spread_out, rows, **COLUMNS),
        ManifestLayout(arity=arity, tile_levels=tile_levels),
    )
    expected = list(reference_verify(rows, rows_to_verify, arity))
    assert [verified for *_, verified in expected] == [
        i % 3 > 0 for i in range(len(rows))
    ]
    assert_same_rows(
        manifest.verify(table(spread_out, rows_to_verify, **COLUMNS)), expected
    )


def test_fold_resumes_from_midstates_without_reading_left_siblings():
    nodes = [digest(str(i)) for i in range(11)]
    tree = MidstateTree(nodes, 4, 2, [{"left": digest("l"), "right": digest("r")}])
    for slot in tree._slots:
        slot.left = None
    subroots = [
        reference_merkle_proof([*nodes[:i], digest("new"), *nodes[i + 1 :]], 0, 4)[0]
        for i in range(11)
    ]
    assert tree.fold(np.arange(11), [digest("new")] * 11) == [
        digest(digest("l"), subroot, digest("r")) for subroot in subroots
    ]


def test_saved_single_row_manifest_detects_added_and_deleted_rows(spark, tmp_path):
    row = (1, "s", "en", 1, "a")
    added_row = (2, "s", "en", 1, "a")
    Manifest.build(table(spark, [row], **COLUMNS)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    leaf_hash = leaf(row)
    assert collect_tuples(
        manifest.verify(table(spark, [row, added_row], **COLUMNS))
    ) == [
        (1, leaf_hash, leaf_hash, leaf_hash, [], leaf_hash, True),
        (2, None, None, leaf_hash, None, None, False),
    ]
    assert collect_tuples(
        manifest.missing_from(table(spark, [added_row], **COLUMNS))
    ) == [(1, leaf_hash)]


def test_validates_row_and_proof_against_root_alone(spark):
    rows = make_skewed_rows()
    _, _, _, roots, proofs, _, _ = zip(*reference_verify(rows, rows))
    cases = [(*row, proof, True) for row, proof in zip(rows, proofs)]
    cases += [
        (*row[:4], f"{row[4]}!", proof, False) for row, proof in zip(rows, proofs)
    ]
    cases += [
        (*rows[0], proof, False) for proof in (proofs[1], proofs[0][:-1], [], None)
    ]
    row_schema = (
        "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
    )
    input_df = spark.createDataFrame(
        cases,
        f"{row_schema}, proof ARRAY<STRUCT<left STRING, right STRING>>, sound BOOLEAN",
    )
    result_df = input_df.select("sound", is_proof_valid(roots[0]), is_proof_valid(None))
    assert set(collect_tuples(result_df)) == {
        (True, True, False),
        (False, False, False),
    }


def test_manifest_diff_matches_table_diff(spread_out):
    rows = make_skewed_rows()
    edited_rows = [
        (*row[:2], "en", *row[3:]) if row[2] in (None, "de") else row
        for row in rows[3:-25]
    ] + [rows[9]] * 2
    old_manifest, new_manifest = (
        Manifest.build(table(spread_out, snapshot, **COLUMNS))
        for snapshot in (rows, edited_rows)
    )
    differences = Counter(rows) - Counter(edited_rows), Counter(edited_rows) - Counter(
        rows
    )
    removed, added = (
        Counter(row[0] for row in difference.elements()) for difference in differences
    )
    assert_same_rows(
        old_manifest.changes_to(new_manifest),
        [(key, removed[key], added[key]) for key in removed | added],
    )
    assert old_manifest.changes_to(old_manifest).isEmpty()
    with pytest.raises(ValueError, match="different things"):
        old_manifest.changes_to(
            replace(new_manifest, layout=ManifestLayout(columns=["text"]))
        )


def test_empty_table_has_no_root(spark):
    empty_df = table(spark, [], **COLUMNS)
    manifest = Manifest.build(empty_df)
    assert (
        manifest.root is None
        and manifest.verify(empty_df).isEmpty()
        and manifest.changes_to(manifest).isEmpty()
    )


def test_audit_flags_exactly_the_tampered_documents(spark, small_tables):
    rows = collect_tuples(read_text_table(spark, small_tables, "documents"), *COLUMNS)
    rows_to_verify = [
        (*row[:3], row[3] + (zlib.crc32(str(row[0]).encode()) % 7 == 0), row[4])
        for row in rows
    ]
    expected = [
        (*fields, digest(*map("".join, proof)), computed_root, verified)
        for *fields, proof, computed_root, verified in reference_verify(
            rows, rows_to_verify
        )
    ]
    audit_df = queries.manifest_audit(spark, small_tables)
    assert_same_rows(audit_df, expected)
    assert 0 < audit_df.filter(~F.col("verified")).count() < len(rows) / 4
