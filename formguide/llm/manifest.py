"""A Merkle manifest of a table: a single root digest that supports row inclusion proofs and change detection.

Each group of rows has its own Merkle tree, and a top-level tree over the groups' subroots gives the root.
Trees are partitioned into tiles of a fixed number of consecutive nodes. Tile roots form the nodes of
the next tier, so tasks process one tile at a time regardless of group size. Each tile is then joined to
its proof path to the root and verifies its own rows with a :class:`MidstateTree`. Only digests are shuffled.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from formguide.llm.midstates import MidstateTree
from formguide.operators.joins import lookup_join
from formguide.operators.ordering import with_row_number
from formguide.schemas import BIGINT, INT, STRING, schema
from formguide.sources import folders
from formguide.sources.scratch import materialize

_PROOF_TYPE = ArrayType(schema(left=STRING, right=STRING))
_TILE_KEYS = ("tree", "tile")


@dataclass(frozen=True)
class ManifestLayout:
    """The columns a manifest hashes and the shape of its Merkle trees.

    Each leaf hashes ``columns``. There is one tree per value of ``group``, with leaves sorted by
    ``key``. Each run of ``arity`` consecutive nodes, including a shorter final run, gets a parent until one
    node remains. ``tile_levels`` is the tile height; it bounds the work per task without affecting digests.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    arity: int = 2
    tile_levels: int = 11

    def __post_init__(self):
        if self.arity < 2 or self.tile_levels < 1:
            raise ValueError(
                f"need an arity of at least 2 and tiles of at least one level, got {self}"
            )

    @property
    def tile_nodes(self) -> int:
        """The maximum number of nodes in a tile's bottom level."""
        return self.arity**self.tile_levels


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return a row's SHA-256 digest, encoding nulls as '-' and other values as '<byte length>:<text>'."""
    texts = (F.col(name).cast("string") for name in columns)
    fields = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*fields), 256)


def is_proof_valid(
    root: str | None,
    layout: ManifestLayout = ManifestLayout(),
    proof_col: str = "proof",
) -> Column:
    """Check a row's inclusion proof in ``proof_col``, as produced by :meth:`Manifest.verify`, against ``root``.

    Given rows and their proofs, a consumer needs only the root. A null proof or root evaluates to false.
    """

    def hash_parent(node: Column, siblings: Column) -> Column:
        return F.sha2(F.concat(siblings["left"], node, siblings["right"]), 256)

    return F.coalesce(
        F.aggregate(proof_col, leaf_digest(layout.columns), hash_parent) == F.lit(root),
        F.lit(False),
    )


@dataclass(frozen=True)
class Manifest:
    """A table's Merkle ``root``, its ``leaves`` with their positions, and each tile's proof path (``ways``)."""

    layout: ManifestLayout
    root: str | None
    leaves: DataFrame
    ways: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, layout: ManifestLayout = ManifestLayout()
    ) -> "Manifest":
        """Build a manifest of ``df``, reading each value once and in full.

        Nulls and empty strings hash differently. Null keys and groups sort first, and groups are
        sorted bytewise as strings. Every row becomes a leaf, including duplicates; rows with equal
        keys are sorted by digest. The root of an empty table is None. Columns outside the layout
        are ignored regardless of name.
        """
        hashed = materialize(
            df.select(
                F.col(layout.group).cast("string").alias("tree"),
                *_key_and_digest_columns(layout),
            )
        )
        leaves = _with_position(hashed, ["tree"], ["key", "digest"])
        group_tiers = _build_upper_tiers(leaves, layout)
        subroots = _with_position(
            group_tiers[-1].select("tree", "digest"), [], ["tree"]
        )
        top_tree_leaves = materialize(subroots.withColumn("tree", F.lit("")))
        top_tree_tiers = _build_upper_tiers(top_tree_leaves, layout)

        root_path = top_tree_tiers[-1].select(
            "tree", "position", F.array().cast(_PROOF_TYPE).alias("above")
        )
        subroot_paths = (
            _propagate_proof_paths(
                [top_tree_leaves, *top_tree_tiers], root_path, layout
            )
            .drop("tree")
            .join(subroots, "position")
        )
        subroot_paths = subroot_paths.select(
            "tree", F.lit(0).cast("long").alias("position"), "above"
        )
        proof_paths = _tile_proof_paths(
            group_tiers[0], _propagate_proof_paths(group_tiers, subroot_paths, layout)
        )
        proof_paths = lookup_join(
            proof_paths,
            subroots.select("tree", F.col("digest").alias("subroot")),
            ["tree"],
            match_nulls=True,
        )
        return cls(
            layout,
            top_tree_tiers[-1].agg(F.max("digest")).first()[0],
            leaves,
            materialize(proof_paths),
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row of ``df`` by recomputing the root with its digest in place of the leaf with the same key.

        Returns one row per input row: its key, the manifest's ``leaf``, ``subroot`` and ``root``, the
        ``proof`` (left and right siblings at each level), the recomputed ``folded_root``, and ``verified``
        (whether the two roots match). If several leaves share the key, which may be null, the first with
        a matching digest is used, or else the first with that key. A row with an unknown key fails
        verification and has a null leaf, subroot, proof and recomputed root. Extra columns are ignored.
        """
        layout = self.layout
        key_type = self.leaves.schema["key"].dataType
        claims = materialize(self._placed(df.select(*_key_and_digest_columns(layout))))

        def recompute_roots(tile: pa.RecordBatch, tree: MidstateTree) -> dict:
            claim_batch = tile["claims"][0].values
            offsets = claim_batch.field("position").to_numpy() % tile_size
            return {
                "key": claim_batch.field("key"),
                "leaf": tile["digests"][0].values.take(offsets),
                "subroot": pa.repeat(tile["subroot"][0], len(offsets)),
                "proof": tree.proofs(offsets),
                "folded_root": tree.fold(
                    offsets, claim_batch.field("digest").to_pylist()
                ),
            }

        tile_size = layout.tile_nodes
        tiles = lookup_join(
            _group_into_tiles(self.leaves, layout),
            self.ways,
            _TILE_KEYS,
            "inner",
            match_nulls=True,
        )
        claim_batches = lookup_join(
            _batch_claims_by_tile(claims.dropna(subset="position"), layout),
            tiles,
            _TILE_KEYS,
            "inner",
            match_nulls=True,
        )
        output_schema = schema(
            key=key_type,
            leaf=STRING,
            subroot=STRING,
            proof=_PROOF_TYPE,
            folded_root=STRING,
        )
        unmatched = claims.filter(F.isnull("position")).select("key")
        root = F.lit(self.root).cast("string")
        return (
            _map_tiles(claim_batches, layout, recompute_roots, output_schema)
            .unionByName(unmatched, allowMissingColumns=True)
            .withColumns(
                {
                    "root": root,
                    "verified": F.coalesce(F.col("folded_root") == root, F.lit(False)),
                }
            )
            .select(
                F.col("key").alias(layout.key),
                "leaf",
                "subroot",
                "root",
                "proof",
                "folded_root",
                "verified",
            )
        )

    def missing_from(self, df: DataFrame) -> DataFrame:
        """Return the key and ``leaf`` of each manifest row deleted or changed in ``df``, once per missing copy."""
        missing = self.leaves.select("key", "digest").exceptAll(
            df.select(*_key_and_digest_columns(self.layout))
        )
        return missing.toDF(self.layout.key, "leaf")

    def changes_to(self, newer: "Manifest") -> DataFrame:
        """Return the ``removed`` and ``added`` row counts for each key whose rows differ in ``newer``.

        An updated row counts as both, and duplicates are counted individually. Keys are compared null-safely.
        No text is read, and groups with matching subroots are skipped.
        """
        if (
            len(
                {
                    (
                        tuple(manifest.layout.columns),
                        manifest.layout.key,
                        manifest.layout.group,
                    )
                    for manifest in (self, newer)
                }
            )
            > 1
        ):
            raise ValueError(
                f"the manifests cover different things: {self.layout} and {newer.layout}"
            )
        before, after = (
            manifest.ways.filter("tile = 0").select("tree", "subroot")
            for manifest in (self, newer)
        )
        unchanged = materialize(before.intersect(after).select("tree"))
        deltas = self.leaves.withColumn("sign", F.lit(-1)).unionByName(
            newer.leaves.withColumn("sign", F.lit(1))
        )
        deltas = lookup_join(deltas, unchanged, ["tree"], "left_anti", match_nulls=True)
        net_changes = (
            deltas.groupBy("key", "digest")
            .agg(F.sum("sign").alias("gain"))
            .filter("gain != 0")
        )
        counts = F.expr("sum(greatest(-gain, 0)) AS removed"), F.expr(
            "sum(greatest(gain, 0)) AS added"
        )
        return net_changes.groupBy(F.col("key").alias(self.layout.key)).agg(*counts)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. ``manifest.json`` is written last as the completion marker."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.ways.write.parquet(f"{path}/ways")
        metadata = json.dumps({"root": self.root, "layout": asdict(self.layout)})
        folders.write_text(self.leaves.sparkSession, f"{path}/manifest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by :meth:`save`."""
        metadata = json.loads(folders.read_text(spark, f"{path}/manifest.json"))
        tables = (spark.read.parquet(f"{path}/{name}") for name in ("leaves", "ways"))
        return cls(ManifestLayout(**metadata["layout"]), metadata["root"], *tables)

    def _placed(self, claims: DataFrame) -> DataFrame:
        """Add the matching leaf's ``tree`` and ``position`` to each row to verify, plus a ``serial`` for salting."""
        first_location = F.min(F.struct("tree", "position"))
        for name, join_keys in (("equal", ["key", "digest"]), ("first", ["key"])):
            claims = lookup_join(
                claims,
                self.leaves.groupBy(*join_keys).agg(first_location.alias(name)),
                join_keys,
                match_nulls=True,
            )
        claims = claims.withColumn("place", F.coalesce("equal", "first"))
        key = F.col("key").cast(self.leaves.schema["key"].dataType)
        return claims.select(
            key, "digest", "place.*", F.monotonically_increasing_id().alias("serial")
        )


def _key_and_digest_columns(layout: ManifestLayout) -> list[Column]:
    return [F.col(layout.key).alias("key"), leaf_digest(layout.columns).alias("digest")]


def _with_position(
    nodes: DataFrame, partition_by: list[str], order_by: list[str]
) -> DataFrame:
    return materialize(
        with_row_number(nodes, partition_by, order_by, "position").withColumn(
            "position", F.col("position") - 1
        )
    )


def _tile_number(layout: ManifestLayout) -> Column:
    return F.expr(f"position div {layout.tile_nodes}").alias("tile")


def _group_into_tiles(nodes: DataFrame, layout: ManifestLayout) -> DataFrame:
    sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "digest")))
    return nodes.groupBy("tree", _tile_number(layout)).agg(
        sorted_nodes["digest"].alias("digests")
    )


def _batch_claims_by_tile(claims: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Group ``claims`` by tile, salting into several batches when duplicate keys push them past the tile size."""
    claims = claims.select("*", _tile_number(layout))
    batch_counts = claims.groupBy(*_TILE_KEYS).agg(
        F.ceil(F.count("*") / layout.tile_nodes).alias("parcels")
    )
    claims = lookup_join(
        claims, batch_counts.filter("parcels > 1"), _TILE_KEYS, match_nulls=True
    )
    salt = F.pmod(F.xxhash64("serial"), F.col("parcels")).alias("parcel")
    return claims.groupBy(*_TILE_KEYS, salt).agg(
        F.collect_list(F.struct("key", "position", "digest")).alias("claims")
    )


def _map_tiles(
    tiles: DataFrame,
    layout: ManifestLayout,
    func: Callable[[pa.RecordBatch, MidstateTree], dict],
    output_schema: StructType,
) -> DataFrame:
    """Build each tile's tree from ``digests``, ``levels`` and ``above``, and return the columns ``func`` produces."""
    arity = layout.arity

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            digests, levels, proof_path = (
                tile[name][0].as_py() for name in ("digests", "levels", "above")
            )
            yield pa.record_batch(
                func(tile, MidstateTree(digests, arity, levels, proof_path))
            )

    return tiles.mapInArrow(process_partition, output_schema)


def _build_upper_tiers(nodes: DataFrame, layout: ManifestLayout) -> list[DataFrame]:
    """Recursively build tiers of tile roots above ``nodes`` until each tree has a single root.

    All tiles in a tree's tier have the same ``levels``: the height its nodes require, capped at the tile height.
    """

    def get_tile_root(tile: pa.RecordBatch, tree: MidstateTree) -> dict:
        return {
            "tree": tile["tree"],
            "position": tile["tile"],
            "levels": tile["levels"],
            "digest": [tree.top],
        }

    levels = sum(
        (F.max("position") >= layout.arity**level).cast("int")
        for level in range(layout.tile_levels)
    )
    heights = nodes.groupBy("tree").agg(
        levels.alias("levels"), F.array().cast(_PROOF_TYPE).alias("above")
    )
    tiles = lookup_join(
        _group_into_tiles(nodes, layout), heights, ["tree"], match_nulls=True
    )
    tile_roots = materialize(
        _map_tiles(
            tiles,
            layout,
            get_tile_root,
            schema(tree=STRING, position=BIGINT, levels=INT, digest=STRING),
        )
    )
    return (
        [tile_roots]
        if tile_roots.filter("position > 0").isEmpty()
        else [tile_roots, *_build_upper_tiers(tile_roots, layout)]
    )


def _tile_proof_paths(tile_roots: DataFrame, proof_paths: DataFrame) -> DataFrame:
    """Return the ``levels`` and proof path (``above``) of each tile in ``tile_roots``."""
    joined = lookup_join(
        tile_roots, proof_paths, ["tree", "position"], match_nulls=True
    )
    return joined.select("tree", F.col("position").alias("tile"), "levels", "above")


def _propagate_proof_paths(
    tiers: list[DataFrame], proof_paths: DataFrame, layout: ManifestLayout
) -> DataFrame:
    """Propagate proof paths (``above``) from the nodes of the last tier down to the nodes of the first."""
    tile_size = layout.tile_nodes

    def build_child_paths(tile: pa.RecordBatch, tree: MidstateTree) -> dict:
        offsets = np.arange(len(tile["digests"][0]))
        positions = tile["tile"][0].as_py() * tile_size + offsets
        return {
            "tree": pa.repeat(tile["tree"][0], len(offsets)),
            "position": positions,
            "above": tree.proofs(offsets),
        }

    for nodes, tile_roots in zip(tiers[-2::-1], tiers[::-1]):
        tiles = lookup_join(
            _group_into_tiles(nodes, layout),
            _tile_proof_paths(tile_roots, proof_paths),
            _TILE_KEYS,
            match_nulls=True,
        )
        proof_paths = _map_tiles(
            tiles,
            layout,
            build_child_paths,
            schema(tree=STRING, position=BIGINT, above=_PROOF_TYPE),
        )
    return proof_paths
