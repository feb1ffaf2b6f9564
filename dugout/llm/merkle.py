"""Merkle manifests for datasets: a root hash that commits to every row, and an inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. Written in base ``fan_out``,
a leaf's rank is its path from the root, so grouping by all but the lowest digit gives the parents, dropping the next
digit gives the grandparents, and so on. Each parent stores its children as nested structs, so unnesting them gives
every leaf its siblings without a join.

Nesting is limited to a *block* of a few hundred leaves, whose aggregations share one shuffle. Block roots are the
leaves of the next *tier*, which bounds row and task size however large a source is. Only Spark SQL functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from dugout.operators.ranks import with_ranks
from dugout.operators.relational import aggregate, join_summary, union_by_name
from dugout.sources.scratch import materialize_as_table

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_MAX_BLOCK_SIZE = 4096
_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


def leaf_digest(fields: Sequence[str | Column] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    string_cols = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded_cols = (
        coalesce(concat(octet_length(col), lit(":"), col), lit("-"))
        for col in string_cols
    )
    return sha2(concat(*encoded_cols), 256)


def proof_digest(proof_col: str = "proof") -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered leaf to root and left to right."""
    return sha2(
        array_join(
            transform(proof_col, lambda step: concat(step.before, step.after)), ""
        ),
        256,
    )


def verify_proofs(df: DataFrame, leaf_col: str) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf_col`` and the proof, and ``verified``, whether it equals ``root``."""
    computed_root = F.aggregate(
        "proof",
        leaf_col,
        lambda acc, step: sha2(concat(step.before, acc, step.after), 256),
    )
    return df.withColumn("folded_root", computed_root).withColumn(
        "verified", F.expr("(folded_root = root) IS TRUE")
    )


def diff_manifests(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each source and id that differs between two manifests, with ``change`` 'added', 'removed' or 'changed'.

    Sources with matching subroots are pruned before leaves are compared. A row that moved is reported as removed from
    one source and added to another, and a row whose duplicate count differs is reported as changed. Null sources and
    ids are treated as ordinary values, and either manifest may be empty.
    """
    columns = "struct(source) AS tree", "doc_id", "leaf", "subroot"
    union_df = union_by_name(
        [
            old_df.selectExpr(*columns, "-1 AS side"),
            new_df.selectExpr(*columns, "1 AS side"),
        ]
    )
    side_aggs = "min(side) AS first_side", "max(side) AS last_side"
    changed_trees_df = (
        aggregate(union_df, ["tree", "subroot"], *side_aggs)
        .filter("first_side = last_side")
        .select("tree")
        .distinct()
    )
    candidates_df = join_summary(union_df, changed_trees_df, ["tree"], "left_semi")
    leaves_df = aggregate(
        candidates_df, ["tree", "doc_id", "leaf"], "sum(side) AS balance", *side_aggs
    )
    change_expr = "CASE WHEN min(first_side) > 0 THEN 'added' WHEN max(last_side) < 0 THEN 'removed' ELSE 'changed' END"
    diff_df = aggregate(
        leaves_df,
        ["tree", "doc_id"],
        "any(balance != 0) AS differs",
        f"{change_expr} AS change",
    )
    return diff_df.filter("differs").select("tree.source", "doc_id", "change")


def _rank_leaves(leaves_df: DataFrame, *order_by: str) -> DataFrame:
    """Add each leaf's zero-based ``rank`` within its ``tree``, and the tree's leaf count as ``width``."""
    return with_ranks(leaves_df, "tree", *order_by).withColumnRenamed(
        "group_size", "width"
    )


@dataclass(frozen=True)
class MerkleTrees:
    """Builds Merkle trees with one parent per ``fan_out`` consecutive nodes, nesting ``block_levels`` levels at a time.

    A parent is the SHA-256 of its children's concatenated hex digests, even if it has only one child at the end of a
    level. The last remaining node is the root, so a single leaf is its own root. ``block_levels`` does not affect
    results.
    """

    fan_out: int = 3
    block_levels: int = 6
    fields: Sequence[str] = DOCUMENT_FIELDS
    doc_id: str = "doc_id"
    source: str = "source"

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1 or self._block > _MAX_BLOCK_SIZE:
            raise ValueError(
                f"a block needs a level, two children to a parent, and at most {_MAX_BLOCK_SIZE} leaves"
            )

    def manifest(self, docs: DataFrame, **extra_cols: Column) -> DataFrame:
        """Return each row's doc_id, source, leaf, subroot, root and proof, plus any small ``extra_cols``.

        Leaves are sorted by id within a source, and subroots by source in byte order. ``proof`` has one step per level
        up to the root, holding the concatenated digests of the siblings ``before`` and ``after`` the node.

        Texts of any length are hashed once, in full, and never shuffled. Null and empty fields hash differently. Null
        ids and sources sort first. Rows with the same id are ordered by leaf digest, and each duplicate row gets its
        own leaf. Other columns are ignored. Empty input has no root and returns no rows.
        """
        (*tiers, _), (*top_tiers, root_df) = self._ascend(docs, extra_cols)
        root_proof_df = root_df.selectExpr(
            "tree",
            "rank",
            f"struct(node.digest AS root, {_EMPTY_PROOF} AS proof) AS above",
        )
        source_proofs_df = self._descend(top_tiers, root_proof_df).selectExpr(
            "node.row AS tree",
            "0L AS rank",
            "struct(node.digest AS subroot, above.*) AS above",
        )
        return self._descend(tiers, source_proofs_df).selectExpr(
            "node.row.*", "tree.source", "node.digest AS leaf", "above.*"
        )

    def root(self, docs: DataFrame) -> str | None:
        """Return the root hash of the ``manifest`` without building proofs, or ``None`` for empty input."""
        _, (*_, root_df) = self._ascend(docs, {})
        return root_df.selectExpr("max(node.digest)").first()[0]

    def verify(
        self, manifest_df: DataFrame, replica_df: DataFrame, root: str | None = None
    ) -> DataFrame:
        """Check, for each id in either table, that ``replica_df`` has exactly the rows whose proofs lead to the root.

        A changed, missing or extra row sets ``verified`` to false for its id. Only the replica's digests are shuffled.

        Anyone who can tamper with the replica can also forge its manifest, so pass a ``root`` from a trusted source;
        the default is the manifest's own root. Rows deleted from both tables can only be detected by recomputing the
        replica's root.
        """
        trusted_df = (
            manifest_df if root is None else manifest_df.withColumn("root", lit(root))
        )
        expected_df = verify_proofs(trusted_df, "leaf").selectExpr(
            "doc_id", "leaf", "verified", "1 AS balance"
        )
        actual_df = replica_df.select(
            F.col(self.doc_id).alias("doc_id"), leaf_digest(self.fields).alias("leaf")
        )
        union_df = union_by_name(
            [
                expected_df,
                actual_df.selectExpr("*", "true AS verified", "-1 AS balance"),
            ]
        )
        leaves_df = aggregate(
            union_df,
            ["doc_id", "leaf"],
            "every(verified) AND sum(balance) = 0 AS verified",
        )
        return aggregate(leaves_df, ["doc_id"], "every(verified) AS verified")

    @property
    def _block(self) -> int:
        return self.fan_out**self.block_levels

    def _ascend(
        self, docs: DataFrame, extra_cols: Mapping[str, Column]
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Build the tiers of the per-source trees and of the top-level tree over their subroots."""
        aliased_cols = (col.alias(name) for name, col in extra_cols.items())
        row = struct(F.col(self.doc_id).alias("doc_id"), *aliased_cols)
        node = struct(leaf_digest(self.fields).alias("digest"), row.alias("row"))
        leaves_df = docs.select(
            struct(F.col(self.source).alias("source")).alias("tree"), node.alias("node")
        )
        tiers = self._tiers(
            _rank_leaves(
                materialize_as_table(leaves_df), "node.row.doc_id", "node.digest"
            )
        )
        subroots_df = tiers[-1].selectExpr(
            "0 AS tree", "struct(node.digest, tree AS row) AS node"
        )
        return tiers, self._tiers(_rank_leaves(subroots_df, "node.row"))

    def _tiers(self, leaves_df: DataFrame) -> list[DataFrame]:
        """Return the ranked leaves followed by successive tiers of block roots, ending with one node per tree."""
        tiers, (max_width,) = [leaves_df], leaves_df.selectExpr(
            "zeroifnull(max(width))"
        ).first()
        while len(tiers) == 1 or max_width > self._block ** (len(tiers) - 1):
            digests_df = tiers[-1].selectExpr(
                "tree", "width", "rank", "struct(node.digest) AS node", "NULL AS above"
            )
            roots_df = self._nested(digests_df).selectExpr(
                "tree",
                f"(width - 1) DIV {self._block} + 1 AS width",
                "block AS rank",
                "struct(node.digest) AS node",
            )
            tiers.append(materialize_as_table(roots_df))
        return tiers

    def _descend(self, tiers: Sequence[DataFrame], proofs_df: DataFrame) -> DataFrame:
        """Propagate the proof data in ``above`` from each tree's root down to the nodes of the lowest tier.

        Each block's proof data is unioned in as an extra row and aggregated together with the block's leaves.
        """
        for tier in reversed(tiers):
            block_proofs_df = proofs_df.selectExpr(
                "tree", f"rank * {self._block} AS rank", "above"
            )
            proofs_df = self._unnested(
                self._nested(union_by_name([tier, block_proofs_df]))
            )
        return proofs_df

    def _nested(self, nodes_df: DataFrame) -> DataFrame:
        """Aggregate to one row per ``block``, whose ``node`` holds a digest and its recursively nested ``children``."""
        digits = {
            f"digit_{n}": f"rank DIV {self.fan_out**n} % {self.fan_out}"
            for n in range(self.block_levels)
        }
        level_df = nodes_df.selectExpr(
            "*",
            f"rank DIV {self._block} AS block",
            *(f"{expr} AS {name}" for name, expr in digits.items()),
        ).repartition("tree", "block")
        digit_cols = list(digits)
        while digit_cols:
            children = f"sort_array(collect_list(struct({digit_cols.pop(0)}, node)) FILTER (WHERE node IS NOT NULL)).node"
            keys = ["tree", "block", *digit_cols]
            parents_df = aggregate(
                level_df,
                keys,
                f"{children} AS children",
                "max(width) AS width",
                "max(above) AS above",
            )
            needs_hash = (
                f"width > {self.fan_out ** (self.block_levels - len(digit_cols) - 1)}"
            )
            digest = f"IF({needs_hash}, sha2(array_join(children.digest, ''), 256), children[0].digest)"
            level_df = parents_df.selectExpr(
                "* EXCEPT (children)", f"struct({digest} AS digest, children) AS node"
            )
        return level_df

    def _unnested(self, blocks_df: DataFrame) -> DataFrame:
        """Explode nested blocks into leaves, prepending each node's sibling digests to its proof at every level."""
        before = "array_join(slice(node.children.digest, 1, digit), '') AS before"
        after = f"array_join(slice(node.children.digest, digit + 2, {self.fan_out}), '') AS after"
        level_df = blocks_df.selectExpr(
            "tree",
            "width",
            "above",
            "block AS rank",
            "node",
            f"{_EMPTY_PROOF} AS steps",
        )
        for height in reversed(range(self.block_levels)):
            steps = f"IF(width > {self.fan_out**height}, array_prepend(steps, struct({before}, {after})), steps)"
            child = f"struct(rank * {self.fan_out} + digit AS rank, child AS node, {steps} AS steps)"
            children = f"inline(transform(node.children, (child, digit) -> {child}))"
            level_df = level_df.selectExpr("tree", "width", "above", children)
        proof_data = F.col("above").withField("proof", concat("steps", "above.proof"))
        return level_df.select("tree", "rank", "node", proof_data.alias("above"))
