"""Exact Jaccard similarity self-join on word shingles, using blocked multiplication of the document-shingle matrix.

Multiplying the matrix by its transpose gives every pairwise intersection size. Rows are grouped into blocks of
similar documents, and a pair of blocks is multiplied only if it passes the size and prefix filters (Bayardo, Ma
and Srikant, WWW 2007). A *link* is a pair of documents whose similarity meets the threshold.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import to_list_array, iter_text_chunks
from starmart.llm.corpus import KEY_TYPE, document_key, text_bytes, workspace
from starmart.llm.incidence import ShingleSets, multiply_blocks
from starmart.operators.components import connected_components
from starmart.operators.joins import cannot_match, join_skew_aware, may_match
from starmart.storage.scratch import Scratch, materialize

BLOCK_SHINGLES = 1 << 17
# Each row counts as at least this many shingles, which bounds the number of rows per block.
_MIN_ROW_WEIGHT = 256
_SET_KEY_COLUMNS = ["set_hash", "set_check", "size"]

Batches = Iterator[pa.RecordBatch]


def _fingerprint_shingle_sets(batches: Batches, words: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        sets = ShingleSets(chunk["text"].to_pylist(), words)
        yield pa.record_batch(
            [chunk["key"], sets.digests(1), sets.digests(2), sets.sizes],
            ["key", *_SET_KEY_COLUMNS],
        )


def _sample_shingles(batches: Batches, words: int, share: float) -> Batches:
    """Sample a fraction ``share`` of the shingles by hash, yielding each with the hash of its set."""
    for chunk in iter_text_chunks(batches):
        sets = ShingleSets(chunk["text"].to_pylist(), words)
        sample_mask = sets.shingles & 0xFFFF < share * 0x10000
        set_hashes = sets.digests(1).repeat(sets.sizes)
        yield pa.record_batch(
            {"shingle": sets.shingles[sample_mask], "set_hash": set_hashes[sample_mask]}
        )


def _extract_shingles(batches: Batches, words: int) -> Batches:
    for chunk in iter_text_chunks(batches):
        sets = ShingleSets(chunk["text"].to_pylist(), words)
        yield chunk.drop_columns("text").append_column(
            "shingles", to_list_array(sets.shingles, sets.sizes)
        )


def _row_weight() -> Column:
    return F.greatest("size", F.lit(_MIN_ROW_WEIGHT))


def _merge_forests(forests: DataFrame) -> DataFrame:
    return connected_components(forests.select("node", "root").filter("node <> root"))


class _JaccardJoin:
    """The materialized stages of a Jaccard self-join. A *node* is a distinct shingle set."""

    def __init__(
        self,
        texts: DataFrame,
        words: int,
        percent: int,
        block_shingles: int,
        scratch: Scratch,
    ):
        self._texts = texts
        self._words = words
        self._percent = percent
        self._block_shingles = block_shingles
        self._keep = scratch.keep

    def _reaches(self, numerator: str, denominator: str) -> Column:
        """Return a predicate that checks whether the ratio of two SQL expressions meets the threshold."""
        return F.expr(f"100L * ({numerator}) >= {self._percent} * ({denominator})")

    def _nodes(self, members: DataFrame) -> DataFrame:
        """Assign a node id to each distinct non-empty set, with its count (``copies``) and ``first`` document."""
        first_doc = F.min(
            F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
        ).alias("first")
        sets = (
            members.filter("size > 0")
            .groupBy(_SET_KEY_COLUMNS)
            .agg(first_doc, F.count("*").alias("copies"))
        )
        return self._keep(sets.withColumn("node", F.monotonically_increasing_id()))

    def _entries(self, nodes: DataFrame) -> DataFrame:
        """Return one row per ``node`` and ``shingle`` for the nodes that may have a link.

        A node with too many shingles unique to it cannot meet the threshold and is pruned. Sampling at 1.5 times
        the allowed fraction of unique shingles detects most such nodes; the rest remain candidates.
        """
        sample_fn = partial(
            _sample_shingles, words=self._words, share=1.5 * (100 - self._percent) / 100
        )
        sampled = self._texts.mapInArrow(sample_fn, "shingle long, set_hash long")
        hash_ranges = sampled.groupBy("shingle").agg(
            F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("last")
        )
        unique_counts = (
            hash_ranges.filter("set_hash = last")
            .groupBy("set_hash")
            .agg(F.count("*").alias("own"))
        )
        candidates = nodes.join(unique_counts, "set_hash", "left").filter(
            self._reaches("size - ifnull(own, 0)", "size")
        )
        node_keys = self._keep(candidates.select("first.key", "node"))
        texts = node_keys.join(
            may_match(self._texts, node_keys, "key").dropDuplicates(["key"]), "key"
        ).drop("key")
        sets = texts.mapInArrow(
            partial(_extract_shingles, words=self._words),
            "node long, shingles array<long>",
        )
        return self._keep(sets).select("node", F.explode("shingles").alias("shingle"))

    def _matrix(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the matrix rows and a mapping from each node to its ``row`` and ``twin_links``.

        A row lists only the ``shingles`` shared with other nodes, rarest first. Nodes with the same size and shared
        shingles (*twins*), such as forms that differ only by serial number, are collapsed into one row.
        """
        entries = self._entries(nodes)
        shared = join_skew_aware(
            entries, entries.groupBy("shingle").count().filter("count > 1"), "shingle"
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ].alias("shingles")
        # A node's entries are spread across partitions, so map-side aggregation would not reduce the shuffle.
        node_shingles = (
            shared.repartition("node")
            .groupBy("node")
            .agg(rarest_first)
            .join(nodes, "node")
        )
        signature = F.struct(
            "size",
            F.xxhash64("shingles").alias("hash"),
            F.hash("shingles").alias("check"),
        )
        candidates = node_shingles.filter(
            self._reaches("size(shingles)", "size")
        ).withColumn("pattern", signature)
        rows = self._keep(
            candidates.select("node", "copies", "size", "shingles", "pattern")
        )
        patterns = rows.groupBy("pattern").agg(
            F.min("node").alias("row"), F.sum("copies").alias("all_copies")
        )
        twin_links = F.when(
            self._reaches("shared", "2 * size - shared"),
            F.col("all_copies") - F.col("copies"),
        )
        joined = join_skew_aware(
            rows.withColumn("shared", F.size("shingles")), patterns, "pattern"
        )
        node_to_row = self._keep(
            joined.select("node", "row", "all_copies", twin_links.alias("twin_links"))
        )
        matrix = rows.drop("copies", "pattern").join(
            node_to_row.filter("node = row"), "node"
        )
        return (
            self._keep(
                matrix.selectExpr("node", "all_copies AS copies", "size", "shingles")
            ),
            node_to_row,
        )

    def _families(self, prefixes: DataFrame) -> DataFrame:
        """Assign each row with candidate matches a ``family``: the minimum node id among itself and its candidates."""
        shingle_stats = prefixes.groupBy("shingle").agg(
            F.min("node").alias("family"), F.count("*").alias("holders")
        )
        candidates = join_skew_aware(
            prefixes, shingle_stats.filter("holders > 1"), "shingle"
        )
        node_families = self._keep(
            candidates.groupBy("node", "size").agg(F.min("family").alias("family"))
        )
        return node_families.withColumn("connected", F.lit(False))

    def _place(self, node_families: DataFrame) -> DataFrame:
        """Assign each row to a ``block``, which is one hash partition (``part``) of its family.

        Larger families have more ``parts``. The assignment affects the multiplication cost, never the result.
        """
        part_counts = node_families.groupBy("family").agg(
            F.ceil(F.sum(_row_weight()) / self._block_shingles).alias("parts")
        )
        assigned = join_skew_aware(node_families, part_counts, "family").withColumn(
            "part", F.pmod(F.xxhash64("node"), "parts")
        )
        return self._keep(assigned.withColumn("block", F.xxhash64("family", "part")))

    def _multiply(
        self, matrix: DataFrame, assignments: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        """Multiply each block by itself and each block pair (``a``, ``b``), returning a spanning forest per tile."""
        rows = F.collect_list(F.struct(*matrix.columns)).alias("rows")
        blocks = self._keep(
            matrix.join(assignments.select("node", "block"), "node")
            .groupBy("block")
            .agg(rows)
        )
        pairs = self._keep(pairs.distinct())
        off_diagonal = pairs.join(may_match(blocks.toDF("a", "left"), pairs, "a"), "a")
        off_diagonal = off_diagonal.join(
            may_match(blocks.toDF("b", "right"), pairs, "b"), "b"
        ).select("left", "right")
        tiles = off_diagonal.unionByName(
            blocks.selectExpr("rows AS left"), allowMissingColumns=True
        )
        multiply_fn = partial(multiply_blocks, percent=self._percent)
        return self._keep(
            tiles.mapInArrow(multiply_fn, "node long, root long, partners long")
        )

    def _connect_families(
        self, matrix: DataFrame, assignments: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Multiply the blocks of each multi-block family along the edges of a binary tree, then reassign the rows.

        Each resulting component that is larger than a block becomes its own ``connected`` family, which needs no
        further internal comparisons. Returns the spanning forests and the new block assignments.
        """
        large_families = assignments.filter("parts > 1")
        tree_edges = large_families.filter("part > 0").selectExpr(
            "xxhash64(family, part DIV 2) AS a", "block AS b"
        )
        forests = self._multiply(matrix, large_families, tree_edges)
        is_connected = (
            F.col("component_size") * _row_weight() > self._block_shingles
        ).eqNullSafe(True)
        family = F.when(is_connected, -1 - F.col("component")).otherwise(
            F.col("family")
        )
        with_components = assignments.join(_merge_forests(forests), "node", "left")
        regrouped = with_components.select(
            "node", "size", family.alias("family"), is_connected.alias("connected")
        )
        return forests, self._place(self._keep(regrouped))

    def _candidates(self, prefixes: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return the block pairs (``a``, ``b``) that share a prefix shingle and pass the size filter.

        A connected family is one ``unit``, so its blocks are never paired together. Any other block is its own unit.
        """
        unit = F.expr(
            "struct(connected, family, if(connected, 0, part) AS part) AS unit"
        )
        by_block = prefixes.join(
            assignments.select("node", unit, "block"), "node"
        ).groupBy("shingle", "unit", "block")
        bounds = self._keep(
            by_block.agg(F.min("size").alias("least"), F.max("size").alias("most"))
        )
        left, right = (
            bounds.toDF("shingle", f"unit_{side}", side, f"min_{side}", f"max_{side}")
            for side in "ab"
        )
        unconnected = right.filter("NOT unit_b.connected")
        connected = right.filter("unit_b.connected")

        def join_on_shingle(units: DataFrame) -> DataFrame:
            return left.join(units, "shingle").filter("unit_a < unit_b")

        connected_pairs = join_on_shingle(
            connected.select("shingle", "unit_b").distinct()
        ).join(connected, ["shingle", "unit_b"])
        size_filter = self._reaches("max_a", "min_b") & self._reaches("max_b", "min_a")
        return (
            join_on_shingle(unconnected)
            .unionByName(connected_pairs)
            .filter(size_filter)
            .select("a", "b")
        )

    def _forests(self, matrix: DataFrame, count_links: bool) -> DataFrame:
        """Return the spanning forests of all candidate tiles or, without ``count_links``, enough for connectivity.

        Linked rows must share a *prefix* shingle. A row's prefix omits its most frequent shingles, one fewer than
        the minimum overlap for a link.
        """
        prefix = F.expr(
            f"slice(shingles, 1, int(size(shingles) - ({self._percent} * size - 1) DIV 100))"
        )
        prefixes = matrix.select("node", "size", F.explode(prefix).alias("shingle"))
        assignments = self._place(self._families(prefixes))
        if count_links:
            return self._multiply(
                matrix, assignments, self._candidates(prefixes, assignments)
            )
        initial_forests, assignments = self._connect_families(matrix, assignments)
        return initial_forests.union(
            self._multiply(matrix, assignments, self._candidates(prefixes, assignments))
        )

    def groups(self, members: DataFrame, count_links: bool) -> DataFrame:
        """Return the component representative (``head``) and observed ``n_links`` for each set that has a link."""
        nodes = self._nodes(members)
        matrix, node_to_row = self._matrix(nodes)
        forests = self._forests(matrix, count_links)
        components = _merge_forests(forests)
        row_stats = (
            forests.groupBy("node")
            .agg(F.sum("partners").alias("partners"))
            .join(components, "node")
        )
        node_stats = node_to_row.join(
            row_stats.withColumnRenamed("node", "row"), "row", "left"
        )
        annotated = nodes.join(node_stats, "node", "left").selectExpr(
            *_SET_KEY_COLUMNS,
            "first",
            "ifnull(component, if(twin_links > 0, row, node)) AS component",
            "copies - 1 + ifnull(twin_links, 0) + ifnull(partners, 0) AS n_links",
        )
        linked = self._keep(annotated.filter("n_links > 0"))
        representatives = linked.groupBy("component").agg(
            F.min("first")["key"].alias("head")
        )
        return materialize(
            join_skew_aware(linked, representatives, "component").select(
                *_SET_KEY_COLUMNS, "n_links", "head"
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose Jaccard similarity is at least ``percent`` and group them into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``n_links``, the document's ``key``, and ``kept``, which flags the document with that id. Null ids sort last,
    and the text hash breaks ties. Duplicate rows link to each other and get the same result.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words`` words is a single
    shingle; a null or blank text has no shingles and no links. Long texts are not truncated, and empty input
    returns no rows. Shingles are identified by one 64-bit hash, and shingle sets by two.

    Exact duplicates, and near duplicates that differ only in their unique shingles, collapse into one matrix row.
    Document pairs are never emitted: each tile returns a spanning forest and counts. Counting links is quadratic
    only for near duplicates that differ in their shared shingles, and runs in tiles of bounded size.

    Args:
        block_shingles: Approximate number of shingles per block. Bounds memory use and does not affect the result.
        count_links: If false, ``n_links`` is omitted and the groups are unchanged. Rows that are already connected
            are then not compared, so the cost of a very large near-duplicate group is linear in its size.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100.")
    texts = docs.select(document_key(), text_bytes())
    schema = f"key {KEY_TYPE}, set_hash long, set_check long, size long"
    members = materialize(
        texts.mapInArrow(partial(_fingerprint_shingle_sets, words=words), schema)
    )
    with workspace(docs.sparkSession) as scratch:
        groups = _JaccardJoin(texts, words, percent, block_shingles, scratch).groups(
            members, count_links
        )
    result = members.join(groups, _SET_KEY_COLUMNS, "left").selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "ifnull(head, key).doc_id AS component_id",
        "ifnull(n_links, 0) AS n_links",
        "key",
        "ifnull(head, key) = key AS kept",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the representative document of each group from ``find_near_duplicate_groups``, with all its columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    key_counts = (
        find_near_duplicate_groups(docs, words, percent, count_links=False)
        .groupBy("key", "kept")
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT kept"))
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    deduplicated = may_match(keyed_docs, duplicate_keys, "key").dropDuplicates(["key"])
    retained = deduplicated.join(duplicate_keys.filter("NOT kept"), "key", "left_anti")
    return (
        cannot_match(keyed_docs, duplicate_keys, "key")
        .unionByName(retained)
        .select("row.*")
    )
