"""An exact self-join of texts on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts, and prune texts with too many private (unshared) shingles to be
   similar to any other text (:mod:`.shingles`).
2. Compute signatures for the rest (:mod:`.partenum`). Prefix filtering keeps each text's rarest
   signatures, so shared boilerplate makes texts candidates only if they contain little else.
3. Verify candidates that share a prefix signature by exact comparison (:mod:`.tiles`).

No step drops a similar pair. Shingles and texts are identified by hashes of at least 64 bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sluiceway.llm import tiles
from sluiceway.llm.batches import to_list_array, iter_row_chunks
from sluiceway.llm.columns import fingerprint
from sluiceway.llm.components import connected_components, with_roots
from sluiceway.llm.id_joins import id_lookup_join, shuffle_unless_small
from sluiceway.llm.partenum import PartEnum
from sluiceway.llm.shingles import (
    SHINGLE_WORDS,
    count_private_shingles,
    shingle_count,
    shingle_set,
    to_utf8,
)
from sluiceway.operators.skew import HotKeys, apply_with_skew_split
from sluiceway.operators.sparse_joins import filter_possible_matches, sparse_left_join
from sluiceway.scratch import Materializer, materialize, workspace


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    A null text or one without words has an empty set and matches nothing, not even a duplicate.
    Rows are compared by text only, so IDs may be null or duplicated.
    """

    threshold: Fraction = Fraction(3, 4)
    width: int = SHINGLE_WORDS
    block_texts: int = tiles.BLOCK_TEXTS

    def components(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its connected component.

        The columns are ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and
        ``copy_of``. The component ID is the minimum ``doc_id`` in the component, or null if all are
        null. The size is a row count. ``copy_of`` is the minimum ID among exact duplicates of the
        text, or null if the text has no words.
        """
        rows, texts = self._labelled(docs)
        is_empty = col("n_shingles") == 0
        return id_lookup_join(rows, texts, ["text_key"]).select(
            "doc_id",
            "n_shingles",
            when(is_empty, col("doc_id"))
            .otherwise(col("least_id"))
            .alias("component_id"),
            coalesce("component_size", lit(1)).alias("component_size"),
            "copy_of",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per component, choosing the minimum ID. Rows without words are all kept."""
        _, texts = self._labelled(docs)
        duplicate_texts = texts.filter("component_size > 1")
        keyed_docs = docs.select(
            fingerprint("text").alias("text_key"), struct("*").alias("row")
        )
        joined = sparse_left_join(
            keyed_docs, shuffle_unless_small(duplicate_texts), "text_key"
        )
        singletons = joined.filter("component_size IS NULL")
        canonical_texts = duplicate_texts.filter("leads")
        canonical_rows = (
            filter_possible_matches(keyed_docs, canonical_texts, "text_key")
            .groupBy("text_key")
            .agg(min_by("row", struct(isnull("row.doc_id"), "row.doc_id")).alias("row"))
            .join(shuffle_unless_small(canonical_texts), "text_key", "left_semi")
        )
        return singletons.select("row.*").union(canonical_rows.select("row.*"))

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs of distinct texts: ``doc_id``, ``other_id`` and ``similarity``.

        Each text is identified by its ``copy_of`` ID. A cluster of n near-duplicates has O(n^2)
        pairs; :meth:`components` finds the cluster without enumerating them.
        """
        with workspace(docs.sparkSession) as store:
            nodes = self._nodes(
                docs, _deduplicate_texts(store(self._measured(docs))), store
            )
            all_tiles = tiles.build_all_tiles(self._candidate_groups(nodes, store))
            edges = self._verify(all_tiles, nodes, spanning=False).distinct()
            for endpoint in ("node", "smaller"):
                id_lookup = nodes.select(
                    col("node").alias(endpoint), col("least_id").alias(f"{endpoint}_id")
                )
                edges = id_lookup_join(store(edges), id_lookup, [endpoint])
            sorted_ids = sort_array(array("node_id", "smaller_id"))
            doc_pairs = edges.select(
                sorted_ids[0].alias("doc_id"),
                sorted_ids[1].alias("other_id"),
                "similarity",
            )
            return materialize(doc_pairs, "similar-pairs")

    def _measured(self, docs: DataFrame) -> DataFrame:
        n_shingles = shingle_count("text", self.width).alias("n_shingles")
        return docs.select("doc_id", fingerprint("text").alias("text_key"), n_shingles)

    def _labelled(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return shingle counts per row and a component summary per distinct text with words."""
        rows = materialize(self._measured(docs), "shingle-counts")
        with workspace(docs.sparkSession) as store:
            texts = store(_deduplicate_texts(rows))
            nodes = self._nodes(docs, texts, store)
            components = self._connect(
                nodes, self._candidate_groups(nodes, store), store
            )
            return rows, materialize(
                _summarize_components(texts, nodes, components, store),
                "text-components",
            )

    def _nodes(
        self, docs: DataFrame, texts: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return distinct texts that share enough shingles to match, each with a ``node`` ID."""
        total_shingles = texts.agg(F.sum("n_shingles")).first()[0] or 0
        private_counts = count_private_shingles(
            docs, xxhash64(fingerprint("text")), total_shingles, self.width
        )
        n_shingles = col("n_shingles")
        n_shared = col("n_shingles") - zeroifnull("n_private")
        join_condition = xxhash64("text_key") == col("owner")
        candidates = store(
            texts.join(shuffle_unless_small(private_counts), join_condition, "left")
            .filter(
                n_shared * self.threshold.denominator
                >= n_shingles * self.threshold.numerator
            )
            .select(*texts.columns)
        )
        keyed_texts = docs.select(
            fingerprint("text").alias("text_key"), to_utf8("text").alias("text")
        )
        candidate_texts = filter_possible_matches(
            keyed_texts, candidates, "text_key"
        ).dropDuplicates(["text_key"])
        nodes = candidate_texts.join(shuffle_unless_small(candidates), "text_key")
        return store(nodes.withColumn("node", monotonically_increasing_id()))

    def _candidate_groups(self, nodes: DataFrame, store: Materializer) -> DataFrame:
        """Return ``group`` and ``node`` rows such that any two similar nodes share a group.

        Signatures are ordered by frequency, then by the minimum ID of the nodes that have them.
        That ID is also the group ID, so the many signatures shared by a few near-duplicates
        collapse into one group.
        """
        signatures = _compute_signatures(nodes, PartEnum(self.threshold), self.width)
        frequency_window = Window.partitionBy("node", "band").orderBy(
            "frequency", "group"
        )
        members = store(
            apply_with_skew_split(signatures, ["signature"], _with_frequency)
            .groupBy("node", "band", "n_shingles", "prefix", "frequency", "group")
            .count()
            .withColumn("rarer", F.sum("count").over(frequency_window) - col("count"))
            .filter("rarer < prefix AND frequency > 1")
            .select("group", "node", "n_shingles")
            .distinct()
        )
        return store(
            tiles.with_block_counts(members, self.block_texts).filter("texts > 1")
        )

    def _connect(
        self, nodes: DataFrame, groups: DataFrame, store: Materializer
    ) -> DataFrame:
        """Compare texts within blocks, then across blocks where components could still merge."""
        intra_block_edges = self._verify(
            tiles.build_sampling_tiles(groups), nodes, spanning=True
        )
        components = connected_components(intra_block_edges, store)
        large_groups = groups.filter("blocks > 1")
        if large_groups.isEmpty():
            return components
        unresolved_tiles = tiles.build_unresolved_tiles(
            store(with_roots(large_groups, components)), self.block_texts, store
        )
        cross_block_edges = self._verify(unresolved_tiles, nodes, spanning=True).drop(
            "similarity"
        )
        return connected_components(components.unionByName(cross_block_edges), store)

    def _verify(
        self, candidate_tiles: DataFrame, nodes: DataFrame, *, spanning: bool
    ) -> DataFrame:
        return tiles.find_similar_pairs(
            candidate_tiles, nodes, self.threshold, self.width, spanning=spanning
        )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    by_text = rows.filter("n_shingles > 0").groupBy("text_key", "n_shingles")
    return by_text.agg(F.min("doc_id").alias("least_id"), count("*").alias("copies"))


def _compute_signatures(nodes: DataFrame, scheme: PartEnum, width: int) -> DataFrame:
    metadata_cols = ["node", "n_shingles", "band", "prefix"]

    def iter_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            rows = (
                (node, n_shingles, *band_signatures)
                for node, n_shingles, text in chunk
                for band_signatures in scheme.signatures(shingle_set(text, width))
            )
            *metadata, signatures = zip(*rows, strict=True)
            yield pa.record_batch(
                [*metadata, to_list_array(signatures)], [*metadata_cols, "signatures"]
            )

    schema = (
        "node long, n_shingles long, band long, prefix long, signatures array<long>"
    )
    node_signatures = nodes.select("node", "n_shingles", "text").mapInArrow(
        iter_signature_batches, schema
    )
    return node_signatures.select(
        *metadata_cols, explode("signatures").alias("signature")
    )


def _with_frequency(signatures: DataFrame, hot: HotKeys) -> DataFrame:
    """Add each signature's ``frequency`` and ``group`` (its minimum node ID).

    A window needs only one shuffle. The few hot signatures use a broadcast join instead, so their
    rows are not shuffled.
    """
    aggregations = {"frequency": count("*"), "group": F.min("node")}
    if hot.hashes:
        stats = signatures.groupBy("signature").agg(
            *(v.alias(k) for k, v in aggregations.items())
        )
        return signatures.join(broadcast(stats), "signature")
    window = Window.partitionBy("signature")
    return signatures.withColumns(
        {name: expr.over(window) for name, expr in aggregations.items()}
    )


def _summarize_components(
    texts: DataFrame, nodes: DataFrame, components: DataFrame, store: Materializer
) -> DataFrame:
    """Return each text's component ``least_id`` and size; ``leads`` flags the canonical text."""
    nodes_with_roots = store(with_roots(nodes.drop("text"), components))
    sort_key = struct(isnull("least_id"), "least_id", "text_key")
    summaries = nodes_with_roots.groupBy("root").agg(
        F.min(sort_key).alias("leader"), F.sum("copies").alias("all_copies")
    )
    text_components = id_lookup_join(
        nodes_with_roots.select("text_key", "root"), summaries, ["root"]
    )
    return texts.join(shuffle_unless_small(text_components), "text_key", "left").select(
        "text_key",
        col("least_id").alias("copy_of"),
        coalesce("leader.least_id", "least_id").alias("least_id"),
        coalesce("all_copies", "copies").alias("component_size"),
        (coalesce("leader.text_key", "text_key") == col("text_key")).alias("leads"),
    )
