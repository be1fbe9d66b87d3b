"""Exact Jaccard self-join on word shingles using vertical partitioning (based on Rong et al., 2017).

The global shingle ordering is split into fragments, and each document into one segment per fragment. The overlap
of two documents is counted per fragment and summed per pair. Lossless filters prune the candidates first: a pair
must share a prefix shingle and pass the length, position and parity filters.

Documents generated from the same template pass all of those filters with each other. Candidate pairs are never
enumerated for such a hot group (the `crowd` column). Instead, its sets are sent once to each tile they belong to,
where a matrix product counts each fragment's overlaps.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.llm import shingles
from tastemill.llm.components import connected_components
from tastemill.llm.fragment_tiles import LINK_SCHEMA, find_similar_pairs
from tastemill.llm.rows import left_join_lookup, deduplicate_by_id
from tastemill.operators.joins import Sized, lookup_join, materialize
from tastemill.session import shuffle_partitions
from tastemill.sources.storage import checkpoint
from tastemill.sources.tables import literal_table

_SIZE_CLASS_GROWTH = 1.1
_MIN_HOT_GROUP_SIZE = 16
_SHINGLES_PER_BLOCK = 2**19


def _assign_tiles(side: str, other_side: str) -> tuple[Column, Column]:
    """Return tile coordinates that hash a row to one block of `side` and replicate it across `other_side`."""
    return (
        F.pmod(F.xxhash64("id"), f"{side}_tiles").alias(f"{side}_tile"),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
            f"{other_side}_tile"
        ),
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Text is tokenised on ASCII whitespace and A-Z is lower-cased. A text shorter than the shingle width forms one
    shingle; a null text or one without words matches nothing. Rows are deduplicated by id, keeping the maximum
    text, and rows with a null id are dropped. Other columns are ignored. Shingles are compared by hash, with a
    collision probability of 2^-57 per pair. Empty input produces no rows.

    `members` maps each `doc_id` to its `n_shingles` and its `class_id`, the lowest id with an identical set.
    Only these representatives are joined, so exact duplicates add no candidate pairs.
    """

    members: DataFrame
    sets: DataFrame
    percent: int
    tile_rows: int

    @classmethod
    def of(
        cls, docs: DataFrame, width: int = 5, percent: int = 80, tile_rows: int = 512
    ) -> Self:
        """Order and segment the shingles of all documents. Each task compares `tile_rows` sets at a time."""
        if not 0 < percent <= 100:
            raise ValueError("percent must lie above 0 and at most at 100")
        texts = deduplicate_by_id(
            docs.select(F.col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
        )
        set_stats = checkpoint(shingles.describe_sets(texts, width))
        classes = (
            set_stats.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        )
        members = lookup_join(
            set_stats, classes.filter("n > 1").drop("n"), ["digest"], "left"
        )
        members = members.withColumn("class_id", F.coalesce("first", "doc_id"))
        duplicates = materialize(members.filter("class_id != doc_id").select("doc_id"))
        distinct_texts = texts.join(duplicates.for_join(), "doc_id", "left_anti")
        sets = shingles.segmented_sets(
            distinct_texts, members.filter("class_id = doc_id"), width, percent
        )
        return cls(
            members.select("doc_id", "n_shingles", "class_id"),
            checkpoint(sets),
            percent,
            tile_rows,
        )

    def _reaches(self, overlap: Column, size_sum: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * size_sum

    def _prefixes(self) -> DataFrame:
        """Explode each set's prefix: enough of its rarest shingles to include the first shared with any similar set."""
        min_overlap = F.floor((self.percent * F.col("size") + 99) / 100)
        prefix = F.slice(
            F.flatten("segments"), 1, (F.col("shared") - min_overlap + 1).cast("int")
        )
        with_previous = F.arrays_zip(
            F.col("prefix").alias("rank"),
            F.array_prepend("prefix", F.lit(None)).alias("previous"),
        )
        return (
            self.sets.withColumn("prefix", prefix)
            .select(
                "id",
                "size",
                "shared",
                "parity",
                F.posexplode(with_previous).alias("position", "entry"),
            )
            .filter(F.col("position") <= F.col("shared") - min_overlap)
            .select(
                "id",
                "size",
                "shared",
                "parity",
                "entry.*",
                (F.col("shared") - F.col("position")).alias("remaining"),
            )
        )

    def _count_overlaps(self, candidates: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of distinct (`left`, `right`) pairs and keep those that meet the threshold."""
        endpoints = materialize(
            candidates.select(
                "left", "right", F.explode(F.array("left", "right")).alias("id")
            )
        )
        candidate_ids = endpoints.narrowed(endpoints.rows.select("id").distinct())
        sets = self.sets.select("id", "size", "segments").join(
            candidate_ids.for_join(), "id", "left_semi"
        )
        # One set may appear in most pairs, so repartition by pair before joining the sets to avoid skew.
        repartitioned = endpoints.rows.repartition(
            shuffle_partitions(candidates.sparkSession), "left", "right"
        )
        with_sets = lookup_join(repartitioned, sets, ["id"])
        segments = with_sets.select(
            "left", "right", "id", "size", F.explode("segments").alias("segment")
        )
        fragment = F.shiftright(F.col("segment")[0], shingles.FRAGMENT_SHIFT).alias(
            "fragment"
        )

        def select_side(side: str) -> DataFrame:
            side_columns = F.col("size").alias(f"{side}_size"), F.col("segment").alias(
                f"{side}_segment"
            )
            return segments.filter(F.col("id") == F.col(side)).select(
                "left", "right", fragment, *side_columns
            )

        overlap = F.col("overlap")
        size_sum = F.col("left_size") + F.col("right_size")
        return (
            select_side("left")
            .join(select_side("right").hint("merge"), ["left", "right", "fragment"])
            .withColumn(
                "partial_overlap",
                F.size(F.array_intersect("left_segment", "right_segment")),
            )
            .groupBy("left", "right", "left_size", "right_size")
            .agg(F.sum("partial_overlap").alias("overlap"))
            .filter(self._reaches(overlap, size_sum))
            .select(
                "left",
                "right",
                overlap,
                (overlap / (size_sum - overlap)).alias("jaccard"),
            )
        )

    def _candidates(self, entries: DataFrame) -> DataFrame:
        """Return the pairs from different `group`s that share a prefix shingle and pass all filters.

        In each bucket, only members outside the largest group probe for matches. Large buckets are split into tiles.
        """
        groups = entries.groupBy("rank", "group").agg(
            F.count("*").alias("n"), F.min("size").alias("smallest")
        )
        buckets = groups.groupBy("rank").agg(
            F.max(F.struct("n", "group"))["group"].alias("largest_group"),
            F.min("smallest").alias("smallest"),
            F.ceil((F.sum("n") - F.max("n")) / self.tile_rows).alias("asking_tiles"),
            F.ceil(F.sum("n") / self.tile_rows).alias("asked_tiles"),
        )
        eligible = lookup_join(entries, buckets.filter("asking_tiles > 0"), ["rank"])
        eligible = eligible.filter(
            self._reaches(F.col("remaining"), F.col("size") + F.col("smallest"))
        )

        def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return df.select(
                "rank",
                F.struct(
                    "id", "group", "size", "shared", "parity", "previous", "remaining"
                ).alias(side),
                *_assign_tiles(side, other_side),
            )

        a, b = F.col("asking"), F.col("asked")
        # Each differing parity bit implies a shingle that is in only one of the two sets.
        parity_diff = sum(
            F.bit_count(a["parity"][n].bitwiseXOR(b["parity"][n]))
            for n in range(shingles.PARITY_WORDS)
        )
        max_overlap = F.least(
            a["remaining"],
            b["remaining"],
            F.shiftright(a["shared"] + b["shared"] - parity_diff, 1),
        )
        already_paired = F.coalesce(a["previous"] == b["previous"], F.lit(False))
        return (
            replicate_to_tiles(
                eligible.filter(F.col("group") != F.col("largest_group")),
                "asking",
                "asked",
            )
            .join(
                replicate_to_tiles(eligible, "asked", "asking").hint("merge"),
                ["rank", "asking_tile", "asked_tile"],
            )
            .filter(
                (a["group"] != b["group"])
                & ~already_paired
                & self._reaches(max_overlap, a["size"] + b["size"])
            )
            .select(
                F.least(a["id"], b["id"]).alias("left"),
                F.greatest(a["id"], b["id"]).alias("right"),
            )
            .distinct()
        )

    def _central_candidates(self) -> DataFrame:
        """Pair each set (`left`) with the most central set (`right`) among its prefix buckets.

        A bucket's centre is the set with the lowest fraction of unique shingles in the most common size class. Size
        matters because an excerpt or a compilation also has no unique shingles, yet is not similar to any other set.
        """
        centrality = F.struct(
            (F.col("shared") / F.col("size")).alias("shared_part"), "id"
        )
        by_size = self._prefixes().groupBy(
            "rank", F.floor(F.log(_SIZE_CLASS_GROWTH, "size"))
        )
        best_per_size = by_size.agg(
            F.count("*").alias("n"), F.max(centrality).alias("leader")
        ).groupBy("rank")
        centres = best_per_size.agg(
            F.max(F.struct("n", "leader"))["leader"].alias("centre")
        )
        with_centres = lookup_join(
            self._prefixes().select("id", "shared", "rank"), centres, ["rank"]
        )
        by_set = with_centres.groupBy(F.col("id").alias("left"), "shared")
        return by_set.agg(F.max("centre")["id"].alias("right")).filter(
            F.col("left") != F.col("right")
        )

    def _crowds(self, central_candidates: DataFrame) -> Sized:
        """Group the `_central_candidates` by centre and keep the hot groups, where many sets must probe (`asks`).

        Each `id` is returned with its group (`crowd`), the group's lowest id (`first`) and the number of blocks on
        each side of the group's tile grid.
        """

        def count_blocks(condition: Column) -> Column:
            load = F.greatest(
                F.col("shared") / _SHINGLES_PER_BLOCK, F.lit(1 / self.tile_rows)
            )
            return F.ceil(F.sum(F.when(condition, F.least(load, F.lit(1.0)))))

        members = central_candidates.withColumnsRenamed(
            {"left": "id", "right": "crowd"}
        )
        grids = members.groupBy("crowd").agg(
            F.count_if("asks").alias("n_asking"),
            F.min("id").alias("first"),
            count_blocks(F.col("asks")).alias("asking_tiles"),
            count_blocks(F.lit(True)).alias("asked_tiles"),
        )
        return materialize(
            lookup_join(
                members,
                grids.filter(F.col("n_asking") >= _MIN_HOT_GROUP_SIZE),
                ["crowd"],
            )
        )

    def _links_within(self, hot_groups: Sized) -> DataFrame:
        """Return all similar pairs within each hot group where at least one set is on the probe side (`asks`)."""
        if not hot_groups.count:
            return literal_table(self.sets.sparkSession, LINK_SCHEMA)
        sets = self.sets.drop("shared").join(hot_groups.for_join(), "id")
        percent = self.percent

        def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
            # Both sides derive from one DataFrame. Aliasing gives each the distinct columns that cogroup requires.
            columns = (
                F.col(name).alias(name)
                for name in ("crowd", "id", "asks", "size", "shared", "segments")
            )
            return df.select(*columns, *_assign_tiles(side, other_side)).groupBy(
                "crowd", "asking_tile", "asked_tile"
            )

        tiles = group_by_tile(sets.filter("asks"), "asking", "asked").cogroup(
            group_by_tile(sets, "asked", "asking")
        )
        return tiles.applyInArrow(
            lambda probes, targets: find_similar_pairs(probes, targets, percent),
            LINK_SCHEMA,
        )

    def _links_across(self, groups: Sized) -> DataFrame:
        """Return all similar pairs across groups. Any id not mapped by `groups` uses itself as its group."""
        entries = self._prefixes().join(
            groups.for_join().toDF("id", "group"), "id", "left"
        )
        return self._count_overlaps(
            self._candidates(entries.withColumn("group", F.coalesce("group", "id")))
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of class representatives (`left` < `right`) with their `overlap` and `jaccard`."""
        groups = self._crowds(
            checkpoint(self._central_candidates()).withColumn("asks", F.lit(True))
        )
        return self._links_across(
            groups.narrowed(groups.rows.select("id", "first"))
        ).union(self._links_within(groups))

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other similar documents, including exact duplicates."""
        classes = materialize(
            self.members.groupBy("class_id").agg(F.count("*").alias("copies"))
        )
        links = checkpoint(self.pairs().select("left", "right"))
        symmetric = links.union(links.select("right", "left")).toDF("own", "class_id")
        neighbours = lookup_join(symmetric, classes, ["class_id"]).select(
            F.col("own").alias("class_id"), "copies"
        )
        duplicate_counts = classes.rows.select("class_id", F.col("copies") - 1)
        counts = (
            neighbours.union(duplicate_counts)
            .groupBy("class_id")
            .agg(F.sum("copies").alias("n_links"))
        )
        return lookup_join(self.members, counts, ["class_id"]).select(
            *self.members.columns, "n_links"
        )

    def components(self) -> DataFrame:
        """Return `members` with `component_id`, the lowest id in each document's connected component.

        Thousands of near-duplicates produce millions of links, few of which are needed, so each set is first compared
        with one central set. Sets that link to the same centre are already connected, and all other pairs are then
        searched exhaustively. The components are identical to those of `pairs`.
        """
        central_candidates = checkpoint(self._central_candidates())
        central = materialize(
            self._count_overlaps(central_candidates).select("left", "right", "overlap")
        )
        with_overlap = central_candidates.join(
            central.for_join(), ["left", "right"], "left"
        )
        hot_groups = self._crowds(
            with_overlap.withColumn("asks", F.isnull("overlap")).drop("overlap")
        )
        groups = central.rows.drop("overlap").union(
            hot_groups.rows.filter("asks").select("id", "crowd")
        )
        cross_group = self._links_across(
            Sized(
                groups,
                central.count + hot_groups.count,
                central.bytes + hot_groups.bytes,
            )
        )
        links = (
            df.select("left", "right")
            for df in (central.rows, cross_group, self._links_within(hot_groups))
        )
        labels = connected_components(reduce(DataFrame.union, links)).toDF(
            "class_id", "lowest"
        )
        component = F.coalesce("lowest", "class_id").alias("component_id")
        return lookup_join(self.members, labels, ["class_id"], "left").select(
            "doc_id", "n_shingles", component, "class_id"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id row in each connected component of similar documents. Rows with a null id are all kept."""
    components = JaccardJoin.of(docs, width, percent).components()
    duplicates = components.filter("component_id != doc_id").select(
        F.col("doc_id").alias("key"), F.lit(True).alias("surplus")
    )
    packed = deduplicate_by_id(docs).select(F.struct("*").alias("document"))
    return (
        left_join_lookup(packed, F.col("document.doc_id"), duplicates)
        .filter(F.isnull("surplus"))
        .select("document.*")
    )
