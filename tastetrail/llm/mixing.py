"""Mix sources according to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated, repeated until its target is met, and split into blocks with a
fixed word count. The mixture is a sequence of slots. Each slot's van der Corput point is mapped through the
cumulative weights to select a source, and a source's n-th slot is assigned its n-th block. As a result, every
contiguous range of the mixture matches the source proportions to within a few blocks.

No window spans an entire source and no per-source data is collected, so this scales to many sources and heavy skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.llm.tables import wrap_rows_in_struct
from tastetrail.operators.ordering import add_row_index, add_running_totals
from tastetrail.operators.skew import broadcast_if_small
from tastetrail.workspace import materialize_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bin size used to turn the range join between points and source intervals into an equi-join.
_CELL_POINTS = 1024


@dataclass(frozen=True)
class MixParams:
    """Configuration for a data mixture.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence that is cycled over
    the sources in code point order, nulls last. The mixture's word budget is ``share`` times the corpus word count.
    Each source is capped at ``max_epochs`` times its word count; any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A mixture plan: materialized ``sources`` with their targets, and ``documents`` with their per-source offsets.

    A document's size is its number of ``WORD_PATTERN`` matches, so null, empty or blank texts are never sampled.
    Long texts can span multiple blocks. A null source is treated like any other source. Every row counts as a
    document, including duplicates and rows with a null id; duplicates are adjacent in the shuffled order. The result
    depends only on the rows and the seed, not on row order or partitioning. Empty input produces empty output.
    """

    docs: DataFrame
    sources: DataFrame
    documents: DataFrame
    params: MixParams

    def schedule(self) -> DataFrame:
        """Assign source blocks to slots and return ``(slot, source_key, block)``. Slot numbers increase, with gaps.

        The first ``2^k`` van der Corput points are the multiples of ``2^-k`` in bit-reversed order. Each source is
        assigned one point per block, so its block count is exact; slots for the remaining points are unused.
        """
        n_blocks = self.sources.agg(F.zeroifnull(F.sum("n_blocks"))).first()[0]
        n_bits = max(n_blocks - 1, 1).bit_length()
        point_sql = " + ".join(
            f"shiftleft(bigint(getbit(id, {bit})), {n_bits - 1 - bit})"
            for bit in range(n_bits)
        )
        slots = self.docs.sparkSession.range(1 << n_bits).selectExpr(
            "id AS slot", f"{point_sql} AS point"
        )
        intervals = self.sources.filter("n_blocks > 0").selectExpr(
            "source_key", "first_point", "first_point + n_blocks - 1 AS last_point"
        )
        bins = F.expr(
            f"explode(sequence(first_point div {_CELL_POINTS}, last_point div {_CELL_POINTS}))"
        )
        assigned_slots = (
            slots.withColumn("cell", F.expr(f"point div {_CELL_POINTS}"))
            .join(intervals.withColumn("cell", bins).hint("merge"), "cell")
            .filter("point BETWEEN first_point AND last_point")
        )
        ranked = add_row_index(
            assigned_slots.select("slot", "source_key", "first_point"),
            ["first_point", "slot"],
            "rank",
        )
        return ranked.selectExpr("slot", "source_key", "rank - first_point AS block")

    def pieces(self) -> DataFrame:
        """Return the mixture as document segments of ``n_words`` words starting at ``first_word``.

        Sort by ``slot`` and ``position`` to read them in order. All blocks are full except each source's last, which
        is truncated at the source's target, rounded to whole words.
        """
        block_size = self.params.block_words
        return (
            self._placed()
            .filter("size > 0 AND offset < quota")
            .withColumn(
                "epoch",
                F.expr("explode(sequence(0, (quota - offset - 1) div source_size))"),
            )
            .withColumn("begin", F.expr("epoch * source_size + offset"))
            .withColumn("end", F.expr("least(begin + size, quota)"))
            .withColumn(
                "block",
                F.expr(
                    f"explode(sequence(begin div {block_size}, (end - 1) div {block_size}))"
                ),
            )
            .join(self.schedule(), ["source_key", "block"])
            .selectExpr(
                "slot",
                f"greatest(begin - block * {block_size}, 0) AS position",
                f"greatest(block * {block_size} - begin, 0) AS first_word",
                f"least(end, (block + 1) * {block_size}) - greatest(begin, block * {block_size}) AS n_words",
                "epoch",
                *self.documents.columns,
            )
        )

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, words ``taken``, ``source``, ``source_size`` and ``target``."""
        columns = self.documents.columns
        sampled = (
            self.pieces()
            .groupBy(columns)
            .agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
        )
        unsampled = (
            self._placed()
            .filter("size = 0 OR offset >= quota")
            .selectExpr(*columns, "0L AS taken")
        )
        return (
            sampled.unionByName(unsampled, allowMissingColumns=True)
            .join(broadcast_if_small(self.sources), "source_key")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "first_slot",
            )
        )

    def whole_documents(self) -> DataFrame:
        """Return ``slot``, ``position`` and the full input ``row`` for each occurrence of a document in the mixture.

        Texts are not truncated, so a source may exceed its target by less than one document.
        """
        doc_starts = (
            self.pieces()
            .filter("first_word = 0")
            .selectExpr("slot", "position", "struct(doc_id, draw) AS key")
        )
        rows = wrap_rows_in_struct(
            self.docs,
            key=F.struct(
                "doc_id", _seeded_row_hash(self.docs, self.params.seed).alias("draw")
            ),
        )
        return (
            rows.dropDuplicates(["key"])
            .join(doc_starts.hint("merge"), "key")
            .select("slot", "position", "row")
        )

    def unordered_documents(self) -> DataFrame:
        """Return the rows of :meth:`whole_documents` without shuffling the text, for consumers that reorder them.

        Each source's documents are scheduled in hash order, so the last one scheduled determines every row's repeat
        count. Falls back to joining the text only if a source's cutoff lands within a group of duplicate rows.
        """
        starts_by_source = self.pieces().filter("first_word = 0").groupBy("source_key")
        cutoffs = materialize_as_parquet(
            starts_by_source.agg(
                F.expr("max(struct(epoch, draw)) AS last"),
                F.count("*").alias("n_begun"),
            )
        )

        def replicate_rows(df: DataFrame) -> DataFrame:
            repeats = F.expr(
                "explode(array_repeat(0, int(last.epoch) + int(draw <= last.draw)))"
            )
            return df.join(broadcast_if_small(cutoffs), "source_key").withColumn(
                "repeat", repeats
            )

        if (
            replicate_rows(self.documents.filter("size > 0")).count()
            != cutoffs.agg(F.zeroifnull(F.sum("n_begun"))).first()[0]
        ):
            return self.whole_documents().select("row.*")
        non_empty_docs = self.docs.filter(F.col("text").rlike(WORD_PATTERN))
        rows = wrap_rows_in_struct(
            non_empty_docs,
            source_key=_source_key(),
            draw=_seeded_row_hash(non_empty_docs, self.params.seed),
        )
        return replicate_rows(rows).select("row.*")

    def _placed(self) -> DataFrame:
        return self.documents.join(broadcast_if_small(self.sources), "source_key")


def plan_mixture(docs: DataFrame, params: MixParams = MixParams()) -> Mixture:
    """Count the words in each ``text``, compute the target for each ``source``, and shuffle each source's documents."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        "doc_id", _source_key(), word_count, _seeded_row_hash(docs, params.seed)
    )
    doc_sizes = materialize_as_parquet(
        doc_sizes.toDF("doc_id", "source_key", "size", "draw")
    )

    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "source", F.expr("if(source_key = '1', NULL, substring(source_key, 2))")
    )
    sources = (
        _with_targets(_with_weights(sources, params.weights), params)
        .withColumn("quota", F.expr("bigint(round(target))"))
        .withColumn(
            "n_blocks",
            F.expr(f"(quota + {params.block_words - 1}) div {params.block_words}"),
        )
    )
    sources = add_running_totals(
        sources, ["source_key"], first_point="n_blocks", words_before="source_size"
    )
    sources = materialize_as_parquet(sources)

    doc_offsets = add_running_totals(doc_sizes, ["source_key", "draw"], word="size")
    doc_offsets = doc_offsets.join(broadcast_if_small(sources), "source_key")
    documents = materialize_as_parquet(
        doc_offsets.selectExpr(*doc_sizes.columns, "word - words_before AS offset")
    )
    return Mixture(docs, sources, documents, params)


def _source_key() -> Column:
    """Build a non-null join key for ``source`` that sorts in code point order, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _seeded_row_hash(docs: DataFrame, seed: int) -> Column:
    """Compute a seeded hash of the row. Columns other than ``text`` are serialized to JSON, as some types are unhashable."""
    return F.xxhash64(
        F.lit(seed),
        "text",
        F.isnull("text"),
        F.to_json(F.struct(docs["*"]).dropFields("text")),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = ["1" if source is None else f"0{source}" for source in weights]
        weight_map = F.map_from_arrays(
            F.lit(keys), F.lit([float(weight) for weight in weights.values()])
        )
        return materialize_as_parquet(
            sources.withColumn(
                "weight", F.zeroifnull(F.try_element_at(weight_map, "source_key"))
            )
        )
    weight_array = F.lit([float(weight) for weight in weights])
    indexed = add_row_index(sources, ["source_key"], "number")
    return indexed.withColumn(
        "weight", weight_array[(F.col("number") % len(weights)).cast("int")]
    ).drop("number")


def _with_targets(sources: DataFrame, params: MixParams) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the words per unit of weight until no more sources are capped."""
    cap = F.col("source_size") * float(params.max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = (total_words * params.share - capped_words) / uncapped_weight
        prev_n_capped = n_capped
