"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

The mix is a sequence of *slots*, each containing a fixed-size *block* of words from one source.

1. Slot ``i`` maps to the point ``i * 0.618... mod 1`` and is assigned to the source whose cumulative weight interval
   contains it. The points are evenly distributed, so any range of slots approximates the target proportions.
2. Each source's documents are reshuffled for every epoch, concatenated and split into blocks.
3. The source's ``k``-th slot is joined to its ``k``-th block. The last block is truncated at the source's target.

Ranks and offsets are computed over range partitions to avoid skew when one source makes up most of the corpus.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from linecycle.functions.columns import ColumnOrName, as_column
from linecycle.functions.numbers import or_zero, safe_divide
from linecycle.operators.joins import lookup, join_group_aggregates
from linecycle.operators.ranking import with_row_number, running_total
from linecycle.sources.folders import delete_materialized, materialize

MAX_SOURCES = 100_000

_GOLDEN_RATIO_CONJUGATE = Decimal("0.6180339887498948482046")
_SEARCH_CELLS = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (0-based, in code point order with
    nulls last). Sources with a null or non-positive weight are excluded. A total of ``budget`` times the corpus size
    is allocated to the rest by weight, with each capped at ``max_epochs`` times its own size; any excess is
    redistributed among the uncapped sources in the same way.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(
                "a recipe needs a budget of 0 or more, at least one epoch and at least one word a block"
            )


@dataclass(frozen=True)
class MixResult:
    """The input rows with surrogate keys, and the document segments assigned to each slot."""

    documents: DataFrame
    pieces: DataFrame

    def accounts(self) -> DataFrame:
        """Return all input rows with ``size``, ``source_size``, the source ``target`` and ``taken`` across epochs."""
        usage = self.pieces.groupBy("key").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        rows = self.documents.join(usage, "key", "left").withColumn(
            "taken", or_zero("taken")
        )
        return _unpack_rows(
            rows, "size", "source_size", "target", "taken", "first_slot"
        )

    def readings(self) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with its ``size`` and count of leading words ``taken``.

        Each entry of ``pieces`` places ``n_words`` words, starting at ``first_word``, at ``offset`` within ``slot``.
        """
        epoch_usage = self.pieces.groupBy("key", "epoch").agg(
            F.sum("n_words").alias("taken"),
            F.min("slot").alias("first_slot"),
            sort_array(
                collect_list(struct("slot", "offset", "first_word", "n_words"))
            ).alias("pieces"),
        )
        return _unpack_rows(
            self.documents.join(epoch_usage, "key"),
            "size",
            "epoch",
            "taken",
            "first_slot",
            "pieces",
        )


def mix_sources(
    documents: DataFrame,
    size: ColumnOrName,
    config: MixConfig,
    source: str = "source",
    id_column: str = "doc_id",
) -> MixResult:
    """Schedule rows of ``size`` words or tokens so that each source contributes its target, rounded to a whole word.

    A null source is treated as its own source. Rows with a null or non-positive size get size 0 and are never sampled.
    Duplicate rows and rows with null or non-unique ids are all retained; the id only seeds the shuffle order. Raises
    ``ValueError`` for more than ``MAX_SOURCES`` sources, because their targets are computed in a single task.
    """
    rows = materialize(
        documents.select(
            monotonically_increasing_id().alias("key"),
            struct("*").alias("row"),
            col(source).alias("source"),
            greatest(as_column(size).cast("long"), lit(0)).alias("size"),
            xxhash64(id_column).alias("id_hash"),
            xxhash64(to_json(struct("*"))).alias("row_hash"),
        )
    )
    sources = _compute_source_targets(rows, config)
    rows = join_group_aggregates(rows, sources, "source")
    slots = _schedule_slots(sources, config.block_words)
    return MixResult(
        rows, _split_into_blocks(rows, config).join(slots, ["source_rank", "block"])
    )


def _compute_source_targets(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's ``source_rank``, ``source_size``, ``target`` and ``quota`` (the target in whole words)."""
    sizes = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    if sizes.count() > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weighted_sources = sizes.withColumn("source_rank", rank).withColumn(
        "weight", greatest(config.weight, lit(0.0))
    )

    # Water-filling: sources saturate in order of capacity / weight. If the first k saturate, the rest share the
    # remaining budget. The final level, in words per unit of weight, is the maximum over all k.
    capacity = when(
        col("weight") > 0, config.max_epochs * col("source_size")
    ).otherwise(0)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(safe_divide(capacity, "weight"), "source_rank")
    allocated = or_zero(
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    remaining_budget = (
        config.budget * F.sum("source_size").over(global_window) - allocated
    )
    reverse_window = Window.orderBy(
        safe_divide(capacity, "weight").desc(), desc("source_rank")
    )
    levels = weighted_sources.withColumn(
        "level", safe_divide(remaining_budget, F.sum("weight").over(reverse_window))
    )
    target = least(
        capacity, or_zero(F.max("level").over(global_window)) * col("weight")
    )
    targets = levels.select(
        "source", "source_rank", "source_size", target.alias("target")
    )
    sources = materialize(targets.withColumn("quota", F.round("target").cast("long")))
    delete_materialized(sizes)
    return sources


def _schedule_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a ``source_rank`` and a ``block``, its 0-based index among that source's slots."""
    block_counts = sources.filter("quota > 0").select(
        "source_rank", ceil(col("quota") / block_words).alias("blocks")
    )
    total_blocks = block_counts.agg(or_zero(F.sum("blocks"))).first()[0]
    upper_bound = F.sum("blocks").over(Window.orderBy("source_rank"))
    intervals = block_counts.select(
        "source_rank",
        (upper_bound - col("blocks")).alias("low"),
        upper_bound.alias("high"),
    )

    # Gaps between n golden-ratio points never exceed 1.9 / n, so doubling the slot count gives every source enough.
    # Slots with no matching block stay empty; nearly all of them fall in the second half.
    point = col("id").cast("decimal(15, 0)") * lit(_GOLDEN_RATIO_CONJUGATE) % 1
    scaled_point = floor(point * lit(Decimal(total_blocks))).cast("long")
    points = sources.sparkSession.range(2 * total_blocks).select(
        col("id").alias("slot"), scaled_point.alias("point")
    )

    # Bin the points and intervals to turn the range join into an equi-join.
    bin_width = total_blocks // _SEARCH_CELLS + 1
    interval_bins = intervals.withColumn(
        "cell", explode(_overlapping_chunk_indices(col("low"), col("high"), bin_width))
    )
    candidates = lookup(
        points.withColumn("cell", floor(col("point") / bin_width)),
        interval_bins,
        "cell",
        "inner",
    )
    slots = candidates.filter("low <= point AND point < high").select(
        "source_rank", "slot"
    )
    return with_row_number(slots, "source_rank", ["slot"], "block").withColumn(
        "block", col("block") - 1
    )


def _split_into_blocks(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source, up to the source's quota."""
    epochs = _overlapping_chunk_indices(lit(0), col("quota"), col("source_size"))
    epoch_rows = rows.filter("size > 0 AND quota > 0").select(
        "key",
        "source_rank",
        "size",
        "quota",
        "id_hash",
        "row_hash",
        explode(epochs).alias("epoch"),
    )
    shuffled = epoch_rows.withColumn(
        "place", xxhash64(lit(config.seed), "epoch", "id_hash")
    )
    with_offsets = running_total(
        shuffled, "source_rank", ["epoch", "place", "row_hash", "key"], "size"
    )

    start = col("running") - col("size")
    end = least("running", "quota")
    segments = with_offsets.filter(start < end).withColumn(
        "block", explode(_overlapping_chunk_indices(start, end, config.block_words))
    )
    block_start = col("block") * config.block_words
    segment_start = greatest(start, block_start)
    segment_end = least(end, block_start + config.block_words)
    return segments.select(
        "key",
        "epoch",
        "source_rank",
        "block",
        (segment_start - block_start).alias("offset"),
        (segment_start - start).alias("first_word"),
        (segment_end - segment_start).alias("n_words"),
    )


def _overlapping_chunk_indices(
    start: Column, end: Column, chunk_size: Column | int
) -> Column:
    """Return the indices of the fixed-size chunks that overlap the non-empty range ``[start, end)``."""
    return sequence(floor(start / chunk_size), floor((end - 1) / chunk_size))


def _unpack_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    row = col("row")
    for name in extra_columns:
        row = row.withField(name, col(name))
    return rows.select(row.alias("row")).select("row.*")
