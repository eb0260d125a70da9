"""Mix sources to target weights using dependent rounding.

A source's target sets the expected number of copies of each document, say 1.4. Rounding each independently would
add sampling error to the total. The pivotal method (Deville and Tillé, 1998) instead randomly transfers fractional
mass between two documents until one has an integer count, preserving their total words and each one's expectation.
The other is paired with the next document. Each group leaves one remainder, and a tree reduction combines these
into one per source.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.functions.expressions import literal
from linkwright.llm.tasks import TEXT_EXPR
from linkwright.llm.words import WORD_PATTERN
from linkwright.operators.frames import aggregate, union_all
from linkwright.operators.joins import lookup
from linkwright.operators.numbering import assign_row_numbers
from linkwright.session import map_partitions
from linkwright.storage.staging import Staging

# Null-safe join key that sorts the null source last.
_SOURCE_KEY = "coalesce(concat('0', string(source)), '1') AS source_key"


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` over the sources in code point order, nulls last."""
    sources = docs.selectExpr("string(source) AS source", _SOURCE_KEY).distinct()
    numbered, _ = assign_row_numbers(
        sources, ["source_key"], Staging(docs.sparkSession)
    )
    weight = F.lit([float(value) for value in pattern])[
        ((F.col("position") - 1) % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Return each document's `doc_id`, `source`, `size` in words, `source_size`, source `target` and `copies`.

    A budget of `volume` times the total word count is allocated by `weights` (`source`, `weight`). Targets are
    capped at `max_copies` times the source size, and the excess is redistributed by weight. A source's sampled
    word count is within half a document of its target. Each tree node processes about `fan_in` documents, so
    a large source is spread over many tasks. The plan is deterministic for the same rows and seed.

    Null is treated as a regular source. Sources without a positive weight get no copies, and duplicate weights
    are summed. Texts that are null or have no words get size 0 and no copies; long texts are not truncated.
    Rows with the same `doc_id` (including null) and `source` count as one document, with their sizes summed.
    Ties in size are ordered by id. Empty input gives empty output, and other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("a node must join at least two documents")
    word_counts = docs.selectExpr(
        "doc_id",
        _SOURCE_KEY,
        f"regexp_count({TEXT_EXPR}, {literal(WORD_PATTERN)}) AS words",
    )
    with Staging(docs.sparkSession) as scratch:
        doc_sizes = scratch.keep(
            aggregate(word_counts, ["doc_id", "source_key"], size="sum(words)")
        )
        sources = aggregate(
            doc_sizes,
            ["source_key"],
            source_size="sum(size)",
            leaves=f"ceil(count(*) / {fan_in})",
        )
        source_weights = aggregate(
            weights.filter("weight > 0").selectExpr(_SOURCE_KEY, "weight"),
            ["source_key"],
            weight="double(sum(weight))",
        )
        sources, totals = scratch.keep_counting(
            sources.join(source_weights, "source_key", "left").withColumn(
                "cap", F.col("source_size") * float(max_copies)
            ),
            words="sum(source_size)",
            leaves="max(leaves)",
        )
        words_per_weight = _solve_words_per_weight(
            sources.filter("weight IS NOT NULL"), volume * totals["words"]
        )
        targets = sources.withColumn(
            "target", F.least("cap", F.expr("coalesce(weight, 0)") * words_per_weight)
        )
        rate = "if(size = 0, 0, target / source_size)"
        allocations = lookup(doc_sizes, targets, ["source_key"]).selectExpr(
            "doc_id",
            "source_key",
            "size",
            "source_size",
            "target",
            f"floor({rate}) AS copies",
            f"({rate} - floor({rate})) * size AS mass",
            f"pmod(xxhash64({seed}, doc_id), leaves) AS node",
        )
        rounded = _round_hierarchically(allocations, totals["leaves"], fan_in, seed)
    return rounded.selectExpr(
        "doc_id",
        "if(source_key = '1', NULL, substring(source_key, 2)) AS source",
        "size",
        "source_size",
        "target",
        "copies + if(2 * mass > size, 1, 0) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its `copies` from `plan_mix`. Copies are unchanged, including `doc_id`."""
    rows = docs.selectExpr(
        "doc_id AS id", "string(source) AS origin", "struct(*) AS document"
    )
    joined = rows.join(
        plan.filter("copies > 0"), F.expr("id <=> doc_id AND origin <=> source")
    )
    return joined.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )


def _solve_words_per_weight(sources: DataFrame, total_words: float) -> float:
    """Find the level at which min(cap, level * weight) sums to `total_words`, or all sources are capped.

    Uses water-filling: each pass redistributes the budget left after the capped sources, which can only raise
    the level and cap more sources.
    """
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("cap")
        capped_words, uncapped_weight = sources.select(
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (total_words - (capped_words or 0)) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level


def _round_hierarchically(
    allocations: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each `mass` (a fractional copy, in words) to zero or one copy, leaving one remainder per source."""
    staging = Staging(allocations.sparkSession)
    finalized = []
    while True:
        with_draws = allocations.withColumn(
            "draw",
            F.expr(
                f"pmod(xxhash64({seed}, doc_id, {len(finalized)}), {2**53}) / {2**53}"
            ),
        )
        # Process large documents first so that small ones absorb the remainder.
        ordered = with_draws.repartition("source_key", "node").sortWithinPartitions(
            "source_key", "node", F.desc("size"), "doc_id"
        )
        rounded = staging.keep(
            map_partitions(ordered, _round_nodes, allocations.schema.simpleString())
        )
        if num_nodes <= 1:
            return union_all([*finalized, rounded])
        finalized.append(rounded.filter("mass = 0"))
        allocations = rounded.filter("mass > 0").withColumn(
            "node", F.expr(f"node DIV {fan_in}")
        )
        num_nodes = -(-num_nodes // fan_in)


def _round_nodes(rows: Iterator[dict]) -> Iterator[dict]:
    for _, node_rows in groupby(rows, itemgetter("source_key", "node")):
        pivot = next(node_rows)
        for row in node_rows:
            finalized, pivot = _transfer_mass(pivot, row, row["draw"])
            yield finalized
        yield pivot


def _transfer_mass(first: dict, second: dict, draw: float) -> tuple[dict, dict]:
    """Transfer mass between two rows until one has a full copy or zero mass. Return that row, then the other."""
    total_mass = first["mass"] + second["mass"]
    min_mass = max(0.0, total_mass - second["size"])
    max_mass = min(total_mass, first["size"])
    recipient, donor = (
        (first, second)
        if draw * (max_mass - min_mass) < first["mass"] - min_mass
        else (second, first)
    )
    if 0 < recipient["size"] <= total_mass:
        return recipient | {"copies": recipient["copies"] + 1, "mass": 0.0}, donor | {
            "mass": total_mass - recipient["size"]
        }
    if not recipient["size"]:
        return recipient, donor
    return donor | {"mass": 0.0}, recipient | {"mass": total_mass}
