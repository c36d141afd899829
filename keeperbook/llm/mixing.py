"""Resample a corpus to target weights by iterative proportional fitting with the DataFrame API.

Tokens are summed per cell (a combination of margin values, such as source, language and topic).
Raking scales the cells' sampling rates to each margin's targets in turn until they converge. The
corpus is read twice and never shuffled, unless there are too many cells to broadcast.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.operators.joins import skew_join
from keeperbook.session import materialize

log = logging.getLogger(__name__)

# Broadcast threshold, in cells, for lookup tables (at most 24 bytes per cell).
BROADCAST_CELLS = 1_000_000

_CELLS_PER_TASK = 200_000

# Without a cap, the weight of a cell that cannot meet its target would grow without bound.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column. Null is treated as a regular value.

    Values listed in ``shares`` get the given share. The others split the remainder in proportion to
    their token counts raised to ``exponent``: 1 keeps their original distribution and 0 makes it
    uniform. Shares are normalised to sum to 1 over the values that have tokens.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(share < 0 for share in self.shares.values()):
            raise ValueError(f"The shares of {self.column} must not be negative.")


def _hash_label(label: Column) -> Column:
    return F.xxhash64(label.isNull(), label.cast("string"))


def _build_cell_key(margins: Sequence[Margin]) -> Column:
    return F.xxhash64(*(_hash_label(F.col(margin.column)) for margin in margins))


def _join_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_key: str, use_broadcast: bool
) -> DataFrame:
    return skew_join(
        rows, F.broadcast(lookup_df) if use_broadcast else lookup_df, [join_key], "left"
    )


def _compute_target_shares(
    cells_df: DataFrame, margin_index: int, margin: Margin
) -> DataFrame:
    """Compute the target share for each value of the margin at ``margin_index``."""
    explicit_share = F.lit(None).cast("double")
    for value, share in margin.shares.items():
        explicit_share = F.when(F.col("label") == value, float(share)).otherwise(
            explicit_share
        )
    values_df = (
        cells_df.groupBy(
            f"key_{margin_index}", F.col("labels")[margin_index].alias("label")
        )
        .agg(F.sum("tokens").alias("tokens"))
        .where("tokens > 0")
        .withColumn("stated", explicit_share)
        .withColumn(
            "natural", F.when(explicit_share.isNull(), F.pow("tokens", margin.exponent))
        )
    )
    totals = values_df.agg(F.sum("stated"), F.sum("natural")).first()
    explicit_total, natural_total = (total or 0.0 for total in totals)
    remainder = max(1 - explicit_total, 0.0) if natural_total else 0.0
    share = F.coalesce(
        "stated", F.try_divide(remainder * F.col("natural"), F.lit(natural_total))
    )
    normalised_share = F.try_divide(share, F.lit(explicit_total + remainder))
    return values_df.select(
        f"key_{margin_index}", normalised_share.alias(f"share_{margin_index}")
    )


def _compute_scale_factor(target_tokens: Column, rate: Column) -> Column:
    """Compute the weight multiplier needed for one margin value to reach ``target_tokens``.

    This is the ratio of target to expected tokens, unless some cells are capped at the maximum
    rate. The uncapped cells then absorb the whole difference, which saves most of the sweeps.
    """
    expected_tokens = F.sum(rate * F.col("tokens"))
    uncapped_tokens = F.sum(F.when(rate == F.col("weight"), rate * F.col("tokens")))
    ratio = F.try_divide(target_tokens, expected_tokens)
    adjusted_ratio = 1 + F.try_divide(target_tokens - expected_tokens, uncapped_tokens)
    return F.when(adjusted_ratio.isNull(), ratio).otherwise(
        F.greatest(adjusted_ratio, ratio / 2)
    )


def _run_raking_sweep(
    cells_df: DataFrame,
    num_margins: int,
    token_budget: float,
    rate: Column,
    use_broadcast: bool,
) -> DataFrame:
    """Scale the weights to each margin in turn, saving the previous rate in ``before``."""
    cells_df = cells_df.withColumn("before", rate)
    for i in range(num_margins):
        join_key = f"key_{i}"
        target_tokens = token_budget * F.max(f"share_{i}")
        factor = _compute_scale_factor(target_tokens, rate).alias("factor")
        weight = F.least(
            F.col("weight") * F.coalesce("factor", F.lit(0.0)), F.lit(_MAX_WEIGHT)
        )
        joined_df = _join_lookup(
            cells_df, cells_df.groupBy(join_key).agg(factor), join_key, use_broadcast
        )
        cells_df = joined_df.withColumn("weight", weight).drop("factor")
    return cells_df


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``cells`` has ``labels``, ``tokens`` and ``rate`` columns."""

    margins: Sequence[Margin]
    cells: DataFrame
    small: bool
    sweeps: int
    converged: bool

    def draw(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row as a ``row`` struct with its ``rate`` and number of sampled ``copies``.

        A rate of at most 1 is the probability of one copy. The random draw depends only on the seed
        and ``doc_id``, so retries are deterministic and rows with the same id and cell get the same
        number of copies. Rows whose cell was not seen during fitting, or has no tokens, get rate 0.
        """
        keyed_df = documents.select(
            F.struct("*").alias("row"), _build_cell_key(self.margins).alias("cell")
        )
        joined_df = _join_lookup(
            keyed_df, self.cells.select("cell", "rate"), "cell", self.small
        )
        rate = F.coalesce("rate", F.lit(0.0))
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "row.doc_id"), 11
        ) / float(1 << 53)
        copies = F.floor(rate) + (uniform_draw < rate % 1).cast("long")
        return joined_df.select("row", rate.alias("rate"), copies.alias("copies"))

    def sample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled rows with all their columns, repeated once per sampled copy."""
        repeated_rows = F.array_repeat("row", F.col("copies").cast("int"))
        return self.draw(documents, seed).select(F.inline(repeated_rows))

    def report(self) -> DataFrame:
        """Return the token count, target share and expected share for each margin value."""
        expected_tokens = F.col("rate") * F.col("tokens")
        expected_total = self.cells.agg(F.sum(expected_tokens)).first()[0]
        margin_structs = [
            F.struct(
                F.lit(margin.column).alias("margin"),
                F.col("labels")[i].alias("value"),
                F.coalesce(f"share_{i}", F.lit(0.0)).alias("target_share"),
            )
            for i, margin in enumerate(self.margins)
        ]
        return (
            self.cells.select("tokens", "rate", F.inline(F.array(*margin_structs)))
            .groupBy("margin", "value", "target_share")
            .agg(
                F.sum("tokens").alias("tokens"),
                F.try_divide(F.sum(expected_tokens), F.lit(expected_total)).alias(
                    "expected_share"
                ),
            )
        )


def fit_sampling_rates(
    documents: DataFrame,
    margins: Sequence[Margin],
    fraction: float,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
    broadcast_cells: int = BROADCAST_CELLS,
) -> Mixture:
    """Fit rates that sample ``fraction`` of the total ``n_tokens`` and meet every margin's targets.

    Rates are capped at ``max_rate``; rates above 1 repeat documents. If the cap makes the targets
    infeasible, underrepresented cells are sampled at the cap, the last margin is matched most
    closely, and ``Mixture.report`` shows the shortfall. Fitting stops when no rate changes by more
    than the relative ``tolerance``, or with a warning after ``max_sweeps``.

    Null token counts are treated as 0, duplicate rows are all counted, and other columns are
    ignored. Empty input returns a mixture with no cells.
    """
    labels = F.array(*(F.col(margin.column).cast("string") for margin in margins))
    key_columns = {
        f"key_{i}": _hash_label(F.col("labels")[i]) for i in range(len(margins))
    }
    cells_df = materialize(
        documents.select(
            labels.alias("labels"), F.coalesce("n_tokens", F.lit(0)).alias("tokens")
        )
        .groupBy("labels")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumns({**key_columns, "cell": F.xxhash64(*key_columns.values())})
    )
    num_cells, total_tokens = cells_df.agg(F.count("*"), F.sum("tokens")).first()
    use_broadcast = num_cells <= broadcast_cells
    cells_df = fitted_df = cells_df.coalesce(num_cells // _CELLS_PER_TASK + 1)
    for i, margin in enumerate(margins):
        fitted_df = _join_lookup(
            fitted_df,
            _compute_target_shares(cells_df, i, margin),
            f"key_{i}",
            use_broadcast,
        )
    initial_weight = F.when(F.col("tokens") > 0, float(fraction)).otherwise(0.0)
    fitted_df = materialize(fitted_df.withColumn("weight", initial_weight))

    rate = F.least("weight", F.lit(float(max_rate)))
    exceeds_tolerance = F.abs(rate - F.col("before")) > tolerance * rate
    sweeps, converged = 0, not total_tokens
    while not converged and sweeps < max_sweeps:
        fitted_df = materialize(
            _run_raking_sweep(
                fitted_df, len(margins), fraction * total_tokens, rate, use_broadcast
            )
        )
        sweeps = sweeps + 1
        converged = fitted_df.where(exceeds_tolerance).isEmpty()
    if not converged:
        log.warning("The mixture's rates were still moving after %d sweeps.", sweeps)
    return Mixture(
        margins, fitted_df.withColumn("rate", rate), use_broadcast, sweeps, converged
    )
