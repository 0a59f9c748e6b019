"""Sample sources to target weights with hierarchical token budgets, using only the DataFrame API.

Documents belong to the leaves of a hierarchy such as domain, language, source. The token budget is
allocated top-down: each node splits its quota among its children by weight. A child is capped at
``max_epochs`` times its token count. Any excess is redistributed to its siblings first, and goes
to the parent's siblings only once all of them are at capacity.

Each leaf then samples its documents epoch by epoch, with a different seeded order per epoch, until
it reaches its quota. Full epochs need no ordering. The final partial epoch needs only a cutoff,
which is found from cumulative sums over sort key buckets and a sort of a single bucket. This
scales to leaves of any size and never shuffles document text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.llm.tables import null_to_empty, text_hash, unique_column_name
from wickwork.operators.joins import join_lookup
from wickwork.session import materialize

_ORDER_BITS = 63


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level: a SQL expression that maps documents to nodes, and the node weights.

    Weights are normalised across the siblings that have documents. Null is a valid node name.
    """

    name: str
    weights: Mapping[str | None, float] = field(default_factory=dict)
    default_weight: float = 1.0
    expression: str | None = None

    def __post_init__(self):
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def node(self) -> Column:
        return F.expr(self.expression or f"`{self.name}`").cast("string")

    def weight(self, node: Column) -> Column:
        cases = [
            F.when(node.eqNullSafe(key), float(value))
            for key, value in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.default_weight)))


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. The budget is ``tokens`` if set, else ``corpus_share`` of all tokens.

    ``tokens_column`` optionally names a column of token counts. A missing count is estimated as
    the word count plus one end token. Every document counts as at least one token.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0
    tokens_column: str | None = None

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.corpus_share, self.tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch and a budget that is not negative"
            )

    def path(self) -> Column:
        return F.array(*(level.node() for level in self.levels))

    def size(self) -> Column:
        token_count = F.col(self.tokens_column) if self.tokens_column else F.lit(None)
        word_count = F.regexp_count(null_to_empty(), F.lit(r"\S+"))
        return F.greatest(F.coalesce(token_count, word_count + 1), F.lit(1)).cast(
            "long"
        )

    def order(self, document_hash: Column, epoch: Column) -> Column:
        """Return a document's seeded sort key for an epoch, in the range [0, 2**63)."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), epoch, document_hash), 1
        )


def sample_mixture(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per sampled document and epoch, with all input columns plus ``epoch``.

    Epochs start at 0, and an existing ``epoch`` column is replaced. A leaf's final epoch takes the
    prefix of whole documents that comes closest to its quota. Duplicate rows all count and share
    a sort key. The result is independent of the input partitioning.
    """
    sizes = _compute_document_sizes(documents, config)
    plan = materialize(
        _compute_epoch_cutoffs(sizes, _compute_leaf_quotas(sizes, config), config),
        "mixing-plan",
    )
    row = F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in documents.columns)
    )
    keyed = documents.select(row.alias("row"), *_build_key_columns(config))
    with_plan = join_lookup(keyed, plan, ["leaf"])
    in_partial_epoch = config.order(F.col("document"), F.col("whole_epochs")) <= F.col(
        "cutoff"
    )
    num_epochs = F.col("whole_epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    epoch_col = unique_column_name(documents, "epoch")
    epochs = F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1))
    sampled = with_plan.select("row.*", F.explode(epochs).alias(epoch_col))
    return (
        sampled
        if epoch_col == "epoch"
        else sampled.drop("epoch").withColumnRenamed(epoch_col, "epoch")
    )


def allocate_quotas(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's ``path``, ``n_documents``, ``tokens`` and ``quota`` to inspect a config.

    Quotas sum to the budget, capped at the total capacity of the leaves with positive weight.
    """
    return _compute_leaf_quotas(
        _compute_document_sizes(documents, config), config
    ).drop("leaf")


def _build_key_columns(config: MixtureConfig) -> list[Column]:
    document_hash = F.xxhash64(F.col("doc_id").cast("long"), text_hash())
    return [F.to_json(config.path()).alias("leaf"), document_hash.alias("document")]


def _compute_document_sizes(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    sizes = documents.select(*_build_key_columns(config), config.size().alias("size"))
    return materialize(sizes, "mixing-sizes")


def _compute_leaf_quotas(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    totals = sizes.groupBy("leaf").agg(
        F.count("*").alias("n_documents"), F.sum("size").alias("tokens")
    )
    path = F.from_json("leaf", "array<string>")
    weights = F.array(
        *(level.weight(path[depth]) for depth, level in enumerate(config.levels))
    )
    capacity = F.when(
        F.array_min(weights) > 0, F.col("tokens") * config.max_epochs
    ).otherwise(0)
    leaves = materialize(
        totals.withColumns({"path": path, "capacity": capacity}), "mixing-leaves"
    )

    budget, quotas = config.tokens, None
    if budget is None:
        budget = round(
            config.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    for depth, level in enumerate(config.levels):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        nodes = nodes.agg(F.sum("capacity").alias("capacity")).filter("capacity > 0")
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": level.weight(F.col("path")[depth]),
            }
        )
        if quotas is None:
            quotas = _split_budget(
                nodes.withColumn("budget", F.lit(budget).cast("long"))
            )
        else:
            quotas = _split_budget(
                nodes.join(quotas.toDF("parent", "budget"), "parent")
            )
    allocated = leaves.join(quotas, "path", "left").fillna(0, "quota")
    return materialize(allocated.drop("capacity"), "mixing-quotas")


def _split_budget(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` into integer quotas for its children by water-filling.

    Children are sorted by capacity per unit of weight. A child is saturated if its capacity is at
    most its weighted share of the budget left by the preceding children. Unsaturated children
    split the remainder, with cumulative rounding.
    """
    capacity, weight, budget, is_saturated = map(
        F.col, ("capacity", "weight", "budget", "full")
    )
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(total_window) - F.sum(weight).over(running_window) + weight
    )
    nodes = nodes.withColumn(
        "full", capacity * remaining_weight <= remaining_budget * weight
    )

    unsaturated_budget = budget - F.sum(
        F.when(is_saturated, capacity).otherwise(0)
    ).over(total_window)
    unsaturated_weight = F.sum(F.when(is_saturated, 0.0).otherwise(weight))
    cumulative_quota = F.round(
        unsaturated_budget
        * F.try_divide(
            unsaturated_weight.over(running_window),
            unsaturated_weight.over(total_window),
        )
    )
    nodes = nodes.withColumn("reached", cumulative_quota.cast("long"))
    share = F.col("reached") - F.lag("reached", 1, 0).over(sibling_window)
    quota = F.when(is_saturated, capacity).otherwise(F.least(share, capacity))
    return nodes.select("path", quota.alias("quota"))


def _compute_epoch_cutoffs(
    sizes: DataFrame, leaves: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return ``(leaf, whole_epochs, cutoff)``, where ``cutoff`` is the partial epoch's max sort key.

    A leaf with n documents is split into about sqrt(n) buckets of about sqrt(n) documents each.
    """
    leaves = leaves.select(
        "leaf",
        F.expr("quota div tokens").cast("int").alias("whole_epochs"),
        F.expr("quota % tokens").alias("wanted"),
        (_ORDER_BITS - F.ceil(F.log2("n_documents") / 2)).cast("int").alias("shift"),
    )
    bucketed = join_lookup(sizes, leaves, ["leaf"]).filter("wanted > 0")
    bucketed = bucketed.withColumn(
        "place", config.order(F.col("document"), F.col("whole_epochs"))
    )
    bucketed = bucketed.withColumn(
        "bucket", F.expr("shiftleft(shiftright(place, shift), shift)")
    )

    def compute_remaining_quota(df: DataFrame, order_col: str) -> DataFrame:
        groups = df.groupBy("leaf", "wanted", order_col).agg(
            F.sum("size").alias("size")
        )
        running_total = F.sum("size").over(
            Window.partitionBy("leaf").orderBy(order_col)
        )
        return groups.withColumn(
            "wanted", F.col("wanted") - running_total + F.col("size")
        )

    reaches_quota = "wanted > 0 AND wanted <= size"
    cutoff_buckets = (
        compute_remaining_quota(bucketed, "bucket").filter(reaches_quota).drop("size")
    )
    candidates = bucketed.drop("wanted").join(cutoff_buckets, ["leaf", "bucket"])
    cutoff_rows = compute_remaining_quota(candidates, "place").filter(reaches_quota)
    cutoffs = cutoff_rows.selectExpr(
        "leaf", "IF(2 * wanted >= size, place, place - 1) AS cutoff"
    )
    return leaves.join(cutoffs, "leaf", "left").select("leaf", "whole_epochs", "cutoff")
