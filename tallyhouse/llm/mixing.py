"""Resample a corpus to target weights by iterative proportional fitting (Deming and Stephan 1940).

Targets for source, language and topic are interdependent, since each source has its own mix of
languages and topics. Tokens are therefore counted per cell (one combination of categories), and the
cells' sampling rates are raked: scaled to match each margin in turn until they converge. Each
document is then sampled at the rate of its cell.

The corpus is scanned twice and documents are never grouped: counts are pre-aggregated before the
shuffle, and raking joins only cells, which stay distributed regardless of their number.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tallyhouse.llm.expressions import (
    bind,
    collection_literal,
    null_as_empty,
    uniform_draw,
    words,
)
from tallyhouse.operators.columns import literal_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merging import union_all
from tallyhouse.scratch import materialize

log = logging.getLogger(__name__)

UNKNOWN = "unknown"

# Cap the scaling factor, which would grow without bound for a category that cannot reach its target.
MAX_FACTOR = 1e12


def token_count(text: Column | str) -> Column:
    """Count words plus one end token, so that null and empty texts have non-zero weight."""
    return size(words(text)) + 1


def keyword_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]], default_topic: str
) -> Column:
    """Return the first topic with a lowercase keyword anywhere in the text, for unlabelled corpora."""

    def match_topic(lowercase_text: Column) -> Column:
        matches = (
            when(reduce(or_, map(lowercase_text.contains, topic_keywords)), topic)
            for topic, topic_keywords in keywords.items()
        )
        return coalesce(*matches, lit(default_topic))

    return bind(lower(null_as_empty(text)), match_topic)


@dataclass(frozen=True, eq=False)
class Margin:
    """The target distribution of the mixture's tokens over the categories of one attribute.

    Attributes:
        category: The attribute column. Nulls map to the category ``unknown``.
        shares: Fixed shares for specific categories; 0 excludes a category.
        exponent: The other categories split the remainder in proportion to their token counts
            raised to this power: 1 preserves their proportions and 0 makes them uniform.

    If the shares of the categories present sum to less than 1, they are normalised to sum to 1.
    """

    category: Column | str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self):
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("Shares cannot be negative or add up to more than 1.")

    def targets(
        self, cells: DataFrame, category_col: str, total_tokens: float
    ) -> DataFrame:
        """Allocate ``total_tokens`` across the categories in the ``category_col`` column of ``cells``."""
        fixed_share = try_element_at(
            collection_literal(dict(self.shares), "map<string,double>"),
            col(category_col),
        )
        weight = when(fixed_share.isNull(), F.pow(F.sum("tokens"), self.exponent))
        categories = cells.groupBy(category_col).agg(
            fixed_share.alias("fixed"), weight.alias("claim")
        )
        total_fixed, total_weight = categories.agg(
            F.sum("fixed"), F.sum("claim")
        ).first()
        remaining_share = max(1 - sum(self.shares.values()), 0) if total_weight else 0
        share = coalesce(
            "fixed", col("claim") * (remaining_share / (total_weight or 1))
        )
        return categories.select(
            category_col,
            share * (total_tokens / ((total_fixed or 0) + remaining_share or 1)),
        )


def _category_columns(margins: Mapping[str, Margin]) -> dict[str, Column]:
    """Build the ``by_<margin>`` columns that identify a document's cell."""
    categories = (margin.category for margin in margins.values())
    columns = (
        col(category) if isinstance(category, str) else category
        for category in categories
    )
    return {
        f"by_{name}": coalesce(column.cast("string"), lit(UNKNOWN)).alias(f"by_{name}")
        for name, column in zip(margins, columns)
    }


def _expected_sampled_tokens() -> Column:
    return F.sum(col("tokens") * col("rate"))


def _rake(cells: DataFrame, category_col: str, max_epochs: float) -> DataFrame:
    """Scale each cell's sampling rate towards its category's target for one margin."""
    expected_tokens = cells.groupBy(category_col).agg(
        _expected_sampled_tokens().alias("drawn")
    )
    correction = coalesce(try_divide(f"target_{category_col}", "drawn"), lit(0.0))
    factor = least(col("factor") * correction, lit(MAX_FACTOR))
    updated_columns = {"factor": factor, "rate": least(factor, lit(float(max_epochs)))}
    return (
        lookup(cells, expected_tokens, [category_col])
        .withColumns(updated_columns)
        .drop("drawn")
    )


@dataclass(frozen=True, eq=False)
class Mixture:
    """Calibrated sampling rates.

    Attributes:
        cells: One ``by_<margin>`` column per margin, with the cell's ``tokens`` and ``rate``.
    """

    margins: Mapping[str, Margin]
    cells: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        margins: Mapping[str, Margin],
        tokens: Column | str,
        budget: float,
        max_epochs: float = 1.0,
        tolerance: float = 1e-3,
        max_iterations: int = 50,
    ) -> Mixture:
        """Fit sampling rates so that the expected token counts match all margins.

        Rows are not deduplicated. An empty table produces a mixture that samples no rows.

        Args:
            tokens: A document's weight. Null and negative weights count as 0.
            budget: The size of the mixture, as a multiple of the corpus's token count.
            max_epochs: The maximum rate; above 1, documents may be repeated. A category too
                small for its target is sampled at this rate, and ``report`` shows the shortfall.
            tolerance: Raking stops once an iteration changes at most this fraction of the mixture.
        """
        if not margins or min(budget, max_epochs) <= 0:
            raise ValueError(
                "Give at least one margin, a positive budget and positive max_epochs."
            )
        category_cols = _category_columns(margins)
        weighted_df = docs.select(
            *category_cols.values(), greatest(tokens, lit(0)).alias("tokens")
        )
        counts = materialize(
            weighted_df.groupBy(*category_cols).agg(F.sum("tokens").alias("tokens"))
        )
        target_tokens = budget * (counts.agg(F.sum("tokens")).first()[0] or 0)

        initial_rate = lit(float(min(budget, max_epochs)))
        cells = counts.withColumns({"factor": initial_rate, "rate": initial_rate})
        for category_col, margin in zip(category_cols, margins.values()):
            targets = margin.targets(counts, category_col, target_tokens).toDF(
                category_col, f"target_{category_col}"
            )
            cells = lookup(cells, targets, [category_col])
        cells = materialize(cells)

        for _ in range(max_iterations):
            cells = cells.withColumn("previous", col("rate"))
            for category_col in category_cols:
                cells = _rake(cells, category_col, max_epochs)
            cells = materialize(cells)
            token_delta = F.sum(col("tokens") * F.abs(col("rate") - col("previous")))
            if (cells.agg(token_delta).first()[0] or 0) <= tolerance * target_tokens:
                break
        else:
            log.warning(
                "The rates still moved after %d sweeps; see Mixture.report.",
                max_iterations,
            )
        return cls(margins, cells.drop("factor", "previous"))

    def sample(
        self,
        docs: DataFrame,
        key: Column | str = "doc_id",
        seed: int = 42,
        marked: bool = True,
    ) -> DataFrame:
        """Sample documents, adding ``rate`` and 1-based ``epoch`` columns if ``marked`` is true.

        A document at rate 2.3 appears twice, and a third time with probability 0.3. For a given
        seed the random value depends only on the key, so rows with equal keys, or null keys, share
        it. Input columns pass through unless overwritten by the added columns. Documents in cells
        not seen during fitting are dropped.
        """
        category_cols = _category_columns(self.margins)
        metadata_cols = ("rate", "epoch") if marked else ()
        row_struct = struct(*map(literal_name, docs.drop(*metadata_cols).columns))
        random_value = uniform_draw(key, seed).alias("draw")
        keyed_df = docs.select(
            row_struct.alias("row"), random_value, *category_cols.values()
        )
        docs_with_rates = lookup(
            keyed_df, self.cells.select(*category_cols, "rate"), list(category_cols)
        )
        num_copies = ceil(col("rate") - col("draw")).cast("int")
        epochs = when(num_copies > 0, sequence(lit(1), num_copies))
        return docs_with_rates.withColumn("epoch", explode(epochs)).select(
            "row.*", *metadata_cols
        )

    def report(self) -> DataFrame:
        """Return the available, target and expected token counts per margin and category."""

        def summarise_margin(name: str) -> DataFrame:
            category = col(f"by_{name}").alias("category")
            return self.cells.groupBy(lit(name).alias("margin"), category).agg(
                F.sum("tokens").alias("available"),
                F.max(f"target_by_{name}").alias("target"),
                _expected_sampled_tokens().alias("expected"),
            )

        return union_all(map(summarise_margin, self.margins))
