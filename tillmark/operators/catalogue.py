"""Prepare the product catalogue for aggregating purchase lines with fixed-width sums."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from tillmark.frames import require_columns
from tillmark.functions.money import split_price_digits, spend
from tillmark.names import MEMBER_KEY
from tillmark.operators.joins import (
    HotKeys,
    lookup_join,
    estimate_row_bytes,
    materialize_lookup,
)
from tillmark.operators.lines import with_parsed_dates

MAX_CATEGORY_BITS = 256

_WORD_BITS = 64
_MAX_SINGLE_TASK_ROWS = 100_000


@dataclass(frozen=True)
class CategoryBits:
    """A category bitmask encoding: the names in bit order, and whether any overflow and are tracked by name.

    A bitmask lets a member's distinct categories be computed with a bitwise OR in the same aggregation
    as the sums. A distinct count would shuffle every (member, category) pair and then shuffle again.
    """

    names: Sequence[str] = ()
    has_others: bool = False

    def including(self, categories: Iterable[str | None]) -> "CategoryBits":
        """Return an encoding that assigns unused bits to new categories and preserves existing assignments."""
        names = (*self.names, *sorted(set(categories).difference(self.names, [None])))
        return CategoryBits(
            names[:MAX_CATEGORY_BITS], self.has_others or len(names) > MAX_CATEGORY_BITS
        )

    @property
    def words(self) -> list[str]:
        """The names of the 64-bit bitmask columns. There is always at least one."""
        return [
            f"bits_{index}"
            for index in range(max(len(self.names) - 1, 0) // _WORD_BITS + 1)
        ]

    def encode(self, catalogue: DataFrame) -> DataFrame:
        """Add the bitmask columns with each row's category bit set, and `other_category` for overflow categories."""
        bit_index = (
            array_position(lit(list(self.names)).cast("array<string>"), col("category"))
            - 1
        )
        masks = (
            f"if(bit >= 0 AND bit div {_WORD_BITS} = {index}, shiftleft(1L, bit % {_WORD_BITS}), 0L) AS {word}"
            for index, word in enumerate(self.words)
        )
        return catalogue.withColumn("bit", bit_index).selectExpr(
            "*", *masks, "if(bit < 0, category, NULL) AS other_category"
        )


@dataclass(frozen=True)
class FoldedCatalogue:
    """A catalogue pre-aggregated by product, so duplicate IDs contribute to the sums without join fan-out."""

    rows: DataFrame
    categories: CategoryBits
    size: int | None

    @classmethod
    def of(
        cls, catalogue: DataFrame, known_categories: CategoryBits | None = None
    ) -> "FoldedCatalogue":
        """Pre-aggregate a catalogue, preserving the bit assignments in `known_categories`.

        The count that discovers the categories also gives an upper bound on the catalogue's size.
        """
        require_columns(catalogue, ("product_id", "price", "category"), "catalogue")
        category_counts = (
            catalogue.groupBy("category").count().take(MAX_CATEGORY_BITS + 2)
        )
        categories = (known_categories or CategoryBits()).including(
            name for name, _ in category_counts
        )
        row_count = (
            None
            if categories.has_others
            else sum(count for _, count in category_counts)
        )
        if row_count is not None and row_count <= _MAX_SINGLE_TASK_ROWS:
            catalogue = catalogue.coalesce(1)
        products = (
            categories.encode(catalogue)
            .groupBy(
                "product_id", *(["other_category"] if categories.has_others else [])
            )
            .agg(
                expr("count(*) AS matches"),
                *(
                    column.alias(name)
                    for name, column in split_price_digits("sum(price)").items()
                ),
                *(expr(f"bit_or({word}) AS {word}") for word in categories.words),
            )
        )
        return cls(
            products,
            categories,
            None if row_count is None else row_count * estimate_row_bytes(products),
        )

    def stored(self) -> "FoldedCatalogue":
        """Return a materialized copy of this catalogue for reuse when pricing multiple batches."""
        products, size_bytes = materialize_lookup(self.rows)
        return FoldedCatalogue(products, self.categories, size_bytes)

    def totals(
        self,
        lines: DataFrame,
        group_by: Sequence[Column],
        extra_aggs: Sequence[Column],
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Aggregate `last_date`, `frequency`, `monetary` and `extra_aggs` by member (including null) and `group_by`."""
        return (
            lookup_join(
                with_parsed_dates(lines),
                self.rows,
                "product_id",
                size=self.size,
                hot=hot_keys,
            )
            .groupBy(MEMBER_KEY, *group_by)
            .agg(
                expr("max(purchase_date) AS last_date"),
                expr(
                    "sum(coalesce(matches, int(product_id IS NOT NULL))) AS frequency"
                ),
                spend().alias("monetary"),
                *extra_aggs,
            )
        )

    def diversity(self) -> Column:
        """Return an aggregate expression for `totals` that counts distinct categories."""
        count_exprs = [
            f"coalesce(bit_count(bit_or({word})), 0)" for word in self.categories.words
        ]
        if self.categories.has_others:
            count_exprs.append("int(count(DISTINCT other_category))")
        return expr(" + ".join(count_exprs))
