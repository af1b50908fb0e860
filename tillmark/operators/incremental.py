"""Incremental updates of member features from new purchase lines.

Recency depends on the latest sale overall, so it is not stored. The table holds only aggregates that can be
merged in any order: the last purchase date, frequency, monetary value and the set of categories purchased.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date, datetime
from decimal import Context, Decimal, localcontext

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, unix_date

from tillmark.frames import collect_bounded, create_small_df
from tillmark.functions.dates import CALENDAR_MONTHS
from tillmark.functions.literals import array
from tillmark.functions.money import MONEY
from tillmark.names import FEATURES, MEMBER_KEY
from tillmark.operators.catalogue import CategoryBits, FoldedCatalogue
from tillmark.operators.joins import lookup_join, estimate_row_bytes
from tillmark.session import bounded_tasks
from tillmark.sources.running_table import RunningTable
from tillmark.sources.storage import materialize, stage_scope
from tillmark.sources.tables import to_ddl

_TOTALS_SCHEMA = {
    MEMBER_KEY: "bigint",
    "last_date": "date",
    "frequency": "bigint",
    "monetary": MONEY,
    "category_bits": "array<bigint>",
    "other_categories": "array<string>",
}
_LOAD_REPORT_SCHEMA = {
    "load_month": "string",
    **dict.fromkeys(
        ("lines", "inserted", "updated", "members", "recency_sum", "frequency_sum"),
        "bigint",
    ),
    "monetary_sum": MONEY,
    "diversity_sum": "bigint",
}


class MemberTotals:
    """A persisted table of mergeable totals, one row per member. Its log maps each bit to a category."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = RunningTable(spark, path, to_ddl(_TOTALS_SCHEMA), self._combine)
        self._categories = CategoryBits(**self._table.notes.get("categories", {}))

    def adopt(self, catalogue: DataFrame) -> FoldedCatalogue:
        """Snapshot the catalogue used to price subsequent lines. It may differ from that of earlier batches."""
        folded_catalogue = FoldedCatalogue.of(catalogue, self._categories)
        self._categories = folded_catalogue.categories
        return folded_catalogue.stored()

    def upsert(
        self, version: int, lines: DataFrame, catalogue: FoldedCatalogue
    ) -> None:
        """Upsert a batch of lines priced with a catalogue from `adopt`, skipping versions already applied."""
        increment = self._increments(
            lines.where(isnotnull(MEMBER_KEY)), catalogue
        ).drop("lines")
        with bounded_tasks(lines.sparkSession, lines.count()):
            self._table.upsert(
                version, increment, {"categories": asdict(self._categories)}
            )

    def read(self) -> DataFrame:
        """Return each member's `last_date`, frequency, monetary value and category diversity."""
        diversity_expr = f"{self._diversity()} AS category_diversity"
        return self._totals().selectExpr(
            MEMBER_KEY, "last_date", "frequency", "monetary", diversity_expr
        )

    def _totals(self) -> DataFrame:
        return self._table.read()

    def _increments(
        self, lines: DataFrame, catalogue: FoldedCatalogue, *group_cols: Column
    ) -> DataFrame:
        category_aggs = self._gather(
            catalogue.categories.words, "collect_set(other_category)"
        )
        return catalogue.totals(
            lines, group_cols, [*category_aggs, expr("count(*) AS lines")]
        )

    def _combine(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(MEMBER_KEY).agg(
            expr("max(last_date) AS last_date"),
            expr("sum(frequency) AS frequency"),
            expr("sum(monetary) AS monetary"),
            *self._gather(
                self._stored_words(),
                "array_distinct(flatten(collect_list(other_categories)))",
            ),
        )

    def _gather(self, bitmask_words: list[str], overflow_expr: str) -> list[Column]:
        """Aggregate categories. Only those without a bit are collected by name, bounded by the catalogue size."""
        names_expr = (
            overflow_expr
            if self._categories.has_others
            else "cast(array() AS array<string>)"
        )
        return [
            expr(
                f"{array(f'coalesce(bit_or({word}), 0L)' for word in bitmask_words)} AS category_bits"
            ),
            expr(f"{names_expr} AS other_categories"),
        ]

    def _stored_words(self) -> list[str]:
        return [
            f"coalesce(get(category_bits, {index}), 0L)"
            for index in range(len(self._categories.words))
        ]

    def _diversity(self) -> str:
        return " + ".join(
            [
                *(f"bit_count({word})" for word in self._stored_words()),
                "size(other_categories)",
            ]
        )


class FeatureTable(MemberTotals):
    """Member totals updated one load at a time, where a load is all lines received in a calendar month.

    The latest load stays *open* because more of its lines may arrive. It is stored separately and
    overwritten whenever it grows, until a later load closes it. Closed loads are appended as increments,
    and the table is compacted only when the increments exceed its size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._spark = spark
        self._open = RunningTable(spark, f"{path}/open_load", to_ddl(_TOTALS_SCHEMA))
        self._categories = CategoryBits(**self._notes.get("categories", {}))

    @property
    def _has_open_load(self) -> bool:
        return self._open.notes.get("load_month", "") > self._table.notes.get(
            "load_month", ""
        )

    @property
    def _notes(self) -> Mapping:
        return (self._open if self._has_open_load else self._table).notes

    def _totals(self) -> DataFrame:
        return (
            self._table.merged_with(self._open.read())
            if self._has_open_load
            else self._table.read()
        )

    def merge(
        self, lines: DataFrame, catalogue: DataFrame, end_month: str | None = None
    ) -> None:
        """Apply the open load and later loads in chronological order, up to and including `end_month` (yyyy-MM).

        Lines from closed loads are excluded by predicate pushdown. The open load is reprocessed,
        so `lines` must still contain all of its lines.

        In the worst case each line yields its own member-month total, so the task count scales with the
        number of input lines plus the stored rows they are merged with.
        """
        if last_closed_month := self._table.notes.get("load_month"):
            lines = lines.where(
                f"received_at >= '{_get_next_month_start(last_closed_month)}'"
            )
        if end_month:
            lines = lines.where(f"received_at < '{_get_next_month_start(end_month)}'")
        load_key = expr("year(received_at) * 100 + month(received_at) AS load")
        with stage_scope(), bounded_tasks(
            self._spark, lines.count() + self._table.unmerged().count()
        ):
            increments = materialize(
                self._increments(lines, self.adopt(catalogue), load_key),
                partition_by="load",
            )
            loads = increments.groupBy("load").agg(
                expr("printf('%04d-%02d', load div 100, load % 100) AS month"),
                expr("sum(lines) AS lines"),
                expr(f"count({MEMBER_KEY}) AS members"),
                expr("unix_date(max(last_date)) AS last_day"),
            )
            if loads := sorted(collect_bounded(loads, CALENDAR_MONTHS, "loads")):
                self._apply(
                    loads, increments.where(isnotnull(MEMBER_KEY)).drop("lines")
                )

    def _apply(self, loads: Sequence[Row], increments: DataFrame) -> None:
        if self._has_open_load:
            open_month = self._open.notes["load_month"]
            applied_count = self._open.notes["lines"]
            input_counts = {load.month: load.lines for load in loads}
            if input_counts.get(open_month, 0) < applied_count:
                raise ValueError(
                    f"the input lacks some of the {applied_count} lines that were merged for {open_month}"
                )
            if input_counts == {open_month: applied_count}:
                return
        deltas_by_load = self._effects(
            increments, members=sum(load.members for load in loads)
        )
        for load in loads:
            increment = increments.where(f"load = {load.load}").drop("load")
            metadata = _build_load_metadata(
                load, self._table.notes, deltas_by_load[load.load]
            ) | {"categories": asdict(self._categories)}
            if load is loads[-1]:
                revision = self._open.notes.get("revision", 0) + 1
                self._open.replace(
                    revision, increment, metadata | {"revision": revision}
                )
            else:
                self._table.upsert(load.load, increment, metadata, merge_at=1)

    def _effects(self, increments: DataFrame, members: int) -> Mapping[int, list[Row]]:
        """Compute each load's deltas to the table totals by last purchase day, reading only the affected members.

        For each member in a load, the previous state is subtracted from the totals and the new state is added.
        """
        affected_members = increments.select(MEMBER_KEY).distinct()
        existing_totals = lookup_join(
            self._table.unmerged(),
            affected_members,
            MEMBER_KEY,
            "inner",
            members * estimate_row_bytes(affected_members),
        )
        history = increments.unionByName(existing_totals.withColumn("load", lit(0)))

        def build_state_expr(sign: int) -> str:
            frame_end = "CURRENT ROW" if sign > 0 else "1 PRECEDING"
            window = f"OVER (PARTITION BY {MEMBER_KEY} ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
            category_counts = [
                f"bit_count(bit_or({word}) {window})" for word in self._stored_words()
            ]
            if self._categories.has_others:
                category_counts.append(
                    f"size(array_distinct(flatten(collect_list(other_categories) {window})))"
                )
            return f"""struct(
                unix_date(max(last_date) {window}) AS day,
                {sign} * int(count(*) {window} > 0) AS members,
                {sign} * coalesce({" + ".join(category_counts)}, 0) AS diversity
            )"""

        states = history.selectExpr(
            "load",
            "frequency",
            "monetary",
            f"array({build_state_expr(1)}, {build_state_expr(-1)}) AS states",
        )
        deltas = (
            states.selectExpr("*", "inline(states)")
            .groupBy("load", "day")
            .agg(
                expr("sum(members) AS members"),
                expr("sum(diversity) AS diversity_sum"),
                expr("sum(if(members > 0, frequency, 0)) AS frequency_sum"),
                expr("sum(if(members > 0, monetary, 0)) AS monetary_sum"),
            )
        )
        deltas_by_load = defaultdict(list)
        for row in collect_bounded(
            deltas, 31 * CALENDAR_MONTHS, "last days in these loads"
        ):
            deltas_by_load[row.load].append(row)
        return deltas_by_load

    def loads(self) -> DataFrame:
        """Return each applied load's line count, inserted and updated member counts, and resulting table totals."""
        log_schema = {**_LOAD_REPORT_SCHEMA, "monetary_sum": "string"}
        open_load_rows = (
            [[self._open.notes[name] for name in log_schema]]
            if self._has_open_load
            else []
        )
        report = self._table.history(to_ddl(log_schema)).union(
            create_small_df(self._spark, open_load_rows, to_ddl(log_schema))
        )
        return report.withColumn("monetary_sum", col("monetary_sum").cast(MONEY))

    def features(self) -> DataFrame:
        """Return the same features that `member_features` would compute from all lines merged so far."""
        anchor_day, oldest_day = (
            lit(self._notes.get(key)).cast("int") for key in ("anchor", "oldest")
        )
        members = self.read().withColumn(
            "recency", anchor_day - coalesce(unix_date("last_date"), oldest_day)
        )
        return members.select(MEMBER_KEY, *FEATURES)


def _get_next_month_start(year_month: str) -> date:
    start = datetime.strptime(year_month, "%Y-%m")
    return date(start.year + start.month // 12, start.month % 12 + 1, 1)


def _build_load_metadata(load: Row, previous: Mapping, deltas: Sequence[Row]) -> dict:
    """Compute table totals after a load. Recency is derived from `last_days`, the member count per last purchase day."""
    totals = {
        name: previous.get(name, 0) + sum(delta[name] for delta in deltas)
        for name in ("members", "frequency_sum", "diversity_sum")
    }
    with localcontext(Context(prec=40)):
        monetary_sum = Decimal(previous.get("monetary_sum", 0)) + sum(
            delta.monetary_sum for delta in deltas
        )
    last_days = Counter(dict(previous.get("last_days", ())))
    last_days += Counter(
        {delta.day: delta.members for delta in deltas if delta.day is not None}
    )
    anchor_day = max(
        (day for day in (previous.get("anchor"), load.last_day) if day is not None),
        default=None,
    )
    oldest_day = min(last_days, default=None)
    undated_count = totals["members"] - last_days.total()
    inserted_count = totals["members"] - previous.get("members", 0)
    return totals | {
        "load_month": load.month,
        "lines": load.lines,
        "inserted": inserted_count,
        "updated": load.members - inserted_count,
        "monetary_sum": str(monetary_sum),
        "recency_sum": sum(
            (anchor_day - day) * (count + undated_count * (day == oldest_day))
            for day, count in last_days.items()
        ),
        "anchor": anchor_day,
        "oldest": oldest_day,
        "last_days": sorted(last_days.items()),
    }
