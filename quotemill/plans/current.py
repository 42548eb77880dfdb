"""The current state of a stored history: its deduplicated quotes and their recent fact rows."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import date_literal, is_in_dates, is_between
from quotemill.operators import skew
from quotemill.operators.corrections import deduplicate_with_corrections
from quotemill.operators.enrich import enrich
from quotemill.operators.history import (
    has_key,
    deduplicate_by_symbol_date,
    settle_thinned,
    thin_out,
)
from quotemill.operators.lookup import Lookup, is_broadcastable
from quotemill.operators.skew import ShuffleSizing
from quotemill.schemas import CHANGE_HORIZONS, MA_LENGTHS, QUOTE_KEY, TRADING
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse

# Returns the rows within an inclusive date range.
Reader = Callable[[date, date], DataFrame]


class Lookback(NamedTuple):
    """The number of preceding rows a computation needs, and the ``days`` that usually cover them."""

    rows: int
    trading_rows: int
    days: int

    def start(self, first: date) -> date:
        """Return the start date of the lookback period before ``first``."""
        return date.fromordinal(max(first.toordinal() - self.days, 1))


FACT_LOOKBACK = Lookback(max(CHANGE_HORIZONS.values()), max(MA_LENGTHS), days=400)


@dataclass(frozen=True)
class History:
    """Raw history ``rows``, including duplicates, and the ``corrections`` that override them."""

    rows: Reader
    corrections: Reader | None = None
    holidays: Collection[date] = ()

    @classmethod
    def of(cls, warehouse: Warehouse) -> Self:
        """Create a history from all stored rows and recorded corrections in a warehouse."""
        corrections_table = warehouse.corrections
        corrections = (
            corrections_table.read_between if corrections_table.partitions() else None
        )
        return cls(
            warehouse.history.read_quotes, corrections, warehouse.known_holidays()
        )

    @classmethod
    def of_rows(cls, rows: DataFrame) -> Self:
        """Create a history backed by a DataFrame instead of a warehouse."""
        return cls(lambda first, last: rows.filter(is_between("date", first, last)))

    def quotes(self) -> DataFrame:
        """Return all deduplicated quotes."""
        return self._settled(
            *thin_out(self.rows(date.min, date.max)), date.min, date.max
        )

    def quotes_on(self, days: Collection[date]) -> DataFrame:
        """Return the deduplicated quotes for one or more days."""
        date_bounds = (min(days), max(days))
        date_filter = is_in_dates("date", days)
        rows = deduplicate_by_symbol_date(self.rows(*date_bounds).filter(date_filter))
        return self._settled(rows, ShuffleSizing(), *date_bounds).filter(date_filter)

    def facts_since(self, first: date, symbols: Lookup | None = None) -> DataFrame:
        """Return fact rows from ``first`` on; those of ``symbols`` are valid from their ``since``."""
        facts = enrich(self.quotes_reaching(first, FACT_LOOKBACK, symbols))
        return facts.filter(is_between("date", first, date.max))

    def quotes_reaching(
        self, first: date, reach: Lookback, symbols: Lookup | None
    ) -> DataFrame:
        """Return deduplicated quotes from ``first`` on, plus the lookback rows ``reach`` requires.

        Reads start at the lookback period before ``first``. Older partitions are scanned only if a
        symbol has too few rows in that period, and only those symbols' older rows are shuffled.

        ``symbols`` selects the symbols to return, each with its own ``since`` date, so that an old
        correction to one symbol does not pull every other symbol's history into the shuffle.
        """
        return self.spread_quotes(first, reach, symbols)[0]

    def spread_quotes(
        self, first: date, reach: Lookback, symbols: Lookup | None, weight: int = 1
    ) -> tuple[DataFrame, ShuffleSizing]:
        """Return the ``quotes_reaching`` result and the sizing to co-partition other rows with it.

        ``weight`` is the number of rows that a task will then hold per quote.
        """
        can_prefilter = symbols is not None and is_broadcastable(symbols.count)

        def with_since(rows: DataFrame) -> DataFrame:
            if can_prefilter:
                return rows.join(symbols.rows, "symbol")
            return rows.withColumn("since", date_literal(first))

        start = reach.start(first)
        coverage_input = rows = self.rows(start, date.max).filter(has_key())
        if self.corrections:
            # A correction can be the only recent quote of a long-inactive symbol.
            corrected_keys = self.corrections(first, date.max).select(QUOTE_KEY)
            coverage_input = coverage_input.unionByName(
                corrected_keys, allowMissingColumns=True
            )
        coverage = materialize(
            _measure_lookback_coverage(with_since(coverage_input), reach)
        )
        incomplete_count, max_symbol_rows, total_rows = coverage.agg(
            F.count_if("is_short"), F.max("rows"), F.sum("rows")
        ).first()
        if can_prefilter:
            is_needed = F.col("is_short") | (F.datediff("since", "date") <= reach.days)
            rows = (
                rows.join(F.broadcast(coverage), "symbol")
                .filter(is_needed)
                .select(rows.columns)
            )
        sizing = ShuffleSizing.of(rows, total_rows or 0)
        # ``thin_out`` scans for symbols filling half a partition; skip it if coverage shows none.
        half_partition_rows = (
            sizing.size / (sizing.tasks or skew.get_shuffle_partitions(rows)) / 2
        )
        if (max_symbol_rows or 0) > max(skew.MIN_CROWD, half_partition_rows):
            rows, _ = thin_out(rows)
        if incomplete_count and start > date.min:
            older_rows = self.rows(date.min, start - timedelta(days=1))
            if is_broadcastable(incomplete_count):
                matched_rows = older_rows.join(
                    F.broadcast(coverage.filter("is_short")), "symbol"
                )
                older_rows = matched_rows.filter(
                    F.datediff("since", "date") > reach.days
                ).select(older_rows.columns)
            rows, start = (
                rows.unionByName(deduplicate_by_symbol_date(older_rows)),
                date.min,
            )
        sizing = ShuffleSizing(
            sizing.size, ShuffleSizing.of(rows, sizing.size * weight).tasks
        )
        quotes = self._settled(rows, sizing, start, date.max)
        return symbols.matching(quotes) if symbols else quotes, sizing

    def _settled(
        self, reduced_df: DataFrame, sizing: ShuffleSizing, first: date, last: date
    ) -> DataFrame:
        if self.corrections is None:
            return settle_thinned(reduced_df, sizing)
        corrections = self.corrections(first, last)
        return deduplicate_with_corrections(
            reduced_df, sizing, corrections, self.holidays
        )


def read_current_quotes(warehouse: Warehouse) -> DataFrame:
    """Read all quotes in a warehouse, deduplicated and with corrections applied."""
    return History.of(warehouse).quotes()


def _measure_lookback_coverage(rows: DataFrame, reach: Lookback) -> DataFrame:
    """Flag symbols with too few days before ``since`` as ``is_short``; count their needed ``rows``.

    A flagged symbol needs all its raw rows; others need only those from the lookback period on.

    Days are aggregated into bitmaps, which avoids shuffling the raw rows. A day is conservatively
    counted as a trading day only if all of its rows mark it as one.
    """
    days_ago = F.datediff("since", "date") - 1
    per_symbol = rows.withColumn(
        "ago", F.when(days_ago < reach.days, days_ago)
    ).groupBy("symbol", "since")
    day_count_exprs, non_trading_exprs = [], []
    for word_index in range(reach.days // 64 + 1):
        day_bit = f"if(shiftright(ago, 6) = {word_index}, shiftleft(1L, ago), 0L)"
        day_count_exprs.append(f"bit_count(bit_or({day_bit}))")
        non_trading_exprs.append(
            f"bit_count(bit_or(if(dayoff <=> '{TRADING}', 0L, {day_bit})))"
        )
    day_count = " + ".join(day_count_exprs)
    non_trading_count = " + ".join(non_trading_exprs)
    has_too_few_days = f"{day_count} < {reach.rows} OR {day_count} - ({non_trading_count}) < {reach.trading_rows}"
    is_incomplete = F.expr(f"bool_or(date >= since) AND ({has_too_few_days})")
    required_rows = F.when(is_incomplete, F.count("*")).otherwise(F.count("ago"))
    return per_symbol.agg(required_rows.alias("rows"), is_incomplete.alias("is_short"))
