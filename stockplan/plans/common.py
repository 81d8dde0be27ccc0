"""Shared inputs and parameters of the named jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockplan.operators import clean
from stockplan.operators.forecast import MovingAverage, forecast
from stockplan.operators.risk import months_before
from stockplan.operators.series import demand_series, monthly_units
from stockplan.session import materialize, new_run_dir
from stockplan.sources.tables import raw_table, read_model_grid

# Planning date of the jobs: demand history ends just before it.
PLANNING_DATE = "2024-10-01 00:00:00"
# Start of the held-out test window used to score forecasts (three months before planning).
TEST_START = "2024-07-01 00:00:00"
HORIZON = 3
# Session setting with the folder of an already cleaned sales table, as `load_invoice_lines` writes it.
SALES_TABLE_KEY = "stockplan.sales.table"


class Inputs:
    """Raw and cleaned inputs of one job run, built lazily once per run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._series: dict[str, DataFrame] = {}
        cleaned = spark.conf.get(SALES_TABLE_KEY, None)
        self._kept_sales: DataFrame | None = spark.read.parquet(cleaned) if cleaned else None

    def raw(self, name: str) -> DataFrame:
        return raw_table(self.spark, self.data_dir, name)

    @cached_property
    def inventory(self) -> DataFrame:
        return clean.clean_inventory(self.raw("stock_sheet"))

    @cached_property
    def sales(self) -> DataFrame:
        if self._kept_sales is not None:
            return self._kept_sales
        return clean.clean_sales(self.raw("invoice_lines"))

    @property
    def cleaned(self) -> bool:
        """Whether a cleaned sales table is at hand."""
        return self._kept_sales is not None

    @property
    def typed(self) -> DataFrame:
        """The raw sales lines typed, copies included."""
        return clean.clean_sales(self.raw("invoice_lines"), dedupe=False)

    def keep_sales(self, *columns: str) -> None:
        """Clean the sales lines once, for a job that reads them several times.

        With `columns`, only these are read, cleaned and kept.
        """
        path = new_run_dir(self.spark, "cleaned_sales")
        lines = self._kept_sales
        if lines is None:
            typed = self.typed.select("row_id", *columns) if columns else self.typed
            lines = clean.dedupe_lines(typed, whole=True)
        (lines.select(*columns) if columns else lines).write.parquet(path)
        self._kept_sales = self.sales = self.spark.read.parquet(path)

    @cached_property
    def grid(self) -> list[dict]:
        return read_model_grid(self.raw("model_grid"))

    def history(self, as_of: str = PLANNING_DATE, start: str | None = None) -> DataFrame:
        """Lines with a SKU and sale time before `as_of`.

        Copies of a line are exact, so the time filter is applied before the
        copies are dropped; the deduplication then shuffles only the lines
        the job needs.
        """
        if self._kept_sales is not None:
            return clean.history(self._kept_sales, as_of, start)
        return clean.dedupe_lines(clean.history(clean.dates_once(self.typed), as_of, start))

    def lines_between(self, start: str | None, end: str | None) -> DataFrame:
        """Lines with start <= sale_ts <= end, copies included where the table is not cleaned yet."""
        lines = self._kept_sales
        if lines is None:
            lines = clean.dates_once(self.typed)
        return clean.filter_sales(lines, start, end)

    def recent(self, as_of: str = PLANNING_DATE, months: int = 3) -> DataFrame:
        """Lines sold since `months` before `as_of`; older ones are dropped before copies are looked for."""
        return self.history(None, months_before(as_of, months))

    def series(self, as_of: str = PLANNING_DATE) -> DataFrame:
        """Monthly demand series per SKU, computed once per run (see `materialize`)."""
        if as_of not in self._series:
            self._series[as_of] = materialize(demand_series(monthly_units(self.history(as_of))))
        return self._series[as_of]

    def keep_series(self, monthly: DataFrame, as_of: str = PLANNING_DATE) -> None:
        """Take the demand series from monthly units that the job has already computed."""
        self._series[as_of] = materialize(demand_series(monthly))

    def moving_average(self, as_of: str = PLANNING_DATE, window: int = 3, horizon: int = HORIZON,
                       date_mode: str = "month_end") -> DataFrame:
        return forecast(self.series(as_of), MovingAverage(window), horizon, date_mode=date_mode)
