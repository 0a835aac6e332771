"""Where each layer of the pipeline lives, under one root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from meterline.session import work_dir


@dataclass(frozen=True)
class Layout:
    """Paths of every table the pipeline reads or writes.

    Dead letters (lines that did not parse) and quarantine (rows that failed a
    quality rule) are sibling folders, never nested in each other.
    """

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def staging(self) -> str:
        return self._p("bronze_staging")

    @property
    def bronze(self) -> str:
        return self._p("bronze")

    @property
    def dead_letters(self) -> str:
        return self._p("dead_letters")

    @property
    def ingest_ledger(self) -> str:
        return self._p("bronze_ledger")

    @property
    def bronze_fields(self) -> str:
        return self._p("bronze_fields")

    @property
    def corrections(self) -> str:
        return self._p("corrections")

    @property
    def run_log(self) -> str:
        return self._p("run_log")

    @property
    def silver(self) -> str:
        return self._p("silver")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def vendor_summary(self) -> str:
        return self._p("gold/vendor_revenue_summary")

    @property
    def payment_distribution(self) -> str:
        return self._p("gold/payment_distribution")

    @property
    def stream_bronze(self) -> str:
        return self._p("stream_bronze")

    @property
    def stream_checkpoint(self) -> str:
        return self._p("checkpoints/stream_bronze")

    @property
    def stream_records(self) -> str:
        return self._p("stream_records")

    @property
    def stream_only(self) -> Layout:
        """Tables of the stream's trips alone."""
        return Layout(self._p("stream_only"))

    @property
    def hourly_revenue(self) -> str:
        return self._p("gold/hourly_revenue")

    @property
    def merge_checkpoint(self) -> str:
        return self._p("checkpoints/stream_merge")

    @property
    def stream_dead_letters(self) -> str:
        return self._p("stream_dead_letters")

    @property
    def stream_dead_letter_checkpoint(self) -> str:
        return self._p("checkpoints/stream_dead_letters")


def fresh_layout(spark: SparkSession, name: str = "pipeline") -> Layout:
    """A layout in a new folder under the session's shared checkpoint root."""
    return Layout(work_dir(spark, name))
