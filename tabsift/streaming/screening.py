"""Streaming jobs that validate rows and quarantine the invalid ones."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.names import column, quoted
from tabsift.operators.csv_lines import OK, STATUSES, parse_numbers
from tabsift.operators.outliers import Fences, fit_fences
from tabsift.runtime import cached, run_in_parallel
from tabsift.sources import filesystem
from tabsift.streaming.job import AppendTable, StreamJob


class OutlierScreen(StreamJob):
    """Appends rows strictly inside one column's outlier fences to ``clean`` and all other rows to ``quarantine``.

    The fences are fitted on ``history`` and persisted when the job is first initialized. They are never refitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        name: str,
        history: DataFrame,
    ):
        super().__init__(spark, folder)
        path = f"{folder}/fences.json"
        if not filesystem.exists(spark, path):
            filesystem.write_json_atomic(
                spark, path, asdict(fit_fences(history, name)[name])
            )
        self._verdict = Fences(**filesystem.read_json(spark, path)).verdict(name)
        self.clean = AppendTable(spark, f"{folder}/clean", schema)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{schema}, verdict string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("verdict", self._verdict)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_clean = partial(
            self.clean.append, batch_df.filter("verdict = 'kept'"), batch_id
        )
        append_quarantine = partial(
            self.quarantine.append, batch_df.filter("verdict != 'kept'"), batch_id
        )
        run_in_parallel(self.spark, [append_clean, append_quarantine])

    def screened(self) -> DataFrame:
        """Return the union of the clean and quarantine tables, with each row's ``verdict``."""
        return (
            self.clean.read()
            .withColumn("verdict", F.lit("kept"))
            .unionByName(self.quarantine.read())
        )


class CsvFileLoader(StreamJob):
    """Loads numeric ``columns`` from a stream of CSV lines. Each file must arrive in a single micro-batch.

    Valid lines are appended to the typed table ``values`` and invalid lines to ``quarantine``. ``report``
    gets one row per file with line counts by status and the minimum and maximum of each column.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str]):
        super().__init__(spark, folder)
        self._columns = list(columns)
        self._counts = {
            f"{status}_lines": F.count_if(F.col("status") == status)
            for status in STATUSES
        }
        self._extremes = {}
        for name in columns:
            self._extremes |= {
                f"min_{name}": F.min(column(name)),
                f"max_{name}": F.max(column(name)),
            }
        fields = [
            *(f"{name} bigint" for name in self._counts),
            *(f"{quoted(name)} double" for name in self._extremes),
        ]
        self.values = AppendTable(
            spark,
            f"{folder}/values",
            ", ".join(f"{quoted(name)} double" for name in columns),
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, line_no bigint, line_text string, status string",
        )
        self.report = AppendTable(
            spark, f"{folder}/report", f"file_name string, {', '.join(fields)}"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_numbers(batch_df, self._columns)) as parsed_df:
            # Headers and empty lines have no status. Include them so files with no data lines are still reported.
            non_data_df = batch_df.filter("line_no = 1 OR line_text = ''")
            aggs = [
                expr.alias(name)
                for name, expr in (self._counts | self._extremes).items()
            ]
            report_df = (
                parsed_df.unionByName(non_data_df, allowMissingColumns=True)
                .groupBy("file_name")
                .agg(*aggs)
            )
            appends = [
                partial(
                    self.values.append,
                    parsed_df.filter(F.col("status") == OK),
                    batch_id,
                ),
                partial(
                    self.quarantine.append,
                    parsed_df.filter(F.col("status") != OK),
                    batch_id,
                ),
                partial(self.report.append, report_df, batch_id),
            ]
            run_in_parallel(self.spark, appends)
