"""Output directory layout for jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tabsift.runtime import new_scratch_path


@dataclass(frozen=True)
class Workspace:
    """A job's directories: ``root`` holds the shared CSV cache, and its subdirectory ``folder`` the job's outputs."""

    root: str
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, job_name: str, out_dir: str | None) -> "Workspace":
        """Return the job's workspace under ``out_dir``, or under a new scratch directory if it is None."""
        root = (
            new_scratch_path(spark, "job") if out_dir is None else out_dir.rstrip("/")
        )
        return cls(root, f"{root}/{job_name}")

    def path(self, name: str) -> str:
        """Return the path of the named job output."""
        return f"{self.folder}/{name}"
