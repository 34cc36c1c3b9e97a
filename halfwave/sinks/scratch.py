"""Temporary tables for iterative jobs, so intermediate results can be deleted before a job ends."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from halfwave import files
from halfwave.session import new_run_folder
from halfwave.sinks.publish import publish, releasing_shuffles


class ScratchTable:
    """Materializes ``rows`` in a new directory under the shared checkpoint directory."""

    def __init__(
        self,
        rows: DataFrame,
        name: str,
        options: Mapping[str, str | int | bool] | None = None,
    ) -> None:
        self._folder = new_run_folder(rows.sparkSession, name)
        with releasing_shuffles(rows.sparkSession):
            self.rows = publish(rows, self._folder, options)

    def discard(self) -> None:
        """Delete this table's directory. Materialize any results derived from it first."""
        file_system, path = files.resolve_path(self.rows.sparkSession, self._folder)
        file_system.delete(path, True)
