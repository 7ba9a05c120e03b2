"""Adding batches to the tables of a relational database, each of them once.

A batch is one transaction: its rows, and its entry in a ledger of loaded batches. If the
entry is there already, a crash came after the commit, and the repeated batch adds nothing.
The tables, and a ledger table with the columns ``run`` and ``batch_id``, must exist.

Any driver that follows Python's database interface will do. A batch holds sums by time
and province, so a few rows; they go through Spark's driver in portions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ReportDatabase:
    """``connect`` opens a connection; ``mark`` is how its driver writes a parameter in SQL."""

    connect: Callable[[], object]
    mark: str = "%s"
    ledger: str = "loaded_batches"
    portion_rows: int = 1000

    def add_batch(self, run: str, batch_id: int, tables: dict[str, DataFrame]) -> bool:
        """Inserts the rows of each table; returns False if the batch was added before."""
        connection = self.connect()
        try:
            cursor = connection.cursor()
            cursor.execute(f"SELECT batch_id FROM {self.ledger} WHERE run = {self.mark} AND batch_id = {self.mark}", (run, batch_id))
            if cursor.fetchone() is not None:
                return False
            for table, rows in tables.items():
                for portion in self._portions(rows):
                    cursor.executemany(self._insert(table, rows.columns), portion)
            cursor.execute(self._insert(self.ledger, ["run", "batch_id"]), (run, batch_id))
            connection.commit()
            return True
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _insert(self, table: str, columns: list[str]) -> str:
        return f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([self.mark] * len(columns))})"

    def _portions(self, rows: DataFrame) -> Iterator[list[tuple]]:
        left = map(tuple, rows.toLocalIterator())
        while portion := list(islice(left, self.portion_rows)):
            yield portion
