"""Relational mirror of the history table, one transaction per batch.

Each batch's history rows are staged in the database with Spark's parallel
JDBC writer (tagged with the batch id, after clearing any rows an earlier
failed attempt staged), then applied by one transaction of set-based
statements: insert unseen ids, recompute intervals and current flags of the
cities that gained a new valid row, drop the staged rows. A failed batch
commits nothing and its retry gives the same result; repeated payloads never
violate the primary key.

The statements are PostgreSQL (15 or later). The transaction runs over a
DB-API 2.0 connection from ``connect``; the target table has the history
columns with primary key ``id``, and the staging table the same columns plus
``batch_id BIGINT``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.sources.tables import HISTORY_COLUMNS

_COLS = ", ".join(HISTORY_COLUMNS)

APPLY_BATCH_STATEMENTS = (
    # Cities with a valid row not stored yet.
    """CREATE TEMP TABLE touched ON COMMIT DROP AS
       SELECT DISTINCT s.city FROM {staging} s
       WHERE s.batch_id = %(batch)s AND s.city IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM {table} t WHERE t.id = s.id)""",
    """INSERT INTO {table} ({cols})
       SELECT DISTINCT ON (id) {cols} FROM {staging} WHERE batch_id = %(batch)s
       ON CONFLICT (id) DO NOTHING""",
    """WITH times AS (
         SELECT DISTINCT city, active_from FROM {table}
         WHERE city IN (SELECT city FROM touched) AND active_from IS NOT NULL),
       nxt AS (
         SELECT city, active_from,
                lead(active_from) OVER (PARTITION BY city ORDER BY active_from) AS next_from
         FROM times),
       cur AS (
         SELECT DISTINCT ON (city) city, id FROM {table}
         WHERE city IN (SELECT city FROM touched)
         ORDER BY city, timestamp DESC NULLS LAST, id DESC)
       UPDATE {table} t SET active_to = nxt.next_from, active_flag = (t.id = cur.id)
       FROM nxt, cur
       WHERE t.city = nxt.city AND t.active_from = nxt.active_from AND cur.city = t.city""",
    "DELETE FROM {staging} WHERE batch_id = %(batch)s",
)


class JdbcHistoryMirror:
    def __init__(self, url: str, table: str, staging_table: str, properties: dict[str, str],
                 connect: Callable[[], object]):
        self.url = url
        self.table = table
        self.staging = staging_table
        self.properties = properties
        self.connect = connect

    def _run(self, statements, batch_id: int) -> None:
        conn = self.connect()
        try:
            cur = conn.cursor()
            for stmt in statements:
                cur.execute(stmt.format(table=self.table, staging=self.staging, cols=_COLS),
                            {"batch": batch_id})
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Stage ``to_history_rows`` output of one batch and apply it in one
        transaction."""
        self._run(["DELETE FROM {staging} WHERE batch_id = %(batch)s"], batch_id)
        (rows.select(*HISTORY_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.jdbc(self.url, self.staging, mode="append", properties=self.properties))
        self._run(APPLY_BATCH_STATEMENTS, batch_id)

    def read(self, spark) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties).select(*HISTORY_COLUMNS)
