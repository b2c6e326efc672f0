"""Streaming catalog sync: picklist responses arrive as a stream.

State per space: the load that counts (earliest first fetch, then smaller
load id) and that load's catalog rows. A batch can only replace a space's
catalog with an earlier load, so the final catalog equals the batch load
whatever the arrival order, provided each load's responses arrive together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators import catalog as cat
from pickwise.plans.store import StreamTables
from pickwise.schemas import CATALOG_COLUMNS
from pickwise.session import new_run_dir
from pickwise.sources.picklists import spread_over_cores
from pickwise.sources.tables import stream_source_path, stream_table
from pickwise.streaming.runner import run_available


class CatalogStreamState:
    def __init__(self, spark: SparkSession, root: str):
        self.tables = StreamTables(spark, root)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.is_committed(batch_id):
            return
        batch = spread_over_cores(batch.checkpoint(eager=True))
        per_load = batch.groupBy("space_key", "load_id").agg(F.min("fetched_at").alias("t0"))
        previous = self.tables.latest("loaded_spaces")
        candidates = per_load if previous is None else previous.unionByName(per_load)
        best = candidates.groupBy("space_key").agg(
            F.min_by(F.struct("load_id", "t0"), F.struct("t0", "load_id")).alias("_b")
        ).select("space_key", "_b.load_id", "_b.t0")
        changed = best.join(per_load.select("space_key", "load_id"), ["space_key", "load_id"], "left_semi")
        added = cat.catalog_from_responses(batch.join(changed, ["space_key", "load_id"], "left_semi"))
        old = self.tables.latest("catalog")
        kept = None if old is None else old.join(
            changed.select(F.col("space_key").alias("catalog_id")), "catalog_id", "left_anti")
        new_catalog = added if kept is None else kept.select(*CATALOG_COLUMNS).unionByName(added)
        self.tables.commit(batch_id, catalog=new_catalog.select(*CATALOG_COLUMNS), loaded_spaces=best)


def run_catalog_stream(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> CatalogStreamState:
    state = CatalogStreamState(spark, root)
    stream = stream_table(spark, source, "picklist_responses", max_files)
    run_available(stream.writeStream.foreachBatch(state.apply_batch), f"{root}/checkpoint")
    return state


def stream_catalog_sync(spark: SparkSession, base: str) -> DataFrame:
    """Keep the catalog current from the stream of stored picklist responses."""
    root = new_run_dir(spark, "stream_catalog_sync")
    state = run_catalog_stream(spark, stream_source_path(base, "picklist_responses"), root)
    return state.tables.latest("catalog")
