"""Run a full refresh of the star schema and report what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playmart.loads import star
from playmart.loads.staging import stage_delivery
from playmart.loads.versions import compare_versions
from playmart.operators.bags import union_all
from playmart.schemas import SONGPLAYS, STAR, Table
from playmart.sources.delivery import Delivery
from playmart.sources.warehouse import Warehouse


def refresh(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Stage a delivery, rebuild all five tables from all staged data and return change counts.

    Surrogate keys are excluded from the comparison because a rebuild reassigns them.
    """
    before = warehouse.snapshot()
    stage_delivery(warehouse, delivery)
    star.rebuild_tables(warehouse, *STAR)

    def count_changes(table: Table) -> DataFrame:
        columns = [name for name in table.columns if name != SONGPLAYS.primary_key]
        versions = before.stored(table), warehouse.stored(table)
        counts = compare_versions(warehouse.spark, *versions, columns)
        return counts.select(lit(table.name).alias("table_name"), "*")

    return union_all(map(count_changes, STAR))
