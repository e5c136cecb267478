"""Size thresholds that select between execution strategies. None of them causes rows to be dropped.

Each can be overridden in the Spark session config, for example ``--conf spark.tabwright.broadcastBytes=67108864``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Lookup tables up to this measured size are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = Limit("spark.tabwright.broadcastBytes", 32 << 20)

# Maximum number of candidate rows one task sorts for an exact quantile; larger inputs are range-partitioned.
WINDOW_ROWS = Limit("spark.tabwright.windowRows", 1_000_000)

# Target number of donor rows per cell in the nearest-neighbour search.
NEIGHBOUR_CELL_ROWS = Limit("spark.tabwright.neighbourCellRows", 1024)

# Tree nodes whose rows fill more histogram cells than this are split across the cluster, smaller ones in one task.
TREE_PAGE_CELLS = Limit("spark.tabwright.treePageCells", 1 << 20)
