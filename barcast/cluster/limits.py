"""Size limits that control how work is distributed. Each can be overridden in the Spark session configuration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class IntSetting:
    """A positive integer session setting with a default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the setting's value in the session that owns ``df``."""
        return self.in_session(df.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        """Return the setting's value in the given session."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, got {value}")
        return value


# A series with more rows than this is split into blocks of this size that are processed in parallel.
BLOCK_ROWS = IntSetting("spark.barcast.blockRows", 32_768)

# A per-key summary is broadcast only if its row count is known and does not exceed this threshold.
BROADCAST_ROWS = IntSetting("spark.barcast.broadcastRows", 500_000)

# Tree nodes with more rows than this are split using distributed histogram aggregation. The splits are identical.
TREE_TASK_ROWS = IntSetting("spark.barcast.treeTaskRows", 65_536)

# Approximate maximum training rows per shard when boosting many models at once. At least two shards are used.
BOOSTING_SHARD_ROWS = IntSetting("spark.barcast.boostingShardRows", 16_384)

# Above this many training rows, the production price model is trained on binned blocks. The trees are identical.
MLLIB_BOOSTING_ROWS = IntSetting("spark.barcast.mllibBoostingRows", 500_000)

# Target number of rows per cell in the nearest-neighbour index.
NEIGHBOUR_CELL_ROWS = IntSetting("spark.barcast.neighbourCellRows", 4_096)

# Number of child cells per parent cell in the nearest-neighbour index. Larger tables get more levels.
NEIGHBOUR_FAN_OUT = IntSetting("spark.barcast.neighbourFanOut", 4_096)

# Number of training rows used as RBF kernel landmarks. More landmarks improve accuracy at quadratic cost.
KERNEL_LANDMARKS = IntSetting("spark.barcast.kernelLandmarks", 128)

# Number of symbol buckets in a new stored table. An update rewrites only the affected buckets in each period.
TABLE_BUCKETS = IntSetting("spark.barcast.tableBuckets", 8)
