"""Output stores for the stages of the monthly pipeline."""

from pyspark.sql import SparkSession

from pledgelens.sources.store import Store, Version


class Workspace:
    """One store per stage under an output directory. Reading missing output reports which stage to run first."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.lookups = Store(spark, f"{root}/lookups", "the stage verify_lookups")
        self.validation = Store(
            spark, f"{root}/validation", "the stage validate_snapshots"
        )
        self.scores = Store(spark, f"{root}/scores", "the stage score_validator")
        self.warehouse = Store(spark, f"{root}/warehouse", "the stage build_warehouse")
        self.memo = Store(spark, f"{root}/memo", "the stage memo_figures")

    def release(self) -> Version:
        """Return the twenty published warehouse tables, from the latest run that passed reconciliation."""
        return self.warehouse.latest()
