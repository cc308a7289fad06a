"""Read and write the model bundle: the training artifacts for quoting, as four Parquet tables.

    bundle_header.parquet    one row: global_mean (the prior), cat_cols, features (in model order)
    bundle_mappings.parquet  cat_col, category, encoded; one row per column and category
    bundle_trees.parquet     tree_id, model_name, tree_weight, nodes
    bundle_wards.parquet     district, ward (form locations; required unless listings are provided)

A row goes to a node's left child if its feature is at most the threshold. A model's prediction is
the weighted sum of the leaves reached. Any tool can write this format, and loading runs no code.
"""

from collections.abc import Mapping
from functools import cached_property
from posixpath import join

from pyspark.sql import DataFrame, Row, SparkSession

from rooftally.operators.encoding import TargetEncoder
from rooftally.operators.reshape import constant_row
from rooftally.operators.scoring import Bundle, BundleError
from rooftally.schema import DISTRICT, WARD
from rooftally.sources.files import Folder
from rooftally.sources.versions import VersionStore

HEADER = "bundle_header.parquet"
MAPPINGS = "bundle_mappings.parquet"
TREES = "bundle_trees.parquet"
WARDS = "bundle_wards.parquet"


def save_bundle(
    bundle: Bundle, wards: DataFrame, location: str, notes: Mapping | None = None
) -> str:
    """Atomically publish all four tables as a new bundle version and return its path."""
    spark = wards.sparkSession
    header_df = constant_row(
        spark,
        {
            "global_mean": bundle.encoder.prior,
            "cat_cols": list(bundle.encoder.lookups),
            "features": list(bundle.features),
        },
    )
    tables = {
        HEADER: header_df,
        MAPPINGS: bundle.encoder.mappings,
        TREES: bundle.trees,
        WARDS: wards,
    }
    with VersionStore(spark, location).draft(notes) as version:
        for name, df in tables.items():
            df.write.parquet(join(version.path, name))
    return version.path


class BundleFolder:
    """Lazy reader for a published bundle or an unversioned directory of bundle tables.

    The version is pinned at construction, so a concurrent publish cannot cause mixed-version reads.
    """

    def __init__(self, spark: SparkSession, location: str):
        latest_version = VersionStore(spark, location).latest()
        self._spark = spark
        self._folder = Folder(
            spark, latest_version.path if latest_version else location
        )

    def _table(self, name: str, *columns: str) -> DataFrame:
        if not self._folder.has(name):
            raise BundleError(f"The bundle at {self._folder.location} lacks {name}.")
        return self._spark.read.parquet(join(self._folder.location, name)).select(
            *columns
        )

    @cached_property
    def header(self) -> Row:
        rows = self._table(HEADER, "global_mean", "cat_cols", "features").take(2)
        if len(rows) != 1 or None in rows[0]:
            raise BundleError(
                f"{HEADER} in {self._folder.location} needs one complete row."
            )
        return rows[0]

    def mappings(self) -> DataFrame:
        return self._table(MAPPINGS, "cat_col", "category", "encoded")

    def wards(self) -> DataFrame:
        return self._table(WARDS, DISTRICT, WARD)

    def encoder(self) -> TargetEncoder:
        return TargetEncoder.from_mappings(
            self.mappings(), self.header.global_mean, self.header.cat_cols
        )

    def bundle(self) -> Bundle:
        trees_df = self._table(TREES, "tree_id", "model_name", "tree_weight", "nodes")
        return Bundle(self.encoder(), tuple(self.header.features), trees_df)


def load_bundle(spark: SparkSession, location: str) -> Bundle:
    """Load a bundle's encoder and trees. Raises `BundleError` if a table is missing."""
    return BundleFolder(spark, location).bundle()
