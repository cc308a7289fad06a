"""Persisted target encodings, updated incrementally without rescanning earlier listings."""

from collections.abc import Mapping
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.encoding import (
    TargetEncoder,
    aggregate_label_totals,
    drop_null_categories,
)
from rooftally.operators.split import TRAIN, derive_label, filter_split
from rooftally.plans.training import split_listings
from rooftally.schema import CATEGORICAL_COLUMNS, LABEL
from rooftally.settings import TrainingSettings
from rooftally.sources.cleaned import read_cleaned_listings
from rooftally.sources.keyed import KeyedTable
from rooftally.sources.scratch import scratch_scope, materialize
from rooftally.sources.versions import VersionedTable

_KEYS = ("cat_col", "category")


def _combine(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("listing_count", "label_sum"))
    latest = F.max("added_in").alias("added_in"), F.max_by("added", "added_in").alias(
        "added"
    )
    return rows.groupBy(*_KEYS).agg(*sums, *latest)


class EncodingStore(KeyedTable):
    """A table of (cat_col, category, listing_count, added_count, encoded, prior).

    Only each category's count and label sum are stored. The prior changes with every update, so
    it is applied at read time to avoid rewriting unchanged categories. `added_count` is the part
    of `listing_count` added by the latest update.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        smoothing: float = TrainingSettings.smoothing,
    ):
        super().__init__(spark, location, _KEYS, _combine)
        self._smoothing = smoothing

    def encoder(self) -> TargetEncoder:
        """Return the current encodings as a `TargetEncoder` for training and quoting."""
        return TargetEncoder.from_mappings(self.read(), self.current().notes["prior"])

    @scratch_scope()
    def add(self, labelled: DataFrame, metadata: Mapping | None = None) -> None:
        """Add labelled listings to the stored counts and label sums."""
        self._update(
            materialize(
                aggregate_label_totals(labelled).selectExpr(
                    "*", "listing_count AS added"
                )
            ),
            metadata,
        )

    @scratch_scope()
    def set_source(self, source: str, labelled: DataFrame) -> bool:
        """Set a source's contribution to these listings, replacing any previous contribution.

        Listings are compared by content hash, so this is a no-op if the source is unchanged or
        a new source duplicates an existing one. Returns whether anything changed.
        """
        row_hashes = F.xxhash64(LABEL, *CATEGORICAL_COLUMNS).cast("decimal(28)")
        digest = str(labelled.agg(F.sum(row_hashes)).first()[0] or 0)
        source_digests = self.notes().get("sources", {})
        if digest in (
            [source_digests[source]]
            if source in source_digests
            else source_digests.values()
        ):
            return False

        self._share(digest).replace(aggregate_label_totals(labelled))
        totals = self._share(digest).read()
        deltas = totals.selectExpr("*", "listing_count AS added")
        if source in source_digests:
            previous_totals = self._share(source_digests[source]).read()
            retractions = previous_totals.selectExpr(
                *_KEYS, "-listing_count", "-label_sum"
            )
            deltas = (
                totals.union(retractions).groupBy(*_KEYS).sum().toDF(*totals.columns)
            )
            deltas = deltas.selectExpr("*", "greatest(listing_count, 0) AS added")
        self._update(deltas, {"sources": source_digests | {source: digest}})
        return True

    def _share(self, digest: str) -> VersionedTable:
        return VersionedTable(self.spark, join(self.location, "shares", digest))

    def _update(self, deltas: DataFrame, metadata: Mapping | None) -> None:
        state = (
            {"updates": 0, "listings": 0, "labels": 0.0}
            | self.notes()
            | dict(metadata or {})
        )
        first_col_deltas = deltas.filter(F.col("cat_col") == CATEGORICAL_COLUMNS[0])
        count_delta, label_sum_delta = (
            first_col_deltas.groupBy().sum("listing_count", "label_sum").first()
        )
        state["updates"] += 1
        state["listings"] += count_delta or 0
        state["labels"] += label_sum_delta or 0
        state["prior"] = (
            state["labels"] / state["listings"] if state["listings"] else None
        )
        prior = f"{state['prior'] or 0.0!r}D"
        smoothing = f"{self._smoothing!r}D"
        state["where"] = "listing_count > 0"
        state["view"] = [
            *_KEYS,
            "listing_count",
            f"IF(added_in = {state['updates']}, added, 0) AS added_count",
            f"(label_sum + {smoothing} * {prior}) / (listing_count + {smoothing}) AS encoded",
            f"{prior} AS prior",
        ]
        self.upsert(
            drop_null_categories(deltas).withColumn(
                "added_in", F.lit(state["updates"])
            ),
            state,
        )


def run_fit_encodings(
    spark: SparkSession,
    listings: str,
    table: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fit target encodings on the cleaned `listings` as training would, and save them to `table`.

    Only the training split is used, with outliers excluded.
    """
    store = EncodingStore(spark, table, settings.smoothing)
    split = split_listings(read_cleaned_listings(spark, listings), settings)
    store.set_source(listings.rstrip("/"), filter_split(split, TRAIN))
    return store.read()


def run_refresh_encodings(
    spark: SparkSession,
    listings: str,
    table: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Merge all the cleaned `listings` into the encodings at `table`.

    The merge is idempotent. Changed data at a location replaces its previous contribution.
    """
    store = EncodingStore(spark, table, settings.smoothing)
    store.set_source(
        listings.rstrip("/"), derive_label(read_cleaned_listings(spark, listings))
    )
    return store.read()
