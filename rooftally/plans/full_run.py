"""Resumable end-to-end pipeline: clean, train and quote."""

import logging
import math
from collections.abc import Callable, Mapping
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.plans.cleaning import run_clean_exports
from rooftally.plans.quoting import run_quotes
from rooftally.plans.training import run_training
from rooftally.schema import ColumnTypes, to_ddl
from rooftally.settings import CleaningRules, TrainingSettings
from rooftally.sources.scratch import scratch_scope
from rooftally.sources.tables import summarize_files
from rooftally.sources.versions import Version, VersionStore

log = logging.getLogger(__name__)

_SUMMARY_LAYOUT: ColumnTypes = {
    "raw_rows": "bigint",
    "cleaned_rows": "bigint",
    "fenced_rows": "bigint",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "r2": "double",
    "mae": "double",
    "rmse": "double",
    "mape": "double",
    "quoted_requests": "bigint",
}


def _run_stage(
    checkpoints: VersionStore, inputs: Mapping[str, str], stage_fn: Callable[[], dict]
) -> Version:
    """Run a stage and save a checkpoint, unless the latest checkpoint has the same inputs."""
    checkpoint = checkpoints.latest()
    if checkpoint and checkpoint.notes["inputs"] == inputs:
        log.info("Already done: %s", checkpoint.path)
        return checkpoint
    with checkpoints.draft({"inputs": inputs}) as checkpoint, scratch_scope():
        checkpoint.notes["report"] = stage_fn()
    return checkpoint


def run_all(
    spark: SparkSession,
    source: str,
    requests: str,
    output: str,
    rules: CleaningRules = CleaningRules(),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Clean the exports at `source`, train the models, quote `requests` and return a summary row.

    Writes `cleaned`, `quarantine`, `bundle` (with the metrics) and `quotes` under `output`.
    Rerunning with the same arguments skips completed stages. A changed setting, or an added,
    modified or removed input file, reruns the affected stage and all downstream stages.
    """
    bundle_path = join(output, "bundle")

    def run_stage(name: str, stage_fn: Callable[[], dict], **inputs: str) -> Version:
        return _run_stage(
            VersionStore(spark, join(output, "receipts", name)), inputs, stage_fn
        )

    def fingerprint_files(location: str) -> str:
        return f"{location} {summarize_files(spark, location).stamp}"

    def clean() -> dict:
        return run_clean_exports(spark, source, output, rules).report

    def train() -> dict:
        return (
            run_training(spark, join(output, "cleaned"), bundle_path, settings)
            .first()
            .asDict()
        )

    def quote() -> dict:
        quotes = run_quotes(spark, requests, bundle_path, join(output, "quotes"))
        return {"quoted_requests": quotes.filter(F.abs("pred_real") < math.inf).count()}

    cleaned = run_stage(
        "clean", clean, source=fingerprint_files(source), rules=repr(rules)
    )
    trained = run_stage("train", train, after=cleaned.path, settings=repr(settings))
    summary = {
        **cleaned.notes["report"],
        **trained.notes["report"],
        "quoted_requests": 0,
    }
    summary["fenced_rows"] = summary["train_rows"] + summary["test_rows"]
    if summary["train_rows"]:
        quoted = run_stage(
            "quote", quote, after=trained.path, requests=fingerprint_files(requests)
        )
        summary |= quoted.notes["report"]
    return spark.createDataFrame(
        [[summary[name] for name in _SUMMARY_LAYOUT]], to_ddl(_SUMMARY_LAYOUT)
    )
