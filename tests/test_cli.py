"""Tests for the CLI and settings file parsing."""

import pytest

from rooftally import cli
from rooftally.queries import inputs
from rooftally.schema import AREA
from rooftally.settings import CleaningRules, FormRules, GroupFence, read_settings
from rooftally.sources.tables import read_table
from rooftally.streaming.listings import read_ingested
from tests import samples
from tests.support import collect_sorted_rows


def test_settings_override_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("[cleaning]\narea = [15, 500]\nprice_fence.iqr_multiple = 1.5\n")
    settings = read_settings(str(path))
    assert settings[CleaningRules] == CleaningRules(
        area=(15, 500), price_fence=GroupFence(1.5)
    )
    assert settings[FormRules] == FormRules()


@pytest.mark.parametrize("text", ["[claening]", "[training]\ntrees = 5"])
def test_unknown_setting_raises(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match="Unknown settings"):
        read_settings(str(tmp_path / "settings.toml"))


def test_batch_job_applies_settings_file(spark, odd_dir, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    output_dir = str(tmp_path / "cleaned")
    settings_path.write_text("[cleaning]\narea = [40, 47]\n")
    cli.main(
        [
            "clean-table",
            f"{odd_dir}/{inputs.RAW_FILE}",
            output_dir,
            "--settings",
            str(settings_path),
        ]
    )
    assert collect_sorted_rows(
        read_table(spark, output_dir).select(AREA).distinct()
    ) == [(46.5,)]
    cli.main(["current-paths", output_dir])
    assert capsys.readouterr().out.endswith(f"{output_dir}/v000001\n")


def test_streaming_job_processes_all_available_input(spark, odd_dir, tmp_path):
    inputs.load_deliveries(spark, odd_dir).repartition(2).write.parquet(
        f"{tmp_path}/landing"
    )
    cli.main(
        [
            "stream-exports",
            f"{tmp_path}/landing",
            f"{tmp_path}/out",
            "--files-per-batch",
            "1",
        ]
    )
    assert (
        read_ingested(spark, f"{tmp_path}/out").select("file_id").distinct().count()
        == 7
    )


def test_runs_query_by_name(spark, odd_dir, capsys):
    cli.main(["query", "profile_columns", odd_dir])
    assert "legal_paper" in capsys.readouterr().out
    with pytest.raises(ValueError, match="Choose from"):
        cli.main(["query", "no_such_query", odd_dir])


def test_preview_and_stage_counts_accept_export_directory(spark, tmp_path):
    for file_id, addresses in ((2, "cb"), (1, "ab")):
        adverts = [samples.advert(address=address) for address in addresses]
        samples.land_export(tmp_path, file_id, samples.make_export_csv(adverts))
    preview_df = cli.JOBS["preview"](spark, str(tmp_path), 3)
    assert collect_sorted_rows(preview_df, "row_id", "address") == [
        (0, "a"),
        (1, "b"),
        (2, "c"),
    ]
    counts_df = cli.JOBS["stage-counts"](spark, str(tmp_path))
    assert collect_sorted_rows(counts_df, "stage_no", "row_count") == list(
        enumerate([4, 3, 3, 3, 3], start=1)
    )
