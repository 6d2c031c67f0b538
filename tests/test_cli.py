"""Test the CLI end to end, from export files to tagged texts."""

from docketry.cli import main
from docketry.queries.exports import unpack_drop_folder
from docketry.session import create_small_dataframe
from tests.support import write_files


def write_texts(spark, folder):
    create_small_dataframe(
        spark, [(1, "JAIL 180 DAYS")], "id int, text string"
    ).write.parquet((folder / "texts").path)
    return (folder / "texts").path


def test_rule_based_commands(spark, folder):
    texts_path = write_texts(spark, folder)
    main(["analyze", texts_path, f"{folder.path}/records"])
    main(["durations", texts_path, f"{folder.path}/durations", "--compat"])
    assert (
        spark.read.parquet(f"{folder.path}/records").first().confinement_max_days == 180
    )
    assert spark.read.parquet(f"{folder.path}/durations").first().days == 80


def test_experiment_commands(spark, sample, folder, workspace, capsys):
    export_args = ["--exports", unpack_drop_folder(spark, sample.folder).path]
    workspace_args = ["--workspace", workspace.folder.path]
    main(["check-files", *export_args, "--output", f"{folder.path}/report"])
    main(
        [
            "run-experiment",
            *workspace_args,
            *export_args,
            "--experiment",
            "first",
            "--dataset",
            "terms",
            "--training",
            "fixed",
        ]
    )
    main(["export-csv", *workspace_args, "--dataset", "terms"])
    main(
        [
            "tag",
            write_texts(spark, folder),
            f"{folder.path}/entities",
            *workspace_args,
            "--experiment",
            "first",
        ]
    )

    assert spark.read.json(f"{folder.path}/report").count() == len(
        sample["export_files"]
    )
    assert "ents_f" in capsys.readouterr().out
    assert (
        workspace.dataset("terms").csv_documents().count()
        == workspace.dataset("terms").documents().count()
    )
    entities = (
        spark.read.parquet(f"{folder.path}/entities")
        .select("label", "entity_text")
        .collect()
    )
    assert sorted(entities) == [
        ("CONFINEMENT", "JAIL"),
        ("CONFINEMENT_DURATION", "180 DAYS"),
    ]


def test_imports_offset_split_and_does_not_retrain_completed_run(folder, workspace):
    write_files(
        folder,
        dict.fromkeys(
            ["a.csv", "b.csv"],
            "Text,Begin Offset,End Offset\n" + "JAIL 9 DAYS,5,11\n" * 20,
        ),
    )
    workspace_args = ["--workspace", workspace.folder.path]
    experiment_args = ["--experiment", "first"]
    split_args = ["--train", f"{folder.path}/a.csv", "--test", f"{folder.path}/b.csv"]
    main(
        [
            "import-split",
            *workspace_args,
            "--dataset",
            "old",
            *split_args,
            "--kind",
            "offset_csv",
        ]
    )
    main(
        [
            "run-experiment",
            *workspace_args,
            *experiment_args,
            "--dataset",
            "old",
            "--training",
            "checkpoints",
        ]
    )
    main(["resume-experiment", *workspace_args, *experiment_args])
    history = workspace.experiment("first").progress()["history"]
    assert [(checkpoint["step"], checkpoint["dev_f"]) for checkpoint in history] == [
        (200, 1.0),
        (400, 1.0),
    ]
