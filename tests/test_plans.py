"""End-to-end tests for the batch jobs and their CLI commands on a small trips dataset."""

import csv
import dataclasses
import gzip
import json

import pytest

from tabclass import cli
from tabclass.features.declarations import FeatureSchema, date_time, pick_list, response
from tabclass.models.candidates import forest, build_perceptron_candidate
from tabclass.serialization import from_json
from tests.sample_data import (
    N_TRIPS,
    TRIP_SCHEMA,
    make_trip_rows,
)
from tests.support import values

TRIP_FEATURE_SCHEMA = FeatureSchema(
    "trip", (date_time("started"), pick_list("zone"), response("mode"))
)
ROLE_OPTIONS = "--key trip --label mode --time started --categorical zone --numeric km"


def write_csv(path, header, rows):
    path.write_text("\n".join([header, *(",".join(map(str, row)) for row in rows)]))
    return path


def run_command(command):
    cli.main(command.split())


def test_submit_command_writes_predictions_csv_and_quarantines_bad_rows(
    spark, tmp_path, capsys
):
    train_rows = [row[1:] for row in make_trip_rows(300)]
    test_rows = make_trip_rows(50, first_key=1000)
    scoring_rows = [(key, *rest) for key, _, *rest in test_rows] + [
        ("1.5", "2021-01-01", "hill", 1)
    ]
    write_csv(tmp_path / "a.csv", "mode,started,zone,km", [*train_rows, ("short",)])
    write_csv(tmp_path / "b.csv", "trip,started,zone,km", scoring_rows)
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-left-by-a-stopped-run.csv.gz").touch()

    run_command(
        f"submit --training {tmp_path}/a.csv --scoring {tmp_path}/b.csv {ROLE_OPTIONS} --folds 2 "
        f"--candidates forest_5 --models {tmp_path}/m --output {tmp_path}/out --work {tmp_path}/w"
    )

    assert "forest_5 won" in capsys.readouterr().out
    (path,) = (tmp_path / "out").glob("*.csv.gz")
    with gzip.open(path, "rt") as stream:
        header, *records = csv.reader(stream)
    assert header == ["id", "bus", "walk", "ferry"]
    predictions = {int(r[0]): header[r.index(max(r[1:], key=float))] for r in records}
    assert (
        len(records) == 50
        and sum(predictions[row[0]] == row[1] for row in test_rows) >= 45
    )
    reasons = {"training": "expected 4 fields, found 1", "scoring": "trip: unreadable"}
    for name, reason in reasons.items():
        assert values(
            spark.read.parquet(f"{tmp_path}/w/{name}/quarantine"), "reason"
        ) == [reason]


def test_class_named_id_fails_before_training(spark, tmp_path, capsys):
    record = (1, "id", "2021-01-01", "hill", 1)
    csv_path = write_csv(tmp_path / "a.csv", "trip,mode,started,zone,km", [record])
    with pytest.raises(SystemExit):
        run_command(
            f"submit --training {csv_path} --scoring {csv_path} {ROLE_OPTIONS} "
            f"--models {tmp_path}/m --output {tmp_path}/out --work {tmp_path}/w"
        )
    assert "a class is named 'id'" in capsys.readouterr().err
    assert not (tmp_path / "m").exists()


def test_train_command_accepts_ingest_output(spark, tmp_path, capsys):
    write_csv(tmp_path / "a.csv", "trip,mode,started,zone,km", make_trip_rows(200))
    run_command(f"ingest --input {tmp_path}/a.csv --output {tmp_path}/loaded")
    run_command(
        f"train --input {tmp_path}/loaded/lines/outcome=loaded {ROLE_OPTIONS} --folds 2 "
        f"--candidates forest_5 --models {tmp_path}/m --work {tmp_path}/w"
    )
    ingest_stdout, train_stdout = capsys.readouterr().out.splitlines()
    assert (
        ingest_stdout.startswith("loaded 200 rows")
        and f"{tmp_path}/m/random_forest_" in train_stdout
    )
