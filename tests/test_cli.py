"""Test the train, load, query and list CLI commands."""

import json

import pytest

from fencerow.cli import main
from fencerow.plans.passengers.sql import PREPARED_PASSENGERS
from fencerow.sources.store import read_stored_table
from tests.compare import assert_matches_sql
from tests.made_up import delimited_text, make_edge_case_tables


def test_train_from_csv_file(spark, tmp_path, capsys):
    passengers = make_edge_case_tables()["passengers"][:-1]
    header = [name.replace("home_dest", "Home.Dest") for name in passengers[0]]
    csv_path = tmp_path / "passengers.csv"
    rows = [header, *[row.values() for row in passengers], ["too", "short"]]
    csv_path.write_text(delimited_text(rows, ","), encoding="utf-8")
    main(["train", "survival", str(csv_path), str(tmp_path), "--fit-on", "train"])
    metrics = json.loads(capsys.readouterr().out)
    assert metrics == read_stored_table(spark, f"{tmp_path}/metrics").first().asDict()
    assert metrics["loaded_rows"] == len(passengers) and metrics["auc"] > 0.6


def test_load_infers_schema(spark, tmp_path, capsys):
    (tmp_path / "fares.csv").write_text("Class;Fare\n1;7.25\n")
    main(["load", f"{tmp_path}/fares.csv", f"{tmp_path}/fares", "--delimiter", ";"])
    assert json.loads(capsys.readouterr().out).items() >= {
        ("class", "int"),
        ("fare", "double"),
    }
    assert read_stored_table(spark, f"{tmp_path}/fares").first().fare == 7.25


def test_query_writes_result_and_intermediate_tables(spark, odd_tables, tmp_path):
    path_args = ["--output", f"{tmp_path}/result", "--work-dir", str(tmp_path)]
    main(["query", "passenger_prepare", odd_tables, *path_args])
    for table in ("result", "prepared_passengers"):
        stored_df = read_stored_table(spark, f"{tmp_path}/{table}")
        assert_matches_sql(stored_df, odd_tables, PREPARED_PASSENGERS)


def test_query_prints_first_rows(spark, odd_tables, capsys):
    main(["query", "listing_key_split", odd_tables])
    assert "|bucket|" in capsys.readouterr().out


def test_query_rejects_work_dir_when_unsupported(odd_tables, tmp_path):
    with pytest.raises(SystemExit, match="takes no --work-dir"):
        main(
            [
                "query",
                "campaign_drop_missing_income",
                odd_tables,
                "--work-dir",
                str(tmp_path),
            ]
        )


def test_list_includes_queries_and_excludes_helpers(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"listing_prepare", "stream_listing_upsert"} <= descriptions.keys()
    assert not {"read_listings", "fit_on_all_customers"} & descriptions.keys()
    assert all(description.endswith(".") for description in descriptions.values())
