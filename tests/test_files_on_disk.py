"""Test ingestion of delimited files. All records, including malformed ones, are synthetic."""

import csv
import hashlib
import io
import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from fencerow.frames import create_small_dataframe
from fencerow.plans.campaign.cleaning import CATEGORIES, NUMERIC_FEATURES
from fencerow.plans.campaign.folder_job import campaign_folder_job
from fencerow.plans.intake.loads import file_inferred_load
from fencerow.plans.intake.sql import INFERRED_SCHEMAS, upload_lines
from fencerow.plans.sql import strict_cast
from fencerow.sources import files
from fencerow.sources.delimited import FileLayout, accepted_records, rejected_records
from fencerow.sources.files import export_uploads, inferred_records, records_by_name
from fencerow.sources.store import read_stored_table
from fencerow.sources.tables import CUSTOMER_TYPES, INT, TEXT
from fencerow.sources.uploads import UPLOAD_LAYOUTS
from tests import brute_force
from tests.compare import assert_same_rows, run_sql, session_settings
from tests.made_up import FREE_TEXTS, delimited_text

LAYOUT = FileLayout(
    ";", {"id": INT, "home.dest": TEXT}, renames={"home.dest": "destination"}
)


def write_files(directory, contents):
    directory.mkdir()
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_resolves_columns_by_header_name(spark, tmp_path):
    header = ["unused", "Home.Dest", "ID"]
    rows = [("x", text, row_id) for row_id, text in enumerate([*FREE_TEXTS, "nul\0;"])]
    rows_by_file = {"a.csv": rows[:3], "b.csv": [*rows[3:], "ab", "abcd"]}
    contents = {
        name: delimited_text([header, *lines], ";")
        for name, lines in rows_by_file.items()
    }
    input_dir = write_files(tmp_path / "in", contents)
    stored_df = records_by_name(spark, input_dir, LAYOUT).load(f"{tmp_path}/out")
    accepted_df = accepted_records(stored_df).select("destination", "id")
    assert_same_rows(accepted_df.collect(), [row[1:] for row in rows])
    rejected = [
        (n, Path(path).name, raw)
        for _, n, path, raw in rejected_records(stored_df).collect()
    ]
    assert sorted(rejected) == [(6, "b.csv", "a;b"), (7, "b.csv", "a;b;c;d")]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("size", ["2k", "128m"])
def test_record_numbers_depend_only_on_file_content(spark, tmp_path, multiline, size):
    newlines = ["\n", "\r\n", "\n\r\n\n"]
    text = "\ufeffid;home.dest\n" + "".join(
        f"{n};port{newlines[n % 3]}" for n in range(1, 1001)
    )
    input_dir = write_files(
        tmp_path / "in", {"7.csv": text, "-12.csv": text.rstrip(), "3.csv": ""}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": size}):
        stored_df = records_by_name(spark, input_dir, LAYOUT, multiline).load(
            f"{tmp_path}/out"
        )
    expected = [(file_id, n, n, "port") for file_id in (-12, 7) for n in range(1, 1001)]
    assert sorted(accepted_records(stored_df).collect()) == expected


def test_load_fails_on_header_mismatch(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "id;home.dest\n", "b.csv": "home.dest;id\n"}
    )
    with pytest.raises(PySparkException, match="the header differs"):
        records_by_name(spark, input_dir, LAYOUT).load(f"{tmp_path}/out")
    with pytest.raises(ValueError, match="no column fare"):
        records_by_name(spark, input_dir, FileLayout(";", {"fare": INT}))


def test_infers_schema_from_well_formed_records(spark, tmp_path):
    contents = {
        "1.csv": "\n\r\n",
        "2.csv": "\ufeffA.b,Big,Outcome,,a.b\n1, 7,NaN,,x\nbroken\n",
        "10.csv": "other,names\n-2,3000000000,.5,,01\n",
    }
    stored_df = inferred_records(
        spark, write_files(tmp_path / "in", contents), ","
    ).load(f"{tmp_path}/t")
    df = accepted_records(stored_df).drop("record_no")
    assert df.columns == ["file_id", "a.b", "big", "outcome_", "_", "a.b_"]
    assert [dtype for _, dtype in df.dtypes[1:]] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert sorted(df.collect()) == [
        (2, 1, 7, None, None, "x"),
        (10, -2, 3e9, 0.5, None, "01"),
    ]


def test_schema_inference_reads_each_file_once(spark, tmp_path, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    original_read_files = files.read_files

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    def read_and_count_files(spark, path):
        files_df = original_read_files(spark, path)
        return files_df.mapInArrow(count_reads, files_df.schema)

    monkeypatch.setattr(files, "read_files", read_and_count_files)
    contents = {f"{n}.csv": f"id,port\n{n},x\n" for n in range(6)}
    records = inferred_records(spark, write_files(tmp_path / "in", contents), ",")
    assert records.layout.types == {"id": INT, "port": TEXT}
    assert read_count.value == len(contents)


@pytest.mark.parametrize("large_bytes", [0, 2**20])
@pytest.mark.parametrize(
    ("texts", "types"),
    [
        (["", "A,b", "x,y,z\n1,2\nn,n,n\nn,n,n", "c,d\n3,\n3,"], {"a": INT, "b": INT}),
        (["z,y\n,\n", "a,b\n1\n", "z,y\n,\n"], {"z": TEXT, "y": TEXT}),
        (["a,1\n2,3\na,1\n"], {"a": TEXT, "1": INT}),
        (['\ufeff\ufeffa,"B\n,c"\r\n1,2'], {"\ufeffa": INT, "b\n,c": INT}),
        (["", "\ufeff\r\n"], {}),
    ],
    ids=["header alone", "no values", "header as a record", "odd header", "no header"],
)
def test_inference_uses_only_first_header(
    spark, tmp_path, monkeypatch, large_bytes, texts, types
):
    monkeypatch.setattr("fencerow.sources.uploads.LARGE_UPLOAD_BYTES", large_bytes)
    input_dir = write_files(
        tmp_path / "in", {f"{n}.csv": text for n, text in enumerate(texts, 8)}
    )
    assert list(inferred_records(spark, input_dir, ",").layout.types.items()) == list(
        types.items()
    )


def test_exports_uploads_byte_for_byte(spark, tmp_path):
    contents = ["", "no line end", "\ufeffa\r\nb\n\0\U0001f600\r"]
    uploads_df = create_small_dataframe(
        spark, enumerate(contents), "file_id bigint, csv_text string"
    )
    export_dir = Path(export_uploads(uploads_df, str(tmp_path / "with space")))
    assert [
        path.read_bytes().decode() for path in sorted(export_dir.glob("*.csv"))
    ] == contents


def test_inferred_load_matches_python_csv_reader(spark, any_tables):
    schemas = run_sql(any_tables, INFERRED_SCHEMAS).sort_by("field_no").to_pylist()
    expected = []
    for table, layout in UPLOAD_LAYOUTS.items():
        dtypes = [
            field["inferred_type"] for field in schemas if field["table_name"] == table
        ]
        schema_str = ",".join(map(":".join, zip(layout.types, dtypes)))
        for upload in run_sql(any_tables, f"FROM {table}").to_pylist():
            buffer = io.StringIO(upload["csv_text"].removeprefix("\ufeff"), newline="")
            _, *records = [
                *filter(None, csv.reader(buffer, delimiter=layout.delimiter))
            ] or [[]]
            for record_no, fields in enumerate(records, 1):
                if len(fields) == len(dtypes):
                    values = values_by_type(fields, dtypes)
                    expected.append(
                        (table, upload["file_id"], record_no, schema_str, *values)
                    )
    assert sorted(file_inferred_load(spark, any_tables).collect()) == sorted(expected)


@pytest.mark.parametrize("own_cost", [None, "4194304"])
def test_small_files_share_partitions_unless_open_cost_is_set(
    spark, tmp_path, own_cost
):
    rows = [(file_id, f"id\n{file_id}\n") for file_id in range(40)]
    uploads_df = create_small_dataframe(spark, rows, "file_id bigint, csv_text string")
    for table in UPLOAD_LAYOUTS:
        uploads_df.write.parquet(f"{tmp_path}/{table}.parquet")
    cost_key = "spark.sql.files.openCostInBytes"
    settings = {"spark.sql.files.maxPartitionBytes": "4m"} | (
        {cost_key: own_cost} if own_cost else {}
    )
    with session_settings(spark, settings):
        loaded_df = file_inferred_load(spark, str(tmp_path), f"{tmp_path}/out")
        assert spark.conf.get(cost_key, None) == own_cost
    actual = sorted(row.integer_values for row in loaded_df.collect())
    assert actual == [[file_id] for file_id, _ in rows for _ in UPLOAD_LAYOUTS]
    num_output_files = len(loaded_df.inputFiles())
    assert (
        num_output_files == len(actual)
        if own_cost
        else num_output_files <= len(actual) / 4
    )


def values_by_type(fields, dtypes):
    typed_fields = list(zip(fields, dtypes))
    doubles = [
        float(text or "nan") for text, dtype in typed_fields if dtype == "double"
    ]
    return (
        [
            int(text) if text else None
            for text, dtype in typed_fields
            if dtype.endswith("int")
        ],
        [value if math.isfinite(value) else None for value in doubles],
        [text or None for text, dtype in typed_fields if dtype == "string"],
    )


def test_folder_job_accounts_for_every_record(spark, supplied_tables, tmp_path):
    cast_exprs = [
        f"{strict_cast(f'fields[{field_no}]', dtype)} AS {name}"
        for field_no, (name, dtype) in enumerate(CUSTOMER_TYPES.items(), 1)
    ]
    typed_records_sql = f"""
        SELECT file_id, line_no - 1 AS record_no, len(fields) AS width, {", ".join(cast_exprs)}
        FROM ({upload_lines("campaign_files")}) WHERE line_no > 1 ORDER BY file_id, record_no
    """
    records = run_sql(supplied_tables, typed_records_sql).to_pandas()
    keys = [
        f"1234:{file_id}:{record_no}"
        for file_id, record_no in zip(records.file_id, records.record_no)
    ]
    buckets = [int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 100 for key in keys]
    records["outcome"] = ["train" if bucket < 80 else "test" for bucket in buckets]
    is_complete = records[NUMERIC_FEATURES + CATEGORIES].notna().all(axis=1)
    records.loc[~(is_complete & records.response.isin([0, 1])), "outcome"] = "unusable"
    records.loc[records.width != len(CUSTOMER_TYPES), "outcome"] = "rejected"

    actual = campaign_folder_job(spark, supplied_tables, str(tmp_path)).toPandas()
    actual = actual.sort_values(["file_id", "record_no"], ignore_index=True)
    key_and_outcome = ["file_id", "record_no", "outcome"]
    assert (
        actual[key_and_outcome].values.tolist()
        == records[key_and_outcome].values.tolist()
    )
    assert list(actual.probability.notna()) == list(actual.outcome == "test")
    rejected = rejected_records(
        read_stored_table(spark, f"{tmp_path}/customers")
    ).collect()
    assert len(rejected) == (actual.outcome == "rejected").sum() > 0
    assert all(row.file_path.endswith(f"/{row.file_id}.csv") for row in rejected)

    valid = records[records.outcome.isin(["train", "test"])]
    features = valid[NUMERIC_FEATURES].astype(float)
    for name in CATEGORIES:
        counts = valid[name].value_counts()
        features[name] = valid[name].map(
            sorted(counts.index, key=lambda v: (-counts[v], v)).index
        )
    features = features / features.std()
    is_train = valid.outcome == "train"
    fitted_params = brute_force.fit_logistic(
        features[is_train], valid.response[is_train]
    )
    expected = brute_force.probabilities(features[~is_train], *fitted_params)
    assert actual.probability.dropna().to_numpy() == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize(
    ("kind", "outcomes"), [("hollow", ["unusable"]), ("empty", [])]
)
def test_folder_job_without_valid_records(spark, request, kind, outcomes):
    actual = campaign_folder_job(
        spark, request.getfixturevalue(f"{kind}_tables")
    ).collect()
    assert [row.outcome for row in actual] == outcomes
