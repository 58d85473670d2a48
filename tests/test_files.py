import gzip
import os
from layerflow.session import local_path, run_folder
from layerflow.sources.files import describe_columns, read_inferred_csv, read_typed_csv


def test_typed_csv_binds_by_position_and_skips_other_files(spark):
    folder = local_path(run_folder(spark, "typed-csv"))
    os.makedirs(folder)
    # Made-up rows for the test: header names differ from the schema, one value does not fit its type.
    with gzip.open(f"{folder}/green_tripdata_a.csv.gz", "wt") as f:
        f.write("a,b,c\n1,x,2.5\nnot-a-number,y,3\n")
    with gzip.open(f"{folder}/other.csv.gz", "wt") as f:
        f.write("a,b,c\n9,z,9\n")
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL("id int, name string, amount double")
    rows = read_typed_csv(spark, folder, schema, pattern="green_tripdata_*.csv.gz").orderBy("name").collect()
    assert [tuple(r) for r in rows] == [(1, "x", 2.5), (None, "y", 3.0)]


def test_inferred_lookup_types(spark):
    folder = local_path(run_folder(spark, "lookup-csv"))
    os.makedirs(folder)
    with open(f"{folder}/rate_codes.csv", "w") as f:
        f.write("RatecodeID,rate_desc\n1,Standard\n99,\n")
    described = describe_columns(read_inferred_csv(spark, folder), "rate_codes").collect()
    assert [(r.column_name, r.position, r.data_type, r.row_count) for r in described] == [
        ("RatecodeID", 1, "int", 2), ("rate_desc", 2, "string", 2)
    ]


def test_command_line_runs_a_job(spark, small_dir):
    from layerflow.__main__ import main, resolve

    assert resolve("trips.color_counts").__name__ == "color_counts"
    out = run_folder(spark, "cli-out")
    main(["trips.color_counts", small_dir, out])
    assert sorted(r.color for r in spark.read.parquet(out).collect()) == ["green", "yellow"]
