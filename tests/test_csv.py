import csv
import random
import re

from tastemill.plans import catalogue
from tastemill.session import clone_session
from tastemill.sources.csv_files import export_csv
from tastemill.sources.csv_tables import ImportedCsv, read_csv
from tastemill.sources.deliveries import (
    assign_recipe_ids,
    parse_ordered_records,
    write_landing_files,
)
from tastemill.sources.imports import import_recipes
from tastemill.sources.large_csv import read_csv_chunks
from tastemill.sources.storage import load
from tastemill.streaming.deliveries import CategoryRatings
from tests.awkward import BOM, NBSP, timestamp_at
from tests.brute_force import (
    FIELDS,
    NULL_TOKENS,
    NUMBER_PATTERN,
    csv_fields,
    parse_csv_value,
    delivered_recipes,
    split_csv,
)
from tests.support import assert_same_rows, parametrize_jobs, write_tables


def _files(tables):
    return [
        (file["file_id"], *split_csv(file["csv_text"]))
        for file in tables.rows("recipe_files")
    ]


@parametrize_jobs(catalogue.recipe_csv_ingest)
def test_ingest_casts_types_assigns_ids_and_quarantines_malformed_records(
    tables, outcome
):
    assert_same_rows(outcome.rows, delivered_recipes(tables))
    rejected = [
        (file_id, f"{len(record)} fields where the header has {len(header)}")
        for file_id, header, _, records in _files(tables)
        for record in records
    ]
    assert_same_rows(outcome.stored("quarantine").select("file_id", "reason"), rejected)


def test_ingest_is_idempotent_and_isolates_malformed_quoting_per_file(spark, tmp_path):
    # The first file is intentionally malformed.
    files = [
        (1, "a.csv", timestamp_at(0), 'title,cuisine\n"never closed,x,y\n'),
        (2, "b.csv", timestamp_at(0), 'title\n"Pie"\n'),
    ]
    inputs = write_tables(tmp_path / "in", recipe_files=files)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        catalogue.recipe_csv_ingest(spark, inputs.folder, output_dir)
    assert_same_rows(
        load(spark, output_dir, "recipes").select("id", "title"), [(0, "Pie")]
    )
    assert_same_rows(
        load(spark, output_dir, "quarantine").select("file_id", "record"),
        [(1, '"never closed,x,y')],
    )


@parametrize_jobs(catalogue.recipe_file_audit)
def test_audit(tables, outcome):
    expected = []
    for file_id, header, accepted, rejected in _files(tables):
        records = [csv_fields(header, record).items() for record in accepted]
        num_invalid = sum(
            text not in NULL_TOKENS and parse_csv_value(name, text) is None
            for record in records
            for name, text in record
        )
        num_complete = sum(
            all(parse_csv_value(*field) is not None for field in record)
            for record in records
        )
        header_stats = (
            len(header),
            bool({"", "Unnamed: 0"} & set(header)),
            len(set(FIELDS) - set(header)),
        )
        expected.append(
            (
                file_id,
                *header_stats,
                len(accepted + rejected),
                len(rejected),
                num_invalid,
                num_complete,
            )
        )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(catalogue.recipe_csv_infer_schema)
def test_schema_inference(tables, outcome):
    def infer_type(values):
        if all(
            re.fullmatch(" *[+-]?[0-9]+ *", value) and -(2**63) <= int(value) < 2**63
            for value in values
        ):
            return "bigint" if values else "empty"
        return "double" if all(map(NUMBER_PATTERN.fullmatch, values)) else "string"

    expected = []
    for file_id, header, accepted, _ in _files(tables):
        for col_index, name in enumerate(header):
            values = [
                record[col_index]
                for record in accepted
                if record[col_index] not in NULL_TOKENS
            ]
            expected.append(
                (
                    file_id,
                    col_index,
                    name or f"Unnamed: {col_index}",
                    infer_type(values),
                    len(values),
                )
            )
    assert_same_rows(outcome.rows, expected)


def test_export_round_trips_through_spark_and_python_csv_reader(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NA",
        "a",
        "é",
        "🍲",
        "\0",
        BOM,
        NBSP,
        "'",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(3000)
    ] + ["x" * 3_000_000]
    rows = [
        (a, n, rng.random() * 10 ** rng.randint(-20, 20), b)
        for n, (a, b) in enumerate(zip(texts, texts[::-1]))
    ]
    exported_df = export_csv(
        spark.createDataFrame(rows, "a string, n bigint, x double, b string"),
        str(tmp_path),
    )
    assert_same_rows(exported_df, rows, tolerance=0)

    csv.field_size_limit(2**30)
    records = []
    for path in tmp_path.glob("*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += [
                (row["a"], int(row["n"]), float(row["x"]), row["b"])
                for row in csv.DictReader(file)
            ]
    assert_same_rows(records, rows, tolerance=0)


def test_export_skips_empty_input_and_overwrites_previous_export(spark, tmp_path):
    path = tmp_path / "export"
    assert export_csv(spark.range(0), str(path)).count() == 0
    assert not path.exists()
    export_csv(spark.range(5), str(path))
    export_csv(spark.range(2), str(path))
    assert_same_rows(read_csv(spark, f"{path}/current"), [(0,), (1,)])
    assert spark.read.csv(str(path), header=True, recursiveFileLookup=True).count() == 2
    assert list(tmp_path.iterdir()) == [path]


def test_reads_csv_written_by_external_tool(spark, tmp_path):
    path = tmp_path / "recipes.csv"
    path.write_text(
        ',title,rating.avg,rating_val\n0,"Say ""pie"" ",4.5,N/A\n1,NULL,4,12\n',
        encoding="utf-8",
    )
    inferred_df = read_csv(spark, str(path))
    assert inferred_df.dtypes == [
        ("title", "string"),
        ("rating.avg", "double"),
        ("rating_val", "bigint"),
    ]
    assert_same_rows(inferred_df, [('Say "pie" ', 4.5, None), (None, 4.0, 12)])
    assert_same_rows(
        read_csv(spark, str(path), "rating_val double, cuisine string"),
        [(None, None), (12.0, None)],
    )


def test_splits_large_file_on_record_boundaries_regardless_of_quoted_content(
    spark, tmp_path
):
    rng = random.Random(2)
    fragments = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        " ",
        "a",
        "é🍲",
        "\\",
        '\n7,"looks like",a record\n',
        "x\n" * 9,
    ]
    rows = [
        ["t" + "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(2)]
        for _ in range(1500)
    ]
    with (tmp_path / "export.txt").open("w", encoding="utf-8", newline="") as file:
        file.write(BOM + "\n" * 7)
        csv.writer(file).writerows(
            [("", "title", "cuisine"), *((0, *row) for row in rows)]
        )
        file.write('0,9" pan,x\n\n0,last,"no\nbreak"')
    rows += [['9" pan', "x"], ["last", "no\nbreak"]]
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": 5000}
    )
    chunks_df = read_csv_chunks(
        small_split_session, f"{tmp_path}/export.txt", lines_per_run=3
    )
    assert max(len(chunk.csv_text) for chunk in chunks_df.collect()) < 500
    imported_df = assign_recipe_ids(parse_ordered_records(chunks_df)).select(
        "id", "title", "cuisine"
    )
    assert_same_rows(imported_df, [(n, *row) for n, row in enumerate(rows)])


def test_directory_import_parses_files_independently_and_can_be_rerun(spark, tmp_path):
    # The first file is intentionally malformed.
    file_contents = {
        "a.csv": 'title,cuisine\n"never closed,x,y\n',
        "b.csv": "title",
        "c.csv": "",
        "d.csv": "cuisine,title\nNA,Pie",
        "notes.txt": "title\nNo",
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_text(text)
    assert import_recipes(spark, f"{tmp_path}/in/b.csv", f"{tmp_path}/out").count() == 0
    import_recipes(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(
        load(spark, f"{tmp_path}/out", "recipes").select("id", "title", "cuisine"),
        [(0, "Pie", None)],
    )
    assert_same_rows(
        load(spark, f"{tmp_path}/out", "quarantine").select("record"),
        [('"never closed,x,y',)],
    )


def test_import_infers_schema_from_all_accepted_records(spark, tmp_path):
    rows = [("", "n", "N", "flag", "none", "record_no", "a.b `c`")]
    rows += [
        (n, n, n, "TRUE" if n else "false", "NA", f" {n}\n", 2**63 - 1)
        for n in range(5000)
    ]
    rows += [("short", "record"), (5000, "0.1", "x", "", "", "y", -(2**63))]
    with (tmp_path / "any.csv").open("w", newline="") as file:
        csv.writer(file).writerows(rows)
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": 40_000}
    )
    ImportedCsv.of(small_split_session, f"{tmp_path}/any.csv").save(
        spark, f"{tmp_path}/table"
    )
    loaded = ImportedCsv.load(spark, f"{tmp_path}/table")
    expected_types = (
        "bigint",
        "double",
        "string",
        "boolean",
        "empty",
        "string",
        "bigint",
    )
    assert_same_rows(
        loaded.columns,
        list(zip(range(7), ("Unnamed: 0", *rows[0][1:]), expected_types)),
    )
    expected = [
        (n, float(n), str(n), n > 0, None, f" {n}\n", 2**63 - 1, n) for n in range(5000)
    ]
    assert_same_rows(
        loaded.records, [*expected, (5000, 0.1, "x", None, None, "y", -(2**63), 5000)]
    )
    assert_same_rows(
        loaded.quarantine.drop("file"),
        [(5000, "short,record", "2 fields where the header has 7")],
    )


def test_files_without_records_are_imported_as_empty_tables(spark, tmp_path):
    for name, text in ("empty", ""), ("header", "a,b\n"):
        (tmp_path / name).write_text(text)
        imported = ImportedCsv.of(spark, str(tmp_path / name))
        assert (
            imported.cells().isEmpty()
            and imported.columns.filter("inferred_type = 'empty'").count()
            == len(text) / 2
        )


def test_unterminated_quote_does_not_consume_remaining_records(spark, tmp_path):
    # The file is intentionally malformed.
    (tmp_path / "a.csv").write_text('title,cuisine\n"open,x,y\n' + "Pie,Thai\n" * 2000)
    chunks_df = read_csv_chunks(spark, f"{tmp_path}/a.csv", lines_per_run=50)
    assert max(len(chunk.csv_text) for chunk in chunks_df.collect()) < 500
    assert parse_ordered_records(chunks_df).filter("accepted").count() == 2000


def test_stream_splits_large_file_across_partitions(spark, tmp_path):
    job = CategoryRatings(
        clone_session(spark, {"spark.sql.files.maxPartitionBytes": 8000}),
        f"{tmp_path}/out",
    )
    rows = [
        (
            "Pie",
            'leek,\n"kale"\nPie,rice,Soup,Thai,1,1,1',
            "Main",
            "Thai",
            n % 2 + 4,
            5,
            10,
        )
        for n in range(2000)
    ]
    (tmp_path / "in").mkdir()
    with (tmp_path / "in" / "large.csv").open("w", newline="") as file:
        csv.writer(file).writerows([FIELDS, *rows, ["short"]])
    partition_counts, original_apply = [], job.apply
    job.apply = lambda df, batch_id: partition_counts.append(
        df.rdd.getNumPartitions()
    ) or original_apply(df, batch_id)
    job.start(f"{tmp_path}/in").awaitTermination()
    assert_same_rows(
        job.result().select("category", "n", "mean"), [("Main", 2000, 4.5)]
    )
    assert_same_rows(
        job.quarantine.read().select("record_no", "record"), [(2000, "short")]
    )
    assert partition_counts[0] > 10


def test_each_landing_partition_is_written_by_one_task(spark, tmp_path):
    files_df = spark.range(100, numPartitions=4).selectExpr(
        "id AS file_id", "string(id) AS csv_text"
    )
    write_landing_files(files_df, str(tmp_path))
    output_files = list(tmp_path.glob("shelf=*/file_id=*/*"))
    assert sorted(int(path.read_text()) for path in output_files) == list(range(100))
    partition_task_pairs = {
        (path.parent.parent, path.name.split("-")[1]) for path in output_files
    }
    assert len(partition_task_pairs) == len(list(tmp_path.glob("shelf=*")))
