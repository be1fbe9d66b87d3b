"""Command-line interface to list and run jobs, import input tables, and find similar recipes by title."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.recommenders import LIST_LENGTH, VECTOR_SPACE
from tastemill.operators.title_index import METHODS, TitleIndex
from tastemill.plans.registry import JOBS
from tastemill.session import build_session
from tastemill.sources import imports
from tastemill.sources.csv_files import export_csv
from tastemill.sources.csv_tables import ImportedCsv, read_csv
from tastemill.sources.storage import overwrite_table
from tastemill.sources.tables import SCHEMAS, literal_table, read_table
from tastemill.streaming.neighbours import similar_to

# Help text for job-specific options.
_SETTING_HELP = {
    "top_n": "length of recommendation lists (default 10)",
    "threshold_ratings": "number of ratings from which a recipe's mean counts as reliable (default 5)",
    "bins": "number of histogram bins (default 30)",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemill", description="Recipe analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    spark_options = argparse.ArgumentParser(add_help=False)
    spark_options.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    data_options = argparse.ArgumentParser(add_help=False, parents=[spark_options])
    data_options.add_argument(
        "--data", required=True, help="folder of the input tables"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[data_options], help="run a job and show its first rows"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--output", help="folder for the job's tables and its result"
    )
    run_parser.add_argument(
        "--csv", help="folder to which the result is exported as CSV"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="number of rows to print"
    )
    for name, help_text in _SETTING_HELP.items():
        run_parser.add_argument(f"--{name.replace('_', '-')}", type=int, help=help_text)

    import_parser = subparsers.add_parser(
        "import", parents=[data_options], help="make an input table from files"
    )
    import_parser.add_argument("table", choices=SCHEMAS)
    import_parser.add_argument(
        "source", help="CSV or HTML file or folder; for stop_words also 'english'"
    )

    csv_parser = subparsers.add_parser(
        "import-csv",
        parents=[spark_options],
        help="store any CSV file as a typed table",
    )
    csv_parser.add_argument("source", help="CSV file of any size, with a header")
    csv_parser.add_argument(
        "--output",
        required=True,
        help="folder for the table, its columns and the rejected records",
    )

    index_parser = subparsers.add_parser(
        "index",
        parents=[data_options],
        help="store what the recommenders need to answer titles",
    )
    index_parser.add_argument("--index", required=True, help="folder for the index")

    ask_parser = subparsers.add_parser(
        "ask",
        parents=[spark_options],
        help="show recipes like the given titles, from a stored index",
    )
    ask_parser.add_argument("titles", nargs="+")
    ask_parser.add_argument("--index", required=True, help="folder of the index")
    ask_parser.add_argument("--method", choices=METHODS, default=VECTOR_SPACE)
    ask_parser.add_argument(
        "--top-n", type=int, default=LIST_LENGTH, help=_SETTING_HELP["top_n"]
    )

    similar_parser = subparsers.add_parser(
        "similar",
        parents=[spark_options],
        help="look a title up in the kept neighbour table",
    )
    similar_parser.add_argument("title")
    similar_parser.add_argument(
        "--table", required=True, help="output folder of the job neighbour_table_upkeep"
    )
    return parser


def _load_source_table(
    spark: SparkSession, table_name: str, source: str, data_dir: str
) -> DataFrame:
    match table_name, source:
        case "recipe_files", _:
            return imports.read_recipe_files(spark, source)
        case "recipes", _:
            return imports.import_recipes(spark, source, f"{data_dir}/imports")
        case "recipe_pages" | "pages", _:
            return imports.read_saved_pages(spark, source)
        case "stop_words", "english":
            words = StopWordsRemover.loadDefaultStopWords(source)
            return literal_table(
                spark, SCHEMAS[table_name], [(word,) for word in words]
            )
        case _:
            return read_csv(spark, source, SCHEMAS[table_name])


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(arguments, name)
        for name in _SETTING_HELP
        if getattr(arguments, name) is not None
    }
    if unknown_options := options.keys() - job_params.keys():
        raise SystemExit(
            f"{arguments.job} has no setting {', '.join(sorted(unknown_options))}"
        )
    if "output_dir" in job_params:
        options["output_dir"] = arguments.output
    result_df = job(spark, arguments.data, **options)
    if arguments.output:
        result_df = overwrite_table(
            result_df, arguments.output, f"results/{arguments.job}"
        )
    if arguments.csv:
        export_csv(result_df, arguments.csv)
    n_sort_columns = (
        result_df.columns.index("rank") + 1 if "rank" in result_df.columns else 1
    )
    result_df.orderBy(result_df.columns[:n_sort_columns]).show(
        arguments.show, truncate=40
    )


def _import_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source_df = _load_source_table(
        spark, arguments.table, arguments.source, arguments.data
    )
    source_df.write.parquet(f"{arguments.data}/{arguments.table}.parquet")


def _import_csv_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    ImportedCsv.of(spark, arguments.source).save(spark, arguments.output)
    imported = ImportedCsv.load(spark, arguments.output)
    print(
        f"{imported.records.count()} records stored, {imported.quarantine.count()} rejected"
    )
    for _, name, data_type in sorted(imported.columns.collect()):
        print(f"{data_type:8} {name}")


def _index_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    recipes_df, stop_words_df = (
        read_table(spark, arguments.data, name) for name in ("recipes", "stop_words")
    )
    TitleIndex.build(recipes_df, stop_words_df, arguments.index)


def _ask_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    titles_df = literal_table(
        spark, "query_title string", [(title,) for title in arguments.titles]
    )
    recommendations_df = TitleIndex.load(spark, arguments.index).answer(
        titles_df, arguments.method, arguments.top_n
    )
    for row in recommendations_df.orderBy("query_title", "rank").collect():
        if row.rank <= 1:
            print(
                f"{row.query_title}:" if row.rank else f"{row.query_title}: not found"
            )
        if row.rank:
            print(f"{row.rank:4}  {row.score:7.4f}  {row.title} (id {row.id})")


def _similar_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    rows = similar_to(spark, arguments.table, arguments.title).orderBy("rank").collect()
    print(f"{rows[0].title}:" if rows else f"{arguments.title}: not found")
    for row in rows:
        print(
            f"{row.rank:4}  {row.similarity:7.4f}  {row.neighbour_title} (id {row.neighbour_id})"
        )


_COMMANDS = {
    "run": _run_command,
    "import": _import_command,
    "import-csv": _import_csv_command,
    "index": _index_command,
    "ask": _ask_command,
    "similar": _similar_command,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    else:
        _COMMANDS[arguments.command](build_session(arguments.local_cores), arguments)
