"""The command line: run a report, job or stream by name, query the tables, load and compact."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.loads.sales import compact_sales
from tallyworks.registry import Query, find_queries, get_query_options
from tallyworks.session import build_session
from tallyworks.sinks.balanced import DEFAULT_ROWS_PER_FILE
from tallyworks.sinks.files import HadoopFileSystem
from tallyworks.sinks.loads import DEFAULT_BATCH_SIZE, DEFAULT_MODE, MODES, Load
from tallyworks.sources.synthetic import generate_sales, generate_transactions
from tallyworks.sources.tables import SCHEMAS, register_views, table_path

GENERATORS = {
    "customer_sales": generate_sales,
    "raw_transactions": generate_transactions,
}

Action = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(
    argv: Sequence[str] | None = None, queries: dict[str, Query] | None = None
) -> None:
    """Run a command, then show, explain or save the resulting DataFrame."""
    chosen = build_parser(queries).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = build_session(get_app_name(chosen), chosen.master, dict(chosen.conf))
    result_df = chosen.action(spark, chosen)
    if chosen.explain:
        result_df.explain(chosen.explain)
    elif chosen.save:
        result_df.write.parquet(chosen.save)
    else:
        result_df.show(chosen.show, truncate=40)


def get_app_name(chosen: argparse.Namespace) -> str:
    """Return the Spark application name, prefixed with the environment if the job has one."""
    name = f"tallyworks {getattr(chosen, 'name', chosen.command)}"
    return f"[{chosen.environment}] {name}" if "environment" in chosen else name


def build_parser(queries: dict[str, Query] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser, exposing each query's optional parameters as CLI options."""
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run", help="Run a report, a job or a stream by name."
    )
    query_subparsers = run_parser.add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, query in (queries or find_queries()).items():
        query_parser = _add_command(
            query_subparsers, name, inspect.getdoc(query), _make_query_action(query)
        )
        query_parser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        for option, default in get_query_options(query).items():
            option_type = str if default is None else type(default)
            flag = "--" + option.replace("_", "-")
            query_parser.add_argument(
                flag, type=option_type, default=default, help="default: %(default)s"
            )

    sql_parser = _add_command(
        subparsers, "sql", "Run a Spark SQL statement over input tables.", _run_sql
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    sql_parser.add_argument(
        "--tables", nargs="+", choices=SCHEMAS, metavar="NAME", help="default: all"
    )

    load_parser = _add_command(
        subparsers, "load", "Copy a Parquet location or a layer.name table.", _run_load
    )
    load_parser.add_argument("source")
    load_parser.add_argument("target")
    load_parser.add_argument(
        "--batch-size", type=int, default=DEFAULT_BATCH_SIZE, help="rows per file"
    )
    load_parser.add_argument("--mode", choices=MODES, default=DEFAULT_MODE)

    compact_parser = _add_command(
        subparsers, "compact", inspect.getdoc(compact_sales), _run_compact
    )
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--max-rows-per-file", type=int, default=DEFAULT_ROWS_PER_FILE
    )

    generate_parser = _add_command(
        subparsers, "generate", "Make a seeded demonstration table.", _run_generate
    )
    generate_parser.add_argument("table", choices=GENERATORS)
    generate_parser.add_argument(
        "size", type=int, help="days of sales, or rows of transactions"
    )
    return parser


def _add_command(
    subparsers, name: str, description: str, action: Action
) -> argparse.ArgumentParser:
    """Add a subcommand with the common options."""
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(action=action)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to preview"
    )
    output_group.add_argument(
        "--save", metavar="PATH", help="store the result at a new Parquet path"
    )
    output_group.add_argument(
        "--explain", choices=("formatted", "extended"), help="print the plan"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _make_query_action(query: Query) -> Action:
    def run_query(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
        options = {
            option: getattr(chosen, option) for option in get_query_options(query)
        }
        return query(spark, chosen.data_dir, **options)

    return run_query


def _run_sql(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    fs = HadoopFileSystem(spark, chosen.data_dir)
    existing_tables = [
        name for name in SCHEMAS if fs.exists(table_path(chosen.data_dir, name))
    ]
    register_views(spark, chosen.data_dir, chosen.tables or existing_tables)
    return spark.sql(chosen.statement)


def _run_load(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    return Load(chosen.source, chosen.target, chosen.batch_size, chosen.mode).run(spark)


def _run_compact(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    return compact_sales(spark, chosen.table, chosen.max_rows_per_file)


def _run_generate(spark: SparkSession, chosen: argparse.Namespace) -> DataFrame:
    return GENERATORS[chosen.table](spark, chosen.size)
