"""Run the batch jobs and predefined queries from the command line."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from riskframe.catalog import all_queries
from riskframe.dashboard.views import DEFAULT_ROLE
from riskframe.generation.service import ModelService, load_hosted_service
from riskframe.generation.stand_in import STUB_SERVICE, STUB_MODEL_ID
from riskframe.plans.curate import run_curation
from riskframe.plans.dashboard import run_dashboard
from riskframe.plans.recommend import run_advice_table, run_recommendation
from riskframe.plans.refresh import run_refresh
from riskframe.session import build_session
from riskframe.sources.record_files import FILE_FORMATS

_MODEL_HELP = (
    f"'hosted' (see spark.riskframe.model.*), '{STUB_MODEL_ID}', or MODULE:CALLABLE"
)
_MULTILINE_HELP = (
    "look for CSV files with line breaks in quoted values, and read those whole"
)
_FORMAT_HELP = "'csv' escapes quotes with a backslash, and 'standard-csv' doubles them"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Parse errors exit before Spark starts."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run_curate(options: argparse.Namespace) -> None:
    """Split raw CSV into curated and quarantine directories, and print the counters."""
    run_curation(
        build_session(),
        options.raw,
        options.curated,
        options.quarantine,
        keep_undecided=not options.drop_undecided,
        output_format=options.output_format,
        **_get_read_options(options),
    )


def _run_recommend(options: argparse.Namespace) -> None:
    """Prompt a model with the curated records at the risk extremes; save the response as JSON."""
    spark = build_session()
    service = _resolve_service(spark, options.model)
    run_recommendation(
        spark, options.curated, options.answer, service, **_get_read_options(options)
    )


def _run_dashboard(options: argparse.Namespace) -> None:
    """Build and write the dashboard views from a curated directory."""
    format_options = {
        "output_format": options.output_format,
        **_get_read_options(options),
    }
    run_dashboard(
        build_session(), options.curated, options.output, options.role, **format_options
    )


def _run_advice(options: argparse.Namespace) -> None:
    """Parse stored model responses into a table of section, role and advice."""
    run_advice_table(build_session(), options.answers, options.output, options.layout)


def _run_refresh(options: argparse.Namespace) -> None:
    """Run all four jobs, resuming where an earlier run on the same input stopped."""
    spark = build_session()
    service = _resolve_service(spark, options.model)
    advice_df = run_refresh(
        spark, options.raw, options.output, service, **_get_read_options(options)
    )
    advice_df.orderBy("section", "item_no").show(truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    """Run a predefined query on a data directory, and write its result as Parquet."""
    query = all_queries().get(options.name)
    if query is None:
        raise SystemExit(
            f"No query is named {options.name}; the command 'list' shows them"
        )
    if options.state and "output" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} keeps no state")
    state_kwargs = {"output": options.state} if options.state else {}
    result_df = query(build_session(), options.data, **state_kwargs)
    result_df.write.parquet(
        options.result, mode="overwrite" if options.overwrite else "error"
    )


def _list_queries(_options: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _get_read_options(options: argparse.Namespace) -> dict[str, object]:
    return {"input_format": options.input_format, "multiline": options.multiline}


def _resolve_service(spark: SparkSession, model: str) -> ModelService:
    if model == "hosted":
        return load_hosted_service(spark)
    return (
        STUB_SERVICE
        if model == STUB_MODEL_ID
        else ModelService(pkgutil.resolve_name(model), model)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    def add_format_options(subparser: argparse.ArgumentParser, **defaults: str) -> None:
        subparser.add_argument("--multiline", action="store_true", help=_MULTILINE_HELP)
        for direction, default in defaults.items():
            flag = f"--{direction}-format"
            subparser.add_argument(
                flag, choices=FILE_FORMATS, default=default, help=_FORMAT_HELP
            )

    curate_parser = add_command("curate", _run_curate, "raw", "curated", "quarantine")
    add_format_options(curate_parser, input="csv", output="csv")
    curate_parser.add_argument(
        "--drop-undecided",
        action="store_true",
        help="do not quarantine rows whose only faults are missing or malformed numbers",
    )
    recommend_parser = add_command("recommend", _run_recommend, "curated", "answer")
    recommend_parser.add_argument("--model", required=True, help=_MODEL_HELP)
    add_format_options(recommend_parser, input="csv")
    dashboard_parser = add_command("dashboard", _run_dashboard, "curated", "output")
    add_format_options(dashboard_parser, input="csv", output="parquet")
    dashboard_parser.add_argument(
        "--role", default=DEFAULT_ROLE, help="the role of the factor view"
    )
    advice_parser = add_command("advice", _run_advice, "answers", "output")
    advice_parser.add_argument(
        "--layout", choices=["files", "lines", "table"], default="files"
    )
    refresh_parser = add_command("refresh", _run_refresh, "raw", "output")
    refresh_parser.add_argument("--model", required=True, help=_MODEL_HELP)
    add_format_options(refresh_parser, input="csv")
    query_parser = add_command("query", _run_query, "name", "data", "result")
    query_parser.add_argument(
        "--state", help="the folder of a query's own tables; reuse it to continue"
    )
    query_parser.add_argument(
        "--overwrite", action="store_true", help="replace an existing result"
    )
    add_command("list", _list_queries)
    return parser
