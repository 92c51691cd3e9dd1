"""Command-line interface. Each command runs one job, manually or from a scheduler; see ``shelfcast --help``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.features import FEATURES
from shelfcast.plans import end_to_end, follow_ups
from shelfcast.plans.exploration import explore_extract
from shelfcast.plans.flat_extracts import TIME_COLUMNS, profile_extract
from shelfcast.plans.imports import IMPORTED_TABLES, import_folder
from shelfcast.queries.catalogue import QUERIES
from shelfcast.session import build_session
from shelfcast.settings import (
    SplitCutoffs,
    ExperimentSettings,
    RefitSettings,
    SettingsError,
    TreeSettings,
)

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (FileNotFoundError, SettingsError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _run(options: Namespace) -> int:
    """Bring the warehouse up to date, rebuild its tables and select a model per category."""
    settings = ExperimentSettings(
        cuts=SplitCutoffs(options.train_end, options.val_end),
        refit=RefitSettings(log_scale=options.log_scale),
        categories=tuple(options.category) or None,
    )
    result = end_to_end.run(
        _create_session(options),
        options.mode,
        options.input,
        options.output,
        settings,
        force_reload=options.force_reload,
        drops_since=options.since,
        last_month=options.last_month,
        single_line=options.single_line,
    )
    result.show(vertical=True)
    return 0 if result.first().status == end_to_end.OK else 1


def _run_forecast(options: Namespace) -> None:
    """Forecast the first unobserved month with the models of the last run."""
    _show(
        follow_ups.forecast(
            _create_session(options), options.output, options.last_month
        )
    )


def _run_impact(options: Namespace) -> None:
    """Price the overstock and stockouts of last-value forecasting."""
    _show(follow_ups.publish_inventory_impact(_create_session(options), options.output))


def _run_tree_evaluation(options: Namespace) -> None:
    """Evaluate the boosted-tree model month by month, then select its features."""
    settings = TreeSettings(
        n_trees=options.n_trees,
        train_end=options.train_end,
        test_start=options.test_start,
        test_end=options.test_end,
    )
    features = options.feature or FEATURES
    for result in follow_ups.run_tree_experiments(
        _create_session(options), options.output, settings, features, options.last_month
    ):
        _show(result)


def _run_tree_forecast(options: Namespace) -> None:
    """Forecast the first unobserved month with a boosted-tree model of all months."""
    settings = TreeSettings(n_trees=options.n_trees)
    _show(
        follow_ups.run_tree_forecast(
            _create_session(options), options.output, settings, options.last_month
        )
    )


def _run_watch(options: Namespace) -> None:
    """Add newly arrived files to the running demand and to the profile of unreadable values."""
    for result in follow_ups.monitor_drops(
        _create_session(options), options.input, options.output
    ):
        _show(result)


def _run_explore(options: Namespace) -> None:
    """Clean and describe a flat CSV extract of the master join."""
    _show(
        explore_extract(
            _create_session(options), options.input, f"{options.output}/exploration"
        )
    )


def _run_profile(options: Namespace) -> None:
    """Clean and describe a flat CSV extract with any columns."""
    report_dir = f"{options.output}/extract_profile"
    time_columns = options.time_column or TIME_COLUMNS
    _show(
        profile_extract(
            _create_session(options), options.input, report_dir, time_columns
        )
    )


def _run_import(options: Namespace) -> None:
    """Import another tool's CSV files into typed tables, and account for every value."""
    tables = {name: IMPORTED_TABLES[name] for name in options.table or IMPORTED_TABLES}
    _show(
        import_folder(
            _create_session(options),
            options.input,
            f"{options.output}/imported",
            tables,
            options.single_line,
        )
    )


def _run_query(options: Namespace) -> None:
    """Run one query on a folder of Parquet tables."""
    result = QUERIES[options.name](_create_session(options), options.input)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _list_queries(_: Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _create_session(options: Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_last_month(text: str) -> date | str:
    return text if text == end_to_end.BEFORE_NEWEST else date.fromisoformat(text)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfcast", description="Monthly demand analytics for marketplaces."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="overrides any Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], **path_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    def add_month_option(
        subparser: ArgumentParser, option: str, default: date | None, help_text: str
    ) -> None:
        subparser.add_argument(
            option,
            type=date.fromisoformat,
            default=default,
            help=f"{help_text} (default: %(default)s)",
        )

    def add_list_option(
        subparser: ArgumentParser,
        option: str,
        help_text: str,
        choices: Collection[str] | None = None,
    ) -> None:
        help_text += "; may be repeated"
        subparser.add_argument(
            option,
            action="append",
            default=[],
            choices=choices,
            metavar="NAME",
            help=help_text,
        )

    last_month_help = "the last complete month; later ones are left out"
    single_line_help = "a table without line breaks inside its records, whose large files many tasks can then share"
    output_help = "the folder that holds the warehouse and all results"
    run_parser = add_command(
        "run",
        _run,
        input="the nine raw CSV files, or in monthly mode the drop folder",
        output=output_help,
    )
    run_parser.add_argument(
        "--mode", choices=list(end_to_end.RESULT_SCHEMAS), default=end_to_end.INITIAL
    )
    run_parser.add_argument(
        "--force-reload",
        action="store_true",
        help="replace a warehouse that already holds orders",
    )
    add_month_option(run_parser, "--since", date.min, "the first drop to look at")
    add_month_option(
        run_parser, "--train-end", SplitCutoffs.train_end, "the last training month"
    )
    add_month_option(
        run_parser, "--val-end", SplitCutoffs.val_end, "the last validation month"
    )
    run_parser.add_argument(
        "--last-month",
        type=_parse_last_month,
        help=f"{last_month_help}. May be {end_to_end.BEFORE_NEWEST}",
    )
    add_list_option(run_parser, "--category", "model only this category")
    add_list_option(run_parser, "--single-line", single_line_help, IMPORTED_TABLES)
    run_parser.add_argument(
        "--log-scale",
        action="store_true",
        help="fit ARIMA orders to the logarithm of demand",
    )

    add_month_option(
        add_command("forecast", _run_forecast, output=output_help),
        "--last-month",
        None,
        last_month_help,
    )
    add_command("impact", _run_impact, output=output_help)
    trees_parser = add_command("trees", _run_tree_evaluation, output=output_help)
    for subparser in (
        trees_parser,
        add_command("tree-forecast", _run_tree_forecast, output=output_help),
    ):
        subparser.add_argument("--n-trees", type=int, default=TreeSettings.n_trees)
        add_month_option(subparser, "--last-month", None, last_month_help)
    add_list_option(
        trees_parser, "--feature", "evaluate the model with only this feature", FEATURES
    )
    add_month_option(
        trees_parser,
        "--train-end",
        TreeSettings.train_end,
        "the last month that the final model learns from",
    )
    add_month_option(
        trees_parser,
        "--test-start",
        TreeSettings.test_start,
        "the first month to predict",
    )
    add_month_option(
        trees_parser, "--test-end", TreeSettings.test_end, "the last month to predict"
    )
    add_command("watch", _run_watch, input="the drop folder", output=output_help)
    add_command("explore", _run_explore, input="the extract", output=output_help)
    add_list_option(
        add_command("profile", _run_profile, input="the extract", output=output_help),
        "--time-column",
        "a column of times",
    )
    import_parser = add_command(
        "import", _run_import, input="the folder of CSV files", output=output_help
    )
    add_list_option(import_parser, "--table", "import only this table", IMPORTED_TABLES)
    add_list_option(import_parser, "--single-line", single_line_help, IMPORTED_TABLES)

    query_parser = add_command(
        "query", _run_query, input="the folder of Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=list(QUERIES), metavar="NAME", help="see the command 'list'"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    add_command("list", _list_queries)
    return parser
