"""Fantasy-football features, forecasts and squads on Spark. Each query or job is a command."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from dugout.catalog import get_all_queries
from dugout.rules import SEASON, Season
from dugout.session import build_session
from dugout.sources.snapshots import DATABASE_SETTING

_OPTION_HELP = {
    "output_dir": "folder for the tables and checkpoints of this job (default: a new scratch folder)",
    "tokenizer_dir": "folder with the vocabulary files (default: $TOKENIZER_DIR)",
    "formation": "defenders-midfielders-forwards",
    "budget": "what the starters may cost together",
    "places": "how many to list",
    "refresh": "read the feeds again even if this round's stages have finished",
    "resume": "keep this round's features and forecast if they have finished",
    "objective": "the forecast's column to maximise",
    "cost_column": "the forecast's column to pay from the budget",
    "choices": "pairs of the forecast's columns, each as OBJECTIVE:COST",
    "features": "the points model's features, by name or pattern (default: the 30 that are known before a match)",
    "categorical": "columns of which every value in the data becomes a feature",
    "discover_codes": "give columns to all event codes in the data that have no scoring rule",
    "tail_percent": "how often an outcome may lie below its floor, and how often above its ceiling",
    "candidates": "the features to choose among (default: the usual 30 and the club's means of the round before)",
    "extra_codes": "event codes without a scoring rule that get columns too",
    "styles": "styles per position",
    "unsettled": "share of athletes that may be nearer to another style",
    "penalty": "pull towards the mean, in matches",
}


def _parse_round_range(text: str) -> range:
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


def _add_options(subparser: argparse.ArgumentParser, query: Callable) -> None:
    subparser.add_argument("data_dir", help="folder with the input tables")
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder, not the screen",
    )
    subparser.add_argument(
        "--database",
        help="keep this catalog database's tables pointed at the job's snapshots",
    )
    for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "season":
            subparser.add_argument(
                "--round",
                type=int,
                default=SEASON.current_round,
                help="the round about to be played",
            )
            subparser.add_argument(
                "--train-rounds",
                type=_parse_round_range,
                metavar="FIRST-LAST",
                help="rounds that train models",
            )
            subparser.add_argument(
                "--eval-rounds",
                type=_parse_round_range,
                metavar="FIRST-LAST",
                help="rounds that evaluate them",
            )
        elif default is None:
            subparser.add_argument(option, help=_OPTION_HELP[name])
        elif isinstance(default, tuple):
            arg_type = (
                (lambda pair: tuple(pair.split(":"))) if name == "choices" else str
            )
            subparser.add_argument(
                option,
                nargs="*",
                type=arg_type,
                default=default,
                help=_OPTION_HELP[name],
            )
        elif default is False:
            subparser.add_argument(option, action="store_true", help=_OPTION_HELP[name])
        else:
            help_text = f"{_OPTION_HELP[name]} (default: {default})"
            subparser.add_argument(
                option, type=parameter.annotation, default=default, help=help_text
            )


def _add_commands(
    parser: argparse.ArgumentParser, queries: Mapping[str, Callable]
) -> None:
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in queries.items():
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=docstring.partition("\n")[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(query=query)
        _add_options(subparser, query)


def run_command(
    parser: argparse.ArgumentParser,
    queries: Mapping[str, Callable],
    argv: Sequence[str] | None,
) -> None:
    """Run the query named on the command line, exposing its parameters as CLI options."""
    _add_commands(parser, queries)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    database = options.pop("database")
    if "round" in options:
        splits = {
            name: rounds
            for name in ("train_rounds", "eval_rounds")
            if (rounds := options.pop(name))
        }
        options["season"] = replace(Season.going_into(options.pop("round")), **splits)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("dugout").setLevel(logging.INFO)
    result_df = query(
        build_session({DATABASE_SETTING: database} if database else None), **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        argparse.ArgumentParser(prog="dugout", description=__doc__),
        get_all_queries(),
        argv,
    )


if __name__ == "__main__":
    main()
