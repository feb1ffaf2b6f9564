"""Filtering, deduplicating, mixing, packing and archiving text corpora on Spark. Each query is a command."""

import argparse
from collections.abc import Sequence

from dugout.__main__ import run_command
from dugout.catalog import get_module_queries
from dugout.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        argparse.ArgumentParser(prog="dugout.llm", description=__doc__),
        get_module_queries(queries),
        argv,
    )


if __name__ == "__main__":
    main()
