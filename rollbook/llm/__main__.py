"""Command-line interface: ``python -m rollbook.llm QUERY --data-dir FOLDER [options]``."""

import argparse

from rollbook import cli
from rollbook.llm import queries

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        "rollbook.llm", description="Training-data jobs on Spark."
    )
    cli.add_job_subcommands(
        parser.add_subparsers(required=True, metavar="QUERY"),
        cli.discover_jobs([queries]),
    )
    cli.main(parser=parser)
