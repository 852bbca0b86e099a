"""Command-line interface: apply one operator to a Parquet table and write its full output."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from salesloom.llm import (
    byte_bpe,
    packing,
    personal_data,
    quality,
    repeats,
    secret_scan,
    simhash,
    token_counts,
    warc,
)
from salesloom.llm.neighbours import Search, find_nearest_neighbours
from salesloom.llm.vector_index import build_index
from salesloom.runtime.session import build_session


def search(embeddings: DataFrame, queries: str, k: int = Search.k) -> DataFrame:
    """Find the `k` nearest embeddings for each row of the Parquet table at `queries`."""
    queries_df = embeddings.sparkSession.read.parquet(queries)
    return find_nearest_neighbours(
        build_index(embeddings), queries_df, Search(k=k)
    ).rows


OPERATORS: Sequence[Callable[..., DataFrame | None]] = (
    warc.write_archives,
    warc.read_archives,
    quality.keep_good,
    simhash.drop_near_duplicates,
    repeats.remove_repeats,
    personal_data.sanitise,
    secret_scan.find_secrets,
    secret_scan.redact_secrets,
    byte_bpe.encode,
    byte_bpe.decode,
    token_counts.prefix_token_counts,
    packing.pack,
    packing.assemble,
    search,
)
_OPTION_TYPES = {"int": int, "str": str}


def _build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per operator, exposing its `int` and `str` parameters as options."""
    parser = argparse.ArgumentParser(prog="salesloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for operator in OPERATORS:
        docstring = inspect.getdoc(operator)
        summary = docstring.splitlines()[0]
        command = subparsers.add_parser(
            operator.__name__, help=summary, description=docstring
        )
        command.set_defaults(operator=operator)
        command.add_argument(
            "source", help="the input table, or the folder of archives to read"
        )
        command.add_argument("target", help="a new folder for the output")
        for name, parameter in inspect.signature(operator).parameters.items():
            if parameter.annotation in _OPTION_TYPES and name != "folder":
                command.add_argument(
                    "--" + name.replace("_", "-"),
                    type=_OPTION_TYPES[parameter.annotation],
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator, exiting with a non-zero status on any failure."""
    options = vars(_build_parser().parse_args(argv))
    operator, source, target = (
        options.pop(name) for name in ("operator", "source", "target")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesloom").setLevel(logging.INFO)

    spark = build_session()
    if operator is warc.write_archives:
        operator(spark.read.parquet(source), target, **options)
    elif operator is warc.read_archives:
        operator(spark, source, **options).write.parquet(target)
    else:
        operator(spark.read.parquet(source), **options).write.parquet(target)
