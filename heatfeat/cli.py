"""Command-line interface: ``python -m heatfeat JOB DATA_DIR [options]``.

Each public function in a ``queries`` module is exposed as a job, with its parameters as arguments.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from heatfeat.evaluation import queries as evaluation
from heatfeat.features import queries as features
from heatfeat.features.templates import SqlExtractor
from heatfeat.ingest import queries as ingest
from heatfeat.models import queries as models
from heatfeat.models.boosting import TreeSettings
from heatfeat.models.tuning import Search
from heatfeat.plans import queries as plans
from heatfeat.quality import queries as quality
from heatfeat.shop import Job
from heatfeat.sources.storage import SharedPath, scratch_scope, write_table
from heatfeat.streaming import queries as streaming

# argparse options by parameter type. Model settings are passed as JSON, extractors as SQL templates.
_OPTIONS = {
    Sequence[int]: {"type": int, "nargs": "*"},
    Sequence[Job]: {"type": SqlExtractor, "nargs": "+", "metavar": "TEMPLATE"},
    TreeSettings: {
        "type": lambda text: TreeSettings(**json.loads(text)),
        "metavar": "JSON",
    },
    Search: {"type": Search.from_json, "metavar": "JSON"},
    Mapping[str, Search]: {
        "type": lambda text: {
            name: Search.of(spec) for name, spec in json.loads(text).items()
        },
        "metavar": "JSON",
    },
}


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(ingest, quality, features, evaluation, models, plans, streaming)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job in a session configured by ``spark-submit`` or the Spark defaults."""
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("heatfeat").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"heatfeat {name}").getOrCreate()
    with scratch_scope():
        result = jobs[name](spark, **options)
        if result is None:
            return
        if output_path is None:
            result.show()
        else:
            write_table(result, SharedPath(spark, output_path))


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="heatfeat")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as a new Parquet table, not a preview",
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            parser.add_argument(
                flag, default=default, **_OPTIONS.get(parameter.annotation, {})
            )
