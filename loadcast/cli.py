"""Command-line interface: ``python -m loadcast <job> --data-dir <folder> [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from loadcast.jobs import JOBS
from loadcast.session import session_builder
from loadcast.sinks.scratch import scratch_scope
from loadcast.streaming.runner import Pace

_PLAIN_TYPES = {int: int, float: float, str: str, datetime: datetime.fromisoformat}
_OPTION_TYPES = _PLAIN_TYPES | {
    annotation | None: converter for annotation, converter in _PLAIN_TYPES.items()
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "loadcast",
) -> None:
    """Run the selected job. Help text is generated from its docstring and options from its signature."""
    options = vars(_build_parser(jobs, program).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadcast").setLevel(logging.INFO)
    spark = session_builder(f"{program} {job_name}").getOrCreate()
    with scratch_scope():
        result_df = jobs[job_name](spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(25, truncate=40)


def _build_parser(
    jobs: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise its first rows are shown",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "warehouse_dir":
            parser.add_argument(
                flag,
                required=True,
                help="the folder of the tables and models that the jobs maintain",
            )
        elif name == "params":
            parser.add_argument(
                flag, type=json.loads, help="model parameters as a JSON object"
            )
        elif name == "pace":
            parser.add_argument(
                "--interval",
                help="keep running, with a batch every so often, such as '1 hour'",
            )
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.annotation in _OPTION_TYPES and name != "data_dir":
            converter = _OPTION_TYPES[parameter.annotation]
            parser.add_argument(
                flag, type=converter, default=default, help=f"default: {default}"
            )
