"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import importlib
import inspect
import json
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

import tagloom.plans
import tagloom.queries.catalog
import tagloom.streaming
from tagloom.plans.audiences import Tag
from tagloom.plans.job import JOBS
from tagloom.plans.reports import REPORTS, Report
from tagloom.settings import session
from tagloom.sources.spec import ConstraintViolation, SchemaMismatch

# Help text is shared because a parameter name has the same meaning in every job.
_OPTION_HELP = {
    "log": "the request log",
    "lines": "the collectors' raw JSON lines",
    "library": "the business-area library",
    "updates": "corrections to the library",
    "replies": "the landed replies of the map service",
    "history": "the stored profiles",
    "profiles": "the merged profiles that merge-history or run-night saved",
    "members": "the output of publish-history-segments",
    "link": "which shared ids unite people",
    "rules": "the advertisers' segment definitions",
    "denylist": "the id values that stand for no device",
    "identities": "the output of publish-identities for this log; resolved anew if left out",
    "weights": "the output of publish-tag-weights for this log; computed anew if left out",
    "target": "where to publish the result",
    "factor": "what each day multiplies a weight by",
    "threshold": "the weight below which a tag is dropped",
    "all_tags": "tags that a member must all hold, written like KW=fashion",
    "any_tags": "tags of which a member must hold one",
    "since": "read only the rows from this date on, and keep what is stored for earlier dates",
    "split_date": "the first date that the model must not learn from",
    "files_per_batch": "the most files in one micro-batch",
    "poll_seconds": "keep running and look for new files this often; if left out, stop once the files are done",
}


def _report(name: str) -> Report:
    if name not in REPORTS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(REPORTS)}")
    return REPORTS[name]


_OPTION_PARSERS = {date: date.fromisoformat, Tag: Tag.parse, Report: _report}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    kwargs = {"help": _OPTION_HELP.get(parameter.name)}
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type) is Sequence:
        arg_type, kwargs["nargs"] = typing.get_args(arg_type)[0], "+"
    if typing.get_origin(arg_type) is typing.Literal:
        arg_type, kwargs["choices"] = str, typing.get_args(arg_type)
    kwargs |= (
        {"action": "store_true"}
        if arg_type is bool
        else {"type": _OPTION_PARSERS.get(arg_type, arg_type)}
    )
    kwargs |= (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def all_jobs() -> dict[str, Callable[..., dict]]:
    """Import all job modules and return the registered jobs, keyed by subcommand name."""
    for package in (tagloom.plans, tagloom.streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return {name.replace("_", "-"): JOBS[name] for name in sorted(JOBS)}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its result as one line of JSON. Return exit code 1 if the job rejected its input."""
    parser = argparse.ArgumentParser(prog="tagloom", description=tagloom.__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while the job runs"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    jobs = all_jobs()
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    enable_ui = options.pop("ui")
    spark = session(name, enable_ui)
    try:
        result = jobs[name](spark, **options)
    except (SchemaMismatch, ConstraintViolation) as exc:
        result = {"status": "refused", "reason": str(exc)}
    print(json.dumps(result, default=str))
    return int(result["status"] == "refused")
