"""The command line: list the jobs, run one, or serve the continuous translation."""

import argparse
import dataclasses
import inspect
import logging
import signal
import threading
import types
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from urllib.error import URLError

from pyspark.sql import SparkSession

from keyrelay.jobs.catalog import all_jobs
from keyrelay.operators.rejects import RejectedRecordError
from keyrelay.session import build_session
from keyrelay.sources.wire_records import REGISTRATION_SUBJECT
from keyrelay.streaming.runner import stop_after_batch
from keyrelay.streaming.service import NotReadyError, ServiceSettings, start_service
from keyrelay.streaming.translator import TranslatorOptions

_LOG = logging.getLogger(__name__)

_RETRY_SECONDS = 5
_BOOLEAN_VALUES = {"true": True, "false": False}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (NotReadyError, RejectedRecordError) as exc:
        raise SystemExit(f"keyrelay: {exc}") from exc


def serve(
    spark: SparkSession,
    settings: ServiceSettings,
    options: TranslatorOptions,
    stop_event: threading.Event,
    wait: bool = False,
) -> None:
    """Run the service until it terminates or ``stop_event`` is set. If ``wait``, retry startup."""
    while True:
        try:
            query = start_service(spark, settings, options)
            break
        except (NotReadyError, URLError) as exc:
            if not wait:
                raise
            _LOG.warning("waiting to start: %s", exc)
            if stop_event.wait(_RETRY_SECONDS):
                return
    while not query.awaitTermination(1):
        if stop_event.is_set():
            stop_after_batch(query)


def parse_keyword_arguments(
    function: Callable, assignments: Sequence[tuple[str, str]]
) -> dict:
    """Parse ``name=text`` and ``name.field=text`` overrides into kwargs of the annotated types."""
    parameters = inspect.signature(function).parameters
    kwargs = {}
    for path, text in assignments:
        name, _, field_path = path.partition(".")
        if name not in parameters or name in ("spark", "tables", "output"):
            raise SystemExit(f"{function.__name__} has no setting {name!r}")
        current = kwargs.get(name, parameters[name].default)
        try:
            kwargs[name] = _apply_override(
                current, parameters[name].annotation, field_path, text
            )
        except (KeyError, ValueError) as exc:
            raise SystemExit(f"cannot set {path} to {text!r}") from exc
    return kwargs


def _apply_override(current: object, target_type: type, path: str, text: str) -> object:
    if isinstance(target_type, types.UnionType):
        if text == "none" and not path:
            return None
        target_type = typing.get_args(target_type)[0]
    if not (path or dataclasses.is_dataclass(target_type)):
        return _parse_value(target_type, text)
    name, _, subpath = path.partition(".")
    field_type = typing.get_type_hints(target_type)[name]
    current = current if isinstance(current, target_type) else target_type()
    value = _apply_override(getattr(current, name), field_type, subpath, text)
    return dataclasses.replace(current, **{name: value})


def _parse_value(target_type: type, text: str) -> object:
    if typing.get_origin(target_type) is tuple:
        return tuple(
            _parse_value(typing.get_args(target_type)[0], part)
            for part in text.split(",")
        )
    if target_type is bool:
        return _BOOLEAN_VALUES[text]
    if target_type is timedelta:
        return timedelta(seconds=float(text))
    if target_type is datetime:
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    return target_type(text)


def _list(arguments: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        parameters = inspect.signature(job).parameters.values()
        settings = ", ".join(p.name for p in parameters if p.kind is p.KEYWORD_ONLY)
        print(f"{name} ({settings})" if settings else name)
        print(f"    {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    kwargs = parse_keyword_arguments(job, arguments.set)
    writes_output = "output" in inspect.signature(job).parameters
    if writes_output:
        kwargs["output"] = arguments.output
    result_df = job(build_session(arguments.job), arguments.tables, **kwargs)
    if arguments.output is None:
        result_df.show()
    elif not writes_output:
        result_df.write.parquet(f"{arguments.output}/{arguments.job}")


def _serve(arguments: argparse.Namespace) -> None:
    settings = ServiceSettings(
        input=arguments.input,
        schemas=arguments.schemas,
        output=arguments.output,
        state=arguments.state,
        create_output=arguments.create_output,
        subject=arguments.subject,
        interval=None if arguments.once else arguments.interval,
        servers=arguments.servers,
        client_settings=dict(arguments.client),
        output_partitions=arguments.output_partitions,
        max_files=arguments.max_files,
        state_store=arguments.state_store,
    )
    options = TranslatorOptions(
        **parse_keyword_arguments(TranslatorOptions, arguments.set)
    )
    spark = build_session("keyrelay")
    stop_event = threading.Event()
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, lambda *_: stop_event.set())
    serve(spark, settings, options, stop_event, arguments.wait)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_opts = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="keyrelay", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs and their settings").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder to write under; without it, show the first rows"
    )
    run_parser.add_argument(
        "--set", **key_value_opts, help="a job setting; durations are in seconds"
    )

    serve_parser = subparsers.add_parser(
        "serve", help="translate framed Avro records continuously"
    )
    serve_parser.set_defaults(command=_serve)
    serve_parser.add_argument(
        "--input", required=True, help="folder or topic of raw records"
    )
    serve_parser.add_argument(
        "--schemas", required=True, help="registry table, or URL of a registry"
    )
    serve_parser.add_argument(
        "--output", required=True, help="folder or topic for the commands"
    )
    serve_parser.add_argument(
        "--state", required=True, help="shared folder to resume from"
    )
    serve_parser.add_argument(
        "--subject", default=REGISTRATION_SUBJECT, help="registry subject"
    )
    serve_parser.add_argument(
        "--create-output", action="store_true", help="create it if it is missing"
    )
    serve_parser.add_argument(
        "--wait", action="store_true", help="wait for the input and the schemas"
    )
    serve_parser.add_argument(
        "--interval", default=ServiceSettings.interval, help="between batches"
    )
    serve_parser.add_argument(
        "--once", action="store_true", help="stop at the end of the input"
    )
    serve_parser.add_argument(
        "--max-files", type=int, help="per batch, if the files are in order"
    )
    serve_parser.add_argument(
        "--state-store", action="store_true", help="use Spark's state store"
    )
    serve_parser.add_argument(
        "--servers", help="Kafka bootstrap servers; input and output are topics"
    )
    serve_parser.add_argument(
        "--client", **key_value_opts, help="a Kafka client setting"
    )
    serve_parser.add_argument(
        "--output-partitions", type=int, default=1, help="of a created topic"
    )
    serve_parser.add_argument(
        "--set",
        **key_value_opts,
        help="for example strict=true or command_format.mask=v",
    )
    return parser
