"""Command-line interface: `python -m scoreloom CONFIG TASK_TYPE`."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from scoreloom.config import TASK_REQUIREMENTS, parse_config
from scoreloom.errors import ScoreloomError
from scoreloom.session import build_session
from scoreloom.tasks import default_run_id, run_task
from scoreloom.windows import resolve_date


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its report as JSON.

    Returns exit code 0 on success, 1 if the job reported an error for any model, and 2 if the job was rejected.
    """
    parser = argparse.ArgumentParser(
        prog="scoreloom", description="Run one model job on Spark."
    )
    parser.add_argument("config", type=Path, help="the JSON configuration file")
    parser.add_argument("task_type", help=f"one of {', '.join(TASK_REQUIREMENTS)}")
    parser.add_argument(
        "--base-date",
        help="last day of the date window, as YYYY-MM-DD; today in UTC by default",
    )
    parser.add_argument(
        "--run-id", help="a name for the run; giving that of an earlier run resumes it"
    )
    parser.add_argument(
        "--replace",
        action="store_true",
        help="batch_prediction: replace the day's predictions",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")

    try:
        config = parse_config(args.config.read_bytes(), args.task_type)
        run_id = default_run_id(args.task_type, resolve_date(args.base_date))
        run_id = args.run_id or run_id
        print(f"starting run {run_id}", file=sys.stderr)
        result = run_task(
            build_session(),
            config,
            args.task_type,
            args.base_date,
            run_id,
            args.replace,
        )
    except (ScoreloomError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    report = {
        "run_id": run_id,
        "counts": result.counts,
        "errors": result.errors,
        "warnings": result.warnings,
    }
    print(json.dumps(report, indent=2))
    return 1 if result.errors else 0
