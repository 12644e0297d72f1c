"""List the jobs, run one, import delivered files, or run, freeze and apply the whole study."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortrisk.errors import InputError, SettingsError
from cohortrisk.ingest import import_tables
from cohortrisk.jobs.catalog import JOBS
from cohortrisk.jobs.inputs import job_folder
from cohortrisk.scoring import FrozenStudy, ScoreStore
from cohortrisk.session import start_session
from cohortrisk.sources.archive import scan_binary_files
from cohortrisk.sources.outputs import write_table
from cohortrisk.study import STAGES, run_study


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortrisk", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the raw tables")
    run_parser.add_argument(
        "--output", help="folder to store the result in, instead of showing it"
    )

    import_parser = subparsers.add_parser(
        "import", help="turn delivered files into raw tables"
    )
    import_parser.add_argument("settings", help="JSON file that names the inputs")
    import_parser.add_argument(
        "--data", required=True, help="folder to create the raw tables in"
    )

    study_parser = subparsers.add_parser("study", help="run or resume the whole study")
    study_parser.add_argument(
        "settings", help="JSON file that names the inputs and the output folder"
    )
    study_parser.add_argument("--stop-after", choices=STAGES)

    freeze_parser = subparsers.add_parser(
        "freeze", help="store a study for scoring new participants"
    )
    freeze_parser.add_argument(
        "--reports", required=True, help="CSV file or folder of cleaned reports"
    )
    freeze_parser.add_argument(
        "--cohort", required=True, help="CSV file or folder of the cohort"
    )
    freeze_parser.add_argument(
        "--study", required=True, help="folder to store the frozen study in"
    )

    score_parser = subparsers.add_parser(
        "score", help="score delivered survey files with a frozen study"
    )
    score_parser.add_argument("files", help="folder of batches of transport files")
    score_parser.add_argument(
        "--study", required=True, help="folder of the frozen study"
    )
    score_parser.add_argument(
        "--output", required=True, help="folder to keep the scores in"
    )
    return parser


def _run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> None:
    job = JOBS[name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, data_dir, output_dir) if accepts_output_dir else job(spark, data_dir)
    )
    if output_dir:
        print(write_table(result, f"{job_folder(spark, output_dir, name)}/result").path)
    else:
        result.show(truncate=40)


def _score_files(
    spark: SparkSession, files_dir: str, study_dir: str, output_dir: str
) -> None:
    store = ScoreStore(spark, output_dir)
    store.score(FrozenStudy.load(spark, study_dir), scan_binary_files(spark, files_dir))
    store.read().show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark = start_session(args.master)
    try:
        if args.command == "run":
            _run_job(spark, args.job, args.data, args.output)
        elif args.command == "import":
            import_tables(spark, args.settings, args.data)
        elif args.command == "freeze":
            FrozenStudy.from_csv(spark, args.reports, args.cohort).save(args.study)
        elif args.command == "score":
            _score_files(spark, args.files, args.study, args.output)
        else:
            run_study(spark, args.settings, args.stop_after).orderBy("stage_no").show()
    except (InputError, SettingsError) as error:
        print(f"cohortrisk: {error}", file=sys.stderr)
        return 1
    return 0
