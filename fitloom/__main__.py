"""Run a job from the command line: `python -m fitloom JOB DATA_DIR OUTPUT_DIR`."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fitloom.plans.catalog import all_jobs
from fitloom.runtime.storage import exists, unique_name
from fitloom.session import build_session
from fitloom.sources.outputs import JobOutput


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run a job from `jobs` (the catalog by default), write its result to the output directory and show a preview."""
    jobs = jobs or all_jobs()
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job_fn).splitlines()[0]}"
        for name, job_fn in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "fitloom",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder of the input tables"
    )
    parser.add_argument(
        "output_dir",
        metavar="OUTPUT_DIR",
        help="folder for the result, reports and models",
    )
    args = parser.parse_args(argv)

    spark = build_session()
    job_fn = jobs[args.job]
    output = JobOutput(spark, args.output_dir)
    job_kwargs = (
        {"output_dir": output.folder}
        if "output_dir" in inspect.signature(job_fn).parameters
        else {}
    )
    result = job_fn(spark, args.data_dir, **job_kwargs)
    # Streaming jobs and resumed training reuse their output directory and must not overwrite earlier results.
    name = unique_name("result") if exists(spark, output.path("result")) else "result"
    output.table(name, result).show()
    print(f"Result written to {output.path(name)}")


if __name__ == "__main__":
    main()
