"""Command line: `python -m feirascope.llm JOB DATA_DIR OUTPUT_DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from feirascope.llm import jobs
from feirascope.session import build_session
from feirascope.sources.outputs import Outputs

JOBS = {
    job.__name__: job
    for job in (
        jobs.language_model_scores,
        jobs.quality_rule_verdicts,
        jobs.resampled_documents,
        jobs.byte_bpe_round_trip,
        jobs.document_token_counts,
        jobs.simhash_classes,
        jobs.embedding_classes,
        jobs.file_licenses,
        jobs.packed_pieces,
        jobs.stored_token_ids,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="feirascope.llm",
        description="Run one job on a text corpus.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:23} {inspect.getdoc(job)}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="the folder with the corpus tables")
    parser.add_argument(
        "output_dir",
        help="the folder to publish in; the result goes to results/JOB there",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = JOBS[args.job]
    job_kwargs = (
        {"output_dir": args.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, args.data_dir, **job_kwargs)
    Outputs(spark, args.output_dir).table(f"results/{args.job}", result).show()


if __name__ == "__main__":
    main()
