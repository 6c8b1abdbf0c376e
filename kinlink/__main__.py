"""Run the identity job from the command line (for example with spark-submit).

    spark-submit -m kinlink --source /data/landing --target /data/warehouse \\
        --job-id 7 --job-run-id 4101

``--source`` holds ``accounts``, ``locations``, ``contacts`` and
``email_exclusions`` as ``<name>.parquet``; ``--target`` receives the staging
tables, the customer master and the match details.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from kinlink.plans import publish as pb
from kinlink.session import build_session
from kinlink.sources.tables import SourceTables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kinlink", description="Resolve customer identities and publish them.")
    parser.add_argument("--source", required=True)
    parser.add_argument("--target", required=True)
    parser.add_argument("--job-id", type=int, required=True)
    parser.add_argument("--job-run-id", type=int, required=True)
    parser.add_argument("--run-time", help="UTC run time, ISO format; default now")
    args = parser.parse_args(argv)
    run_ts = (datetime.fromisoformat(args.run_time).replace(tzinfo=timezone.utc) if args.run_time
              else datetime.now(timezone.utc))
    spark = build_session("kinlink-identity-job")
    params = pb.RunParameters(job_id=args.job_id, job_run_id=args.job_run_id, run_ts=run_ts)
    rows = pb.run_identity_job(SourceTables.from_dir(spark, args.source), pb.PublishTargets.under(args.target),
                               params).count()
    print(f"published {rows} customers for {params.record_date}")
    spark.stop()


if __name__ == "__main__":
    main()
