"""Command line: run a warehouse job on a folder of input tables.

    python -m theftstar backfill  --inputs DIR --warehouse DIR
    python -m theftstar run       --inputs DIR --warehouse DIR --run-time 2020-06-09T00:00:00+00:00
    python -m theftstar replay    --inputs DIR --warehouse DIR
"""

from __future__ import annotations

import argparse

from theftstar.plans import jobs
from theftstar.session import build_session
from theftstar.sources.inputs import Inputs
from theftstar.sources.warehouse import Warehouse


def main() -> None:
    parser = argparse.ArgumentParser(prog="theftstar")
    parser.add_argument("job", choices=["backfill", "run", "replay"])
    parser.add_argument("--inputs", required=True, help="folder of input Parquet tables")
    parser.add_argument("--warehouse", required=True, help="root folder of the warehouse")
    parser.add_argument("--run-time", default=jobs.DEFAULT_RUN_TIME)
    parser.add_argument("--days-back", type=int, default=5)
    parser.add_argument("--time-delta", type=int, default=5)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints, when the cluster sets none")
    args = parser.parse_args()

    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    inputs = Inputs.from_folder(spark, args.inputs)
    wh = Warehouse(spark, args.warehouse)
    if args.job == "backfill":
        published = jobs.backfill(spark, inputs, wh)
    elif args.job == "run":
        window = jobs.window_of_run(spark, args.run_time, args.days_back, args.time_delta)
        published = jobs.run_scheduled_load(spark, inputs, wh, window)
    else:
        published = jobs.replay_runs(spark, inputs, wh)
    print(f"published {published.count()} facts into {args.warehouse}")
    wh.release()


if __name__ == "__main__":
    main()
