"""Command line: ``python -m eventide <job> <data_dir> <out_dir>`` or ``python -m eventide --list``.

A stream job (names ending in ``_stream``) watches ``data_dir`` for Parquet files and runs until stopped.
"""

from __future__ import annotations

import argparse

from eventide.jobs import JOBS, run
from eventide.session import build_session
from eventide.streaming.late import LateRows
from eventide.streaming.live import STREAMS, start_stream


def main() -> None:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", nargs="?", help="folder for results and quarantines")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--mode", default="errorifexists", help="write mode for existing outputs")
    parser.add_argument("--lateness", default=None, help='how late a stream\'s rows may come, e.g. "10 seconds"')
    parser.add_argument("--latest", type=int, default=None,
                        help="epoch second from which on a stream's times are taken for a wrong clock; default: its own clock")
    parser.add_argument("--servers", default=None, help="read the topic named by data_dir from these Kafka servers")
    parser.add_argument("--once", action="store_true", help="stop a stream job when it has read all there is")
    args = parser.parse_args()
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        for name, job in sorted(STREAMS.items()):
            print(f"{name:34s} {job.about}")
        return
    spark = build_session(args.master)
    if args.job in STREAMS:
        late = LateRows()
        spark.streams.addListener(late)
        queries = start_stream(spark, args.job, args.data_dir, args.out_dir, args.lateness, args.once,
                               latest=args.latest, servers=args.servers)
        for query in queries:
            query.awaitTermination()
        print(f"{args.job}: {late.dropped(queries[0])} rows dropped as late")
        return
    run(spark, args.job, args.data_dir, args.out_dir, args.mode)


if __name__ == "__main__":
    main()
