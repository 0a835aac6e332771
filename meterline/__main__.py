"""Command line for the refinery's jobs (run with python -m meterline, or from a spark-submit launcher script).

    python -m meterline refresh        --landing L --manifest M --root R
    python -m meterline refresh-new    --landing L --manifest M --root R
    python -m meterline ingest-pending --landing L --manifest M --root R
    python -m meterline ingest-dir     --source S --root R [--batch-id N]
    python -m meterline stream         --landing L --root R [--dead-letters]
    python -m meterline merge-stream   --landing L --root R
    python -m meterline replay         --root R
    python -m meterline compact        --table T --to D [--target-mb 128] [--no-sort]
    python -m meterline expire         --table T --to D [--retention-hours 168]

``--manifest`` is a Parquet table with one row per landed file (file_path,
channel, ingest_batch, landed_at). Paths may be any filesystem Spark reads.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from meterline.operators import versioned
from meterline.plans import bronze, pipeline, replay
from meterline.plans.layout import Layout
from meterline.schema import RETENTION_HOURS
from meterline.session import prepare
from meterline.streaming import ingest as streaming
from meterline.streaming import merge


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    for name in ("refresh", "refresh-new", "ingest-pending"):
        job = jobs.add_parser(name)
        job.add_argument("--landing", required=True, help="root the manifest's file paths are relative to")
        job.add_argument("--manifest", required=True, help="Parquet table of landed files")
        job.add_argument("--root", required=True, help="root folder of the pipeline's tables")
    folder = jobs.add_parser("ingest-dir")
    folder.add_argument("--source", required=True, help="folder of JSON-lines files, ingested as one batch")
    folder.add_argument("--root", required=True)
    folder.add_argument("--batch-id", type=int, default=None, help="replace this batch (default: a new batch)")
    stream = jobs.add_parser("stream")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--root", required=True)
    stream.add_argument("--dead-letters", action="store_true", help="also keep corrupt lines")
    merged = jobs.add_parser("merge-stream")
    merged.add_argument("--landing", required=True)
    merged.add_argument("--root", required=True)
    jobs.add_parser("replay").add_argument("--root", required=True)
    compact = jobs.add_parser("compact")
    compact.add_argument("--table", required=True)
    compact.add_argument("--to", required=True)
    compact.add_argument("--target-mb", type=int, default=128)
    compact.add_argument("--no-sort", action="store_true", help="merge files without re-sorting (no shuffle)")
    expire = jobs.add_parser("expire")
    expire.add_argument("--table", required=True)
    expire.add_argument("--to", required=True)
    expire.add_argument("--retention-hours", type=int, default=RETENTION_HOURS)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = prepare(SparkSession.builder.appName(f"meterline-{args.job}").getOrCreate())
    if args.job in ("refresh", "refresh-new", "ingest-pending"):
        layout = Layout(args.root)
        manifest = spark.read.parquet(args.manifest)
        if args.job != "ingest-pending":
            refresh = pipeline.run if args.job == "refresh" else pipeline.run_new
            run = refresh(spark, args.landing, manifest, layout)
            if run is None:
                print("nothing pending")
                return
            run.quality.show(truncate=False)
            run.summary.show(truncate=False)
        else:
            done = bronze.ingest_new(spark, args.landing, manifest, layout)
            print("nothing pending" if done is None else f"ingested {done.bronze_rows} rows, {done.dead_letters} dead letters")
    elif args.job == "ingest-dir":
        done = bronze.ingest_directory(spark, args.source, Layout(args.root), batch_id=args.batch_id)
        print(f"ingested {done.bronze_rows} rows, {done.dead_letters} dead letters")
    elif args.job == "stream":
        layout = Layout(args.root)
        dead = (layout.stream_dead_letters, layout.stream_dead_letter_checkpoint) if args.dead_letters else None
        streaming.ingest_stream(spark, args.landing, layout.stream_bronze, layout.stream_checkpoint, dead_letters=dead)
    elif args.job == "merge-stream":
        merge.merge_stream(spark, args.landing, Layout(args.root))
    elif args.job == "replay":
        print(f"recovered {replay.replay_dead_letters(spark, Layout(args.root)).count()} rows")
    elif args.job == "compact":
        versioned.compact(spark, args.table, args.to, args.target_mb * 1024 * 1024, sort=not args.no_sort)
    elif args.job == "expire":
        table = spark.read.parquet(args.table)
        horizon = versioned.retention_horizon(table, retention_hours=args.retention_hours)
        versioned.expire(table, horizon).write.parquet(args.to)


if __name__ == "__main__":
    main()
