"""Command-line entry point for ``spark-submit``.

    spark-submit --py-files keelson.zip keelson/cli.py merge-dimension --target T --updates U --output O --batch 1
    spark-submit --py-files keelson.zip keelson/cli.py toll-revenue --tables DIR --output O

(``keelson.zip`` is the ``keelson`` package zipped, so executors can import it.)

Every command reads its inputs, writes its outputs to a location that must not exist
yet, and exits non-zero on any error.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="keelson")
    sub = p.add_subparsers(dest="command", required=True)
    m = sub.add_parser("merge-dimension", help="apply one update batch as type 2 history")
    m.add_argument("--target", required=True)
    m.add_argument("--updates", required=True)
    m.add_argument("--output", required=True)
    m.add_argument("--batch", type=int, default=1)
    r = sub.add_parser("replay-batches", help="apply all update batches in order (resumable)")
    r.add_argument("--target", required=True)
    r.add_argument("--updates", required=True)
    r.add_argument("--work", required=True)
    d = sub.add_parser("normalize-documents", help="split order documents into three tables")
    d.add_argument("--documents", required=True)
    d.add_argument("--format", choices=["parquet", "json"], default="parquet", help="json: files of JSON Lines")
    d.add_argument("--output", required=True)
    t = sub.add_parser("toll-revenue", help="price crossings and write daily totals")
    t.add_argument("--tables", required=True, help="folder with toll_crossings and toll_tariff")
    t.add_argument("--output", required=True)
    e = sub.add_parser("ingest-envelopes", help="decode and load Base64 JSON exports")
    e.add_argument("--envelopes", required=True)
    e.add_argument("--output", required=True)
    e.add_argument("--fail-on-reject", action="store_true", help="stop instead of quarantining bad files")
    f = sub.add_parser("load-exports", help="load a folder of Base64 JSON export files, with columns from their headers")
    f.add_argument("--folder", required=True)
    f.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"keelson-{args.command}").getOrCreate()
    if args.command == "merge-dimension":
        from keelson.plans.dimension import merge_dimension

        counts = merge_dimension(spark, args.target, args.updates, args.output, args.batch)
        print(json.dumps(counts))
    elif args.command == "replay-batches":
        from keelson.plans.dimension import replay_batches

        print(replay_batches(spark, args.target, args.updates, args.work))
    elif args.command == "normalize-documents":
        from keelson.plans.documents import normalize_documents
        from keelson.sources.tables import ORDER_DOCS, scan_documents

        docs = spark.read.parquet(args.documents) if args.format == "parquet" else scan_documents(spark, args.documents, ORDER_DOCS)
        for row in normalize_documents(docs, args.output).collect():
            print(f"{row['table_name']}\t{row['n_rows']}")
    elif args.command == "toll-revenue":
        from keelson.operators import pricing
        from keelson.sources.tables import read_table, write_table

        charged = pricing.priced_crossings(
            read_table(spark, args.tables, "toll_crossings"), read_table(spark, args.tables, "toll_tariff")
        )
        write_table(pricing.daily_totals(charged).orderBy("crossing_date").coalesce(1), args.output)
    elif args.command == "ingest-envelopes":
        from keelson.plans.names import ingest_envelopes
        from keelson.sources.tables import NAME_ENVELOPES

        ingest_envelopes(
            spark.read.schema(NAME_ENVELOPES).parquet(args.envelopes),
            args.output,
            on_reject="fail" if args.fail_on_reject else "quarantine",
        )
    elif args.command == "load-exports":
        from keelson.plans.exports import load_export_folder

        load_export_folder(spark, args.folder, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
