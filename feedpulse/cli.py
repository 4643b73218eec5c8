"""Command line: run one job, or the streaming service.

    spark-submit --py-files feedpulse.zip -m feedpulse run top_words --data /tables \\
        --out /reports/top_words --param start="2026-05-05 00:00:00"
    spark-submit ... -m feedpulse serve --data /tables --work /shared/feedpulse \\
        --kafka-servers broker:9092 --topic feed-events

``run`` writes the job's result as Parquet to ``--out`` (or prints up to 50 rows).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from feedpulse.plans import facts, ingest, reports, streams, tables
from feedpulse.session import use_utc

_MODULES = (ingest, facts, reports, tables, streams)


def jobs() -> dict:
    """Every job of the plans modules: public functions of (spark, data_dir) returning a
    DataFrame, whose other parameters all have defaults."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and [p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not p.empty for p in params[2:])
                    and str(sig.return_annotation) == "DataFrame"):
                found[name] = fn
    return found


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = {"true": True, "false": False}.get(value.lower(), value)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("--data", required=True, help="folder holding the stored tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--param", action="append", default=[], help="job parameter key=value")
    serve = sub.add_parser("serve", help="run the five streaming outputs")
    serve.add_argument("--data", required=True)
    serve.add_argument("--work", required=True, help="shared folder for tables and checkpoints")
    serve.add_argument("--kafka-servers")
    serve.add_argument("--topic")
    args = parser.parse_args(argv)

    spark = use_utc(SparkSession.builder.appName(f"feedpulse-{args.command}").getOrCreate())
    if args.command == "run":
        result = jobs()[args.job](spark, args.data, **_params(args.param))
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
    elif args.kafka_servers:
        streams.run_feed(spark, args.data, args.work, topic_format="kafka",
                         **{"kafka.bootstrap.servers": args.kafka_servers,
                            "subscribe": args.topic})
    else:
        streams.run_feed(spark, args.data, args.work)
