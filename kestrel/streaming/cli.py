"""Run a loan-scoring stream from the command line.

    python -m kestrel.streaming.cli local loan-applications \\
        --bootstrap-servers broker:9092 --models /shared/models --template /shared/feature_template.parquet

``mode`` is ``local`` (a two-thread local session, for trying things out) or ``cluster``
(the session of ``spark-submit``). The topic is read from its earliest offset on the
first start and from the checkpoint afterwards; ``--replace`` starts a new generation.
"""

from __future__ import annotations

import argparse

from kestrel.plans.loan_model import ReturnModelScorer
from kestrel.plans.loans import template_values
from kestrel.session import build_session, work_path
from kestrel.sources.models import load_latest
from kestrel.sources.topics import topic_source
from kestrel.streaming.loan_streams import start_loan_stream


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the stream until it is stopped."""
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("mode", choices=["local", "cluster"])
    parser.add_argument("topic")
    parser.add_argument("--path", choices=["integer", "float"], default="integer")
    parser.add_argument("--bootstrap-servers", required=True)
    parser.add_argument("--models", required=True, help="model registry folder written by the fit job")
    parser.add_argument("--template", required=True, help="Parquet file of the one-row feature template")
    parser.add_argument("--database", default="loan_decisions")
    parser.add_argument("--root", help="folder for tables and checkpoints (default: below spark.checkpoint.dir)")
    parser.add_argument("--trigger", default="2 seconds")
    parser.add_argument("--max-offsets-per-trigger", default="5000000",
                        help="bounds each micro-batch, so a backlog is worked off in steps")
    parser.add_argument("--replace", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session("local[2]" if args.mode == "local" else None, app_name=f"loan-stream-{args.path}")
    model = load_latest(spark, args.models, "loan_return")
    if model is None:
        raise SystemExit(f"no loan_return model registered in {args.models}")
    scorer = ReturnModelScorer(model, template_values(spark.read.parquet(args.template)))
    messages = topic_source(spark, "kafka", {
        "kafka.bootstrap.servers": args.bootstrap_servers, "subscribe": args.topic, "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": args.max_offsets_per_trigger,
    })
    root = args.root or work_path(spark, "streams", args.topic)
    stream = start_loan_stream(spark, messages, args.path, scorer, args.database, root,
                               replace=args.replace, trigger={"processingTime": args.trigger})
    stream.query.awaitTermination()


if __name__ == "__main__":
    main()
