"""Command line of the jobs.

    python -m cohortlens.cli train   DATA_DIR OUTPUT_DIR [--records PATH]
    python -m cohortlens.cli predict DATA_DIR OUTPUT_DIR [--version V | --model PATH] [--records PATH] [--batch-stats]
    python -m cohortlens.cli publish DATA_DIR OUTPUT_DIR
    python -m cohortlens.cli map     DATA_DIR OUTPUT_DIR [--version V] [--training]
    python -m cohortlens.cli stream  DATA_DIR RUN_DIR    [--version V | --model PATH] [--max-files N]

``DATA_DIR`` holds the tables as ``<table>.parquet``.  Submit with
``spark-submit`` on a cluster; the session's settings (master, memory,
shuffle partitions, ``spark.checkpoint.dir``) come from there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlens")
    parser.add_argument("job", choices=["train", "predict", "publish", "map", "stream"])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--version", type=int, default=None)
    parser.add_argument("--model", default=None, help="folder of a model saved by the train job, instead of a published version")
    parser.add_argument("--records", default=None, help="CSV (*.csv) or Parquet files of student records to work on")
    parser.add_argument("--training", action="store_true", help="map the training records instead of the intake")
    parser.add_argument("--batch-stats", action="store_true",
                        help="predict with bounds taken from the batch instead of the stored ones")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch when streaming")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cohortlens-{args.job}").getOrCreate()
    out = args.output_dir.rstrip("/")
    if args.job == "train":
        from cohortlens.plans.train import train_segments
        train_segments(spark, args.data_dir, output_dir=out, source=args.records)
    elif args.job == "publish":
        from cohortlens.plans.train import publish_model_version
        publish_model_version(spark, args.data_dir, published_dir=out)
    elif args.job == "predict":
        from cohortlens.plans import predict
        if args.batch_stats:
            predict.predict_segments_batch_stats(spark, args.data_dir, args.version, output_dir=out)
        elif args.records:
            predict.score_student_records(spark, args.data_dir, args.version, output_dir=out, model_path=args.model, source=args.records)
        else:
            predict.predict_segments(spark, args.data_dir, args.version, output_dir=out, model_path=args.model)
    elif args.job == "map":
        from cohortlens.plans import cluster_map
        placed = cluster_map.map_training_records(spark, args.data_dir) if args.training else cluster_map.cluster_map(
            spark, args.data_dir, args.version)
        placed.write.mode("overwrite").parquet(f"{out}/map")
    else:
        from cohortlens.streaming import intake
        intake.stream_predict_segments(spark, args.data_dir, run_dir=out, version=args.version,
                                       max_files_per_trigger=args.max_files, model_path=args.model)
    spark.stop()


if __name__ == "__main__":
    main()
