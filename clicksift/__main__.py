"""Command line: train, score a click file, or score an upload folder.

    python -m clicksift train --clicks train.csv --format csv --store /models --model RF --folds 3
    python -m clicksift score --clicks test.csv --format csv --store /models --model RF --out /pred
    python -m clicksift score-folder --folder /uploads --store /models --out /pred

Paths may be on any file system Spark can reach. The session's
``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import json

from clicksift.config import DEFAULT_MODEL
from clicksift.ml.store import ModelStore
from clicksift.plans.landing_jobs import score_folder_with
from clicksift.plans.scoring import score_each_click, score_file
from clicksift.plans.training import train
from clicksift.session import build_session
from clicksift.sources.clicks import read_scoring_clicks, read_training_clicks
from clicksift.sources.landing_folder import read_landing_folder
from clicksift.sources.predictions import write_predictions_csv


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clicksift", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    t = sub.add_parser("train", help="validate a classifier and store it")
    t.add_argument("--clicks", nargs="+", required=True, help="labelled click files or folders")
    t.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    t.add_argument("--store", required=True, help="model store folder")
    t.add_argument("--model", default=DEFAULT_MODEL)
    t.add_argument("--no-clustering", action="store_true", help="leave out the time segment")
    t.add_argument("--folds", type=int, default=1, help="folds to evaluate, 1-5")
    t.add_argument("--params", default=None, help="JSON object of parameter overrides")
    t.add_argument("--no-save", action="store_true")
    t.add_argument("--overwrite", action="store_true")
    t.add_argument("--report", default=None, help="folder for the validation report (JSON)")
    t.add_argument("--on-invalid", default="error", choices=["error", "drop"])

    s = sub.add_parser("score", help="score a click file with a stored model")
    s.add_argument("--clicks", nargs="+", required=True)
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s.add_argument("--store", required=True)
    s.add_argument("--model", default=DEFAULT_MODEL)
    s.add_argument("--out", required=True, help="predictions CSV folder")
    s.add_argument("--replace", action="store_true", help="replace an existing predictions folder")
    s.add_argument("--per-click", action="store_true", help="one row per click, keeping click_id")
    s.add_argument("--on-invalid", default="error", choices=["error", "drop"])

    f = sub.add_parser("score-folder", help="score each accepted upload, one output per file")
    source = f.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="parquet table of upload lines")
    source.add_argument("--folder", help="folder of uploaded text files")
    f.add_argument("--store", required=True)
    f.add_argument("--model", default=DEFAULT_MODEL)
    f.add_argument("--out", required=True)
    f.add_argument("--quarantine", default=None, help="folder for lines that cannot be scored")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    store = ModelStore(spark, args.store)
    if args.command == "train":
        clicks = read_training_clicks(spark, args.clicks, args.format, args.on_invalid)
        result = train(spark, clicks.frame, store, model_name=args.model, clustering=not args.no_clustering,
                       folds_to_run=args.folds, overrides=json.loads(args.params) if args.params else None,
                       save_model=not args.no_save, overwrite=args.overwrite, report_path=args.report)
        for row in result.report.collect():
            print(json.dumps(row.asDict()))
        print(json.dumps({"action": result.action, "n_dropped": clicks.n_dropped}))
    elif args.command == "score":
        clicks = read_scoring_clicks(spark, args.clicks, args.format, args.on_invalid,
                                     keep_click_id=args.per_click)
        if args.per_click:
            write_predictions_csv(score_each_click(clicks.frame, store.load_model(args.model)), args.out,
                                  replace=args.replace)
        else:
            score_file(clicks.frame, store, args.model, args.out, replace=args.replace)
        print(json.dumps({"n_dropped": clicks.n_dropped}))
    else:
        if args.folder:
            lines = read_landing_folder(spark, args.folder)
        else:
            lines = spark.read.parquet(args.lines).select("file_name", "line_no", "line", "arrived_at")
        score_folder_with([store.load_model(args.model)], lines, args.out, args.quarantine)


if __name__ == "__main__":
    main()
