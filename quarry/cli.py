"""Command line: run a job over a data folder and write its output.

    python -m quarry.cli <job> <data_dir> <out_path>
    python -m quarry.cli stored_mail <messages> <out_path> [--sender ADDRESS] [--month YYYY-MM]
    python -m quarry.cli find_mail <mail> <out_path> --words "WORD ..." [--sender ADDRESS] [--month YYYY-MM]

Jobs with a file format of their own (reports, delimited text) use it; every other job is
written as Parquet. Ingest jobs (``incident_intake``, ``ratings_load``, ``mail_ingest``)
write their table and their rejects under ``out_path``. ``stored_mail`` looks messages up in the
table that ``mail_ingest`` wrote, ``find_mail`` finds those with all the words given in the folder that
``mail_search_index`` wrote.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.plans import incident_intake, mail, mail_search, outputs, ratings
from quarry.session import build_session
from quarry.sources.sinks import write_table

INGESTS = {
    "incident_intake": incident_intake.run_intake,
    "ratings_load": ratings.run_ratings_load,
    "mail_ingest": mail.run_ingest,
    "mail_search_index": mail_search.run_mail_index,
}

MODULES = ["incidents", "incident_intake", "incident_stats", "near_repeats", "forecast", "arrest_clusters",
           "trades", "ratings", "recommendations", "mail", "mail_search", "mail_people", "ngrams", "songs"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"quarry.plans.{module}")
        for candidate in (f"{name}_job", name):
            fn = getattr(mod, candidate, None)
            if callable(fn):
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out_path")
    parser.add_argument("--words", help="find_mail: words that a message must hold")
    parser.add_argument("--sender", help="only messages from this address")
    parser.add_argument("--month", help="only messages of this month")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "stored_mail":
        write_table(mail.stored_messages(spark, args.data_dir, args.sender, args.month), args.out_path)
    elif args.job == "find_mail":
        found = mail_search.find_messages(spark, args.data_dir, args.words or "", args.sender, args.month)
        write_table(found, args.out_path)
    elif args.job in INGESTS:
        INGESTS[args.job](spark, args.data_dir, args.out_path)
    elif args.job in outputs.WRITERS:
        outputs.WRITERS[args.job](spark, args.data_dir, args.out_path)
    else:
        write_table(find_job(args.job)(spark, args.data_dir), args.out_path)


if __name__ == "__main__":
    main()
