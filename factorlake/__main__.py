"""Command line: ``python -m factorlake <command> --tables DIR --store DIR``.

Commands:
  refresh        rebuild statements, multiples and upside into the store
  cross-section  print one day's multiples, median band and upside (default: latest day)
  company        print one company's daily history from the store
"""

from __future__ import annotations

import argparse
import json

from factorlake.plans import refresh, upside
from factorlake.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="factorlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["refresh", "cross-section", "company"])
    parser.add_argument("--tables", help="folder of the input Parquet tables (refresh)")
    parser.add_argument("--store", required=True, help="folder of the stored results")
    parser.add_argument("--run-date", help="snapshot date of a refresh (default: today)")
    parser.add_argument("--resume", action="store_true", help="skip the stages that finished before on the same input (refresh)")
    parser.add_argument("--date", help="day of the cross-section (default: latest)")
    parser.add_argument("--cmp-cd", default="00000Q", help="company code for the history")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    spark = get_session(app=f"factorlake-{args.command}", master=args.master)
    if args.command == "refresh":
        if not args.tables:
            parser.error("refresh needs --tables")
        run = refresh.resume if args.resume else refresh.refresh
        print(json.dumps(run(spark, args.tables, args.store, run_date=args.run_date)))
    elif args.command == "cross-section":
        upside.cross_section(spark, args.store, args.date).orderBy("cmp_cd", "item_cd").show(args.rows)
    else:
        upside.company_history(spark, args.store, args.cmp_cd).show(args.rows)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
