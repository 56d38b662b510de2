"""Command line: run the daily refresh, land the exports, or show a report.

    python -m starling refresh --root /data/exports --warehouse /data/warehouse
    python -m starling land --root /data/exports --raw-layer /data/raw
    python -m starling report chrome_reviews_by_state --root /data/exports
"""

from __future__ import annotations

import argparse

from starling.plans import exports, reports, warehouse
from starling.session import build_session

REPORTS = {
    "reviews_in_three_states": reports.reviews_in_three_states,
    "apple_reviews_by_os": reports.apple_reviews_by_os,
    "chrome_reviews_by_state": reports.chrome_reviews_by_state,
    "reviews_by_state_2021": reports.reviews_by_state_2021,
    "devices_east": reports.devices_east,
    "devices_west": reports.devices_west,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starling")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild staged and gold tables")
    r.add_argument("--root", required=True)
    r.add_argument("--warehouse", required=True)
    land = sub.add_parser("land", help="copy the review and log exports to the raw layer")
    land.add_argument("--root", required=True)
    land.add_argument("--raw-layer", required=True)
    rep = sub.add_parser("report", help="print one of the review reports")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--root", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        rid = warehouse.refresh(spark, args.root, args.warehouse)
        print(f"refresh {rid} published")
        warehouse.summary(warehouse.current_gold(spark, args.warehouse)).show()
    elif args.command == "land":
        exports.land(spark, args.root, args.raw_layer).show()
    else:
        REPORTS[args.name](spark, args.root).show(1000, truncate=False)


if __name__ == "__main__":
    main()
