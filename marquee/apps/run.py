"""Run any named job over a folder of raw tables and write its result as Parquet.

Example: python -m marquee.apps.run best_rated_movies --tables DIR --out OUT

Jobs that start from the catalog, current ratings or tag rows can read the stored
tables that the job build_warehouse wrote instead: --warehouse DIR.
"""

from pyspark.sql import DataFrame

from marquee.apps.common import parser, save, session
from marquee.sources.warehouse import Warehouse
from marquee.plans import analytics, catalog_jobs, discovery, rating_jobs, recommender, sensor_jobs, warehouse

MODULES = (catalog_jobs, rating_jobs, analytics, discovery, recommender, sensor_jobs, warehouse)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    p = parser(__doc__, tables=False)
    p.add_argument("job", help="job name, e.g. best_rated_movies")
    p.add_argument("--out", default=None, help="Parquet folder for the result")
    p.add_argument("--warehouse", default=None, help="folder of stored tables to read instead of --tables")
    args = p.parse_args(argv)
    if bool(args.tables) == bool(args.warehouse):
        p.error("name either --tables or --warehouse")
    spark = session(args, args.job)
    result = find_job(args.job)(spark, args.tables or Warehouse.under(args.warehouse))
    if isinstance(result, DataFrame):
        save(result, args.out)
    else:
        print(result)


if __name__ == "__main__":
    main()
