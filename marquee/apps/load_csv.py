"""Load movie, tag and rating CSV files into the tables that the other jobs read.

Call it again with further rating files at the end to add them.

Example: python -m marquee.apps.load_csv --movies movies.csv --tags tags.csv --ratings ratings.csv --out DIR
"""

from marquee.apps.common import parser, session
from marquee.plans.csv_load import load_csv_files


def main(argv=None) -> None:
    p = parser(__doc__, tables=False)
    p.add_argument("--movies", required=True, help="catalog file")
    p.add_argument("--tags", required=True, help="tag file")
    p.add_argument("--ratings", required=True, action="append", help="rating file; repeat it for later files, in order")
    p.add_argument("--out", required=True, help="folder for the tables and the unreadable records")
    p.add_argument("--strict", action="store_true", help="fail on a title without a release year")
    args = p.parse_args(argv)
    spark = session(args, "load-csv")
    records = load_csv_files(spark, args.movies, args.tags, dict(enumerate(args.ratings, 1)), args.out, args.strict)
    print(f"loaded {records.count()} records into {args.out}")


if __name__ == "__main__":
    main()
