"""Write the most-rated ranking of the catalog as one '(movieid,title)' text file."""

from marquee.apps.common import parser, session
from marquee.plans.analytics import export_most_rated


def main(argv=None) -> None:
    p = parser(__doc__)
    p.add_argument("--out", required=True, help="folder to receive the single text file")
    args = p.parse_args(argv)
    spark = session(args, "export-most-rated")
    lines = export_most_rated(spark, args.tables, args.out)
    print(f"wrote {lines.count()} ranked lines to {args.out}")


if __name__ == "__main__":
    main()
