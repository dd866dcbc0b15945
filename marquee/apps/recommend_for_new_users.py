"""Retrain with new users' answers and write each user's top movies."""

from marquee.apps.common import parser, save, session
from marquee.plans.recommender import recommend_for_new_users


def main(argv=None) -> None:
    p = parser(__doc__)
    p.add_argument("--k", type=int, default=50, help="movies per user")
    p.add_argument("--out", default=None, help="Parquet folder for the recommendations")
    p.add_argument("--rejects", default=None, help="Parquet folder for invalid answers")
    p.add_argument("--unanswered", default=None, help="Parquet folder for users without a usable answer")
    args = p.parse_args(argv)
    spark = session(args, "recommend-for-new-users")
    save(recommend_for_new_users(spark, args.tables, args.k, rejects=args.rejects, unanswered=args.unanswered), args.out)


if __name__ == "__main__":
    main()
