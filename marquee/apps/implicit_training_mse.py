"""Train the implicit recommender on centered ratings and print its training MSE."""

from marquee.apps.common import parser, save, session
from marquee.plans.recommender import implicit_training_mse


def main(argv=None) -> None:
    p = parser(__doc__)
    p.add_argument("--model", default=None, help="folder to persist the fitted model")
    p.add_argument("--out", default=None, help="Parquet folder for the (mse, n) row")
    args = p.parse_args(argv)
    spark = session(args, "implicit-training-mse")
    save(implicit_training_mse(spark, args.tables, args.model), args.out)


if __name__ == "__main__":
    main()
