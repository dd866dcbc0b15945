"""Compute each sensor's all-time mean temperature from the stored sensor table."""

from marquee.apps.common import parser, save, session
from marquee.plans.sensor_jobs import sensor_averages


def main(argv=None) -> None:
    p = parser(__doc__)
    p.add_argument("--out", default=None, help="Parquet folder for the averages")
    args = p.parse_args(argv)
    spark = session(args, "sensor-averages")
    save(sensor_averages(spark, args.tables), args.out)


if __name__ == "__main__":
    main()
