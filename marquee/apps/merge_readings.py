"""Merge the small files that the sensor stream has left so far, also while it runs.

Nothing is deleted. --replaced names a folder for the list of files that no reader needs
any more, for the storage's own clean-up.
"""

from marquee.apps.common import parser, session
from marquee.sources.batches import merged_files
from marquee.streaming import sensor_stream as ss


def main(argv=None) -> None:
    p = parser(__doc__, tables=False)
    p.add_argument("--out", required=True, help="base folder of the stream's tables, as given to ingest_sensor_stream")
    p.add_argument("--replaced", default=None, help="Parquet folder for the replaced paths")
    args = p.parse_args(argv)
    spark = session(args, "merge-readings")
    tables = ss.SensorTables.under(args.out)
    print("merged" if ss.merge_readings(spark, tables) else "nothing to merge")
    if args.replaced:
        merged_files(spark, tables.readings).write.parquet(args.replaced)


if __name__ == "__main__":
    main()
