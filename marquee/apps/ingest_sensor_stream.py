"""Stream temperature messages into the sensor table, with rejects and batch counts.

Runs until stopped with the default 500 ms micro-batch trigger, or with
--available-now processes what has been delivered and exits. Restarting with
the same --out resumes from its checkpoint without losing or repeating rows.
"""

from marquee.apps.common import parser, session
from marquee.streaming import sensor_stream as ss


def main(argv=None) -> None:
    p = parser(__doc__)
    p.add_argument("--file-name", default=None, help="only read files of this name (a glob) inside --tables")
    p.add_argument("--format", default="parquet", help="format of the delivered message files")
    p.add_argument("--out", required=True, help="base folder for readings, rejects, counts and checkpoint")
    p.add_argument("--trigger", default=ss.DEFAULT_TRIGGER, help="micro-batch interval")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    args = p.parse_args(argv)
    spark = session(args, "ingest-sensor-stream")
    if args.file_name or args.max_files_per_trigger:
        messages = ss.read_messages(
            spark, args.tables, args.format, file_name=args.file_name, max_files_per_trigger=args.max_files_per_trigger
        )
    else:
        messages = ss.read_message_table(spark, args.tables, args.format)
    query = ss.start_ingest(messages, ss.SensorTables.under(args.out), args.trigger, args.available_now)
    query.awaitTermination()


if __name__ == "__main__":
    main()
