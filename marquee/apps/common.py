"""Shared argument handling for the command-line applications."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from marquee.session import build_session


def parser(description: str, tables: bool = True) -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(description=description)
    p.add_argument("--tables", required=tables, help="folder holding the raw Parquet tables")
    p.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting")
    return p


def session(args, app_name: str):
    conf = dict(item.split("=", 1) for item in args.conf)
    return build_session(app_name, master=args.master, conf=conf)


def save(df: DataFrame, out: str | None) -> None:
    """Write a result as Parquet to ``out``, which jobs that return rows need."""
    if not out:
        raise SystemExit("this job returns rows: name a folder for them with --out")
    df.write.parquet(out)
