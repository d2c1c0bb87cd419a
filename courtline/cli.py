"""The layer loads as commands, one table and one day each.

    python -m courtline.cli raw --dwh_date 2024-03-05 --table Games
    python -m courtline.cli staging --dwh_date 2024-03-05 --source_schema raw --source_table Games \\
        --target_schema staging --target_table games_stg --query stage_games
    python -m courtline.cli prod --dwh_date 2024-03-05 --source_schema staging --source_table games_stg \\
        --target_schema prod --target_table prod_game --pk game_id

`--query` names one of the built-in staging transforms or is SQL text as `loads.run_custom_staging`
takes it.  The Spark settings `spark.courtline.landing` and `spark.courtline.warehouse` hold the
folders of the landed snapshots and of the tables; `spark.courtline.raw` may rename the raw schema.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import replace

from pyspark.sql import SparkSession

from courtline.operators.merge import UpsertConflict
from courtline.plans import loads
from courtline.plans.staging import STAR_TABLES, TableSpec
from courtline.sources.catalog import Warehouse
from courtline.sources.landing import parse_load_date

LANDING, WAREHOUSE, RAW_SCHEMA = "spark.courtline.landing", "spark.courtline.warehouse", "spark.courtline.raw"

#: Built-in staging transforms by name.
TRANSFORMS = {spec.transform.__name__: spec for spec in STAR_TABLES}


def _load_date(text: str) -> str:
    return parse_load_date(text).isoformat()


def parse_arguments(arguments: list[str]) -> argparse.Namespace:
    """The command and its arguments; a missing one or an impossible date ends with exit code 2."""
    parser = argparse.ArgumentParser(prog="courtline", allow_abbrev=False)
    commands = parser.add_subparsers(dest="layer", required=True)
    tables = ["source_schema", "source_table", "target_schema", "target_table"]
    for layer, names in (("raw", ["table"]), ("staging", [*tables, "query"]), ("prod", [*tables, "pk"])):
        command = commands.add_parser(layer, allow_abbrev=False)
        command.add_argument("--dwh_date", type=_load_date, required=True)
        for name in names:
            command.add_argument(f"--{name}", required=True)
    return parser.parse_args(arguments)


def run_command(spark: SparkSession, arguments: list[str]) -> int:
    """Run one load and return its exit code: 0, or 1 when the upsert is refused."""
    given = parse_arguments(arguments)
    root = spark.conf.get(WAREHOUSE)
    if given.layer == "raw":
        wh = Warehouse(root, raw=spark.conf.get(RAW_SCHEMA, "raw"))
        loads.load_raw(spark, wh, spark.conf.get(LANDING), given.dwh_date, given.table)
    elif given.layer == "staging":
        wh = Warehouse(root, raw=given.source_schema, staging=given.target_schema)
        if given.query in TRANSFORMS:
            spec = replace(TRANSFORMS[given.query], csv_name=given.source_table, staging_table=given.target_table)
            loads.load_staging(spark, wh, given.dwh_date, spec)
        else:
            loads.run_custom_staging(spark, wh, given.dwh_date, given.query, given.source_table, given.target_table)
    else:
        wh = Warehouse(root, staging=given.source_schema, prod=given.target_schema)
        spec = TableSpec("", "", given.source_table, given.target_table, given.pk, lambda rows: rows)
        try:
            loads.load_prod(spark, wh, given.dwh_date, spec)
        except UpsertConflict as refused:
            print(refused, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    parse_arguments(sys.argv[1:])  # reject wrong arguments before a session starts
    sys.exit(run_command(SparkSession.builder.appName("courtline").enableHiveSupport().getOrCreate(), sys.argv[1:]))
