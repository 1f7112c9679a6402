"""Input tables: declared schemas, validated reads and a lazy per-folder loader."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, D, I, TS = StringType(), DoubleType(), IntegerType(), TimestampType()

POLICY_LINES = StructType(
    [
        StructField(name, dtype)
        for name, dtype in [
            ("policy_number", S),
            ("insured_id", S),
            ("prior_policy_number", S),
            ("cancellation", S),
            ("vehicle_identifier", S),
            ("vehicle_make_and_model1", S),
            ("vehicle_make_and_model2", S),
            ("manafactured_year_and_month", I),
            ("engine_displacement_cc", D),
            ("imported_or_domestic_car", I),
            ("coding_of_vehicle_branding_type", S),
            ("qpt", D),
            ("fpt", S),
            ("main_insurance_coverage_group", S),
            ("insurance_coverage", S),
            ("insured_amount1", D),
            ("insured_amount2", D),
            ("insured_amount3", D),
            ("coverage_deductible_if_applied", D),
            ("premium", D),
            ("replacement_cost_of_insured_vehicle", D),
            ("distribution_channel", S),
            ("multiple_products", I),
            ("lia_class", D),
            ("plia_acc", D),
            ("pdmg_acc", D),
            ("fassured", S),
            ("ibirth", S),
            ("dbirth", S),
            ("fsex", S),
            ("fmarriage", S),
            ("aassured_zip", S),
            ("iply_area", S),
            ("fequipment1", I),
            ("fequipment2", I),
            ("fequipment3", I),
            ("fequipment4", I),
            ("fequipment5", I),
            ("fequipment6", I),
            ("fequipment9", I),
            ("nequipment9", S),
            ("recorded_at", TS),
        ]
    ]
)

CLAIM_LINES = StructType(
    [
        StructField(name, dtype)
        for name, dtype in [
            ("claim_number", S),
            ("nature_of_the_claim", I),
            ("policy_number", S),
            ("drivers_gender", I),
            ("drivers_relationship_with_insured", I),
            ("dob_of_driver", S),
            ("marital_status_of_driver", I),
            ("accident_date", S),
            ("accident_time", S),
            ("cause_of_loss", S),
            ("paid_loss_amount", D),
            ("paid_expenses_amount", D),
            ("salvage_or_subrogation", D),
            ("coverage", S),
            ("vehicle_identifier", S),
            ("at_fault", D),
            ("claim_status", S),
            ("deductible", D),
            ("accident_area", S),
            ("number_of_claimants", I),
            ("reported_at", TS),
        ]
    ]
)

RENEWAL_SPINE = StructType(
    [StructField("policy_number", S), StructField("next_premium", D), StructField("split", S)]
)

POLICY_EXCLUSIONS = StructType([StructField("policy_number", S), StructField("list_name", S)])

PREMIUM_SUBMISSIONS = StructType(
    [StructField("policy_number", S), StructField("submission", I), StructField("next_premium", D)]
)

SCHEMAS = {
    "policy_lines": POLICY_LINES,
    "claim_lines": CLAIM_LINES,
    "renewal_spine": RENEWAL_SPINE,
    "policy_exclusions": POLICY_EXCLUSIONS,
    "premium_submissions": PREMIUM_SUBMISSIONS,
}

# Numeric type widenings accepted on read (stored type -> declared type).
_WIDEN = {("int", "double"), ("bigint", "double"), ("float", "double"), ("smallint", "int"), ("tinyint", "int")}


class SchemaMismatch(ValueError):
    """Raised when a stored table lacks a declared column or has an incompatible type."""


def validate(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and return it projected and typed as declared.

    Missing columns and incompatible types raise; safe numeric widenings are cast.
    Extra stored columns are dropped (column pruning keeps them out of the scan).
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        have, want = stored[field.name], field.dataType
        if have == want:
            cols.append(F.col(field.name))
        elif (have.simpleString(), want.simpleString()) in _WIDEN or (
            have.simpleString().startswith("timestamp") and isinstance(want, TimestampType)
        ):
            cols.append(F.col(field.name).cast(want).alias(field.name))
        else:
            raise SchemaMismatch(f"{name}: column {field.name} is {have.simpleString()}, expected {want.simpleString()}")
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, name: str = "table") -> DataFrame:
    """Read a Parquet table (file or folder); validate it when a schema is given."""
    df = spark.read.parquet(path)
    return validate(df, schema, name) if schema is not None else df


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


class Tables:
    """Lazy access to the input tables of one data folder.

    Each property is a validated DataFrame; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, name), SCHEMAS[name], name)

    @property
    def policy_lines(self) -> DataFrame:
        return self._read("policy_lines")

    @property
    def claim_lines(self) -> DataFrame:
        return self._read("claim_lines")

    @property
    def renewal_spine(self) -> DataFrame:
        return self._read("renewal_spine")

    @property
    def policy_exclusions(self) -> DataFrame:
        return self._read("policy_exclusions")

    @property
    def premium_submissions(self) -> DataFrame:
        return self._read("premium_submissions")

    def current_lines(self) -> DataFrame:
        from ratewise.operators.current import current_lines

        return current_lines(self.policy_lines)

    def claim_rows(self) -> DataFrame:
        from ratewise.operators.current import claim_rows

        return claim_rows(self.claim_lines)


__all__ = [
    "BooleanType",
    "CLAIM_LINES",
    "POLICY_EXCLUSIONS",
    "POLICY_LINES",
    "PREMIUM_SUBMISSIONS",
    "RENEWAL_SPINE",
    "SCHEMAS",
    "SchemaMismatch",
    "Tables",
    "read_table",
    "table_path",
    "validate",
]
