"""Builders for small test portfolios. All names, IDs, amounts and corrupted values are synthetic."""

import random
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pledgelens import Portfolio
from pledgelens.operators import skew
from pledgelens.schemas import APPRAISAL_FIELDS, APPRAISAL_TYPES, TABLE_SCHEMAS

VALID_APPRAISAL = {
    "snapshot": "2026-03",
    "appraisal_id": "AV-2026-000001",
    "parcel_id": "1-100001",
    "purpose": "mortgage",
    "inspection_date": "2026-01-10",
    "value_date": "2026-01-15",
    "report_date": "2026-01-20",
    "province": "P1",
    "canton": "C1",
    "district": "D1",
    "latitude": "10.000000",
    "longitude": "-84.000000",
    "property_type": "house",
    "currency": "CRC",
    "land_area": "200.00",
    "land_unit_value": "100000.00",
    "built_area": "100.00",
    "built_unit_value": "300000.00",
    "works_value": "0.00",
    "total_value": "50000000.00",
    "appraiser_id": "PER-001",
}

EDGE_CASE_TEXT = (
    None,
    "",
    " ",
    "\t",
    " ",
    " N/A　",
    "n/a",
    "NULL",
    " - ",
    "N/a",
    "none",
    "\x1f",
    "x\n",
    " x",
    "é",
    "é",
    "\U0001f3e0",
    "～",
    'a "quoted", \\ value',
    "line\nbreak",
    "#hash",
    "it's ${x}",
)
EDGE_CASE_NUMBERS = (
    "0",
    "-0.004",
    "0.005",
    "-5",
    "+7.",
    ".5",
    "1.5E+3",
    "2e-2",
    " 12.345 ",
    "12,5",
    "7d",
    "NaN",
    "Infinity",
    "1e999",
    "--1",
    "1.2.3",
    "١٢",
    "\x011",
    "999999999999.99",
    "99999999999999.99",
    "9999999999999999.99",
    "9" * 24,
)
EDGE_CASE_DATES = (
    "2026-3-5",
    "\t2025-12-31 ",
    "2024-02-29",
    "2024-02-28",
    "2023-11-30",
    "2026-02-30",
    "2026-03",
    "20260305",
    "15/01/2026",
    "2026-01-15 00:00:00",
    "0000-01-01",
    "1999-1-1",
    "2031-12-31",
    "٢026-01-15",
)


def appraisal(serial: int = 1, **changes: str | None) -> dict:
    """Build a valid appraisal with an ID, parcel and coordinates unique to ``serial``, then apply ``changes``."""
    unique_fields = {
        "appraisal_id": f"AV-2026-{serial:06d}",
        "parcel_id": f"1-{100000 + serial}",
        "latitude": f"{10 + (serial - 1) / 1e6:.6f}",
    }
    return {**VALID_APPRAISAL, **unique_fields, **changes}


def loan(serial: int = 1, **changes: str | None) -> dict:
    """Build an active loan that references the appraisal with the same ``serial``."""
    return {
        "snapshot": "2026-03",
        "loan_id": f"CR-{serial:06d}",
        "appraisal_id": f"AV-2026-{serial:06d}",
        "currency": "CRC",
        "balance": "1000000.00",
        "disbursed_on": "2026-02-01",
        "status": "ACTIVE",
        **changes,
    }


def catalog(**changes: dict) -> list[dict]:
    """Build a catalog of five blocking and five advisory rules, with the last two inactive.

    Override fields by rule ID, e.g. ``R09={"active": True}``.
    """
    return [
        {
            "rule_id": f"R{number:02d}",
            "rule_name": f"Rule {number}",
            "dimension": "quality",
            "severity": "BLOCK" if number <= 5 else "REVIEW",
            "rule_owner": f"team {number % 3}",
            "active": number <= 8,
            "inactive_reason": None if number <= 8 else "not calibrated",
            **changes.get(f"R{number:02d}", {}),
        }
        for number in range(1, 11)
    ]


def make_settings(fx_rate: str = "510", capacity: int = 150) -> list[tuple]:
    return [
        ("ranking_fx_rate", Decimal(fx_rate)),
        ("monthly_capacity", Decimal(capacity)),
    ]


def lookups() -> dict[str, list]:
    """Return lookup tables that pass all validation checks."""
    return {
        "districts": [
            ("P1", "C1", "D1", "METRO_CORE", 10.0, -84.0, 5.0, True),
            ("P1", "C2", "D2", "RURAL", 10.2, -84.1, 20.0, True),
            ("P2", "C1", "D1", "COAST", 9.0, -85.0, 8.0, True),
        ],
        "property_types": [
            ("house", "REQUIRED", Decimal("0.10"), Decimal("0.70"), "CRC", True),
            ("lot", "FORBIDDEN", Decimal(0), Decimal(0), "CRC", True),
            ("farm", "OPTIONAL", None, None, "CRC", True),
        ],
        "value_bands": [
            ("METRO_CORE", "house", "CRC", Decimal(50_000), Decimal(150_000)),
            ("RURAL", "lot", "USD", Decimal(100), Decimal(300)),
        ],
        "appraisers": [("PER-001", True), ("PER-002", False), ("PER-003", True)],
        "rule_catalog": catalog(),
        "run_settings": make_settings(),
    }


def as_arrow(table_name: str, rows: list) -> pa.Table:
    """Convert dicts or tuples in schema order to an Arrow table, filling omitted columns with null."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(TABLE_SCHEMAS[table_name].names, row))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, schema=to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def write(input_dir: Path, **tables: list) -> str:
    """Write the input tables as Parquet. Omitted lookups use valid defaults, and omitted extracts are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in {
        **dict.fromkeys(TABLE_SCHEMAS, []),
        **lookups(),
        **tables,
    }.items():
        pq.write_table(as_arrow(table_name, rows), input_dir / f"{table_name}.parquet")
    return str(input_dir)


def build(spark: SparkSession, input_dir: Path, **tables: list) -> Portfolio:
    return Portfolio.read(spark, write(input_dir, **tables))


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: lower the hot key limits and disable auto-broadcast and partition coalescing."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, ExitStack() as stack:
        patch.setattr(skew, "HOT_KEY_ROWS", 5)
        patch.setattr(skew, "MAX_HOT_KEYS", 3)
        for key, value in spark_conf.items():
            spark.conf.set(key, value)
            stack.callback(spark.conf.unset, key)
        yield


def make_adversarial_tables(seed: int = 7) -> dict[str, list]:
    """Generate tables with edge-case values, hot keys, a missing month, invalid lookups and rule catalog overrides."""
    rng = random.Random(seed)
    tables = lookups()
    tables["districts"] += [
        ("P2", "C3", "D3", None, 9.02, -85.02, None, None),
        ("P2", "C3", "D4", "UNKNOWN", None, -85.0, 3.0, False),
        ("P2", "C3", "D5", "metro", 10.01, 276.0, 30.0, False),
        ("～", "C1", "\U0001f3e0", "RURAL", 10.2, -84.1, 20.0, True),
    ]
    tables["property_types"] += [
        ("kiosk", "required", Decimal("0.5"), None, None, None)
    ]
    tables["value_bands"] += [
        ("COAST", "house", "CRC", None, Decimal(1)),
        ("RURAL", "house", "CRC", Decimal(9), Decimal(1)),
        ("HIGHLAND", "yurt", "EUR", Decimal(1), Decimal(1)),
    ]
    tables["appraisers"] += [("PER-04\n", None)]
    tables["run_settings"] = make_settings("512.37", capacity=7)
    tables["rule_catalog"] = catalog(
        R01={"severity": "REVIEW", "rule_owner": None},
        R04={"active": None},
        R06={"severity": "block", "rule_name": None},
        R08={"severity": "BLOCK", "rule_name": "It's ${stale} \\"},
        R09={"active": False, "inactive_reason": ""},
        R10={"active": True},
    )

    def corrupt_fields(row: dict, fields: tuple[str, ...], probability: float) -> dict:
        row = dict(row)
        while rng.random() < probability:
            field = rng.choice(fields)
            typed_values = (
                EDGE_CASE_DATES
                if field.endswith(("_date", "_on"))
                else EDGE_CASE_NUMBERS
            )
            is_typed = field in (*APPRAISAL_TYPES, "balance", "disbursed_on")
            row[field] = rng.choice(
                typed_values + EDGE_CASE_TEXT[:9] if is_typed else EDGE_CASE_TEXT
            )
        return row

    def make_random_appraisal(serial: int) -> dict:
        province, canton, district, _, lat, lon, *_ = rng.choice(
            tables["districts"][:3] * 3 + tables["districts"]
        )
        value_date = date(2025, 10, 31) - timedelta(days=rng.randrange(730))
        property_type = rng.choice(["house", "house", "lot", "farm", "kiosk"])
        currency = rng.choice(["CRC", "CRC", "USD"])
        land_unit_value = rng.choice([150, 300, 60_000, 100_000, 150_000])
        built_area = 0 if property_type == "lot" else rng.choice([20, 100, 140, 141])
        return appraisal(
            serial,
            parcel_id=f"1-{100000 + rng.randrange(400)}",
            inspection_date=str(
                value_date - timedelta(days=rng.choice([0, 5, 5, 5, 30, 31]))
            ),
            value_date=str(value_date),
            report_date=str(
                value_date + timedelta(days=rng.choice([0, 5, 5, 5, 15, 16]))
            ),
            province=province,
            canton=canton,
            district=district,
            latitude=f"{(lat or 9) + rng.gauss(0, 0.03):.7f}",
            longitude=f"{(lon if lon < 0 else -84) + rng.gauss(0, 0.03):.4f}",
            property_type=property_type,
            currency=currency,
            land_unit_value=str(land_unit_value),
            built_area=str(built_area),
            built_unit_value="1000" if built_area else "0",
            total_value=str(
                200 * land_unit_value
                + 1000 * built_area
                + rng.choice([0, 0, 0, 0, 0, 0.5, 500, 501])
            ),
            appraiser_id=rng.choice(
                ["PER-001", "PER-002", "PER-003", "PER-04\n", "PER-999"]
            ),
        )

    current_appraisals = {
        serial: corrupt_fields(make_random_appraisal(serial), APPRAISAL_FIELDS, 0.25)
        for serial in range(1, 161)
    }
    appraisals, loans, defects = [], [], []
    for snapshot in ("2025-11", "2025-12", "2026-02", "2026-03", "2026-04"):
        for serial in current_appraisals:
            if rng.random() < 0.12:
                current_appraisals[serial] = corrupt_fields(
                    make_random_appraisal(serial), APPRAISAL_FIELDS, 0.25
                )
            appraisals += [
                {**current_appraisals[serial], "snapshot": snapshot}
            ] * rng.choice([0] + [1] * 12 + [2])
            loan_row = loan(
                serial,
                snapshot=snapshot,
                balance=rng.choice(["1000000", f"{rng.uniform(1, 4e7):.2f}"]),
            )
            loan_row = corrupt_fields(
                loan_row,
                ("appraisal_id", "currency", "balance", "disbursed_on", "status"),
                0.2,
            )
            loans += [loan_row] * rng.choice([0, 1, 1, 2])
        hot_key_overrides = [
            {"appraisal_id": "AV-0000-000000"},
            {"appraisal_id": None, "parcel_id": None},
            {"latitude": "0", "longitude": "-0.0000004", "parcel_id": "0-000000"},
        ]
        appraisals += [
            {**make_random_appraisal(1000 + n), "snapshot": snapshot, **overrides}
            for overrides in hot_key_overrides
            for n in range(12)
        ]
        appraisals += [{**current_appraisals[1], "snapshot": snapshot}] * 9 + [
            {"snapshot": snapshot}
        ] * 2
        loans += [
            loan(2000 + n % 9, snapshot=snapshot, appraisal_id=key)
            for key in ("AV-0000-000000", None)
            for n in range(12)
        ]
    loans.append(loan(snapshot="2026-05"))
    for row in rng.choices(appraisals, k=400):
        rule_id = rng.choice(["R01", "R02", "R02", "R05", "R08", "R09", "R77", None])
        defects.append(
            (row["snapshot"], row.get("appraisal_id"), row.get("parcel_id"), rule_id)
        )
    rng.shuffle(appraisals)
    return {
        **tables,
        "appraisals": appraisals,
        "loans": loans,
        "known_defects": defects,
    }
