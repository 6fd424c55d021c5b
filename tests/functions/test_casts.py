from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DateType, DecimalType, IntegerType, TimestampNTZType

from sluiceway.functions.casts import cast_text
from tests.support.frames import configured, create_df

NOON = datetime(2025, 3, 1, 12)

WELL_FORMED = {
    DateType(): {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    },
    TimestampNTZType(): {
        "2025-03-01": datetime(2025, 3, 1),
        "2025-03-01 12:00:00": NOON,
        "2025-03-01T12:00:00Z": NOON,
        "2025-03-01 12:00:00+02": NOON,
        "2025-03-01 12:00:00.000-03:30": NOON,
        "2025-03-01 12:00:00.5": NOON.replace(microsecond=500_000),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "9999-12-31 23:59:59.999999": datetime.max,
    },
    DecimalType(38, 18): {
        text: Decimal(text)
        for text in ("0", "+007.50", "-" + "9" * 20 + "." + "9" * 18)
    },
    IntegerType(): {"-12": -12, "007": 7},
}

# Synthetic, nearly valid inputs, many of which Spark's built-in casts would accept.
MALFORMED = {
    DateType(): [
        "2025",
        "2025-3-1",
        "2025-02-29",
        "0000-01-01",
        "2025-03-01 x",
        "2025-03-01\n",
    ],
    TimestampNTZType(): [
        "2025-03-01Z",
        "2025-03-01 12:00",
        "2025-03-01 24:00:00",
        "2025-03-01 23:59:60",
        "2025-03-01 12:00:00.",
        "2025-03-01 12:00:00.1234567",
        "2025-02-30 12:00:00",
        " 2025-03-01 12:00:00",
    ],
    DecimalType(38, 18): [
        "NaN",
        "1,5",
        "1e3",
        ".5",
        "5.",
        " 1",
        "１",
        "1" * 21,
        "0." + "1" * 19,
    ],
    IntegerType(): ["1.0", "3000000000", "1 "],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "data_type", WELL_FORMED, ids=lambda dtype: dtype.simpleString()
)
def test_cast_text_converts_only_well_formed_input(spark, data_type, ansi):
    expected = WELL_FORMED[data_type] | dict.fromkeys(
        [*MALFORMED[data_type], None, "", " "]
    )
    df = create_df(spark, ((text,) for text in expected), "text string")
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(df.select("text", cast_text("text", data_type)).collect()) == expected
        )
