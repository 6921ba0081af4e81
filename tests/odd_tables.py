"""Build a copy of the test tables with edge-case rows appended. All added text is synthetic."""

from __future__ import annotations

from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelcast.schema import FINISHED_AREA, SNAPSHOT_TYPES
from tests.support import read_table, write_variant

HUGE_ID = 2**62 + 1

EDGE_CASE_DATES = [
    *(
        "2016-1-05",
        "2016-01-5 ",
        " 2016-01-05",
        "2016-01-05\n",
        "2016-01-05T00:00",
        "20160105",
    ),
    *(
        "2016-02-29",
        "2017-02-29",
        "2016-09-14",
        "2016-09-15",
        "2017-09-15",
        "2017-12-31",
    ),
    *("0000-01-01", "1999-12-31", "２０１６-01-05", "2016", "", None),
]
EDGE_CASE_LABELS = [nan, None, -0.4, 0.4, 0.419, 0.0, -0.0, 3.5]
EDGE_CASE_TEXTS = [
    "#14",
    "-1",
    "nan",
    "True",
    "true",
    "",
    " ",
    "\uffff",
    "𠮷",
    "é",
    "e\u0301",
    "a'\\`\"b",
]

PARCELS = [
    {"parcelid": HUGE_ID},
    {
        "parcelid": -1,
        "finishedsquarefeet12": -1.0,
        "taxvaluedollarcnt": -5.0,
        "taxamount": 0.0,
    },
    {"parcelid": -2, FINISHED_AREA: nan, "taxvaluedollarcnt": nan, "yearbuilt": nan},
    {
        "parcelid": -3,
        "garagecarcnt": nan,
        "pooltypeid10": 1,
        "airconditioningtypeid": -1,
    },
    {
        "parcelid": -4,
        "regionidzip": 2**40,
        "regionidcity": 0,
        "taxdelinquencyflag": " YES ",
    },
    *(
        {"parcelid": -10 - n, "propertyzoningdesc": text}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
]
SALES = [
    {
        "txn_id": HUGE_ID + n if n % 2 else -n - 1,
        "parcelid": [*(parcel["parcelid"] for parcel in PARCELS), None, 5][
            n % (len(PARCELS) + 2)
        ],
        "logerror": EDGE_CASE_LABELS[n % len(EDGE_CASE_LABELS)] if n % 3 else 0.01 * n,
        "transactiondate": EDGE_CASE_DATES[n % len(EDGE_CASE_DATES)],
    }
    for n in range(4 * len(EDGE_CASE_DATES))
]

SALE_HEADER = "parcelid,logerror,transactiondate"
SALE_FILES = {
    "odd.csv": [
        '"parcelid",logerror,transactiondate\r',
        *(
            "1,0.5,2017-10-01",
            "+01,.5,2017-10-01\r",
            "-1,5.,2016-11-30",
            '"1","1E-2",""',
            ",,",
        ),
        *(
            "",
            "\r",
            "\r\r",
            " ",
            "1,0.5",
            "1,0.5,2017-10-01,",
            '1,"0.5,2017-10-01',
            '1,"0"5,',
        ),
        *(
            '1,"0,5",',
            '1,0"5,',
            '1,"""",',
            '1,""",',
            " 1,,",
            "1.0,,",
            "9223372036854775808,,",
        ),
        *(
            "1,nan,",
            "1,Infinity,",
            "1,1e999,",
            "1,1d,",
            "1,0x1p3,",
            "1,.,",
            "1,,2017-10-1",
            "١,,",
        ),
    ],
    "extra_column.csv": [f"note,{SALE_HEADER},note", '"a,""b""",7,0.1,2017-11-02,\\'],
    "twice_named.csv": [f"{SALE_HEADER},logerror", "1,0.5,2017-10-01,0.5"],
    "wrong_case.csv": [SALE_HEADER.upper(), "1,0.5,2017-10-01"],
    "broken_header.csv": [f'"{SALE_HEADER}', "1,0.5,2017-10-01"],
    "no_header.csv": [None, "1,0.5,2017-10-01"],
    "only_header.csv": [SALE_HEADER],
}


def _parcel_line(**fields: str) -> str:
    return ",".join(fields.get(name, "") for name in SNAPSHOT_TYPES)


PARCEL_FILES = {
    "odd.csv": [
        ",".join(SNAPSHOT_TYPES),
        _parcel_line(
            parcelid="1", hashottuborspa="TRUE", propertycountylandusecode="0010"
        ),
        _parcel_line(parcelid="1", propertyzoningdesc='"' + 'x"",' * 20_000 + '"'),
        _parcel_line(
            parcelid="2", propertyzoningdesc=' nan\\"', taxdelinquencyflag='""'
        ),
        _parcel_line(parcelid="3", fireplaceflag="yes"),
        _parcel_line(parcelid="4", fips="6037.0"),
        _parcel_line(taxamount="1"),
    ],
    "types.csv": [
        "a,b,c,d,,a",
        "007,1,true,,x,1",
        "-8,99999999999999999999,FALSE,,1,true",
        "1,2",
    ],
    "no_header.csv": [None, _parcel_line(parcelid="1")],
    "only_header.csv": ["a,b"],
}

ENTRIES = [
    {"run_id": run_id, "seq": seq, "setting": setting, "setting_value": value}
    for run_id, seq, setting, value in [
        (-1, -5, "model", "first"),
        (-1, HUGE_ID, "model", None),
        (-1, 7, "Model", "another setting"),
        (-1, 7, "Model", "another setting"),
        (-1, 8, "cvacc", ""),
        (-1, 9, "coresused", "2147483648"),
        (-1, 10, "grid_search", "tRUE"),
        (-1, 11, "minorsamprate", "NaN"),
        (-2, 1, "run_id", "3"),
        (-2, 2, "a b.`c`", "odd name"),
        (-2, 3, "note", ' "quoted",\nbroken '),
        (1, 1000, "model", "already logged"),
    ]
]
RECORDS = [
    {"run_id": -1},
    {
        "run_id": -2,
        "funcs": [None],
        "drop_cols": [],
        "test_months": [3, None, 3],
        "params": [],
    },
    {
        "run_id": -3,
        "grid_start": 100.9,
        "grid_end": 100.4,
        "fit_start": -0.5,
        "fit_end": 89_999.5,
    },
    # fit_start is 02:30 UTC, a wall-clock time that falls in a DST gap in the test time zone.
    {"run_id": -4, "fit_start": 1_520_735_400.0, "fit_end": nan, "mae": nan},
    {
        "run_id": -5,
        "params": [("a b", "1"), ("a", "2"), ("a", None), (None, "x"), None],
    },
    {"run_id": -6, "params": [("𠮷", ""), ("￿", "")]},
]
LOGGED_RUNS = [
    {"run_id": -7, "cvacc": nan, "model": "linear"},
    *({"run_id": -10 - n, "cvacc": 0.01} for n in range(7)),
]
SCORES = [
    {"parcelid": -1, "binned_score": 0.0, "depth5_score": nan, "linear_201610": -1e-9},
    {
        "parcelid": -2,
        "depth6_score": -0.25,
        "linear_201610": 1e15,
        "linear_201611": 0.999996,
    },
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, appending edge-case rows and making one numeric column all-null and another constant."""
    projection = (
        "* REPLACE (NULL AS shedsqft, if(decksqft IS NULL, NULL, 0.1) AS decksqft)"
    )
    sql_overrides = {"properties_2016": f"SELECT {projection} FROM properties_2016"}
    data_dir = write_variant(source_dir, target_dir, sql_overrides)
    extra_rows = {
        "properties_2016": PARCELS,
        "properties_2017": PARCELS[2:],
        "transactions_2016": SALES,
        "transactions_2017": SALES,
        "scoring_template": [{"parcel_id": parcel["parcelid"]} for parcel in PARCELS],
        "prior_scores": SCORES,
        "transaction_lines": files_to_line_rows(SALE_FILES) * 2,
        "property_lines": files_to_line_rows(PARCEL_FILES) * 2,
        "run_entries": ENTRIES,
        "run_records": RECORDS * 2,
        "run_log": LOGGED_RUNS,
    }
    for name, rows in extra_rows.items():
        table = read_table(data_dir, name)
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, target_dir / f"{name}.parquet")
    return data_dir


def files_to_line_rows(files: dict[str, list[str | None]]) -> list[dict]:
    """Return one row per line. None marks a missing line and leaves a gap in the line numbers."""
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
