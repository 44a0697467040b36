"""A small market, made up for the tests and corrupted on purpose in every way we could think of."""

import datetime as dt
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill import schemas
from candlemill.sources.csv_files import HEADER

SCHEMAS = {
    "universe": schemas.UNIVERSE,
    "feed_snapshots": schemas.FEED_SNAPSHOTS,
    "feed_bars": schemas.FEED_BARS,
    "feed_responses": schemas.FEED_RESPONSES,
    "quote_bars": schemas.QUOTE_BARS,
    "quote_faults": schemas.QUOTE_FAULTS,
    "raw_bars": schemas.RAW_BARS,
    "raw_csv_lines": schemas.RAW_CSV_LINES,
    "stock_daily": schemas.BARS,
}

# These differ only in case, padding or Unicode form, need quoting, or sort differently in UTF-16.
SYMBOLS = [
    *("AAA", "aaa", " AAA", "HVN", "NA", "", "L" * 80, 'A,"B"\\', "TWO\nLINES"),
    *("\u00c9T", "E\u0301T", "\uff21", "\U0001d400"),
]
TIMES_OF_DAY = [" 00:00:00+07:00", "T00:00:00+07:00", " 14:45:00+07:00", ""]
BAD_DATES = [
    *(
        None,
        "",
        "NaT",
        "2025-02-30",
        "2025-3-4",
        "2025",
        " 2025-03-04",
        "2025-03-4 00:00",
    ),
    *("0000-01-01", "0001-01-01", "1969-12-31", "9999-12-31"),
]
BAD_PRICES = [None, math.nan, 0.0, -5.0]

DAYS = [
    day
    for day in (dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(520))
    if day.weekday() < 5 and (day.month, day.day) != (4, 30)
]
HISTORY_END_DATE = dt.date(2025, 5, 23)

# Run 13 is unscheduled, run 15 has no data, and three months before 31 May is 28 February.
SCHEDULE = {
    10: dt.date(2025, 5, 26),
    11: dt.date(2025, 5, 27),
    12: dt.date(2025, 5, 28),
    15: dt.date(2025, 5, 30),
    17: dt.date(2025, 5, 31),
}


def write(output_dir: Path, seed: int = 7, **overrides: list[tuple]) -> str:
    """Write all tables as Parquet, using ``overrides`` to replace generated rows by table name."""
    for name, rows in (_generate_tables(random.Random(seed)) | overrides).items():
        schema = to_arrow_schema(SCHEMAS[name])
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    bars_by_symbol = {symbol: _generate_random_walk(rng) for symbol in [*SYMBOLS, None]}
    tickers = [f"{symbol}.VN" for symbol in SYMBOLS[:-1]]
    return {
        "universe": [
            (t,) for t in [*tickers, *tickers[:3], "AAA", None, "", "GONE.VN", "hvn.vn"]
        ],
        "feed_snapshots": [
            (run, day, dt.datetime.combine(day, dt.time(18)))
            for run, day in SCHEDULE.items()
        ],
        "feed_bars": _generate_feed_bars(rng, bars_by_symbol),
        "feed_responses": _generate_responses(rng, bars_by_symbol["AAA"]),
        "raw_bars": _generate_raw_bars(rng, bars_by_symbol),
        "raw_csv_lines": _generate_csv_lines(bars_by_symbol["AAA"]),
        "stock_daily": _generate_stored_history(rng, bars_by_symbol),
        "quote_bars": _generate_quotes(rng, bars_by_symbol),
        "quote_faults": _generate_faults(),
    }


def _generate_random_walk(rng: random.Random) -> dict[dt.date, tuple]:
    """Generate float32 OHLCV bars with a coarse tick size to produce ties in closes and averages."""
    tick_size = rng.choice([0.05, 1.0])
    close_price = rng.uniform(40, 90)
    bars = {}
    for day in DAYS:
        open_price = close_price
        close_price = max(5.0, close_price * math.exp(rng.gauss(0, 0.025)))
        prices = (
            open_price,
            max(open_price, close_price) + tick_size,
            min(open_price, close_price) - tick_size,
            close_price,
        )
        volume = rng.choice([0, 1, 1, 1, 1, 1, 1, 8]) * rng.randrange(100, 900)
        bars[day] = (
            *(float(np.float32(round(p / tick_size) * tick_size)) for p in prices),
            volume,
        )
    return bars


def _generate_stored_history(rng: random.Random, bars_by_symbol: dict) -> list[tuple]:
    days = [day for day in DAYS if day <= HISTORY_END_DATE]
    rows = [
        (None, None, *bars_by_symbol[None][DAYS[0]]),
        ("AAA", None, *bars_by_symbol["AAA"][DAYS[0]]),
    ]
    for symbol in [s for s in bars_by_symbol if s != "NA"]:
        for day in days[rng.choice([0, 0, 200]) : rng.choice([None, None, -3, -150])]:
            bar = list(bars_by_symbol[symbol][day])
            if rng.random() < 0.05:
                bar[rng.randrange(3)] = rng.choice([*BAD_PRICES, math.inf, 1000.0])
            if rng.random() < 0.02:
                bar[3] = rng.choice([*BAD_PRICES[1:], math.inf, bar[3] * 2, bar[3] / 2])
            if rng.random() < 0.01:
                bar[4] = -40
            if rng.random() < 0.95:
                rows.append((symbol, day, *bar))
    rows += [("FLAT", day, 7.25, 7.25, 7.25, 7.25, 0) for day in days[-130:]]
    rows += [("RISING", day, *[10.0 + n] * 4, 5) for n, day in enumerate(days[-101:])]
    for length in (1, 4, 14, 15, 19, 20, 21, 100):
        bars = _generate_random_walk(rng)
        rows += [(f"SHORT{length}", day, *bars[day]) for day in days[-length:]]
    # A chain of symbol renames: two are exact duplicates, and one is a bar below the minimum overlap.
    bars = _generate_random_walk(rng)
    day_ranges = {
        "R4": (0, 60),
        "R1": (40, 120),
        "R3": (100, 180),
        "R2": (160, 240),
        "R0": (160, 240),
    }
    for name, (start, end) in {**day_ranges, "UNRELATED": (221, 300)}.items():
        rows += [
            (name, day, *bars[day][:4], bars[day][4] + 1) for day in days[start:end]
        ]
    rng.shuffle(rows)
    return rows


def _simulate_feed_delivery(
    rng: random.Random, bars: dict, as_of: dt.date, length: int
) -> list[tuple]:
    """Return recent bars through ``as_of`` + 2 days, some dropped, corrupted, revised or duplicated."""
    rows = []
    for day in [day for day in DAYS if day <= as_of + dt.timedelta(days=2)][-length:]:
        for _ in range(rng.choices([0, 1, 2, 3], [6, 80, 10, 4])[0]):
            row = [f"{day}{rng.choice(TIMES_OF_DAY)}", *bars[day]]
            if rng.random() < 0.12:
                row[rng.randrange(1, 5)] = rng.choice([*BAD_PRICES, row[4] * 2])
            if rng.random() < 0.03:
                row[5] = rng.choice([None, row[5] + 1])
            if rng.random() < 0.03:
                row[0] = rng.choice(BAD_DATES)
            rows.append(tuple(row))
    return rows


def _generate_feed_bars(rng: random.Random, bars_by_symbol: dict) -> list[tuple]:
    symbol_by_ticker = {f"{symbol}.VN": symbol for symbol in SYMBOLS} | {
        "AAA": "aaa",
        "AAA.vn": "AAA",
    }
    rows = []
    for run in (10, 11, 12, 13, 17):
        for ticker, symbol in symbol_by_ticker.items():
            if rng.random() < 0.85:
                for bar in _simulate_feed_delivery(
                    rng, bars_by_symbol[symbol], SCHEDULE.get(run, SCHEDULE[15]), 70
                ):
                    corporate_action = [0.0, 0.0]
                    if rng.random() < 0.01:
                        corporate_action = rng.choices(
                            [*BAD_PRICES, math.inf, 0.5, 2.0, 900.0], k=2
                        )
                    rows.append((run, ticker, *bar, *corporate_action))
        rows += [(run, "HVN.VN", "2025-05-26", 9.0, 9.0, 9.0, 9.0, 9, 0.0, 0.0)] * 500
    # Interleave rows so that consecutive runs overlap in time.
    rows.sort(key=lambda row: row[0] + rng.uniform(0, 1.5))
    # Cleaning keeps the first negative volume and drops the second as a duplicate of an earlier row.
    rows.insert(0, (11, "HVN.VN", "2025-05-26", 9.0, 9.0, 9.0, 9.0, -1, 0.0, 0.0))
    rows.append((12, "HVN.VN", "2025-05-26", 9.0, 9.0, 9.0, 9.0, -1, 0.0, 0.0))
    rows.append((14, "VOID.VN", None, None, None, None, None, None, None, None))
    return [(3 * seq - 50, *row) for seq, row in enumerate(rows)]


def _generate_raw_bars(rng: random.Random, bars_by_symbol: dict) -> list[tuple]:
    rows = [
        (*bar, symbol)
        for symbol, bars in bars_by_symbol.items()
        for bar in _simulate_feed_delivery(
            rng, bars, SCHEDULE[17], rng.choice([12, 60, 90])
        )
    ]
    rows += [(None, 1.0, 1.0, 1.0, 1.0 + n, n, None) for n in range(400)]
    rows += [("2025-05-28", 1.0, 1.0, 1.0, math.inf, 1, "INFINITE")]
    rows += [("2025-05-29", 1.0, 1.0, 1.0, 1.0, -1, "INFINITE")]
    rng.shuffle(rows)
    return [(2 * seq, *row) for seq, row in enumerate(rows)]


def _generate_responses(rng: random.Random, bars: dict) -> list[tuple]:
    start_time = dt.datetime(2025, 6, 9, 11, tzinfo=dt.timezone.utc)
    quotes = [
        (dt.datetime.combine(day, time, dt.timezone.utc), *bars[day])
        for day, time in zip(
            DAYS, [dt.time(17), dt.time(16, 59, 59, 999_999), dt.time(0)]
        )
    ]
    quotes += [None, (None, math.nan, None, 1.0, math.nan, None), quotes[0]]
    responses = [
        (None, quotes),
        (None, []),
        (None, None),
        ("", None),
        ("down\nagain", quotes),
    ]
    rows = [
        (
            request_index * 10**15,
            rng.choice(["AAA.VN", "HVN.VN.VN", "b.vn"]),
            start_time
            + dt.timedelta(seconds=rng.randrange(0, 3600, 60), microseconds=-(n % 2)),
            *rng.choice([*responses, (f"status {500 + n}", None)]),
        )
        for request_index in range(40)
        for n in range(60 if request_index == 0 else rng.randrange(1, 6))
    ]
    rng.shuffle(rows)
    return [(7 * seq, *row) for seq, row in enumerate(rows)]


def _generate_quotes(rng: random.Random, bars_by_symbol: dict) -> list[tuple]:
    symbol_by_ticker = {f"{symbol}.VN": symbol for symbol in SYMBOLS} | {"AAA": "aaa"}
    rows = []
    for ticker, symbol in symbol_by_ticker.items():
        for date_str, *bar in _simulate_feed_delivery(
            rng, bars_by_symbol[symbol], DAYS[-1], 200
        ):
            time = rng.choice(["T00:00+07:00", "T23:59:59.5+07:00"])
            timestamp = (
                None
                if date_str in BAD_DATES
                else dt.datetime.fromisoformat(date_str[:10] + time)
            )
            rows.append((ticker, timestamp, *bar))
    rng.shuffle(rows)
    return [(3 * seq, *row) for seq, row in enumerate(rows)]


def _generate_faults() -> list[tuple]:
    """Generate faults: fetches 1 and 2 fail, and fetch 3 skips one ticker and retries another."""
    calls = [
        *(("HVN.VN", 1, attempt, "") for attempt in (1, 2, 3)),
        *(
            ("AAA.VN", 2, attempt, error)
            for attempt, error in enumerate([None, "down", "down\n"], 1)
        ),
        *(
            ("aaa.VN", 3, attempt, error)
            for attempt, error in enumerate(["down", None, None], 1)
        ),
        *[("aaa.VN", 3, 3, "listed twice"), ("AAA", 3, 1, "slow"), ("AAA", 3, 2, None)],
        *[
            ("AAA", 1, 2, "never reached"),
            ("AAA", 3, 4, "never made"),
            ("OTHER", 3, 3, "unlisted"),
        ],
    ]
    return [(seq, *call) for seq, call in enumerate(calls)]


def _generate_csv_lines(bars: dict) -> list[tuple]:
    lines = [HEADER, ""]
    for day in DAYS[-30:]:
        fields = ",".join(map(str, bars[day]))
        lines += [f"{day} 00:00:00+07:00,{fields},AAA", f'{day},{fields}.0,"A,""B"""']
    prefix = "2025-01-02,1,2.,.5,1.5"
    volumes = [
        "",
        '"7"',
        "310.5",
        '"1,200"',
        "1,200",
        " 7",
        2**63 - 1,
        f"{2**53 + 1}.0",
        2**63,
    ]
    lines += [f"{prefix},{volume},V{n}" for n, volume in enumerate(volumes)]
    symbols = [
        "",
        '""',
        "NA",
        "null",
        " P ",
        'in"side',
        "#1",
        "back\\slash",
        '"cut',
        '"a"b',
    ]
    lines += [f"{prefix},7,{symbol}" for symbol in symbols]
    prices = [
        "",
        '""',
        '"2.5"',
        "-1",
        "+3",
        "1e2",
        "NaN",
        "inf",
        "12d",
        "0x1p3",
        "5 ₫",
        ".",
    ]
    lines += [f"2025-01-03,1,1,1,{price},7,P{n}" for n, price in enumerate(prices)]
    lines += [
        HEADER,
        " ",
        ",,,,,,",
        "#,1,1,1,1,1,HASH",
        "NaT,1,1,1,1,1,",
        prefix,
        lines[2] * 40,
    ]
    lines += [lines[2].replace(",AAA", "0,AAA")]
    return [(5 * n, f"part{n // 50}.csv", line) for n, line in enumerate(lines)]
