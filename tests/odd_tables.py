"""Small synthetic input tables with deliberately malformed payloads and edge-case rows."""

import json
import math
import random
from datetime import date, timedelta

from loadcast.columns import FEATURES
from tests.support import (
    hour,
    make_instance,
    write_input_file,
    make_model_version,
    make_page,
    make_payload,
    make_record,
    make_request,
    make_term,
    utc,
)

NAN, INF = float("nan"), float("inf")

LONG, GAPPY, CONSTANT, ALL_NULL, SHORT, UNLOCATED, UNLISTED, HALF_HOURLY, LONE = range(
    1, 10
)
LAST_HOUR = 1600

CSV_HEADER = "period,respondent,respondent-name,type,type-name,value,value-units"


def write_edge_case_tables(data_dir: str) -> None:
    builders = {
        "load_series": _series,
        "demand_hourly": _demand,
        "weather_hourly": _weather,
        "demand_pages": _pages,
        "weather_payloads": _payloads,
        "weather_grids": _grids,
        "demand_exports": _exports,
        "scoring_requests": _requests,
        "model_versions": _models,
        "tuning_trials": _trials,
        "forecast_log": _forecasts,
        "own_holidays": _holidays,
    }
    for name, build in builders.items():
        rows = build()
        random.Random(name).shuffle(rows)
        write_input_file(data_dir, name, rows[::2])
        write_input_file(data_dir, name, rows[1::2])


def _series() -> list:
    series_with_location = [
        (series, None, 1)
        for series in (LONG, CONSTANT, ALL_NULL, SHORT, HALF_HOURLY, LONE)
    ]
    return [
        *series_with_location,
        (GAPPY, "gappy", 2),
        (UNLOCATED, "nowhere", None),
        (99, "no load", 77),
    ]


def _demand() -> list:
    rng = random.Random(1)

    def generate_load(hour_offset: float) -> float:
        return (
            int(9000 + 2000 * math.sin(hour_offset * math.tau / 24) + rng.gauss(0, 300))
            / 10
        )

    anomalies = {
        300: None,
        700: NAN,
        701: INF,
        900: 1e5,
        950: -40.0,
        1000: 0.0,
        1001: -0.0,
        1590: 0.0,
    }
    rows = [
        (LONG, "QAAA", hour(n), anomalies.get(n, generate_load(n)))
        for n in range(LAST_HOUR + 1)
    ]
    rows += [
        (GAPPY, "QAAA", hour(n), generate_load(n))
        for n in [*range(200), *range(1100, 1500)]
        if n % 37
    ]
    rows += [(GAPPY, "QAAA", hour(n), None) for n in (-3, 1502, 1503)]
    rows += [(CONSTANT, "qaaa", hour(n), 100.1) for n in range(1100, LAST_HOUR + 1)]
    rows += [(ALL_NULL, "QBBB", hour(n), None) for n in range(0, 60, 2)]
    rows += [
        (series, "QBBB ", hour(n), generate_load(n))
        for series in (SHORT, UNLOCATED, UNLISTED)
        for n in range(169)
    ]
    rows += [(HALF_HOURLY, "QCCC", hour(n / 2), generate_load(n)) for n in range(420)]
    rows += [(LONE, "QCCC", utc("2022-01-01T03:00"), None)]
    return rows + rows[::50] + [rows[5]] * 400


def _weather() -> list:
    rng = random.Random(2)
    rows = []
    for location, hour_offsets in (
        (1, [*range(LAST_HOUR + 1), *(n + 0.5 for n in range(150))]),
        (2, range(20, 1490)),
    ):
        for n in hour_offsets:
            temperature = int(150 + 100 * math.sin(n / 90) + rng.gauss(0, 20)) / 10
            rain = rng.choice([0.0, 0.0, -0.0, 0.4])
            anomalies = {
                500: (None, 0.0, 0.0, 0.0),
                501: (NAN, 1.0, INF, None),
                1580: (3.0, None, 0.0, 0.0),
            }
            rows.append(
                (location, hour(n), *anomalies.get(n, (temperature, rain, rain, 0.0)))
            )
    return rows + rows[::40]


def _pages() -> list:
    now = hour(LAST_HOUR + 2.25)
    valid_body = json.dumps(
        {"response": {"total": 1, "data": [make_record(hour(LAST_HOUR), 1)]}}
    )
    values = [
        " 12.5 ",
        "+1e3",
        ".5",
        "7.",
        -3,
        "",
        "n/a",
        "NaN",
        "Infinity",
        "12d",
        "1,234",
        "1e999",
        None,
        True,
        [1],
    ]
    window_records = [
        make_record(hour(LAST_HOUR + 2 - hours_ago), 800 + hours_ago)
        for hours_ago in (-1, 0, 1, 48, 49)
    ]
    facets = [
        {"type": "d"},
        {"type": "D "},
        {"type": None},
        {"respondent": "qaaa"},
        {"respondent": None},
    ]
    invalid_timestamps = [
        "2025-02-30T01",
        "2025-03-01T24",
        "2025-03-01T1",
        "2025-03-01 01",
        "2025-03-01T01\n",
        None,
    ]
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        valid_body[:-4],
        valid_body + "<html>",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
        f"[{valid_body}]",
    ]
    schema_mismatches = [
        '{"response":{"data":{}}}',
        '{"response":{"data":"[]"}}',
        '{"response":5}',
        [5],
        [None],
        [{}],
    ]
    contents = [
        window_records,
        [],
        [make_record(hour(LAST_HOUR), 5, **facet) for facet in facets],
        *(
            [make_record(hour(LAST_HOUR), 1), make_record(text, 2)]
            for text in invalid_timestamps
        ),
        *malformed_bodies,
        *schema_mismatches,
    ]
    pages = [make_page(index, now, content) for index, content in enumerate(contents)]
    pages.append(
        make_page(
            90,
            hour(190),
            [make_record(hour(160 + n), v) for n, v in enumerate(values)],
            series_id=UNLOCATED,
        )
    )

    revised_period = hour(600)
    for index, (delay_hours, values) in enumerate(
        [(1, [1]), (2, [1, None]), (2, [None]), (4, [2, 3]), (48, [3])]
    ):
        pages.append(
            make_page(
                100 + index,
                hour(600 + delay_hours),
                [make_record(revised_period, value) for value in values],
            )
        )
    pages += [make_page(110, hour(697), []), make_page(111, hour(747), [])]
    pages += [
        make_page(1000 + n, hour(650), [make_record(hour(640), n % 3)], series_id=GAPPY)
        for n in range(320)
    ]

    def make_pull_page(
        page_id: int, pull_id: int, offset: int, n_records: int, total, length: int = 2
    ) -> dict:
        records = [make_record(hour(offset + n), n) for n in range(n_records)]
        request_fields = {
            "series_id": 50,
            "pull_id": pull_id,
            "page_offset": offset,
            "page_length": length,
        }
        return make_page(page_id, hour(9), records, total, **request_fields)

    pages += [
        make_pull_page(200, 200, 0, 2, "5"),
        make_pull_page(201, 200, 2, 1, 5),
        make_pull_page(202, 200, 2, 2, 5),
        make_pull_page(203, 200, 4, 1, 5),
    ]
    pages += [
        make_pull_page(204, 200, 3, 2, 5),
        make_pull_page(205, 200, 6, 2, 5),
        make_pull_page(206, 200, -2, 2, 5),
    ]
    pages += [
        make_pull_page(210, 210, 0, 2, 6),
        make_pull_page(211, 210, 4, 2, 6),
        make_pull_page(220, 220, 2, 2, 4),
        make_pull_page(230, 230, 0, 2, "x"),
    ]
    return pages + [
        make_pull_page(240, 240, 0, 2, 2, length=0),
        make_pull_page(250, 250, 0, 2, "9" * 18),
        make_pull_page(260, 260, 0, 2, "9" * 19),
    ]


def _payloads() -> list:
    def make_hourly_times(start_date: str, n_days: int = 1) -> list[str]:
        return [
            f"{utc(start_date) + timedelta(hours=n):%Y-%m-%dT%H:%M}"
            for n in range(24 * n_days)
        ]

    noon = utc("2025-03-09T16:00")
    one_hour = ["2025-03-09T08:00"]
    return [
        make_payload(
            1, noon, make_hourly_times("2025-03-06", 5), temperature_2m=list(range(120))
        ),
        make_payload(2, noon, one_hour * 2, rain=[2.0, None]),
        make_payload(
            3,
            utc("2025-11-02T17:30"),
            [*make_hourly_times("2025-11-02"), "2025-11-02T01:30"],
        ),
        make_payload(4, hour(LAST_HOUR + 2.25), make_hourly_times("2025-03-13", 2)),
        make_payload(5, hour(1489), make_hourly_times("2025-03-08"), location_id=2),
        make_payload(6, noon, []),
        make_payload(7, noon, one_hour, rain=[]),
        make_payload(8, noon, one_hour, rain=None),
        make_payload(9, noon, one_hour, rain="[1]"),
        make_payload(10, noon, one_hour, rain=["1.5"]),
        make_payload(11, noon, one_hour, rain=[True]),
        make_payload(12, noon, one_hour, rain=["NaN"]),
        make_payload(13, noon, one_hour, rain=["x", "y"]),
        make_payload(14, noon, ["2025-03-09T24:00"], rain=["x"]),
        make_payload(15, noon, ["2025-03-09T08:00:00"]),
        make_payload(16, noon, [None]),
        make_payload(17, noon, [20250309]),
        make_payload(
            18,
            noon,
            make_payload(0, noon, one_hour, rain=[7.5])["body"].replace("7.5", "1e999"),
        ),
        *(
            make_payload(20 + n, noon, text)
            for n, text in enumerate(
                [None, "", "{", '{"hourly":[]}', '{"hourly":{}} x']
            )
        ),
    ]


def _grids() -> list:
    start = int(hour(10).timestamp())

    def make_grid(
        grid_id: int,
        span,
        step,
        size,
        zone="America/New_York",
        pull_hour: float = 100,
        snow=0,
    ) -> tuple:
        values = [[NAN, None, INF, 4.0 + grid_id][n % 4] for n in range(size)]
        end = None if span is None else start + span
        return (
            grid_id,
            1,
            hour(pull_hour),
            start,
            end,
            step,
            zone,
            values,
            values,
            values,
            values if snow == 0 else snow,
        )

    zones = [
        None,
        "UTC",
        "America/St_Johns",
        "america/new_york",
        "+02:00",
        "Mars/Olympus",
        "",
    ]
    return [
        *(make_grid(index, 14400, 3600, 4, zone) for index, zone in enumerate(zones)),
        make_grid(10, 14401, 3600, 5),
        make_grid(11, 14400, 900, 16, pull_hour=12),
        make_grid(12, 43200, 10800, 4, pull_hour=200),
        make_grid(13, 0, 3600, 0),
        make_grid(14, -3600, 3600, 0),
        make_grid(15, 14400, 3600, 3),
        make_grid(16, 14400, 0, 4),
        make_grid(17, -14400, -3600, 4),
        make_grid(18, 14400, None, 4),
        make_grid(19, None, 3600, 4),
        make_grid(20, 14400, 3600, 4, snow=None),
        make_grid(21, 14400, 3600, 4, snow=[1.0]),
    ]


def _exports() -> list:
    lines = [
        '2025-01-06T01,QAAA,"Pool, ""North""",D,Demand,10.5,MWh',
        "2025-01-06T01,QAAB,Pool,D,Demand,10.5,MWh",
        "2025-01-06T01,QAAA,Pool,D,Demand,,MWh",
        '"2025-01-06T02",,"",D,demand," 1e2 ", MWh ',
        '2025-01-09T03,QAAA,Énergie \\,D ,,"1,234",MWh',
        "2024-10-31T23,QAAA,#Pool,D,Demand,NaN,MWh",
        "2024-11-01T00,QAAA,Pool,D,Demand,-0,MWh",
        "2025-11-01T00,QAAA,Pool,D,Demand,12d,MWh",
        "",
        CSV_HEADER,
        '2025-01-06T04,QAAA,"Pool,D,Demand,1,MWh',
        '2025-01-06T04,QAAA,Po"ol,D,Demand,1,MWh',
        '2025-01-06T04,QAAA,"Pool" x,D,Demand,1,MWh',
        "2025-01-06T04,QAAA",
        "2025-01-06T04,QAAA,Pool,D,Demand,1,MWh,",
        "2025-01-06T24,QAAA,Pool,D,Demand,1,MWh",
        " 2025-01-06T04,QAAA,Pool,D,Demand,1,MWh",
    ]
    null_value_line = "2025-01-06T02,QAAA,,D,,,"
    return [
        (1, LONG, hour(5), "\r\n".join([CSV_HEADER, *lines, ""])),
        (2, LONG, hour(5), "\n".join([CSV_HEADER, null_value_line, null_value_line])),
        (3, LONG, hour(4), "\n".join([lines[1], lines[3]])),
        (4, 60, hour(5), "\n".join([CSV_HEADER, null_value_line])),
        (5, 61, hour(5), CSV_HEADER),
        (6, 61, hour(5), None),
    ]


def _requests() -> list:
    coercible_instance = make_instance(
        is_weekend="YES",
        is_holiday=1.0,
        did_rain="f",
        did_snow=0,
        hour=7.0,
        month=" +3 ",
        rain="1e-1",
    )
    invalid_overrides = [
        {"hour": 7.5},
        {"hour": 2**31},
        {"month": True},
        {"rain": None, "did_snow": 2},
        {"did_rain": "1.0"},
        {"did_rain": " true"},
        {"lag_24h": [1.0], "lag_168h": "NaN"},
        {"snowfall": False},
        {"temperature_2m": "1e999"},
    ]
    incomplete_instance = {
        name: value for name, value in make_instance().items() if name != "hour_sin"
    } | {"Hour_sin": 1}
    valid_body = json.dumps({"instances": [make_instance()]})
    contents = [
        [make_instance(lag_24h=n, note="x") for n in range(12)],
        [dict(reversed(coercible_instance.items())), make_instance(hour=-(2**31))],
        *(
            [make_instance(), make_instance(**overrides)]
            for overrides in invalid_overrides
        ),
        [incomplete_instance, {}],
        *([], [None], [make_instance(), 5], [[make_instance()]]),
        *(
            None,
            "",
            valid_body[:-1],
            valid_body + "x",
            f"[{valid_body}]",
            '{"instances":{}}',
        ),
    ]
    requests = [make_request(index, content) for index, content in enumerate(contents)]
    requests += [
        make_request(100 + series, [coercible_instance], series)
        for series in range(2, 14)
    ]
    return requests + requests[:3] * 3


def _models() -> list:
    terms = [
        make_term(name, 0.01 * index, center=index, scale=2.0)
        for index, name in enumerate(FEATURES)
    ]

    def make_prod_model(model_id: int, series: int, **fields) -> dict:
        return make_model_version(
            model_id,
            series,
            **{"model_alias": "prod", "intercept": 5.0, "terms": terms} | fields,
        )

    rng = random.Random(3)
    single_run_models = [
        make_model_version(
            1000 + n,
            20,
            7,
            mape=rng.choice([0.1, 0.2, None]),
            rmse=rng.choice([1.0, 2.0, NAN]),
        )
        | {"registered_at": hour(n % 5)}
        for n in range(700)
    ]
    multi_run_models = [
        make_model_version(
            2000 + n, 21, n - 50, mape=(500 - n) // 3 + rng.choice([0.0, 9.0])
        )
        for n in range(500)
    ]
    return [
        make_prod_model(1, LONG, mape=0.01),
        make_prod_model(
            2,
            LONG,
            mape=0.05,
            terms=[*terms[::-1], make_term("lag_24h", 0.1, 3.0, -4.0)],
        ),
        make_model_version(3, LONG, 2, mape=0.05, rmse=3.0, family="boosted_trees"),
        make_prod_model(4, GAPPY, mape=NAN),
        make_model_version(5, GAPPY, 2, mape=0.9, model_alias="staging"),
        make_prod_model(6, CONSTANT, mape=0.2, terms=[]),
        make_model_version(7, CONSTANT, 2, mape=INF),
        make_prod_model(8, ALL_NULL),
        make_prod_model(9, SHORT, mape=0.3),
        make_model_version(10, SHORT, 2, mape=0.1),
        make_prod_model(11, UNLOCATED, terms=None),
        make_prod_model(12, UNLISTED, intercept=NAN),
        make_prod_model(13, HALF_HOURLY),
        make_prod_model(14, HALF_HOURLY, terms=[make_term("rain", 1.0, scale=0.0)]),
        make_prod_model(15, LONE, terms=[make_term("Rain", 1.0)]),
        make_prod_model(16, 10, terms=[make_term("rain", None)]),
        make_prod_model(17, 11, terms=[make_term(None, 1.0)]),
        make_prod_model(18, 12, terms=[None]),
        make_prod_model(19, 13, model_alias="Prod"),
        *single_run_models,
        *multi_run_models,
    ]


def _trials() -> list:
    def make_params_json(alpha, l1_ratio) -> str:
        return json.dumps({"alpha": alpha, "l1_ratio": l1_ratio})

    rows = [
        (1, 1, LONG, "elastic_net", 1, make_params_json(9, 0.1), 0.1),
        (2, 1, LONG, "elastic_net", 0, make_params_json(0.01, 0.9), 0.1),
        (3, 1, LONG, "elastic_net", 0, make_params_json(9, 0.2), 0.1),
        (4, 1, LONG, "elastic_net", 2, make_params_json(9, 0.3), -INF),
        (5, 2, LONG, "elastic_net", 0, make_params_json(9, 0.4), NAN),
        (6, 3, LONG, "Elastic_net", 0, None, 0.3),
        (7, 4, GAPPY, "elastic_net", 0, make_params_json(1, 0), 0.2),
        (8, 5, GAPPY, "elastic_net", 0, make_params_json(1, 1), 0.2),
        (9, 6, CONSTANT, "elastic_net", 0, make_params_json(2, 0), 0.2),
        (10, 7, SHORT, "elastic_net", 0, "{", None),
    ]
    return rows + rows[:4]


def _forecasts() -> list:
    rows = [(2, LONG, hour(n), hour(n - 24), 900.0) for n in range(690, 1010)]
    rows += [
        (2, LONG, hour(n), hour(n - 2), [None, NAN, 950.0][n % 3])
        for n in range(720, 760)
    ]
    rows += [
        (model, CONSTANT, hour(n), hour(0), p)
        for model, p in ((6, 100.1), (7, 99.0))
        for n in range(1200, 1260)
    ]
    rows += [(9, SHORT, hour(5), hour(0), 1.0), (9, SHORT, hour(5), hour(1), None)]
    rows += [(500, GAPPY, hour(n), hour(0), 700.0) for n in range(190, 210)]
    return rows + rows[::9]


def _holidays() -> list:
    return [
        (None, "open"),
        (date(2025, 1, 5), None),
        (date(2025, 1, 7), "a"),
        (date(2025, 1, 7), "b"),
    ]
