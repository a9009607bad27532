"""Small edge-case operational tables that satisfy key constraints but violate all other assumptions.

All data is synthetic, and the malformed JSON and XML are intentional. Values are sampled from
short lists so that ties, duplicates and boundary cases are common.
"""

import base64
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import uid

EXTRACT_TIMES = [
    datetime(2023, 11, 3, 2),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 3, 10, 2, 30),
]
# Dates near the extracts, the model cutoff, and the DST transitions in the test time zone.
DAYS = [
    datetime(2023, 11, 1),
    datetime(2023, 11, 5),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10),
]
TEXTS = [None, "", " ", "Elm", "elm", "Elm ", "L'Anse", "Åva", "Åva", "Лес", "a b c"]
COORDINATES = [
    *[(50.0, 10.0 + 0.13 * step) for step in range(5)],
    *[
        (0.0, 179.99),
        (0.01, -179.98),
        (0.0, 180.0),
        (0.0, -180.0),
        (90.0, 0.0),
        (89.99, 135.0),
    ],
    *[(None, 1.0), (1.0, None), (999.0, 0.0), (float("nan"), 0.0)],
]


def make_edge_case_tables(seed=0):
    """Generate rows for every operational table, keyed by table name."""
    rng = random.Random(seed)
    factories = (
        _make_geography_tables,
        _make_user_tables,
        _make_treasure_tables,
        _logs,
        _make_weather_tables,
        _make_geo_file_tables,
        _make_sales_tables,
        _make_survey_tables,
    )
    return {name: rows for factory in factories for name, rows in factory(rng).items()}


def _random_row(rng, **choices):
    return {name: rng.choice(options) for name, options in choices.items()}


def _foreign_key_choices(count):
    """Return skewed foreign keys, with a null and an orphan; about a third are the first ID."""
    return [None, uid(9999), *map(uid, range(count)), *[uid(0)] * (count // 2)]


def _random_coordinates(rng):
    return dict(zip(("latitude", "longitude"), rng.choice(COORDINATES)))


def _make_geography_tables(rng):
    countries = [
        ("AA", "AAA", "North Land"),
        ("BB", "BBB", "South Land"),
        ("CC", None, "North Land"),
        ("DD", "DDD", None),
        ("ab", "c", "Été"),
        ("a", "bc", "Été"),
    ]
    names = ["Elm", " ELM ", *TEXTS]
    codes = ["AA", "AA", "AA", "BB", "CC", "DD", "??", None]
    cities = [
        {"city_id": uid(number), **_random_coordinates(rng)}
        | _random_row(
            rng, city_name=names, postal_code=[None, "00120"], country_code=codes
        )
        for number in range(80)
    ]
    cities[0] |= {"city_name": "Elm", "latitude": 50.0, "longitude": 10.0}
    cities[0] |= {"postal_code": "00120", "country_code": "AA"}
    return {
        "country": [dict(zip(("code", "code3", "name"), c)) for c in countries],
        "city": cities,
    }


def _extracts(rng, key, ids, **choices):
    rows = []
    for entity_id in ids:
        values = _random_row(rng, **choices)
        for extracted_at in EXTRACT_TIMES:
            values |= {
                name: rng.choice(choices[name])
                for name in choices
                if rng.random() < 0.25
            }
            if rng.random() < 0.8:
                rows.append({key: entity_id, "extracted_at": extracted_at, **values})
    return rows


def _make_user_tables(rng):
    text_choices = dict.fromkeys(("first_name", "last_name", "number", "street"), TEXTS)
    users = _extracts(
        rng,
        "id",
        map(uid, range(40)),
        city_city_id=_foreign_key_choices(12),
        **text_choices,
    )
    return {"user_table": users}


def _make_treasure_tables(rng):
    ratings = [None, -1, 5, *[0, 0, 0, 1, 2, 3, 4] * 4]
    foreign_keys = {
        "city_city_id": _foreign_key_choices(12),
        "owner_id": _foreign_key_choices(20),
    }
    treasures = [
        {"id": uid(n)}
        | _random_row(rng, difficulty=ratings, terrain=ratings, **foreign_keys)
        for n in range(40)
    ]
    stage_choices = {
        "container_size": [None, 0, 3],
        "description": [*TEXTS, 'say "hi"\\\n\r\t\x00🙂', "long " * 4000],
        "sequence_number": [None, 1, 1, 2, 3],
        "type": [None, 0, 1],
        "visibility": [None, 3, *[0, 1, 2] * 5],
    }
    stages = [
        {"id": uid(n), **_random_coordinates(rng)} | _random_row(rng, **stage_choices)
        for n in range(70)
    ]
    bridge = [
        {"treasure_id": uid(treasure), "stages_id": uid(rng.randrange(74))}
        for treasure in range(42)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 2, 3, 5]))
    ]
    return {
        "treasure": treasures,
        "stage": stages,
        "treasure_stages": bridge + bridge[5::9],
    }


def _logs(rng):
    half_hours = [
        day + timedelta(minutes=30 * step) for day in DAYS for step in range(20)
    ]
    timestamps = [
        None,
        *EXTRACT_TIMES * 3,
        *half_hours,
        *(t + timedelta(microseconds=1) for t in DAYS),
    ]
    durations = [
        timedelta(seconds=s) for s in (0, 0.9, -1.9, 1, 59.5, 900, 3600, 86400, 86401)
    ]
    delays = [timedelta(hours=hours) for hours in (0, 1, 1.001, 24 * 40)]
    log_types = {"log_type": [None, 0, 1, 7, *[2] * 9]}
    logs = []
    for number in rng.sample(range(5000), 700):
        log_time = rng.choice(timestamps)
        base_time = log_time or DAYS[1]
        edge_case_starts = [
            None,
            datetime(1970, 1, 1),
            datetime(2100, 1, 1, 23),
            datetime(2100, 1, 2),
        ]
        start = (
            rng.choice(edge_case_starts)
            if rng.random() < 0.08
            else base_time - rng.choice(durations)
        )
        logs.append(
            {"id": uid(number), "log_time": log_time, "session_start": start}
            | {"received_at": base_time + rng.choice(delays)}
            | _random_row(
                rng,
                hunter_id=_foreign_key_choices(38),
                treasure_id=_foreign_key_choices(38),
                **log_types,
            )
        )
    return {"treasure_log": logs}


def make_weather_body(day, rain, **overrides):
    """Build a response body with one hour per value in `rain`; `overrides` replace whole arrays."""
    hourly = {
        "time": [
            f"{day + timedelta(hours=hour):%Y-%m-%dT%H:%M}" for hour in range(len(rain))
        ],
        "temperature_2m": [1.5] * len(rain),
        "precipitation": rain,
        "weathercode": [61] * len(rain),
    }
    return json.dumps({"latitude": 1.0, "hourly": hourly | overrides})


def _make_weather_bodies(rng, day):
    rain = rng.choices([None, 0, 0.99, 1, 1.0, 7.5], k=rng.choice([30, 48, 60]))
    valid = make_weather_body(day, rain)
    hour = f"{day:%Y-%m-%d}T01:00"
    invalid_times = [
        None,
        "n/a",
        "",
        "2024-02-30T01:00",
        hour + ":00",
        hour + "\n",
        " " + hour,
    ]
    return [
        *[valid] * 6,
        make_weather_body(day - timedelta(hours=3), [2.0] * 30),
        make_weather_body(day, rain, temperature_2m=[None, 2]),
        make_weather_body(day, rain, weathercode=[None, 3, -1]),
        make_weather_body(
            day, rain, time=[hour, hour, hour[:-2] + "59", hour[:-5] + "24:00"]
        ),
        make_weather_body(
            day, rain, time=[*invalid_times, hour.replace("T", " "), hour]
        ),
        make_weather_body(day, rain, time=[None]),
        make_weather_body(day, []),
        make_weather_body(day, rain, time=[hour, 5]),
        make_weather_body(day, rain, time=hour),
        make_weather_body(day, rain, precipitation=None),
        make_weather_body(day, rain, precipitation=["1.0"]),
        make_weather_body(day, rain, weathercode=[1.5]),
        *[
            valid[:-1],
            valid[:200],
            valid + " x",
            valid + "}",
            f"[{valid}]",
            valid.replace('"', "'"),
        ],
        *[
            valid + ',"x":1',
            f"{valid},{valid}",
            None,
            "",
            "null",
            "{}",
            "<html>try later</html>",
        ],
        *[
            valid + '],"x":[1',
            f'{valid}],"items":[{{}},{valid}',
            valid + ',{"seal":0}]} ',
            valid + "\n",
        ],
        *[
            '{"latitude": 2,' + body[1:]
            for body in (valid, make_weather_body(day, rain, time=[hour]))
        ],
    ]


def _make_weather_tables(rng):
    responses, request_count = [], 0
    for city in [*range(9), 9999]:
        for day in [*DAYS, datetime(2024, 3, 1)]:
            bodies = _make_weather_bodies(rng, day)
            request_count = request_count + 1
            earlier_attempts = [
                (
                    rng.choice([200, 200, 503, None]),
                    rng.choice(_make_weather_bodies(rng, day)),
                )
            ]
            last_attempt = (
                None if request_count == len(bodies) + 1 else 200,
                bodies[request_count % len(bodies)],
            )
            for attempt, (status, body) in enumerate(
                [*earlier_attempts[: request_count % 3], last_attempt]
            ):
                request = {
                    "city_id": uid(city),
                    "start_date": day.date(),
                    "end_date": day.date(),
                }
                fetched_at = datetime(2024, 3, 20 + attempt)
                responses.append(
                    request | dict(fetched_at=fetched_at, status_code=status, body=body)
                )
    return {"weather_response": responses + responses[::5]}


def city_element(number, name="Elm", post="00120", lat="5.0e+001", long="10"):
    city_id = base64.b64encode(uid(number)).decode()
    geo = f"<geo><lat>{lat}</lat><long>{long}</long></geo>"
    return f'<city ci_name="{name}" city_id="{city_id}" post="{post}">{geo}</city>'


def _make_geo_file_tables(rng):
    def country(*cities, attributes='co_name="North Land" sc="AA" lc="AAA"'):
        return f"<country {attributes}>{''.join(cities)}</country>"

    def country_list(*countries):
        declaration = '﻿<?xml version="1.0" encoding="UTF-8"?>\r\n'
        return f"{declaration}<CountryList>{''.join(countries)}</CountryList>"

    raw_coords = [
        "n/a",
        "",
        " 1",
        "1.",
        ".5",
        "+1E3",
        "-0",
        "1e",
        "NaN",
        "0x1F",
        "1d",
        "1'",
        "1\n",
    ]
    invalid_ids = ["", "AAAA", "A" * 24, "A" * 21 + "?==", "A" * 22 + "== ", "'"]
    valid_xml = country_list(
        country(city_element(0), city_element(1, "L'Anse &amp; &#241; &quot;x&quot;"))
    )
    documents = [
        valid_xml,
        valid_xml,
        valid_xml[1:] + "\n<!-- the end -->\n",
        valid_xml.replace("><", ">\n  <"),
        valid_xml.replace(
            "<CountryList>", '<!-- made up --><!DOCTYPE CountryList><CountryList v="1">'
        ),
        country_list(
            country(
                *(
                    city_element(100 + n, lat=x, long=x)
                    for n, x in enumerate(raw_coords)
                )
            )
        ),
        country_list(
            country(
                *(
                    f'<city city_id="{city_id}" ci_name=" x "/>'
                    for city_id in invalid_ids
                )
            )
        ),
        country_list(
            country(),
            "<country/>",
            country("<city/>", "<city><geo/></city>", attributes=""),
        ),
        country_list(country(city_element(2, "Old"), city_element(2, "", post=""))),
        country_list(
            country(city_element(3), attributes='co_name="Twin" sc="T1" lc=""')
        ),
        country_list(country(city_element(4), attributes='co_name="Twin" sc="T2"')),
        country_list(country(city_element(5), attributes='co_name="D\'Or" sc=""')),
        country_list(
            country(attributes='co_name="ÉTÉ " sc="AB " lc="C"'),
            country(city_element(6)),
        ),
        country_list(
            country(attributes='co_name="été" sc="A" lc="bc"'), "<note>text</note>"
        ),
        country_list(
            "<!-- </CountryList> -->", country(city_element(7, lat="1</lat><lat>2"))
        ),
        country_list(),
        "<CountryList/>",
        *[
            valid_xml[:-1],
            valid_xml[:150],
            valid_xml + "x",
            valid_xml + "<CountryList/>",
            " " + valid_xml,
        ],
        valid_xml.replace("&amp;", "&"),
        valid_xml.replace("</geo>", "</Geo>"),
        valid_xml.replace("CountryList", "Other"),
        valid_xml.replace("Elm", "&e;").replace(
            "\r", '<!DOCTYPE CountryList [<!ENTITY e "Elm">]>'
        ),
        country_list(
            country(city_element(8).replace("city ", "City ").replace("/city", "/City"))
        ),
        valid_xml.replace("ci_name", "CI_NAME"),
        valid_xml + "<!-- a -- b -->",
        valid_xml.replace('post="', 'post="1" post="'),
        country_list(
            country(city_element(9, "null", lat="<![CDATA[4]]>", long="1<b>2</b>"))
        ),
        country_list(country(city_element(9, "null", "a\tb\r\nc"))),
        "",
    ]
    files = [
        {"file_id": n, "file_name": f"{n}.xml", "xml_text": doc}
        for n, doc in enumerate(documents)
    ]
    return {"geo_file": rng.sample(files, len(files))}


def _make_sales_tables(rng):
    offsets = [timedelta(days=-1), timedelta(0), timedelta(microseconds=1)]
    timestamps = [
        extracted_at + offset for extracted_at in EXTRACT_TIMES for offset in offsets
    ]
    choices = {
        "order_date": [
            None,
            date(2100, 1, 1),
            date(2100, 1, 2),
            *[d.date() for d in DAYS] * 2,
        ],
        "sales_rep_id": [None, 99, *range(20), *[0] * 10],
        "amount": [
            None,
            Decimal("-5.25"),
            Decimal("0.10"),
            Decimal("9999999999999999.99"),
        ],
    }
    orders = [
        {"order_id": order_id, "entered_at": entered_at} | _random_row(rng, **choices)
        for order_id in range(150)
        for entered_at in rng.sample(timestamps, rng.choice([1, 1, 2, 4]))
    ]
    reps = _extracts(rng, "sales_rep_id", range(20), name=TEXTS, office=TEXTS[:6])
    return {"sales_rep": reps, "sales_order": orders + orders[::7]}


def _make_survey_tables(rng):
    locations = [
        "1 High St Port Town",
        "Port Town",
        " Port Town",
        "Town",
        "a b  c",
        "a b c ",
        "",
    ]
    choices = {
        **dict.fromkeys(("project_sk", "flow_sk", "topic_sk", "location_sk"), range(3)),
        **dict.fromkeys(
            ("answers_filled", "answers_not_filled"), [None, 0, 0, 0, 2**31 - 1]
        ),
        "user_sk": range(12),
        "role": ["PARTICIPANT", "PARTICIPANT", "participant", "PARTICIPANT ", "ADMIN"],
        "flow_type": ["linear"],
        "title": ["Safer cycle lanes", "safer cycle lanes", "Other", ""],
        "location": [*locations, "a\nb c d", "a b c\n"],
        "country": ["Old Thulmere", "Thulmere", "Dravik & Solmeth", ""],
        "date_sk": range(6),
        "year": [None, 2023, 2024],
        "month": [None, 1, 13],
        "dayofmonth": [None, 1, 2, 31],
        "hoursofday": [None, 0, 7, 13, 24, 100, -1],
        "dayofweek": [None, -1, 0, 1, 6, 7],
    }
    return {
        "survey_response": [
            {"survey_sk": n} | _random_row(rng, **choices) for n in range(200)
        ]
    }
