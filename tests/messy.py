"""Made-up feeds in which the odd cases are common: ties, nulls at every depth, repeats and a shared user id.

Values come from small pools and times from a coarse grid, so that rows collide and gaps of exactly half an
hour, midnights and equal counts all occur. The damaged JSON lines are damaged on purpose.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import event_id, to_epoch_micros, param, seoul, session_param, utc

SHARED_USER = "0" * 32

# The last two entries sort differently by code point than by UTF-16 unit.
_EDGE_CASE_TEXTS = ["", " a", "A", "한글", "é", "～", "\U0001f600"]
_USERS = [
    *[SHARED_USER] * 16,
    None,
    None,
    *_EDGE_CASE_TEXTS,
    *(f"u{number}" for number in range(22)),
]
_EVENT_NAMES = [
    *["detail_view", "plan_view", "checkout_start", "purchase"] * 4,
    "search",
    "rate",
    None,
    *_EDGE_CASE_TEXTS[-3:],
    "",
]
_PLATFORMS = [*["Android"] * 4, *["Web"] * 3, "iOS", "iOS", "web", "iOS ", None]
_VERSIONS = ["1.9", "1.9", "1.10", "1.10", "w1", "", None]
_PARAM_KEYS = [
    "page",
    "page",
    "content_id",
    "engagement_ms",
    "search_term",
    "Page",
    "a,b",
    "",
    None,
]
_CATALOG_PARAM_LISTS = [
    "event_id",
    "event_id,page",
    "event_id, page,",
    "event_id,page,content_id",
    "\tpage",
    "",
    None,
]
_START_TIMES = [
    *(seoul("2023-12-26 23:00") + timedelta(days) for days in range(22) if days != 9),
    *[seoul("2023-12-31 23:00"), seoul("2024-01-14 23:00")] * 6,
    seoul("2024-02-11 23:00"),
    seoul("2023-01-14 23:00"),
    utc("2023-11-05 08:30"),
    utc("1969-12-31 23:30"),
]
_DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0, 0.1, -1, 7, 8, 31, 24 * 9)]


def generate_feeds(seed: int, events: int = 2_500) -> dict[str, list[dict]]:
    random = Random(seed)
    log = [_random_event(random) for _ in range(events)]
    log += [
        {**row, "received_at": row["received_at"] + random.choice(_DELAYS)}
        for row in random.choices(log, k=200)
    ]
    random.shuffle(log)
    edits = [_random_catalog_edit(random, number) for number in range(30)]
    logins = [_random_login(random, number) for number in range(120)]
    return {
        "user_event_log": log,
        "event_info": _with_duplicates(
            random, [_random_catalog_row(random) for _ in range(10)]
        ),
        "event_lines": [
            _random_line(random, number, random.choice(log)) for number in range(400)
        ],
        "event_info_edits": _with_duplicates(random, edits),
        "app_releases": [_random_release(random, number) for number in range(24)],
        "account_logins": _with_duplicates(random, logins),
    }


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    return rows + random.choices(rows, k=len(rows) // 5)


def _random_timestamp(random: Random) -> datetime:
    offset = timedelta(
        minutes=5 * random.randrange(26),
        microseconds=random.choice([0, 0, 0, 0, 1, -1, 250_000]),
    )
    return random.choice(_START_TIMES) + offset


def _random_param(random: Random) -> dict | None:
    key = random.choice([*_PARAM_KEYS, "event_id", "ga_session_id"])
    text = random.choice([None, None, "7", *_EDGE_CASE_TEXTS])
    number = random.choice([None, None, 0, 1, 7, -3, 2**63 - 1])
    return random.choices(
        [param(key, text, number), {"key": key, "value": None}, None], [18, 1, 1]
    )[0]


def _random_event(random: Random) -> dict:
    at = _random_timestamp(random)
    params = [_random_param(random) for _ in range(random.choice([0, 1, 1, 1, 2, 4]))]
    identifier = random.randrange(1, 9)
    if identifier == 8:
        params.append(param("old_key" if at.year < 2024 else "new_key", "x"))
    if random.random() < 0.9:
        params.insert(0, event_id(identifier))
    if random.random() < 0.8:
        params.append(session_param(random.choice([0, at.toordinal(), at.toordinal()])))
    if random.random() < 0.1:
        random.shuffle(params)
    return {
        "event_timestamp": at if random.random() < 0.97 else None,
        "event_name": random.choice(_EVENT_NAMES),
        "user_pseudo_id": random.choice(_USERS),
        "platform": random.choice(_PLATFORMS),
        "app_info": (
            {"version": random.choice(_VERSIONS)} if random.random() < 0.93 else None
        ),
        "event_params": random.choices([params, [], None], [30, 1, 1])[0],
        "received_at": at + random.choice(_DELAYS),
    }


def _random_catalog_row(random: Random) -> dict:
    return {
        "event_id": random.choice([None, 1, 1, 2, 3, 4, 5, 6, 20]),
        "event_name": random.choice(_EVENT_NAMES),
        "params": random.choice(_CATALOG_PARAM_LISTS),
        "category": random.choice(["play", None]),
        "description": random.choice(_EDGE_CASE_TEXTS),
    }


def _random_catalog_edit(random: Random, number: int) -> dict:
    kind = random.choice(["upsert", "upsert", "upsert", "delete", "draft", "Upsert"])
    at = random.choice(_START_TIMES) + timedelta(hours=1)
    return {
        "edit_id": number,
        "edited_at": at,
        "edit_kind": kind,
        **_random_catalog_row(random),
    }


def _random_release(random: Random, number: int) -> dict:
    return {
        "release_id": number,
        "platform": random.choice(["Android", "iOS", "Web"]),
        "version": random.choice([*_VERSIONS, "9.0"]),
        "released_at": random.choice(
            [None, seoul("2023-12-01 00:00"), seoul("2024-01-03 08:59")]
        ),
    }


def _random_login(random: Random, number: int) -> dict:
    user = random.choice([*_USERS, "never_active"])
    account = random.randrange(-5, 150)
    return {
        "login_id": number,
        "logged_in_at": _random_timestamp(random),
        "user_pseudo_id": user,
        "account_id": account,
    }


def _random_line(random: Random, number: int, logged: dict) -> dict:
    """A line that repeats a logged event, nearly repeats it, or is broken."""
    at = logged["event_timestamp"]
    document = {
        **logged,
        "event_timestamp": at and to_epoch_micros(at),
        "sdk": {"flags": [1, "x"]},
    }
    del document["received_at"]
    changes = [
        *[{}] * 6,
        *({"app_info": value} for value in (None, {}, "1.9", [])),
        *(
            {"event_params": value}
            for value in (
                None,
                [],
                [None],
                [{}],
                [{"value": {}}],
                3,
                {},
                ["x"],
                [{"value": 1}],
            )
        ),
        *(
            {"event_params": [{"value": {"int_value": value}}]}
            for value in (-(2**63), 2**63, 1.5, "1", True)
        ),
        *(
            {"event_timestamp": value}
            for value in (0, "yesterday", True, 1.5e15, 2**62)
        ),
        *[
            {
                "event_timestamp": 1_706_713_200_000_000,
                **dict.fromkeys(list(logged)[1:-1]),
            }
        ]
        * 2,
    ]
    text = json.dumps(
        {**document, **random.choice(changes)}, ensure_ascii=random.random() < 0.5
    )
    damaged = [
        None,
        "",
        " ",
        "null",
        "42",
        "{}",
        f"[{text}]",
        text[:-1],
        text[:40],
        text + text,
        text + "}",
    ]
    payload = random.choices([text, f" {text}\n", random.choice(damaged)], [8, 1, 2])[0]
    return {
        "line_id": number,
        "received_at": seoul("2024-02-01") + timedelta(minutes=7 * number),
        "payload": payload,
    }
