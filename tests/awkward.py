"""Small synthetic tables covering the edge cases that the schemas allow.

Timestamps lie on a coarse grid or one microsecond off it, so ties and exact boundaries are common.
They are not monotonic in `seq`. One character sends a third of the events, rows are duplicated,
ids can be negative, and nullable columns contain nulls.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from musterline.operators.events import LOGIN, LOGOUT
from musterline.sources import schemas
from musterline.sources.schemas import Table
from tests.support import at

STUCK_CHARACTER_ID = 9399999999951729
CHARACTER_IDS = [STUCK_CHARACTER_ID, STUCK_CHARACTER_ID + 1, -5, *range(1, 38)]
OUTFIT_IDS = [0, 0, 0, 100, 100, 100, -3, *range(101, 112)]
LABELS = [
    "RED",
    "RED",
    "RED",
    "red",
    "RED ",
    "",
    'a"b\\c\nd',
    "é",
    "é",
    "\U0001f600",
    "～",
]

# Synthetic, deliberately malformed inputs.
MALFORMED_JSON = [
    None,
    "",
    "null",
    "7",
    "[]",
    "{bad",
    "{'a':'1'}",
    '{"payload":{"character_id":"1"',
]
INVALID_INTEGERS = ["", " 7", "7\n", "7.0", "x", "٧", "+", "9223372036854775808"]
NON_STRING_VALUES = [7, True, [], {}, ["7"]]


def generate_edge_case_tables(seed: int) -> dict[Table, list[tuple]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[Table, list[tuple]]:
        return {
            schemas.PLAYER_EVENTS: self.delivered(self.events()),
            schemas.FEED_FRAMES: self.delivered(
                [self.frame(*row) for row in self.events()]
            ),
            schemas.PROFILE_VERSIONS: self.delivered(
                [self.version(i) for i in range(-5, 220)]
            ),
            schemas.PROFILE_RESPONSES: self.delivered(
                [self.response(i) for i in range(90)]
            ),
            schemas.LOOKUP_CALLS: self.delivered([self.call(i) for i in range(60)]),
            schemas.SERVICE_LOG: [self.log_entry(i) for i in range(160)],
            schemas.ONLINE_PLAYERS: [
                (character_id,)
                for character_id in self.sample(CHARACTER_IDS, 28) + [0, 777]
            ],
            schemas.CHARACTER_NAMES: [
                (character_id, self.maybe(self.choice(LABELS)), *self.home(self.maybe))
                for character_id in self.sample(CHARACTER_IDS, 30)
            ],
            schemas.CHARACTER_OUTFIT: [
                (
                    character_id,
                    self.maybe(self.choice(OUTFIT_IDS)),
                    self.maybe(at(self.randrange(-72, 48, 12))),
                )
                for character_id in [
                    STUCK_CHARACTER_ID,
                    *self.sample(CHARACTER_IDS[1:], 32),
                ]
            ],
            schemas.OUTFIT_NAMES: [
                (
                    outfit_id,
                    self.choice([None, "", LABELS[6]]),
                    self.maybe("N"),
                    *self.home(self.maybe),
                )
                for outfit_id in sorted(set(OUTFIT_IDS))[:-2]
            ],
            schemas.FACTION_NAMES: [(1, "One", "A"), (2, None, None), (3, "Three", "")],
            schemas.WORLD_NAMES: [(2, 'Quo"te'), (6, None), (19, 'Quo"te')],
        }

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def home(self, transform=lambda value: value) -> tuple:
        return transform(self.choice([1, 1, 1, 2, 3, 4])), transform(
            self.choice([2, 2, 2, 6, 19, 0, 31])
        )

    def character(self) -> int:
        return (
            STUCK_CHARACTER_ID if self.random() < 1 / 3 else self.choice(CHARACTER_IDS)
        )

    def instant(self) -> datetime:
        hours = 24 * self.randrange(23) + self.choice([0, 0, 0, 0, 6, 12, 23.75])
        return at(
            hours,
            minutes=self.choice([0, 0, 5, 15]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def delivered(self, records: list[tuple]) -> list[tuple]:
        duplicates = (
            self.choices(records, k=len(records) // 10) + [self.choice(records)] * 40
        )
        return self.sample(records + duplicates, len(records) + len(duplicates))

    def events(self) -> list[tuple]:
        records = []
        for seq, ts in enumerate(sorted(self.instant() for _ in range(1200)), -20):
            if self.random() < 0.1:
                ts += timedelta(hours=self.choice([-96, -48, -12, -1, 1, 12, 48]))
            sent_at = int(ts.timestamp()) + self.choice(
                [0, 0, 0, -60, -61, 5, 7200, -7200, -90000]
            )
            event_time = self.choice(
                [str(sent_at)] * 12 + [None, f"{sent_at}\n", f"{sent_at}000", "soon"]
            )
            event_name = self.choice(
                [LOGIN, LOGOUT] * 6 + [None, "", "playerlogin", "ZoneEntered"]
            )
            character_id = 0 if self.random() < 0.03 else self.character()
            records.append(
                (seq * 1000, ts, character_id, event_name, event_time, self.home()[1])
            )
        return records

    def frame(self, seq, ts, character_id, event_name, event_time, world_id) -> tuple:
        payload = {
            "character_id": self.number(character_id, 0.05),
            "event_name": self.text(event_name, 0.01),
            "timestamp": self.text(event_time, 0.01),
            "world_id": self.number(world_id, 0.05),
        }
        edge_cases = [
            {"payload": None},
            {"payload": "x"},
            {"payload": []},
            {"Payload": payload},
            {},
        ]
        message = (
            {"payload": self.thinned(payload)}
            if self.random() < 0.95
            else self.choice(edge_cases)
        )
        separators = self.choice([(",", ":"), (", ", ": ")])
        text = json.dumps(
            message | {"service": "event", "type": "message"}, separators=separators
        )
        return seq, ts, text if self.random() < 0.97 else self.choice(MALFORMED_JSON)

    def version(self, version_id: int) -> tuple:
        outfit_id = self.choice(OUTFIT_IDS)
        character_id = (
            STUCK_CHARACTER_ID
            if self.random() < 1 / 3
            else self.choice(CHARACTER_IDS[:-4])
        )
        valid_from = self.choice([at(-24), self.instant(), self.instant()])
        labels = self.choice(LABELS), self.choice(LABELS[:4])
        merged_id = self.maybe(
            self.choice(
                [outfit_id, outfit_id + 1, outfit_id + 1, 0, 999, *OUTFIT_IDS[5:]]
            )
        )
        member_count = self.maybe(self.randrange(-1, 5))
        character = (character_id, valid_from, self.choice(LABELS), *self.home())
        return version_id, *character, outfit_id, *labels, 1, member_count, merged_id, 0

    def response(self, response_id: int) -> tuple:
        records = [self.record() for _ in range(self.randrange(6))]
        character_list = self.choice(
            [records] * 20 + [None, {}, "x", [*records, None], [*records, "x"]]
        )
        body = json.dumps({"character_list": character_list, "returned": "many"})
        valid_from = self.choice([at(-24), self.instant()])
        return (
            response_id,
            valid_from,
            body if self.random() < 0.93 else self.choice(MALFORMED_JSON),
        )

    def record(self) -> dict:
        faction_id, world_id = self.home()
        outfit = {
            "outfit_id": self.number(self.choice(OUTFIT_IDS)),
            "outfit_id_merged": self.number(5),
            "leader_character_id": self.choice([self.number(1)] * 6 + ["0", "", None]),
            "member_count": self.number(3),
            "time_created": self.number(
                self.choice([1353427200, 0, -1, 253402300800, 2**63 - 1])
            ),
            "alias": self.text(self.maybe(self.choice(LABELS))),
            "name": self.text(self.choice(LABELS[:4])),
            "alias_lower": 7,
        }
        name = {"first": self.text(self.maybe(self.choice(LABELS))), "first_lower": "x"}
        return self.thinned(
            {
                "character_id": self.number(self.character()),
                "faction_id": self.number(faction_id),
                "world_id": self.choice([self.number(world_id)] * 8 + ["", None]),
                "name": self.choice(
                    [name] * 40 + [None, {}, {"first_lower": "x"}, "Ada"]
                ),
                "outfit": self.choice(
                    [self.thinned(outfit)] * 40 + [None] * 5 + [{}, []]
                ),
                "times": {"creation": "1"},
                "banner": {
                    "title_id": 1.5,
                    "first_lower": None,
                    "ü": [1, {"certs": False}],
                },
            }
        )

    def call(self, call_id: int) -> tuple:
        reset_error = "read: connection reset by peer"
        error = self.choice(
            [None] * 5
            + [reset_error, reset_error, f"{reset_error} ", reset_error.upper(), ""]
        )
        ids = [self.maybe(self.character()) for _ in range(self.randrange(9))]
        return call_id, at(24 * self.randrange(20)), ids, error

    def log_entry(self, entry_id: int) -> tuple:
        kind = self.choice(
            ["scrape"] * 20 + ["start", "stop", "connect", "disconnect", "Scrape"]
        )
        return entry_id, self.instant(), kind, None

    def number(self, value: int, corruption_rate: float = 0.01):
        if self.random() < corruption_rate:
            return self.choice(INVALID_INTEGERS + NON_STRING_VALUES)
        return self.choice([str(value), str(value), f"{value:+025d}"])

    def text(self, value: str | None, corruption_rate: float = 0.004):
        return (
            self.choice(NON_STRING_VALUES) if self.random() < corruption_rate else value
        )

    def thinned(self, fields: dict) -> dict:
        return {key: value for key, value in fields.items() if self.random() > 0.008}
