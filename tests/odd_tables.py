"""Generate a small edge-case version of every table. All rows, even corrupt ones, are synthetic.

Rows share a few job IDs and use coarse-grained timestamps, so that runs of the same job overlap
and events coincide with each other, with deadlines and with the end of the grace period.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.builders import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    STAGES,
    as_bytes,
    at,
    make_document,
    write_table,
)

EDGE_CASE_JOB_IDS = [
    "a",
    "A",
    " a ",
    "a\t",
    "7",
    "kid's",
    "수집",
    "😀",
    "\ufffd",
    "",
    "unknown",
    None,
]
JOB_IDS = ["hot"] * 4 + EDGE_CASE_JOB_IDS
DAYS = ["20250307", "20250308", "20250309", "20250310", "20250311"]
STEPS = [stage[0] for stage in STAGES] + ["aggregation", "summary", "Collection", None]
STATUSES = ["done"] * 12 + ["DONE", "running", " done", "Failed", "error", None, 1]
TEXTS = [
    "배송이 좋아요",
    "가격이 안 좋아요",
    "그냥 그래요\n😀",
    '"quoted"',
    "",
    " ",
    None,
]
KEYWORDS = [
    '["a","b","a"]',
    '["😀",null,"",1,["c"]]',
    '["\\uac00]"]',
    "a, b",
    '["a"] x',
    "[]",
    None,
]
TIMESTAMPS = [
    "2025-03-09",
    "20250310",
    "20250308T233000",
    "2025-03-09 02:30:00",
    "2025-03-10T01:00:00.5+09:00",
    "2025-03-07T23:59:59.999999-05:30",
    "2025-03-11T00:00:00Z",
    "2025-03-13",
    "2025-03-30",
    "2025.03.09",
    "2025/03/09",
    "2025-02-30",
    "2025-03-09T24:00:00",
    "2025-03-09T10:00",
    "2025-03-09\n",
    "2025",
    "12:30:00",
    "None",
    "",
    None,
]
MALFORMED_JSON = [
    b"",
    b" \t",
    b"null",
    b"7",
    b'"done"',
    b'[{"job_id":"a"}]',
    b"{'job_id':'a'}",
    b'{"job_id":"a"',
    b'{"job_id":"a",}',
    b'{"job_id":"a"} {"job_id":"b"}',
    b'{"job_id":"a","rating":NaN}',
    b"\xff\xfe",
]
EDGE_CASE_LINES = [
    b"{}",
    b' {"job_id":"hot","title":"x\xff\xec\xa5y","seller":{"rating":"A"}}\r',
    b'{"job_id":"a","rating":"bad","rating":2,"Rating":1}',
    b'{"job_id":7,"review_id":12,"keywords":[ "\\uac00", "\\ud83d\\ude00" ],"title":true}',
    b'{"year":2025.0}',
    b'{"year":2147483648,"rating":"x"}',
    b'{"has_content":"yes"}',
    b'{"final_price":"1,000"}',
    b'{"final_price":10000000000000000}',
    b'{"final_price":"0.125","sales_price":1e3,"\\u0064ay":"-3"}',
]
FILES = [
    "20250307/a.json.gz",
    "20250308/a.json.gz",
    "20250309/a.json.gz",
    "20250309/deep/er/b c+%.json.gz",
    "20250309/_early.json.gz",
    "20250310/a.json.gz",
    "20250310/a.json.gz.tmp",
    "20250310/b.JSON.GZ",
    "20250312/notes.txt",
    "2025-03-13/a.json.gz",
    "20250230/a.json.gz",
    "a.json.gz",
]
OVER_BUDGET_FILE = "20250308/broken.json.gz"
EMPTY_FILE = "20250311/empty.json.gz"
UNLISTED_FILES = ["20250309/unlisted.json.gz", "20250313/unlisted.json.gz"]


def write_all_tables(data_dir: Path, seed: int = 1) -> None:
    generator = _RowGenerator(Random(seed))
    tables = {
        "reviews": generator.reviews(),
        "landing_objects": generator.landing_objects(),
        "landing_lines": generator.landing_lines(),
        "stored_documents": generator.stored_documents(),
        "crawl_requests": [
            (f"q{i}", generator.instant(), generator.conf()) for i in range(120)
        ],
        "crawl_responses": generator.crawl_responses(),
        "job_runs": [
            (f"r{i}", generator.job(), generator.instant(), generator.instant())
            for i in range(150)
        ],
        "control_messages": [generator.control_record(i) for i in range(1_500)],
        "stage_limits": STAGES[::-1],
        "load_triggers": [generator.trigger(i) for i in range(80)],
        "summary_triggers": [
            (*generator.trigger(i), generator.pick(True, None)) for i in range(60)
        ],
        "task_failures": [generator.task_failure(i) for i in range(20)],
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)


class _RowGenerator:
    def __init__(self, rng: Random):
        self.random = rng

    def pick(self, *choices):
        return self.random.choice(choices)

    def job(self):
        return self.pick(*JOB_IDS)

    def instant(self):
        minutes = self.pick(0, 320, 860, 1440, 2880) + self.random.randrange(25)
        return at(60 * minutes) + timedelta(microseconds=self.pick(0, 0, 0, 0, 1, -1))

    def review(self) -> dict:
        day = self.pick(*DAYS, "20241230", "20250228", "junk", None)
        return {
            "review_id": self.pick("", None, *map(str, range(30))),
            "job_id": self.job(),
            "product_id": self.pick(None, *[f"p{i}" for i in range(12)]),
            "sentiment": self.pick(
                POSITIVE, POSITIVE, NEGATIVE, NEUTRAL, "mixed", "긍정 ", None
            ),
            "rating": self.pick(0.0, 1.0, 2.5, 4.0, 5.0, 10.0, None),
            "keywords": self.pick(*KEYWORDS),
            "clean_text": self.pick(*TEXTS),
            "review_help_count": self.pick(-1, 0, 3, None),
            "category": self.pick("식품", "", None),
            "year": self.pick(2024, 2025, None),
            "quarter": self.pick(1, 1, 4),
            "month": self.pick(3, 3, None),
            "day": self.pick(9, 10),
            "yyyymm": day and day[:6],
            "yyyymmdd": self.pick(day, day, None),
        }

    def reviews(self) -> list[dict]:
        rows = [
            self.review()
            | {
                "load_day": self.pick("20250301", *DAYS),
                "crawled_at": self.pick(at(0), at(60), None),
                "final_price": self.pick(Decimal("9.90"), None),
                "review_date": self.pick(
                    date(2025, 3, self.random.randint(1, 20)), date(2024, 12, 30), None
                ),
            }
            for _ in range(400)
        ]
        return rows + rows[:40]

    def landing_objects(self) -> list[tuple]:
        keys = [*FILES, OVER_BUDGET_FILE, EMPTY_FILE]
        keys += [f"20250307/odd-{i}.json.gz" for i in range(len(EDGE_CASE_LINES))]
        return [(key, self.pick(0, 10, 10, 99), self.instant()) for key in keys]

    def line(self) -> bytes:
        time_fields = {
            "review_date": self.pick(*TIMESTAMPS),
            "crawled_at": self.pick(*TIMESTAMPS),
        }
        valid_json = as_bytes(
            self.review() | time_fields | {"has_content": self.pick(True, 0, "1", " ")}
        )
        return self.pick(
            valid_json,
            valid_json,
            valid_json,
            self.pick(*MALFORMED_JSON, *EDGE_CASE_LINES),
        )

    def landing_lines(self) -> list[tuple]:
        rows = [
            (key, i, self.line())
            for key in FILES + UNLISTED_FILES
            for i in range(1, 60)
        ]
        rows += [
            (f"20250307/odd-{i}.json.gz", 1, line)
            for i, line in enumerate(EDGE_CASE_LINES)
        ]
        return rows + [(OVER_BUDGET_FILE, i + 1, b"{") for i in range(1_000)]

    def stored_documents(self) -> list[tuple]:
        def make_entries(*periods):
            count = self.random.randrange(4)
            entries = [
                (self.pick(*periods, None), self.pick(0, 2, 9, None))
                for _ in range(count)
            ]
            return self.pick(entries, entries, entries, None)

        job_ids = [*sorted(set(JOB_IDS) - {None}), *[f"gone{i}" for i in range(30)]]
        return [
            make_document(job_id, make_entries("202412", "202503"), make_entries(*DAYS))
            for job_id in job_ids
        ]

    def conf(self) -> str | None:
        fields = {
            "job_id": self.pick(*JOB_IDS, 7),
            "url": self.pick("u", "u", " ", "", None, 5),
            "url_list": self.pick(["u", "u", "가"], [], "u", None, None, None),
            "product_id": self.pick("p", "", None, 3),
            "review_cnt": self.pick(5, 50, 0, -1, "9", 2.5, 2**31, None),
        }
        valid_json = json.dumps(fields)
        return self.pick(*[valid_json] * 10, None, "[1]", valid_json + "}")

    def crawl_responses(self) -> list[tuple]:
        bodies = [
            '{"status":"processing"}',
            '{"status":"PROCESSING"}',
            '{"status":"processing"',
        ]
        bodies += [
            '{"status":"processing","status":1}',
            "null",
            "1 2",
            "OK",
            "{}",
            "",
            None,
        ]
        rows = [
            (
                f"q{i}",
                attempt,
                self.pick(200, 200, 399, 400, None),
                self.pick(*bodies),
                self.instant(),
            )
            for i in range(10, 130)
            for attempt in range(1, self.pick(2, 4))
        ]
        return rows + rows[:20]

    def control_record(self, index: int) -> tuple:
        arrival_ts = self.instant()
        event_ts = (
            arrival_ts - timedelta(minutes=self.pick(-1, 0, 0, 1, 4, 5, 6, 30))
        ).isoformat()
        payload = {
            "job_id": self.pick(*JOB_IDS, 7, " hot", "stranger"),
            "step": self.pick(*STEPS),
            "status": self.pick(*STATUSES[:-4], *STATUSES[:-4], *STATUSES),
            "timestamp": self.pick(*[event_ts] * 30, self.pick(*TIMESTAMPS), 20250309),
            "error_message": self.pick("boom", "", " ", None, 5, "💥" * 1_001),
            "processed": self.pick(0, 1, 4.5, 5, "9", None),
            "total": self.pick(0, 9, 10, 100, "1", None),
        }
        value = as_bytes(payload)
        duplicate_key_json = (
            value[:-1] + b',"status":"done","note":"\xff","more":{"step":"x"}}'
        )
        raw_value = self.pick(
            *[value] * 20, duplicate_key_json, self.pick(None, *MALFORMED_JSON)
        )
        return (
            index % 3,
            10**10 + index // 3,
            arrival_ts,
            self.pick(b"\xff", None),
            raw_value,
        )

    def trigger(self, index: int) -> tuple:
        names = [self.pick("수동", "", None) for _ in range(3)]
        return (
            2**62 + index,
            self.instant(),
            self.pick(*JOB_IDS, "gone1"),
            self.pick(*TIMESTAMPS),
            *names,
        )

    def task_failure(self, failure_id: int) -> dict:
        return {
            "failure_id": failure_id,
            "failed_at": self.instant(),
            "task_id": self.pick("wait_collection", "await_wait_x", "%s", None),
            "job_id": self.job(),
            "try_number": self.pick(1, None),
            "execution_ts": self.pick(self.instant(), at(-7 * 3600), None),
        }
