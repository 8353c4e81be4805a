"""Small randomized input tables with a high rate of edge cases and malformed data.

All names, response bodies and corrupted payloads are synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from buildtally.plans.defaults import EXAMPLE_JOB
from tests.support import (
    fetch,
    line,
    to_history_line,
    listing,
    parameters,
    record,
    response,
)

# The last two names sort differently by UTF-16 code unit than by code point.
JOBS = ["hot"] * 6 + [
    "Hot",
    "hot ",
    "",
    "a.json",
    "x,os=1 %20+~/:*",
    "_hidden",
    "null",
    "prüf",
    "～",
    "\U0001f600",
]
AGENTS = ["n1"] * 4 + ["N1", "n2", "n3", "", None, "～", "\U0001f600"]
RESULTS = ["SUCCESS"] * 6 + ["FAILURE"] * 4 + ["ABORTED"]
UNKNOWN_RESULTS = ["UNSTABLE", "success", "FAILURE ", ""]
CHANGES = [None, "", "7", "7", "7", *map(str, range(20))]
QUEUES = ["check", "check", "gate", "gate", "Gate", " "]
RANGES = [None, None, 0, 1, 6, 24, 25, 36, 336, 720]

# DST transitions in New York and Dublin, and the boundaries of the default report windows.
TIMESTAMPS = [
    "2025-03-09 02:00",
    "2025-09-19 00:00",
    "2025-10-02 14:20",
    "2025-10-16 00:00",
    "2025-10-17 00:00",
]
TIMESTAMPS += [
    "2025-10-26 01:00",
    "2025-10-29 14:00",
    "2025-10-30 00:00",
    "2025-10-30 14:20",
    "2025-11-02 01:00",
]

TEXT_CORRUPTIONS = [
    lambda text: "",
    lambda text: text[: len(text) // 2],
    lambda text: text[:-1],
    lambda text: text + text,
    lambda text: f"{text},{text}",
    lambda text: text + "]",
    lambda text: f"[{text}]",
    lambda text: text.replace('"', "'"),
    lambda text: "null",
    lambda text: "<html>Bad Gateway</html>",
]
BAD_FIELDS = [
    {"number": None},
    {"number": "5"},
    {"number": 5.5},
    {"duration_sec": "n/a"},
    {"result": 3},
    {"result": None},
    {"start_time": "2025-09-31 10:00:00"},
    {"start_time": "2025-10-1 10:00:00"},
    {"end_time": "2025-10-01T10:00:00"},
    {"end_time": "2025-10-01 10:00:00 "},
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    fetched_jobs = [*JOBS, "new", "stale", "unstable"]
    responses = [
        gen.answer(response(gen.fetch(gen.choice(fetched_jobs)))) for _ in range(500)
    ]
    listings = [gen.answer(gen.listing(job)) for job in fetched_jobs * 4]
    tables = {
        "build_history": [gen.record() for _ in range(1500)] + gen.sparse_records(),
        "history_lines": [gen.line() for _ in range(400)],
        "build_details": gen.with_copies(
            [gen.fetch(gen.choice([*JOBS, "new"])) for _ in range(900)]
        ),
        "detail_responses": gen.with_copies(responses),
        "job_listings": gen.with_copies(listings + gen.dead_listings()),
        "job_settings": [
            gen.setting(job)
            for job in sorted({*fetched_jobs, "unreachable", "gone"} - {"null"})
        ],
        "report_requests": [
            gen.request(request_id) for request_id in range(10**10, 10**10 + 400)
        ],
    }
    # Give one job both raw and parsed versions of its responses and history.
    tables["build_history"] += [gen.record(EXAMPLE_JOB) for _ in range(30)]
    tables["history_lines"] += [
        line(to_history_line(gen.record(EXAMPLE_JOB)), EXAMPLE_JOB) for _ in range(30)
    ]
    tables["detail_responses"] += [
        gen.answer(response(gen.fetch(EXAMPLE_JOB))) for _ in range(100)
    ]
    tables["build_details"] += [gen.fetch(EXAMPLE_JOB) for _ in range(100)]
    tables["job_listings"].append(
        listing([gen.number() for _ in range(400)], job=EXAMPLE_JOB)
    )
    post_merge_builds = [
        gen.record() | {"queue": gen.choice(["post", "periodic"]), "branch": "main"}
        for _ in range(200)
    ]
    gate_builds = [
        gen.record() | {"queue": "gate", "change_id": f"m{n % 150}", "branch": "main"}
        for n in range(200)
    ]
    tables["build_history"] += post_merge_builds + gate_builds
    return tables


class _EdgeCaseGenerator(Random):
    def time(self):
        offset_sec = self.choice([0, 0, 1, -1]) + 600 * self.randint(-9, 9)
        return datetime.fromisoformat(self.choice(TIMESTAMPS)) + timedelta(
            self.choice([0, 0, 0, -1, -3]), offset_sec
        )

    def number(self):
        return self.choice(
            [
                self.randint(-3, 150),
                self.randint(4000, 4200),
                2**40 + self.randint(0, 3),
            ]
        )

    def result(self, job):
        return self.choice(
            UNKNOWN_RESULTS
            if job in ("unstable", "Hot") and self.random() < 0.2
            else RESULTS
        )

    def record(self, job=None):
        job = self.choice([*JOBS, "unstable"]) if job is None else job
        seconds = self.choice(
            [
                0,
                600,
                600,
                615,
                603,
                1800,
                3600,
                200_000,
                -3000,
                *[self.randint(500, 900)] * 8,
            ]
        )
        return record(
            self.number(),
            self.result(job),
            self.time(),
            seconds,
            job,
            project=self.choice([None, "", "p", "P", 'q"\\\n']),
            branch=self.choice([None, "", "main", "größe"]),
            change_id=self.choice(CHANGES),
            change_url=self.choice([None, ""]),
            agent=self.choice(AGENTS),
            queue=self.choice(QUEUES),
        )

    def sparse_records(self):
        """Return builds for a long-inactive job and for a chain of agents linked pairwise by shared jobs."""
        stale_builds = [
            record(n, start="2025-01-05 12:00", job="stale", agent="alone")
            for n in (1, 1, 2)
        ]
        chain_builds = [
            record(n, "ABORTED", job=f"link{i}", agent=f"chain{i + n}")
            for i in range(12)
            for n in (0, 1)
        ]
        return stale_builds + chain_builds

    def line(self):
        job = self.choice([*JOBS, "unstable", "filed"])
        build = self.record(job)
        if job not in ("hot ", "a.json") or self.random() < 0.3:
            return line(
                to_history_line(
                    build, **self.choice([{}, {"comment": [1, {"number": 2}]}])
                ),
                job,
            )
        if self.random() < 0.5:
            return line(self.choice(TEXT_CORRUPTIONS)(to_history_line(build)), job)
        return line(to_history_line(build, **self.choice(BAD_FIELDS)), job)

    def action(self):
        names = ["ZUUL_PIPELINE"] * 4 + [
            "ZUUL_PROJECT",
            "ZUUL_BRANCH",
            "ZUUL_CHANGE",
            "zuul_change",
            "OTHER",
            None,
        ]
        pairs = [
            (self.choice(names), self.choice([None, "", *QUEUES]))
            for _ in range(self.randint(0, 7))
        ]
        parameters_action = parameters(*pairs)
        parameters_action["parameters"] += self.choice([[], [], [None]])
        return self.choice([parameters_action] * 8 + [None, {"parameters": None}])

    def fetch(self, job):
        detail = fetch(
            self.number(),
            self.choice([None, *[self.result(job)] * 6]),
            self.time(),
            job,
        )
        return detail | {
            "fetched_at": self.time() + timedelta(microseconds=self.randrange(10**6)),
            "duration_ms": self.choice(
                [None, 0, 999, -1500, 600_200, *[self.randint(1, 9_000_000)] * 6]
            ),
            "timestamp_ms": self.choice(
                [None, *[detail["timestamp_ms"] + self.choice([0, 900])] * 9]
            ),
            "built_on": self.choice(AGENTS),
            "actions": self.choice(
                [
                    None,
                    *[
                        [
                            self.action()
                            for _ in range(self.choice([0, 1, 2, 2, 2, 2, 3]))
                        ]
                    ]
                    * 9,
                ]
            ),
        }

    def listing(self, job):
        def random_numbers():
            return self.choice(
                [
                    None,
                    [],
                    *[[None, *(self.number() for _ in range(self.choice([3, 200])))]]
                    * 3,
                ]
            )

        return listing(random_numbers(), random_numbers(), job, self.time())

    def dead_listings(self):
        return [
            listing([1], job="unreachable", http_status=503),
            listing(job="unreachable", body="{"),
        ]

    def answer(self, row):
        """Return the response, usually unchanged but sometimes pretty-printed, failed or corrupted."""
        pretty_printed = {
            "body": f" {json.dumps(json.loads(row['body']), indent=1)}\n",
            "http_status": 399,
        }
        failed = self.choice(
            [{"http_status": 400}, {"http_status": None}, {"body": None}]
        )
        return row | self.choice(
            [{}] * 7
            + [
                pretty_printed,
                failed,
                {"body": self.choice(TEXT_CORRUPTIONS)(row["body"])},
            ]
        )

    def with_copies(self, rows):
        rows += self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def setting(self, job):
        server_url = {"a.json": None, "_hidden": ""}.get(job, "https://ci.example.net")
        return {
            "job": job,
            "server_url": server_url,
            "range_hours": self.choice(RANGES),
        }

    def request(self, request_id):
        return {
            "request_id": request_id,
            "job": self.choice([*JOBS, None, "HOT"]),
            "requested_at": self.time()
            + timedelta(microseconds=self.choice([0, 0, -1])),
            "range_hours": self.choice([*RANGES, -2, 100_000]),
        }
