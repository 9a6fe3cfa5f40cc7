"""Fetching with retries through an in-process fake transport (no network)."""

from __future__ import annotations

import pytest

from smogline.operators import requests as RQ

REQ = "run_id bigint, station_id bigint, station_name string, url string, from_ticks bigint, to_ticks bigint, " \
      "monitor_ids string, station_names string, granularity_minutes int, report_type string, take int, " \
      "page_size int, max_attempts int, sleep_seconds int"


class Scripted:
    """Made-up service answers for the test: replies with the scripted statuses in turn."""

    def __init__(self, statuses):
        self.statuses = list(statuses)
        self.seen = []

    def __call__(self, url, params):
        self.seen.append(params)
        status = self.statuses.pop(0) if len(self.statuses) > 1 else self.statuses[0]
        return status, "[]" if 200 <= status < 300 else ""


def one_request(spark, max_attempts=3):
    return spark.createDataFrame([(1, 4, "North Park", "http://service.example/report", 638081316000000000,
                                   638996256000000000, '["S_4_1", "S_4_2"]', '["North Park"]', 60, "Average", 0, 0,
                                   max_attempts, 2)], REQ)


@pytest.mark.parametrize("statuses,attempts,ok", [([500, 500, 200], 3, True), ([500], 3, False), ([204], 1, True),
                                                  ([404, 200], 2, True)])
def test_retries(spark, statuses, attempts, ok):
    pauses = []
    r = RQ.fetch_reports(one_request(spark), Scripted(statuses), concurrency=1, sleep=pauses.append).first()
    assert (r.attempts, r.ok) == (attempts, ok)
    assert r.file_name == "4_North_Park_2023-01-01_01-00_to_2025-11-25_00-00.json"
    assert (r.body is not None) == ok


def test_zero_attempts_fetches_nothing(spark):
    r = RQ.fetch_reports(one_request(spark, max_attempts=0), Scripted([200]), concurrency=1,
                         sleep=lambda s: None).first()
    assert (r.attempts, r.ok, r.body) == (0, False, None)


def test_request_parameters():
    p = RQ.request_params({"station_id": 4, "monitor_ids": '["S_4_1"]', "from_ticks": 1, "to_ticks": 2,
                           "granularity_minutes": 60, "report_type": "Average", "take": 0, "page_size": 0,
                           "station_names": None})
    assert p == {"ListStationId": "[4]", "ListMonitorIds": '["S_4_1"]', "FDate": "1", "TDate": "2", "TB": '["60"]',
                 "ToTB": "60", "ReportType": "Average", "first": "true", "take": "0", "skip": "0", "page": "1",
                 "pageSize": "0"}
