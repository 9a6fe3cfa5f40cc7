"""Report requests: planning, landing names and fetching with retries.

A request asks the network's reporting service for one station's report
over a period. Periods travel as .NET ticks and lists as JSON text. The
fetch is the only step that runs Python on executors: each task sends the
requests of its partition through a transport, retrying failures.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions import from_ticks, json_string_list, minute_text, parse_iso_minute, to_ticks

# Default endpoint of the network's public reporting service, used when a
# run names no host or path.
DEFAULT_HOST = "http://rmcab.ambientebogota.gov.co"
DEFAULT_PATH = "/Report/GetMultiStationsReportNewAsync"

# Run setting defaults: granularity 60, report type Average, take 0,
# page size 0, 3 attempts, 2 seconds between attempts.
DEFAULTS = {"granularity_minutes": 60, "report_type": "Average", "take": 0, "page_size": 0,
            "max_attempts": 3, "sleep_seconds": 2}


def service_address(host: Column, path: Column) -> Column:
    """`path` itself if it is a whole address, else host and path."""
    apart = F.when(host.endswith("/") | path.startswith("/"), "").otherwise("/")
    return F.when(path.rlike("^https?://"), path).otherwise(F.concat(host, apart, path))


def target_address(url: Column) -> Column:
    """An address that can be called: with a scheme, and one slash between host and path."""
    url = F.when(url.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), url).otherwise(F.concat(F.lit("http://"), url))
    return F.regexp_replace(url, "^([^/]+//[^/]+)/+", "$1/")


def plan_requests(selected: DataFrame, runs: DataFrame) -> DataFrame:
    """One request per run and known station.

    `selected` is `select_stations` output; `runs` supplies the period,
    endpoint, report settings and retry policy (nulls take the defaults).
    """
    r = runs.select(
        "run_id",
        service_address(F.coalesce("host", F.lit(DEFAULT_HOST)), F.coalesce("base_url", F.lit(DEFAULT_PATH))).alias("url"),
        to_ticks(parse_iso_minute(F.col("period_from"))).alias("from_ticks"),
        to_ticks(parse_iso_minute(F.col("period_to"))).alias("to_ticks"),
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in DEFAULTS.items()],
    )
    names = F.when(F.col("station_name") != "", json_string_list(F.array("station_name")))
    return (selected.join(r, "run_id")
            .select("run_id", "station_id", "url", "from_ticks", "to_ticks",
                    json_string_list(F.col("monitors")).alias("monitor_ids"),
                    names.alias("station_names"),
                    F.col("granularity_minutes").cast("int"), "report_type",
                    F.col("take").cast("int"), F.col("page_size").cast("int"),
                    F.col("max_attempts").cast("int"), F.col("sleep_seconds").cast("int"),
                    "station_name"))


def request_params(req: dict) -> dict[str, str]:
    """The service's query parameters for one planned request."""
    params = {
        "ListStationId": f"[{req['station_id']}]",
        "ListMonitorIds": req["monitor_ids"],
        "FDate": str(req["from_ticks"]),
        "TDate": str(req["to_ticks"]),
        "TB": f'["{req["granularity_minutes"]}"]',
        "ToTB": str(req["granularity_minutes"]),
        "ReportType": req["report_type"],
        "first": "true",
        "take": str(req["take"]),
        "skip": "0",
        "page": "1",
        "pageSize": str(req["page_size"]),
    }
    if req.get("station_names"):
        params["ListStationsNames"] = req["station_names"]
    return params


def request_urls(requests: DataFrame) -> DataFrame:
    """(run_id, station_id, url): the complete address each planned request calls.

    The parameters are those of `request_params`, form-encoded.
    """
    def encoded(value: Column) -> Column:
        # url_encode keeps "*" and encodes "~"; the fetch does it the other way round.
        return F.replace(F.replace(F.url_encode(value), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))

    minutes = F.col("granularity_minutes").cast("string")
    values = {"ListStationId": F.concat(F.lit("["), F.col("station_id").cast("string"), F.lit("]")),
              "ListMonitorIds": F.col("monitor_ids"), "FDate": F.col("from_ticks").cast("string"),
              "TDate": F.col("to_ticks").cast("string"), "TB": F.concat(F.lit('["'), minutes, F.lit('"]')),
              "ToTB": minutes, "ReportType": F.col("report_type"), "first": F.lit("true"),
              "take": F.col("take").cast("string"), "skip": F.lit("0"), "page": F.lit("1"),
              "pageSize": F.col("page_size").cast("string"), "ListStationsNames": F.col("station_names")}
    pairs = [F.concat(F.lit(f"{name}="), encoded(value)) for name, value in values.items()]
    return requests.select("run_id", "station_id", F.concat(
        target_address(F.col("url")), F.lit("?"), F.concat_ws("&", *pairs)).alias("url"))


def landing_names(requests: DataFrame) -> DataFrame:
    """Add file_name `<id>_<name>_<from>_to_<to>.json` decoded from the ticks.

    Spaces in the name become `_`; times are `YYYY-MM-DD_HH-MM`.
    """
    def stamp(ticks):
        return F.translate(minute_text(from_ticks(ticks)), " :", "_-")
    name = F.concat(F.col("station_id").cast("string"), F.lit("_"), F.translate("station_name", " ", "_"),
                    F.lit("_"), stamp(F.col("from_ticks")), F.lit("_to_"), stamp(F.col("to_ticks")), F.lit(".json"))
    return requests.withColumn("file_name", name)


Transport = Callable[[str, dict], tuple[int, str]]


class HttpTransport:
    """GET over HTTP(S) with certificate verification; returns (status, body)."""

    def __init__(self, timeout_seconds: float = 60.0):
        self.timeout_seconds = timeout_seconds

    def __call__(self, url: str, params: dict) -> tuple[int, str]:
        full = f"{url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(full, timeout=self.timeout_seconds) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, ""


FETCH_SCHEMA = ("run_id bigint, station_id bigint, file_name string, status int, attempts int, "
                "ok boolean, body string, error string")


# Bodies a task gathers before it passes them on.
HELD_CHARS = 8_000_000


def _fetch_partition(transport: Transport, sleep: Callable[[float], None]):
    columns = ["run_id", "station_id", "file_name", "status", "attempts", "ok", "body", "error"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out, held = [], 0
            for req in pdf.to_dict("records"):
                attempts, status, body, error = 0, None, None, None
                limit = int(req["max_attempts"])
                while attempts < limit:
                    attempts += 1
                    try:
                        status, body = transport(req["url"], request_params(req))
                        error = None if 200 <= status < 300 else f"HTTP {status}"
                    except Exception as e:  # a transport failure is retried like a bad status
                        status, body, error = None, None, f"{type(e).__name__}: {e}"
                    if error is None:
                        break
                    if attempts < limit:
                        sleep(float(req["sleep_seconds"]))
                ok = error is None and attempts > 0
                out.append({"run_id": req["run_id"], "station_id": req["station_id"],
                            "file_name": req["file_name"], "status": status, "attempts": attempts,
                            "ok": ok, "body": body if ok else None,
                            "error": error if attempts > 0 else "no attempts allowed"})
                held += len(out[-1]["body"] or "")
                if held > HELD_CHARS:
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
            yield pd.DataFrame(out, columns=columns)
    return run


def fetch_reports(requests: DataFrame, transport: Transport | None = None, concurrency: int = 8,
                  sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send each request with its run's retry policy.

    Only a 2xx answer succeeds; any other answer or transport error is
    retried after the run's pause, up to `max_attempts` tries. Returns one
    row per request with status, attempts, ok, body and error. `concurrency`
    caps how many requests are in flight across the cluster.
    """
    transport = transport or HttpTransport()
    named = requests if "file_name" in requests.columns else landing_names(requests)
    named = named.withColumn("url", target_address(F.col("url")))
    return named.repartition(concurrency).mapInPandas(_fetch_partition(transport, sleep), FETCH_SCHEMA)
