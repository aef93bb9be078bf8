"""Build geocoder requests, send them with rate limiting, and store the responses.

Network I/O is delegated to a caller-supplied transport: any picklable function that takes a request
row and the attempt number, and returns a :class:`Response`.
"""

import math
import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tractmark.functions.basics import (
    Sql,
    array,
    is_one_of,
    aliased_columns,
    quoted,
    struct,
    with_columns,
)
from tractmark.functions.text import percent_encode
from tractmark.geocoders import ALL_GEOCODERS, BUSY_STATUSES, STATUS_OK, get_geocoder
from tractmark.operators.joins import skew_join, with_group_aggregates
from tractmark.schemas import INT, LONG, RESPONSE_KEY, STRING, build_schema
from tractmark.sources.inputs import InputFolder
from tractmark.sources.responses import RESPONSE_ORDER, with_candidate_count
from tractmark.sources.scratch import new_scratch_path, stage
from tractmark.sources.store import TableStore

_REQUEST_KEY = [*RESPONSE_KEY, "request"]
_RESPONSE_SCHEMA = build_schema(
    location_id=LONG,
    geocoder=STRING,
    request=STRING,
    tries=INT,
    status=INT,
    body=STRING,
    response_id=LONG,
    error_text=STRING,
)


class Response(NamedTuple):
    """The result of one attempt. ``status`` is the HTTP status, or ``None`` if no response was received."""

    status: int | None
    body: str | None = None
    response_id: int | None = None
    error_text: str | None = None


Transport = Callable[[Mapping[str, Any], int], Response]


@dataclass(frozen=True)
class ThrottleConfig:
    """Concurrency, rate limit and retry settings. ``None`` disables the corresponding limit."""

    workers: int | None = 10
    requests_per_second: float | None = 2.0
    max_tries: int = 10
    # Exponential backoff with full jitter: the maximum delay after a busy response, doubled on each retry.
    backoff_seconds: float = 1.0
    max_backoff_seconds: float = 60.0
    # Responses are stored in batches of about this size, which bounds the work lost to an interruption.
    wave_size: int | None = 100_000


DEFAULT_THROTTLE = ThrottleConfig()
NO_THROTTLE = ThrottleConfig(
    workers=None, requests_per_second=None, backoff_seconds=0.0, wave_size=None
)


@dataclass(frozen=True)
class GeocoderServices:
    """Calls the geocoders through ``transport``, or replays the request log in ``inputs`` if none is set."""

    inputs: InputFolder
    store: TableStore
    transport: Transport | None = None
    base_urls: Mapping[str, str] | None = None
    pace: ThrottleConfig | None = None

    def ask(
        self,
        locations: DataFrame,
        geocoders: Sequence[str] = ALL_GEOCODERS,
        table: str = "replies",
        share: bool = True,
    ) -> DataFrame:
        """Return each geocoder's response for each location, fetching those not cached in ``table``.

        If ``share`` is true, duplicate requests are sent through the transport only once.
        """
        requests = build_requests(locations, geocoders, self.base_urls)
        if self.transport:
            collect = collect_shared_replies if share else collect_replies
            return collect(
                requests,
                self.transport,
                self.store,
                table,
                self.pace or DEFAULT_THROTTLE,
            )
        pace = self.pace or NO_THROTTLE
        response_log = self.inputs.read("geocoder_responses").where(
            is_one_of("geocoder", geocoders)
        )
        requests = with_recorded_responses(requests, response_log, pace.max_tries)
        return collect_replies(requests, replay_transport, self.store, table, pace)

    def stored_replies(self, locations: DataFrame, table: str) -> DataFrame:
        """Return responses cached in ``table`` for the locations' current requests, without sending any."""
        requests = build_requests(locations, base_urls=self.base_urls)
        return self.store.read(table).join(requests, _REQUEST_KEY, "semi")


def build_requests(
    locations: DataFrame,
    geocoders: Sequence[str] = ALL_GEOCODERS,
    base_urls: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a ``request`` URL per location and geocoder. URLs are relative unless a base URL is given."""
    urls_by_geocoder = {
        get_geocoder(name).name: url for name, url in (base_urls or {}).items()
    }
    requests = array(
        struct(
            geocoder=quoted(name),
            request=_request_url(name, urls_by_geocoder.get(name)),
        )
        for name in geocoders
    )
    return locations.selectExpr("location_id", f"inline({requests})")


def mark_duplicate_requests(requests: DataFrame) -> DataFrame:
    """Add ``first_location_id``, which identifies the one request to send from each set of duplicates."""
    return with_group_aggregates(
        requests,
        ["geocoder", "request"],
        "location_id",
        first_location_id="min(location_id)",
    )


def send_requests(
    requests: DataFrame, transport: Transport, pace: ThrottleConfig = DEFAULT_THROTTLE
) -> DataFrame:
    """Return each request's final response after retries. Every action on the result resends the requests."""
    schema = to_arrow_schema(_RESPONSE_SCHEMA)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _GeocoderClient(transport, pace)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [client.ask(row) for row in batch.to_pylist()], schema
            )

    if pace.workers:
        requests = requests.repartition(pace.workers, *RESPONSE_KEY)
    return requests.mapInArrow(send_partition, _RESPONSE_SCHEMA)


def collect_replies(
    requests: DataFrame,
    transport: Transport,
    store: TableStore,
    table: str = "replies",
    pace: ThrottleConfig = DEFAULT_THROTTLE,
) -> DataFrame:
    """Return the responses to ``requests``, fetching and storing uncached ones in batches.

    The cache key includes the request URL, so a corrected address is geocoded again.
    """
    is_resumed = store.has(table)
    pending = (
        requests.join(store.read(table), _REQUEST_KEY, "anti")
        if is_resumed
        else requests
    )
    for batch in _split_into_batches(pending, pace.wave_size):
        store.append(table, send_requests(batch, transport, pace))
    responses = store.read(table)
    return responses.join(requests, _REQUEST_KEY, "semi") if is_resumed else responses


def collect_shared_replies(
    requests: DataFrame,
    transport: Transport,
    store: TableStore,
    table: str = "replies",
    pace: ThrottleConfig = DEFAULT_THROTTLE,
) -> DataFrame:
    """Like :func:`collect_replies`, but deduplicate requests and join the responses back to all locations."""
    marked = stage(mark_duplicate_requests(requests))
    unique_requests = marked.where("location_id = first_location_id").select(
        *requests.columns
    )
    responses = collect_replies(unique_requests, transport, store, table, pace)
    keyed_responses = with_columns(
        responses, _call=struct(sender="location_id", geocoder="geocoder")
    ).drop("location_id")
    join_key = struct(sender="first_location_id", geocoder="geocoder")
    keyed_locations = marked.select("location_id", *aliased_columns(_call=join_key))
    return skew_join(keyed_locations, keyed_responses, "_call", "location_id").select(
        *responses.columns
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify each response's ``outcome`` as ``matched``, ``no_match`` or ``error``."""
    outcome = f"""CASE
        WHEN n_candidates > 0 THEN 'matched' WHEN status = {STATUS_OK} THEN 'no_match' ELSE 'error'
    END"""
    cleaned_responses = with_columns(
        responses, body=f"if(status = {STATUS_OK}, body, NULL)"
    )
    return with_candidate_count(cleaned_responses).selectExpr(
        *RESPONSE_KEY,
        "tries",
        "response_id",
        "status",
        "n_candidates",
        f"{outcome} AS outcome",
    )


def with_recorded_responses(
    requests: DataFrame, response_log: DataFrame, max_tries: int
) -> DataFrame:
    """Add ``recorded``, the first ``max_tries`` logged responses per request, for :func:`replay_transport`.

    Later responses would never be replayed. Spark deduplicates rows and applies the rank limit within
    each task before shuffling, so a location that dominates the log does not cause partition skew.
    """
    order_by = ", ".join(RESPONSE_ORDER)
    try_no = (
        f"row_number() OVER (PARTITION BY location_id, geocoder ORDER BY {order_by})"
    )
    recorded = (
        response_log.select(*RESPONSE_KEY, "sent_at", *Response._fields)
        .distinct()
        .transform(with_columns, try_no=try_no)
        .where(f"try_no <= {max_tries}")
        .groupBy(*RESPONSE_KEY)
        .agg(
            *aliased_columns(
                recorded=f"sort_array(collect_list(struct(try_no, {', '.join(Response._fields)})))"
            )
        )
    )
    return requests.join(recorded, RESPONSE_KEY, "left")


def replay_transport(request: Mapping[str, Any], try_no: int) -> Response:
    """Replay a logged response. Use this transport for dry runs or to reproduce a run offline."""
    recorded = request["recorded"] or []
    if try_no > len(recorded):
        return Response(status=None, error_text="no reply was recorded")
    return Response(*(recorded[try_no - 1][field] for field in Response._fields))


class _GeocoderClient:
    """Per-worker geocoder client with rate limiting and retries."""

    def __init__(self, transport: Transport, pace: ThrottleConfig):
        self.transport, self.pace = transport, pace
        self.interval = (
            1 / pace.requests_per_second if pace.requests_per_second else 0.0
        )
        self.not_before = -math.inf

    def ask(self, request: Mapping[str, Any]) -> dict[str, Any]:
        tries, response = 1, self._call(request, 1)
        while response.status in BUSY_STATUSES and tries < self.pace.max_tries:
            max_delay = min(
                self.pace.backoff_seconds * 2 ** (tries - 1),
                self.pace.max_backoff_seconds,
            )
            self.not_before = max(
                self.not_before, time.monotonic() + random.uniform(0, max_delay)
            )
            tries += 1
            response = self._call(request, tries)
        return {
            **{key: request[key] for key in _REQUEST_KEY},
            "tries": tries,
            **response._asdict(),
        }

    def _call(self, request: Mapping[str, Any], try_no: int) -> Response:
        if (delay := self.not_before - time.monotonic()) > 0:
            time.sleep(delay)
        self.not_before = time.monotonic() + self.interval
        try:
            return self.transport(request, try_no)
        except Exception as error:
            # Record the error as the response so that one failed request cannot abort a multi-day run.
            return Response(status=None, error_text=f"{type(error).__name__}: {error}")


def _request_url(name: str, base_url: str | None) -> Sql:
    geocoder = get_geocoder(name)
    path = f"{base_url.rstrip('/')}/{geocoder.path}" if base_url else geocoder.path
    query_params = (
        f"concat('{key}=', {percent_encode(value)})"
        for key, value in geocoder.parameters.items()
    )
    return f"concat_ws('?', {quoted(path)}, nullif(concat_ws('&', {', '.join(query_params)}), ''))"


def _split_into_batches(
    requests: DataFrame, batch_size: int | None
) -> Iterator[DataFrame]:
    """Yield ``requests`` in batches of about ``batch_size`` rows, each reading only its own Parquet partition."""
    if batch_size is None:
        yield requests
        return
    n_batches = max(math.ceil(requests.count() / batch_size), 1)
    batched = with_columns(requests, _wave=f"pmod(xxhash64(location_id), {n_batches})")
    scratch_dir = new_scratch_path(requests.sparkSession)
    reader = requests.sparkSession.read.schema(requests.schema)
    batched.hint("rebalance", "_wave").write.parquet(
        str(scratch_dir), partitionBy="_wave"
    )
    batch_paths = [
        str(scratch_dir / name)
        for name in scratch_dir.names()
        if name.startswith("_wave=")
    ]
    yield from map(reader.parquet, batch_paths) if batch_paths else [requests.limit(0)]
